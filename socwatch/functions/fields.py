"""Positional fields of a raw telemetry line, as column expressions.

A line is comma-separated with no header and no quoting.  The jobs read
nine positions (0-based):

    0   device id (text, taken as written)
    2   total current in amperes, negative while charging
    3   state of charge (SOC) in percent
    12  highest cell temperature (integer)
    15  lowest cell temperature (integer)
    20  "<date> <H:mm:ss>"; only the time after the first space is used
    22, 23, 24  year, month, day

Everything is JVM-side (split, regexp, try_ casts) so it runs inside
whole-stage code generation; no Python touches a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_FIELDS = 25

# Accepted number shapes: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Accepted integer shape: optional sign and digits (range checked by the cast).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Time of day: hour 0-23 in one or two digits, minutes and seconds 00-59.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

REJECT_TOO_FEW_FIELDS = "too_few_fields"
REJECT_MISSING_DEVICE = "missing_device"
REJECT_BAD_TIME = "bad_time"
REJECT_BAD_NUMBER = "bad_number"


def split_fields(line: Column) -> Column:
    """All comma-separated parts, trailing empty parts included."""
    return F.split(line, ",", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` or null when the line is shorter."""
    return F.get(fields, i)


def as_int(text: Column) -> Column:
    """32-bit integer from text of the integer shape, else null."""
    return F.when(F.regexp_like(text, F.lit(INTEGER_PATTERN)), text.try_cast("int"))


def as_decimal(text: Column) -> Column:
    """Double from text of the decimal shape, else null; -0 reads as 0."""
    v = F.when(F.regexp_like(text, F.lit(DECIMAL_PATTERN)), text.try_cast("double"))
    return F.when(v == 0, F.lit(0.0)).otherwise(v)


def time_token(f20: Column) -> Column:
    """Text after the first space of field 20, null when it has no space."""
    pos = F.instr(f20, " ")
    return F.when(pos > 0, F.substring(f20, pos + 1, 1 << 30))


def _time_of_day(tok: Column) -> tuple[Column, Column, Column]:
    return (
        F.substring_index(tok, ":", 1).cast("int"),
        F.substring_index(F.substring_index(tok, ":", 2), ":", -1).cast("int"),
        F.substring_index(tok, ":", -1).cast("decimal(16,6)"),
    )


def make_event_time(year: Column, month: Column, day: Column, tok: Column) -> Column:
    """Timestamp (no zone) from parsed year, month, day and the time-of-day
    token, or null when the date is not a calendar date or the token is not
    ``H:mm:ss``."""
    ok = F.regexp_like(tok, F.lit(TIME_PATTERN))
    hour, minute, second = _time_of_day(tok)
    return F.when(
        ok & year.isNotNull() & month.isNotNull() & day.isNotNull(),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def typed_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the typed positional fields and ``reject_reason`` to ``df``.

    Columns added: _n (field count), device_id, ts, current, soc, max_temp,
    min_temp, reject_reason.  The work is split into successive projections
    so that each field is parsed once and every generated method stays small
    enough for the JIT compiler.
    """
    f = F.col("_f")
    staged = df.withColumn("_f", split_fields(F.col(line_col)))
    staged = staged.select(
        "*",
        F.size(f).alias("_n"),
        field(f, 0).alias("device_id"),
        as_int(field(f, 22)).alias("_y"),
        as_int(field(f, 23)).alias("_m"),
        as_int(field(f, 24)).alias("_d"),
        time_token(field(f, 20)).alias("_tok"),
        as_decimal(field(f, 2)).alias("current"),
        as_decimal(field(f, 3)).alias("soc"),
        as_int(field(f, 12)).alias("max_temp"),
        as_int(field(f, 15)).alias("min_temp"),
    ).drop("_f")
    staged = staged.withColumn("ts", make_event_time(F.col("_y"), F.col("_m"), F.col("_d"), F.col("_tok")))
    numbers_ok = (
        F.col("current").isNotNull() & F.col("soc").isNotNull() & F.col("max_temp").isNotNull() & F.col("min_temp").isNotNull()
    )
    reason = (
        F.when(F.col("_n") < MIN_FIELDS, F.lit(REJECT_TOO_FEW_FIELDS))
        .when(F.col("device_id") == "", F.lit(REJECT_MISSING_DEVICE))
        .when(F.col("ts").isNull(), F.lit(REJECT_BAD_TIME))
        .when(~numbers_ok, F.lit(REJECT_BAD_NUMBER))
    )
    return staged.withColumn("reject_reason", reason).drop("_y", "_m", "_d", "_tok")
