"""Raw telemetry lines -> validated, typed samples.

``telemetry_lines`` holds one row per uploaded CSV line
(line_id, file_path, line_no, received_at, line).  Every function here is a
narrow projection or filter, so it pipelines into the Parquet scan with no
shuffle, and the scan reads only the columns a caller keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socwatch.functions import fields as fx
from socwatch.runtime import materialize

SAMPLE_COLUMNS = ["line_id", "device_id", "ts", "current", "soc", "max_temp", "min_temp"]


def _parsed(lines: DataFrame) -> DataFrame:
    return fx.typed_fields(lines)


def keep_where(p: DataFrame, cond, cols: list[str]) -> DataFrame:
    """Rows of ``p`` where ``cond`` holds, projected to ``cols``.

    Emitted through a generator rather than a Filter: the optimizer would
    push a Filter below the parsing projection and re-evaluate the line split
    once per predicate, while a generator reads the parsed columns computed
    once (with common-subexpression elimination) in the projection."""
    row = F.struct(*[F.col(c) for c in cols])
    return p.select(F.inline(F.when(cond, F.array(row))))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``reject_reason``: the first reason it cannot be used,
    or null for a usable sample.  Order of checks: too_few_fields,
    missing_device, bad_time, bad_number."""
    return _parsed(lines).select(*lines.columns, "reject_reason")


def event_times(lines: DataFrame) -> DataFrame:
    """(line_id, ts, event_date) for every line with at least 25 fields; ts is
    null when the date or the time of day is not valid."""
    p = _parsed(lines).withColumn("event_date", F.to_date("ts"))
    return keep_where(p, F.col("_n") >= fx.MIN_FIELDS, ["line_id", "ts", "event_date"])


def parse_lines(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed samples for usable lines only; other lines give no row.

    Columns: line_id, device_id, ts, current, soc, max_temp, min_temp, plus
    any ``extra`` input columns (for example file_path or received_at).
    Repeated lines keep their own line_id.
    """
    keep = ["line_id"] + list(extra or [])
    p = _parsed(lines)
    return keep_where(p, F.col("reject_reason").isNull(), [*keep, *SAMPLE_COLUMNS[1:]])


def split_usable(
    lines: DataFrame, extra: list[str] | None = None, reuse: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(samples, quarantine) from one validation pass.

    The quarantine holds line_id, file_path, line_no, line and reject_reason.
    Both outputs derive from the same validated projection; each line lands in
    exactly one.  With ``reuse`` the projection is materialized once, for
    jobs that write both outputs and derive further results.
    """
    p = _parsed(lines)
    if reuse:
        p = materialize(p)
    samples = keep_where(p, F.col("reject_reason").isNull(), ["line_id", *(extra or []), *SAMPLE_COLUMNS[1:]])
    quarantine = keep_where(
        p, F.col("reject_reason").isNotNull(), ["line_id", "file_path", "line_no", "line", "reject_reason"]
    )
    return samples, quarantine


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw telemetry CSV files under ``path`` as numbered telemetry lines.

    Columns: line_id, file_path, line_no (1-based within the file), received_at
    (the file's modification time) and line.  ``line_id`` numbers the lines of all
    files in order of (received_at, file_path), so equal lines stay apart.

    Files of any size are read in splits by many tasks.  A first scan counts the
    lines of every split; a running sum over the splits numbers those of the second.
    """
    # Both scans must cut files alike, also if executors come or go in between.
    least = "spark.sql.files.minPartitionNum"
    if spark.conf.get(least, None) is None:
        spark.conf.set(least, str(spark.sparkContext.defaultParallelism))
    split = ["file_path", "_start"]
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.monotonically_increasing_id().alias("_row"),
        F.regexp_replace(F.col("value"), "\r\\z", "").alias("line"),
    )
    splits = materialize(raw.groupBy(*split, "received_at").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")))
    # One row per split, not per line.
    of_file = Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    of_all = Window.partitionBy().orderBy("received_at", "file_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        *split, "_first", "_n", F.coalesce(F.sum("_n").over(of_file), F.lit(0)).alias("_file"), F.coalesce(F.sum("_n").over(of_all), F.lit(0)).alias("_all")
    )
    place = F.col("_row") - F.col("_first") + 1
    checked = F.when(place.between(1, F.col("_n")), place).otherwise(F.raise_error(F.lit("files changed while they were read")).cast("long"))
    numbered = raw.join(splits, split, "left").withColumn("_place", checked)
    return numbered.select(
        (F.col("_all") + F.col("_place")).alias("line_id"), "file_path", (F.col("_file") + F.col("_place")).alias("line_no"), "received_at", "line"
    )
