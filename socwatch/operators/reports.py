"""Fleet and data-quality reports over typed samples and raw lines.

All of these are grouped aggregates (partial aggregation before the
shuffle, so a hot device id contributes one partial row per map task) or
chunked ordered scans (:mod:`socwatch.operators.ordered_scan`).  None
collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socwatch.functions.formats import percent_label
from socwatch.operators.ordered_scan import CHUNK, DEFAULT_ROWS_PER_CHUNK, assign_chunks, epoch_seconds, last_value, ordered_scan
from socwatch.operators.sessions import sign_of
from socwatch.runtime import materialize
from socwatch.sources.telemetry import keep_where

SAMPLES_PER_DAY = 2880  # nominal rate: one sample every 30 s
SAMPLES_PER_HOUR = 120
ANALYSIS_START = dt.date(2015, 5, 5)
ANALYSIS_END = dt.date(2015, 5, 7)


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def date_range_filter(samples: DataFrame, start=ANALYSIS_START, end=ANALYSIS_END) -> DataFrame:
    """Samples whose calendar date lies in [start, end], both ends included.
    Compares ``ts`` directly (no per-row date conversion), so the predicate
    stays a plain range filter."""
    lo = dt.datetime.combine(_date(start), dt.time())
    hi = dt.datetime.combine(_date(end) + dt.timedelta(days=1), dt.time())
    return samples.filter((F.col("ts") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("ts") < F.lit(hi).cast("timestamp_ntz")))


def current_polarity(samples: DataFrame) -> DataFrame:
    return samples.select("line_id", "device_id", "ts", sign_of(F.col("current")).alias("sign"))


def sample_counts(samples: DataFrame) -> DataFrame:
    """(device_id, actual): samples per device, repeats included."""
    return samples.groupBy("device_id").agg(F.count(F.lit(1)).alias("actual"))


def completeness(samples: DataFrame, start=ANALYSIS_START, end=ANALYSIS_END, samples_per_day: int = SAMPLES_PER_DAY) -> DataFrame:
    """Share of the expected samples each device reported in [start, end]."""
    days = (_date(end) - _date(start)).days + 1
    expected = days * samples_per_day
    counts = sample_counts(date_range_filter(samples, start, end))
    return counts.select(
        "device_id",
        F.lit(days).cast("long").alias("days"),
        F.lit(expected).cast("long").alias("expected"),
        "actual",
        (F.col("actual") / F.lit(expected) * 100).alias("pct"),
        percent_label(F.col("actual"), F.lit(expected)).alias("pct_label"),
    )


def daily_completeness(samples: DataFrame, samples_per_day: int = SAMPLES_PER_DAY) -> DataFrame:
    counts = samples.groupBy("device_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("actual"))
    return counts.select(
        "device_id", "day", "actual",
        (F.col("actual") / F.lit(samples_per_day) * 100).alias("pct"),
        percent_label(F.col("actual"), F.lit(samples_per_day)).alias("pct_label"),
    )


def hourly_counts(samples: DataFrame, nominal: int = SAMPLES_PER_HOUR) -> DataFrame:
    return (
        samples.groupBy("device_id", F.date_trunc("hour", F.col("ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("samples"), F.count_distinct("ts").alias("distinct_ts"))
        .withColumn("over", F.col("samples") > nominal)
    )


def reporting_gaps(samples: DataFrame, gap_minutes: int = 30, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Consecutive samples of a device at least ``gap_minutes`` apart."""
    s = assign_chunks(samples.select("device_id", "ts", "line_id"), ["device_id"], ["ts", "line_id"], rows_per_chunk)
    s = ordered_scan(s, ["device_id"], ["ts", "line_id"], [last_value("gap_start", F.col("ts"), include_current=False)])
    secs = F.timestamp_diff("SECOND", F.col("gap_start"), F.col("ts"))
    return s.filter(F.col("gap_start").isNotNull() & (secs >= gap_minutes * 60)).select(
        "device_id", "gap_start", F.col("ts").alias("gap_end"), secs.alias("gap_seconds")
    )


def device_history(samples: DataFrame) -> DataFrame:
    """One ordered array of samples per device.  This report materializes a
    device's whole history in one row by definition, so it is meant for
    bounded selections (a date range, a set of devices)."""
    return samples.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("ts", "line_id", "current", "soc", "max_temp", "min_temp"))).alias("samples"),
    )


def latest_status(samples: DataFrame) -> DataFrame:
    """Each device's last sample by (ts, line_id), first time and number of samples."""
    # One number in the order of (ts, line_id): fixed-width, so the aggregation hashes instead of sorting all samples.
    place = epoch_seconds(F.col("ts")) * F.lit(Decimal(10**20)) + F.col("line_id")
    last = samples.withColumn("_place", place.cast("decimal(38,0)")).groupBy("device_id")
    return last.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        *[F.max_by(c, "_place").alias(f"last_{c}") for c in ("soc", "current", "max_temp", "min_temp")],
        F.count(F.lit(1)).alias("samples"),
    )


def approx_devices_daily(samples: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct devices per day (relative sd ``rsd``)."""
    return samples.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("approx_devices"),
        F.count(F.lit(1)).alias("exact_samples"),
    )


def duplicate_samples(samples: DataFrame) -> DataFrame:
    """(device_id, ts) held by two or more samples; needs ``line`` and
    ``file_path`` carried on the samples.  Distinct values are counted only
    for repeated keys, which a first, narrow aggregation finds."""
    repeated = samples.groupBy("device_id", "ts").count().filter("count > 1").select("device_id", "ts")
    return (
        samples.join(repeated, ["device_id", "ts"], "left_semi")
        .groupBy("device_id", "ts")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("line").alias("distinct_lines"),
            F.count_distinct("file_path").alias("files"),
            F.count_distinct(F.struct("current", "soc", "max_temp", "min_temp")).alias("_v"),
        )
        .select("device_id", "ts", "copies", "distinct_lines", "files", (F.col("_v") == 1).alias("identical"))
    )


def dedupe(samples: DataFrame) -> DataFrame:
    """One row per group of identical samples (same device, time and values):
    the copy with the smallest line_id, plus the group size."""
    keys = ["device_id", "ts", "current", "soc", "max_temp", "min_temp"]
    return samples.groupBy(*keys).agg(F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("copies")).select(
        "line_id", *keys, "copies"
    )


def late_flags(samples: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Samples (with file_path, received_at) plus ``threshold`` (greatest ts of
    the device's earlier files) and ``late``."""
    samples = materialize(samples)  # read by the per-file maxima and by the join back
    files = samples.groupBy("device_id", "file_path", "received_at").agg(F.max("ts").alias("_file_max"))
    files = materialize(assign_chunks(files, ["device_id"], ["received_at", "file_path"], rows_per_chunk))
    w = Window.partitionBy("device_id", "_chunk").orderBy("received_at", "file_path")
    # Running maximum in two levels, like ordered_scan: inside a chunk, then a
    # carry of the maximum over earlier chunks.
    local = files.withColumn("_lmax", F.max("_file_max").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    per_chunk = files.groupBy("device_id", "_chunk").agg(F.max("_file_max").alias("_cmax"))
    carry = per_chunk.select(
        "device_id", "_chunk",
        F.max("_cmax").over(Window.partitionBy("device_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    thr = local.join(carry, ["device_id", "_chunk"], "left").select(
        "device_id", "file_path", F.greatest("_lmax", "_carry").alias("threshold")
    )
    out = samples.join(thr, ["device_id", "file_path"], "left")
    return out.withColumn("late", F.coalesce(F.col("ts") < F.col("threshold"), F.lit(False)))


def late_arrivals(samples: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    f = late_flags(samples, rows_per_chunk)
    lag = F.when(F.col("late"), F.timestamp_diff("SECOND", F.col("ts"), F.col("threshold")))
    return f.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
        F.coalesce(F.max(lag), F.lit(0)).cast("long").alias("max_lag_seconds"),
    )


def upload_lag(samples: DataFrame) -> DataFrame:
    """Per device: files, max and lower-median lag (received_at minus the
    file's newest sample, seconds) and files over an hour."""
    # One pass over the samples: (file, device) pairs with their newest sample;
    # the file's newest sample is then the maximum over its (few) devices.
    pairs = samples.groupBy("file_path", "received_at", "device_id").agg(F.max("ts").alias("_newest"))
    w = Window.partitionBy("file_path")
    lag = F.timestamp_diff("SECOND", F.max("_newest").over(w), F.col("received_at"))
    j = pairs.select("device_id", lag.alias("lag"))
    return j.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.max("lag").alias("max_lag_seconds"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("long").alias("median_lag_seconds"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("files_over_hour"),
    )


def repeated_uploads(lines: DataFrame) -> DataFrame:
    """Files all of whose lines repeat text that arrived in an earlier file.
    Lines are compared by their SHA-256, so their text is not shuffled."""
    lines = lines.select("file_path", "received_at", "line_no", F.unhex(F.sha2("line", 256)).alias("line"))
    arrival = F.struct("received_at", "file_path")
    first = lines.groupBy("line").agg(F.min(arrival).alias("_first"))
    j = lines.select("file_path", "received_at", "line_no", "line").join(first, "line")
    rep = F.struct(F.col("received_at"), F.col("file_path")) > F.col("_first")
    per_file = j.groupBy("file_path", "received_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(rep).alias("_all"),
        F.max(F.struct("line_no", F.col("_first.file_path").alias("src"))).alias("_last"),
    )
    return per_file.filter(F.col("_all")).select(
        "file_path", "received_at", "lines", F.col("_last.src").alias("first_copy_of")
    )


def reject_summary(validated: DataFrame) -> DataFrame:
    """Unusable lines per (received day, reason): lines, files, devices."""
    dev = F.split(F.col("line"), ",", -1).getItem(0)
    bad = keep_where(validated, F.col("reject_reason").isNotNull(), ["received_at", "reject_reason", "file_path", "line"])
    return bad.groupBy(F.to_date("received_at").alias("received_date"), "reject_reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_path").alias("files"),
        F.count_distinct(F.when(dev != "", dev)).alias("devices"),
    )


def device_history_parts(samples: DataFrame, rows_per_part: int = 100_000) -> DataFrame:
    """Every device's samples in numbered parts: device_id, part, n and samples.

    Parts count from 1 in order of time and hold about ``rows_per_part`` samples at most, so a
    device of any size can be read part by part.  Joined in order they are its whole history.
    """
    fields = ["ts", "line_id", "current", "soc", "max_temp", "min_temp"]
    s = assign_chunks(samples.select("device_id", *fields), ["device_id"], ["ts", "line_id"], rows_per_part)
    found = s.groupBy("device_id", CHUNK).agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.struct(*fields))).alias("samples"))
    found = materialize(found)
    place = F.row_number().over(Window.partitionBy("device_id").orderBy(CHUNK)).cast("long")
    numbers = found.select("device_id", CHUNK).withColumn("part", place)  # without the samples, as a device's parts meet here
    return found.join(numbers, ["device_id", CHUNK]).select("device_id", "part", "n", "samples")
