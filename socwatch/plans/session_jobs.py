"""Session jobs: debounced modes, sessions, their metrics and reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socwatch.operators import cells, charging, reports
from socwatch.operators import sessions as sx
from socwatch.plans.common import lines, output_dir, rows_per_chunk, samples
from socwatch.plans.telemetry_jobs import preview
from socwatch.sources.stores import append_cells
from socwatch.sources.telemetry import split_usable



def batch_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch rule: k = 4, no gap splitting, over all parsed samples."""
    return sx.sessions(samples(spark, tables_dir), k=sx.BATCH_K, rows_per_chunk=rows_per_chunk(spark)).select(*sx.SESSION_COLUMNS)


def stream_rule_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming rule: k = 5 and discharges split at 30-minute parking gaps."""
    return sx.sessions(samples(spark, tables_dir), k=sx.STREAM_K, gap_minutes=sx.GAP_MINUTES, rows_per_chunk=rows_per_chunk(spark)).select(*sx.SESSION_COLUMNS)


def polarity_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sx.polarity_runs(samples(spark, tables_dir), rows_per_chunk(spark))
    return r.select("line_id", "device_id", "ts", "sign", "run_no", "anchor_line_id", "anchor_ts", "anchor_soc")


def debounced_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = sx.debounce(samples(spark, tables_dir), sx.BATCH_K, None, rows_per_chunk(spark))
    return d.select("line_id", "device_id", "ts", "sign", "counter", "confirms", sx.mode_name(F.col("mode")).alias("mode"))


def mode_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sx.mode_transitions(samples(spark, tables_dir), sx.BATCH_K, rows_per_chunk(spark)).drop("run_no")


def charge_discharge_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_sessions(spark, tables_dir)


def gap_split_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_rule_sessions(spark, tables_dir)


def session_temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_rule_sessions(spark, tables_dir).select("device_id", "start_line_id", "start_ts", "max_temp", "min_temp")


def _metrics_columns(df: DataFrame) -> DataFrame:
    return sx.with_metrics(df).select(
        "device_id", "type", "start_line_id", "start_ts", "end_line_id", "end_ts", "start_soc", "end_soc",
        "max_temp", "min_temp", "closed_by", "duration_min", "soc_delta", "row_key",
    )


def session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics_columns(batch_sessions(spark, tables_dir))


def boundary_report(sessions_df: DataFrame) -> DataFrame:
    """Per device, ordered (ts, line_id, soc) lists of charge/discharge starts and ends."""
    def pts(kind: str, edge: str) -> DataFrame:
        p = F.struct(F.col(f"{edge}_ts").alias("ts"), F.col(f"{edge}_line_id").alias("line_id"), F.col(f"{edge}_soc").alias("soc"))
        return F.sort_array(F.collect_list(F.when(F.col("type") == kind, p))).alias(f"{kind}_{edge}s")

    return sessions_df.groupBy("device_id").agg(
        pts("charge", "start"), pts("charge", "end"), pts("discharge", "start"), pts("discharge", "end")
    )


def session_boundary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boundary_report(batch_sessions(spark, tables_dir))


def parking_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-closed discharges with the SOC before and after the parking gap."""
    s = sx.sessions(samples(spark, tables_dir), k=sx.STREAM_K, gap_minutes=sx.GAP_MINUTES, rows_per_chunk=rows_per_chunk(spark))
    gaps = s.filter(F.col("closed_by") == "gap")
    return gaps.select(
        "device_id",
        F.col("end_ts").alias("parked_at"),
        F.col("resume_ts").alias("resumed_at"),
        F.timestamp_diff("SECOND", F.col("end_ts"), F.col("resume_ts")).alias("gap_seconds"),
        F.col("end_soc").alias("soc_before"),
        F.col("resume_soc").alias("soc_after"),
    )


def open_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = stream_rule_sessions(spark, tables_dir).filter(F.col("closed_by") == "end_of_data")
    return s.select("device_id", "type", "start_line_id", "start_ts", "end_line_id", "end_ts", "start_soc", "end_soc",
                    "max_temp", "min_temp")


def session_counts(sessions_df: DataFrame) -> DataFrame:
    mins = F.timestamp_diff("MINUTE", F.col("start_ts"), F.col("end_ts"))
    def n(cond):
        return F.count(F.when(cond, 1))
    return sessions_df.groupBy("device_id").agg(
        n(F.col("type") == "charge").alias("charges"),
        n(F.col("type") == "discharge").alias("discharges"),
        n(F.col("closed_by") == "flip").alias("by_flip"),
        n(F.col("closed_by") == "gap").alias("by_gap"),
        n(F.col("closed_by") == "end_of_data").alias("open"),
        F.coalesce(F.sum(F.when(F.col("type") == "charge", mins)), F.lit(0)).cast("long").alias("charge_minutes"),
        F.coalesce(F.sum(F.when(F.col("type") == "discharge", mins)), F.lit(0)).cast("long").alias("discharge_minutes"),
    )


def device_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_counts(stream_rule_sessions(spark, tables_dir))


def daily_summary(sessions_df: DataFrame) -> DataFrame:
    mins = F.timestamp_diff("MINUTE", F.col("start_ts"), F.col("end_ts"))
    return sessions_df.groupBy("device_id", F.to_date("start_ts").alias("day"), "type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(mins).cast("long").alias("total_minutes"),
        F.sum(F.col("end_soc") - F.col("start_soc")).alias("soc_change"),
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
    )


def session_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_summary(stream_rule_sessions(spark, tables_dir))


def mode_seconds_daily(sessions_df: DataFrame) -> DataFrame:
    """Session time per device and calendar day, split at midnights."""
    days = F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))
    e = sessions_df.select("device_id", "type", "start_ts", "end_ts", F.explode(days).alias("day"))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add(F.col("day"), 1).cast("timestamp_ntz")
    lo = F.greatest(F.col("start_ts"), day_start)
    hi = F.least(F.col("end_ts"), day_end)
    piece = F.timestamp_diff("SECOND", lo, hi)
    e = e.withColumn("secs", piece).filter(F.col("secs") > 0)
    return (
        e.groupBy("device_id", "day")
        .agg(
            F.coalesce(F.sum(F.when(F.col("type") == "charge", F.col("secs"))), F.lit(0)).cast("long").alias("charge_seconds"),
            F.coalesce(F.sum(F.when(F.col("type") == "discharge", F.col("secs"))), F.lit(0)).cast("long").alias("discharge_seconds"),
        )
        .filter((F.col("charge_seconds") + F.col("discharge_seconds")) > 0)
    )


def device_mode_minutes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mode_seconds_daily(stream_rule_sessions(spark, tables_dir))


def duration_percentiles(sessions_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of whole-minute durations per type (rank error
    about n/accuracy), from mergeable quantile sketches."""
    mins = F.timestamp_diff("MINUTE", F.col("start_ts"), F.col("end_ts"))
    g = sessions_df.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(mins, [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return g.select("type", "n", *[F.col("_p")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_session_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_percentiles(stream_rule_sessions(spark, tables_dir))


def run_batch_analysis(
    raw: DataFrame, out_dir: str, start=reports.ANALYSIS_START, end=reports.ANALYSIS_END,
    chunk_rows: int = sx.DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """The whole batch analysis over raw lines.

    Writes under ``out_dir``: ``quarantine`` (unusable lines), ``completeness``
    (per device, for the range), ``preview`` (first ten samples) and appends
    batch-layout cells to the cell store ``cells``.  Returns the range's
    sessions (k = 4) with duration, SOC change and row key.  Reruns write
    the same values again (the cell store only gains identical versions).
    """
    good, bad = split_usable(raw, reuse=True)
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    in_range = reports.date_range_filter(good, start, end)
    reports.completeness(good, start, end).write.mode("overwrite").parquet(os.path.join(out_dir, "completeness"))
    preview(good, 10).write.mode("overwrite").parquet(os.path.join(out_dir, "preview"))
    sess = sx.sessions(in_range, k=sx.BATCH_K, rows_per_chunk=chunk_rows).select(*sx.SESSION_COLUMNS)
    sess_path = os.path.join(out_dir, "sessions")
    _metrics_columns(sess).write.mode("overwrite").parquet(sess_path)
    stored = raw.sparkSession.read.parquet(sess_path)
    append_cells(cells.batch_layout_cells(stored.withColumn("resume_soc", F.lit(None).cast("double"))), os.path.join(out_dir, "cells"))
    return stored


def batch_charge_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_dir(spark, "batch_charge_analysis")
    return run_batch_analysis(lines(spark, tables_dir), out, chunk_rows=rows_per_chunk(spark))


def soc_rates(sessions_df: DataFrame) -> DataFrame:
    """Per device and session type: sessions of at least one whole minute,
    their total minutes and SOC change, and the SOC change per hour.  A
    falling charge rate over time is an early sign of an ageing pack."""
    mins = F.timestamp_diff("MINUTE", F.col("start_ts"), F.col("end_ts"))
    g = sessions_df.filter(mins > 0).groupBy("device_id", "type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(mins).cast("long").alias("total_minutes"),
        F.sum(F.col("end_soc") - F.col("start_soc")).alias("soc_change"),
    )
    return g.withColumn("soc_per_hour", F.col("soc_change") / (F.col("total_minutes") / F.lit(60.0)))


def device_soc_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge and discharge speed per device, from the streaming-rule sessions."""
    return soc_rates(stream_rule_sessions(spark, tables_dir))


def fleet_charging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many devices charge at the same time, to plan chargers and grid load."""
    return charging.charging_load(stream_rule_sessions(spark, tables_dir), rows_per_chunk(spark))


def pack_capacity_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable battery capacity per device, to find ageing packs."""
    return charging.pack_capacity(samples(spark, tables_dir), stream_rule_sessions(spark, tables_dir), rows_per_chunk(spark))
