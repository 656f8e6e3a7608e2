"""Jobs over raw telemetry lines: validation, parsing, ingest and reports."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socwatch.operators import forecast, reports
from socwatch.plans.common import lines, output_dir, rows_per_chunk, samples
from socwatch.sources.telemetry import SAMPLE_COLUMNS, event_times, split_usable, validate_lines

#: Samples before this time teach the forecast; those from it on get one.
FORECAST_FROM = dt.datetime(2015, 5, 7)


def telemetry_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with the first reason it cannot be used (null if usable)."""
    return validate_lines(lines(spark, tables_dir)).select("line_id", "reject_reason")


def telemetry_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines as typed samples."""
    return samples(spark, tables_dir).select(*SAMPLE_COLUMNS)


def telemetry_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time and date of every line with at least 25 fields."""
    return event_times(lines(spark, tables_dir))


def ingest(raw: DataFrame, samples_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Land raw lines: typed samples partitioned by event_date, unusable lines
    with their reason in a quarantine table.  Both are overwritten, so a rerun
    over the same input leaves them unchanged."""
    spark = raw.sparkSession
    good, bad = split_usable(raw, reuse=True)
    good = good.withColumn("event_date", F.to_date("ts"))
    (
        good.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(samples_path)
    )
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(samples_path), spark.read.parquet(quarantine_path)


def telemetry_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest job; returns the written sample table."""
    out = output_dir(spark, "telemetry_ingest")
    written, _ = ingest(lines(spark, tables_dir), os.path.join(out, "samples"), os.path.join(out, "quarantine"))
    return written.select(
        "line_id", "device_id", "ts", "event_date", "current", "soc", "max_temp", "min_temp"
    )


def telemetry_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First n parsed samples by (device_id, ts, line_id), with rank."""
    return preview(samples(spark, tables_dir), n)


def preview(s: DataFrame, n: int = 10) -> DataFrame:
    top = s.orderBy("device_id", "ts", "line_id").limit(n)
    rank = F.row_number().over(Window.orderBy("device_id", "ts", "line_id")).cast("int")
    return top.select(rank.alias("rank"), *SAMPLE_COLUMNS)


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reject_summary(validate_lines(lines(spark, tables_dir)))


def duplicate_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_samples(samples(spark, tables_dir, ["file_path", "line"]))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrivals(samples(spark, tables_dir, ["file_path", "received_at"]), rows_per_chunk(spark))


def telemetry_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dedupe(samples(spark, tables_dir))


def repeated_upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeated_uploads(lines(spark, tables_dir))


def date_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.date_range_filter(samples(spark, tables_dir)).select(*SAMPLE_COLUMNS)


def device_sample_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sample_counts(samples(spark, tables_dir))


def device_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.completeness(samples(spark, tables_dir))


def daily_device_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_completeness(samples(spark, tables_dir))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reporting_gaps(samples(spark, tables_dir), rows_per_chunk=rows_per_chunk(spark))


def device_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.device_history(samples(spark, tables_dir))


def device_history_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's history in numbered parts of bounded size, to export devices with any number of samples."""
    return reports.device_history_parts(samples(spark, tables_dir))


def current_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.current_polarity(samples(spark, tables_dir))


def approx_distinct_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_devices_daily(samples(spark, tables_dir))


def upload_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.upload_lag(samples(spark, tables_dir, ["file_path", "received_at"]))


def device_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_status(samples(spark, tables_dir))


def hourly_sample_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_counts(samples(spark, tables_dir))


def soc_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's state of charge half an hour ahead, to warn before a battery runs low on the road."""
    return forecast.soc_forecast(samples(spark, tables_dir), FORECAST_FROM)
