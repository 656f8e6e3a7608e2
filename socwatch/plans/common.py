"""Inputs and output locations shared by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from socwatch.runtime import checkpoint_dir, read_table
from socwatch.sources.telemetry import parse_lines

OUTPUT_CONF = "spark.socwatch.output.dir"
CHUNK_CONF = "spark.socwatch.rowsPerChunk"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "telemetry_lines")


def samples(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Parsed samples of ``telemetry_lines`` (usable lines only)."""
    return parse_lines(lines(spark, tables_dir), extra)


def output_dir(spark: SparkSession, job: str) -> str:
    """Where a job writes its tables: ``spark.socwatch.output.dir`` if set,
    else a folder beside the cluster's checkpoint folder.  Every call names a
    new one, so a run never reads or replaces what an earlier one left."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = os.path.join(os.path.dirname(checkpoint_dir(spark).rstrip("/")), "socwatch-output")
    return os.path.join(root, job, uuid.uuid4().hex)


def rows_per_chunk(spark: SparkSession) -> int:
    """Rows per chunk of the per-device ordered scans (``spark.socwatch.rowsPerChunk``)."""
    from socwatch.operators.ordered_scan import DEFAULT_ROWS_PER_CHUNK

    return int(spark.conf.get(CHUNK_CONF, str(DEFAULT_ROWS_PER_CHUNK)))
