"""Session-level helpers: reading tables by name and cutting long lineages."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet`` (column pruning and
    filter pushdown reach the scan because everything downstream is lazy)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder that the session names in ``spark.checkpoint.dir``.

    A session on a single machine may leave it out and gets a new temporary
    folder; on a cluster its absence is an error, since executors do not share
    local folders.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="socwatch-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` so later passes read it once.

    The rows are written to the checkpoint folder, which survives the loss of
    executors without recomputation.  Shuffle files behind them are deleted at
    once.  The physical partitioning is kept, so a following window on the same
    keys does not shuffle again.
    """
    spark, cleanup = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    checkpoint_dir(spark)
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(cleanup, before)
