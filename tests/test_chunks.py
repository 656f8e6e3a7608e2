"""Chunks of a device's series hold about equally many rows, whatever its timestamps."""

from pyspark.sql import functions as F

from socwatch.operators.ordered_scan import assign_chunks, ordered_scan, running_sum

ROWS = 20_000


def _series(spark, second):
    """One device's samples; ``second`` gives each sample's place in time."""
    ts = F.timestamp_add("SECOND", second.cast("long"), F.expr("TIMESTAMP_NTZ'2015-05-05 00:00:00'"))
    return spark.range(ROWS).select(F.lit("20000000").alias("device_id"), F.col("id").alias("line_id"), ts.alias("ts"))


def _check(samples):
    chunks = assign_chunks(samples, ["device_id"], ["ts", "line_id"], rows_per_chunk=1000)
    out = ordered_scan(chunks, ["device_id"], ["ts", "line_id"], [running_sum("place", F.lit(1))])
    assert out.groupBy("_chunk").count().agg(F.max("count")).first()[0] <= 2000
    assert out.filter(F.col("place") != F.col("line_id") + 1).count() == 0


def test_wrong_clocks_do_not_fill_one_chunk(spark):
    i = F.col("id")
    _check(_series(spark, F.when(i == 0, -1_400_000_000).when(i == ROWS - 1, 250_000_000_000).otherwise(i)))


def test_many_samples_in_one_second_are_split(spark):
    _check(_series(spark, F.lit(0)))
