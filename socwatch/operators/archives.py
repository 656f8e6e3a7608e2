"""Damaged places in large files of telemetry lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socwatch.functions.fields import typed_fields
from socwatch.operators.ordered_scan import DEFAULT_ROWS_PER_CHUNK, assign_chunks, last_value, ordered_scan, running_sum
from socwatch.sources.telemetry import keep_where


def damaged_stretches(lines: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The longest stretches of unusable lines in numbered ``lines`` (file_path, line_no, line).

    Returns file_path, first_line, last_line, reject_reasons (distinct, in
    ascending order), and device and time of the usable lines right before and after
    a stretch (null at either end of a file), so that the lost samples can be asked for
    again.

    Only unusable lines are put in order.  The neighbours of a longest stretch are
    usable by definition, so their line numbers are known and are looked up.
    """
    parsed = typed_fields(lines.withColumn("line_no", F.col("line_no").cast("long")))
    bad = keep_where(parsed, F.col("reject_reason").isNotNull(), ["file_path", "line_no", "reject_reason"])
    key, order = ["file_path"], ["line_no"]
    s = ordered_scan(assign_chunks(bad, key, order, rows_per_chunk), key, order, [last_value("previous", F.col("line_no"), include_current=False)])
    new = F.coalesce(F.col("line_no") > F.col("previous") + 1, F.lit(True)).cast("long")
    s = ordered_scan(s.withColumn("_new", new), key, order, [running_sum("stretch", F.col("_new"))])
    found = s.groupBy("file_path", "stretch").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"), F.array_sort(F.collect_set("reject_reason")).alias("reject_reasons")
    )
    sides = {"before": F.col("first_line") - 1, "after": F.col("last_line") + 1}
    wanted = found.select("file_path", "stretch", F.inline(F.array(*[F.struct(F.lit(side).alias("side"), at.alias("line_no")) for side, at in sides.items()])))
    near = wanted.join(parsed.select("file_path", "line_no", "device_id", "ts"), ["file_path", "line_no"]).groupBy("file_path", "stretch").agg(
        *[F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{name}") for side in sides for c, name in (("device_id", "device"), ("ts", "ts"))]
    )
    return found.join(near, ["file_path", "stretch"], "left").drop("stretch")
