"""Charging across the fleet: how many devices charge at once, and how much charge their packs take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socwatch.operators.ordered_scan import DEFAULT_ROWS_PER_CHUNK, assign_chunks, last_value, ordered_scan, running_sum

#: Samples further apart than this say nothing about the time between them.
SILENCE_SECONDS = 1800


def charging_load(sessions: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """How many devices charge at the same time: from_ts, to_ts, devices.

    One row per longest stretch of time with an equal number of devices, at least
    one.  A charge session counts from its start up to but excluding its end.

    Starts and ends are first summed per moment, and moments at which as many
    devices stop as start are dropped, so every moment left changes the number.
    The running total over the whole fleet is cut into chunks of time.
    """
    charges = sessions.filter((F.col("type") == "charge") & (F.col("start_ts") < F.col("end_ts")))
    edges = charges.select(F.inline(F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).cast("long").alias("change")),
        F.struct(F.col("end_ts").alias("ts"), F.lit(-1).cast("long").alias("change")),
    )))
    moments = edges.groupBy("ts").agg(F.sum("change").alias("change")).filter("change != 0")
    before = [running_sum("devices", F.col("change"), include_current=False), last_value("from_ts", F.col("ts"), include_current=False)]
    total = ordered_scan(assign_chunks(moments, [], ["ts"], rows_per_chunk), [], ["ts"], before)
    return total.filter("devices > 0").select("from_ts", F.col("ts").alias("to_ts"), "devices")


def pack_capacity(samples: DataFrame, sessions: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Usable capacity of every device's battery: device_id, charges, charged_ah, soc_gain, capacity_ah.

    Between neighbouring samples less than SILENCE_SECONDS apart, the mean current
    flows into the pack; longer silences count for nothing.  Running totals of charge
    and SOC gain over a device's samples are read at the start and end sample of its
    charge sessions, so a sample that ends one session and starts the next belongs
    to both, and no session has to be in one place.  ``capacity_ah`` is the charge
    for 100% SOC, null unless the SOC rose.
    """
    key, order = ["device_id"], ["ts", "line_id"]
    s = assign_chunks(samples.select("device_id", "ts", "line_id", "current", "soc"), key, order, rows_per_chunk)
    s = ordered_scan(s, key, order, [last_value("prev", F.struct("ts", "current", "soc"), include_current=False)])
    seconds = F.timestamp_diff("SECOND", F.col("prev.ts"), F.col("ts"))
    near = seconds < SILENCE_SECONDS
    charge = F.when(near, -(F.col("prev.current") + F.col("current")) / 2 * seconds / 3600)
    s = s.withColumn("_ah", charge).withColumn("_gain", F.when(near, F.col("soc") - F.col("prev.soc")))
    s = ordered_scan(s, key, order, [running_sum("ah", F.col("_ah")), running_sum("gain", F.col("_gain"))])
    ends = sessions.filter("type = 'charge'").select("device_id", F.inline(F.array(
        F.struct(F.col("start_line_id").alias("line_id"), F.lit(-1).alias("sign")),
        F.struct(F.col("end_line_id").alias("line_id"), F.lit(1).alias("sign")),
    )))
    totals = ends.join(s.select("device_id", "line_id", "ah", "gain"), ["device_id", "line_id"]).groupBy("device_id").agg(
        F.count(F.when(F.col("sign") > 0, 1)).alias("charges"),
        F.sum(F.col("sign") * F.col("ah")).alias("charged_ah"),
        F.round(F.sum(F.col("sign") * F.col("gain")), 3).alias("soc_gain"),
    )
    return totals.withColumn("capacity_ah", F.when(F.col("soc_gain") > 0, 100 * F.col("charged_ah") / F.col("soc_gain")))
