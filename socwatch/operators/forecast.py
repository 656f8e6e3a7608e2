"""Forecasts of a battery's state of charge from the current that flowed lately."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socwatch.operators.ordered_scan import epoch_seconds
from socwatch.runtime import materialize

#: Minutes before a sample's own over which its mean current is taken.
RECENT_MINUTES = 10
#: Mean currents are learned in steps of so many amperes; stronger ones than MOST_AMPERES count as that.
STEP_AMPERES, MOST_AMPERES = 5, 200


def _centiamperes(current: Column) -> Column:
    """Whole numbers, so that a sum does not depend on the order of its rows."""
    return F.round(F.greatest(F.least(current, F.lit(float(MOST_AMPERES))), F.lit(-float(MOST_AMPERES))) * 100).cast("long")


def _minute(ts: Column) -> Column:
    return F.floor(epoch_seconds(ts) / 60).cast("long")


def device_minutes(samples: DataFrame) -> DataFrame:
    """One row per device and minute with samples.

    ts, soc and load (current) of its first sample, and the sum ``recent`` and number
    ``n_recent`` of the loads in the RECENT_MINUTES before.  The window over a device reads a row a
    minute, however many samples the device sent.
    """
    place = (epoch_seconds(F.col("ts")) * F.lit(Decimal(10**20)) + F.col("line_id")).cast("decimal(38,0)")
    rows = samples.select("device_id", "ts", "soc", _minute(F.col("ts")).alias("minute"), _centiamperes(F.col("current")).alias("load"), place.alias("place"))
    minutes = rows.groupBy("device_id", "minute").agg(
        F.min("ts").alias("ts"), F.min_by("soc", "place").alias("soc"), F.min_by("load", "place").alias("load"),
        F.sum("load").alias("total"), F.count(F.lit(1)).alias("n"),
    )
    before = Window.partitionBy("device_id").orderBy("minute").rangeBetween(-RECENT_MINUTES, -1)
    recent = {"recent": F.coalesce(F.sum("total").over(before), F.lit(0)), "n_recent": F.coalesce(F.sum("n").over(before), F.lit(0))}
    return minutes.withColumns(recent).drop("total", "n")


def _step() -> Column:
    """The step of the mean of a sample's load and those of the minutes before."""
    return F.round((F.col("recent") + F.col("load")) / (F.col("n_recent") + 1) / (100 * STEP_AMPERES)).cast("int")


def learn_changes(minutes: DataFrame, cut: dt.datetime, horizon_minutes: int) -> DataFrame:
    """step and change: the median change of SOC over the horizon after each mean current, from samples before ``cut``.

    Every device counts once a minute.  Changes are rounded to tenths, so a
    median keeps a count for each of a few thousand values.
    """
    later = Window.partitionBy("device_id").orderBy("minute").rangeBetween(horizon_minutes, horizon_minutes)
    known = minutes.filter(F.col("ts") < F.lit(cut).cast("timestamp_ntz")).withColumn("later", F.max("soc").over(later)).filter("later is not null")
    return known.groupBy(_step().alias("step")).agg(F.median(F.round(F.col("later") - F.col("soc"), 1)).alias("change"))


def soc_forecast(samples: DataFrame, cut: dt.datetime, horizon_minutes: int = 30) -> DataFrame:
    """line_id, device_id, ts, soc and forecast_soc of every sample from ``cut`` on.

    ``forecast_soc`` is the SOC expected ``horizon_minutes`` later: the sample's own
    and the usual change after such a mean current, within 0 and 100%.  It depends on this
    sample, earlier ones of its device and what was learned before ``cut``.  After a
    current that was never seen before ``cut``, no change is expected.
    """
    minutes = materialize(device_minutes(samples))
    rows = samples.filter(F.col("ts") >= F.lit(cut).cast("timestamp_ntz"))
    rows = rows.select("line_id", "device_id", "ts", "soc", _minute(F.col("ts")).alias("minute"), _centiamperes(F.col("current")).alias("load"))
    rows = rows.join(minutes.select("device_id", "minute", "recent", "n_recent"), ["device_id", "minute"]).withColumn("step", _step())
    # one row for each step between -MOST_AMPERES and MOST_AMPERES
    rows = rows.join(F.broadcast(learn_changes(minutes, cut, horizon_minutes)), "step", "left")
    lowest, highest = F.least("soc", F.lit(0.0)), F.greatest("soc", F.lit(100.0))
    expected = F.greatest(lowest, F.least(highest, F.col("soc") + F.coalesce("change", F.lit(0.0))))
    return rows.select("line_id", "device_id", "ts", "soc", expected.alias("forecast_soc"))
