"""The session table kept correct day by day, as uploads arrive.

Below its folder the job keeps, for every finished day, the ``sessions`` table, the
``states`` of all devices, and a ``log`` of what the day's uploads changed.  A day
reads only what the day before left, so running it again gives the same files.

Most uploads hold samples newer than all before.  Such a device goes on from its last state,
and only its open session is written anew.  For a device that sends older samples, the states at
the last midnights are kept too: it goes on from the newest one that its new samples leave valid, and
is computed from all its samples only if there is none.  Other devices are not read.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socwatch.operators import sessions as sx
from socwatch.operators.ordered_scan import DEFAULT_ROWS_PER_CHUNK
from socwatch.operators.session_engine import fold_series
from socwatch.plans.common import output_dir, rows_per_chunk, samples
from socwatch.runtime import materialize

SESSIONS = (
    "device_id string, type string, start_line_id bigint, start_ts timestamp_ntz, end_line_id bigint, end_ts timestamp_ntz, "
    "start_soc double, end_soc double, resume_soc double, max_temp int, min_temp int, closed_by string"
)
STATES = "device_id string, state binary, until timestamp_ntz, open_ts timestamp_ntz, open_line_id long"
#: For so many midnights up to the received day, devices keep the states that they had.
MIDNIGHTS = 7
LOG = "day date, device_id string, added bigint, removed bigint, changed bigint"


def _path(folder: str, table: str, day: dt.date) -> str:
    return os.path.join(folder, table, day.isoformat())


def refresh_day(
    received: DataFrame, day: dt.date, previous: dt.date | None, folder: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK
) -> None:
    """Bring the sessions below ``folder`` up to date with the uploads of ``day``.

    ``received`` holds typed samples with the date ``received_on``; ``previous`` is the
    last finished day before (None for the first).
    """
    spark = received.sparkSession

    def left(table: str, schema: str) -> DataFrame:
        return spark.createDataFrame([], schema) if previous is None else spark.read.schema(schema).parquet(_path(folder, table, previous))

    stored, states = left("sessions", SESSIONS), left("states", STATES)
    new = received.filter(F.col("received_on") == F.lit(day))
    first = new.groupBy("device_id").agg(F.min("ts").alias("_first"))
    valid = F.col("until") <= F.col("_first")
    place = F.struct("until", "state", "open_ts", "open_line_id")
    seen = first.join(states, "device_id", "left").groupBy("device_id", "_first").agg(
        F.max_by(F.when(valid, place), F.when(valid, F.col("until"))).alias("from"), F.coalesce(F.max("until") > F.col("_first"), F.lit(False)).alias("again")
    )
    seen = materialize(seen.select("device_id", "_first", "again", "from.*"))
    ahead = F.col("until").isNull() | (F.col("ts") >= F.col("until"))
    older = received.filter(F.col("received_on") < F.lit(day)).join(seen.filter("again").select("device_id", "until"), "device_id").filter(ahead).drop("until")
    midnights = F.explode(F.array(*[F.lit(dt.datetime.combine(day - dt.timedelta(n), dt.time())).cast("timestamp_ntz") for n in range(MIDNIGHTS)]))
    marks = seen.select("device_id", F.col("until").alias("_from"), midnights.alias("until")).filter("_from is null or until > _from")

    folded = fold_series(
        new.unionByName(older), sx.STREAM_K, sx.GAP_MINUTES, rows_per_chunk, states=seen.filter("state is not null"), keep_states=True, marks=marks
    )
    found = folded.sessions.select(*sx.SESSION_COLUMNS)
    marked = stored.join(seen.select("device_id", "open_ts", "open_line_id", F.lit(True).alias("_seen")), "device_id", "left")
    # Sessions that were closed where the device goes on from start before the one that was open there.
    closed = F.coalesce(F.struct("start_ts", "start_line_id") < F.struct("open_ts", "open_line_id"), F.lit(False)) & F.col("open_ts").isNotNull()
    replaced = F.col("_seen").isNotNull() & ~closed
    kept, gone = (marked.filter(c).select(*sx.SESSION_COLUMNS) for c in (~replaced, replaced))

    sides = {"stream_only": "added", "batch_only": "removed", "different": "changed"}
    changes = sx.reconcile(found, gone).groupBy("device_id").agg(*[F.count(F.when(F.col("side") == side, 1)).alias(name) for side, name in sides.items()])
    since = F.lit(dt.datetime.combine(day - dt.timedelta(MIDNIGHTS), dt.time())).cast("timestamp_ntz")
    still = states.join(seen.select("device_id", "_first"), "device_id", "left").filter(F.col("_first").isNull() | (valid & (F.col("until") >= since)))
    results = {
        "sessions": kept.unionByName(found),
        "states": folded.points.unionByName(still.drop("_first")),
        "log": changes.select(F.lit(day).alias("day"), "device_id", "added", "removed", "changed"),
    }
    for table, rows in results.items():
        rows.write.mode("overwrite").parquet(_path(folder, table, day))


def refresh_all(received: DataFrame, folder: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> list[dt.date]:
    """Run :func:`refresh_day` for every day with uploads, oldest first; returns the days."""
    days = sorted(day for day, in received.select("received_on").distinct().collect())
    for previous, day in zip([None, *days], days, strict=False):
        refresh_day(received, day, previous, folder, rows_per_chunk)
    return days


def daily_session_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each day's uploads changed in the session table, per device."""
    folder = output_dir(spark, "daily_session_refresh")
    typed = samples(spark, tables_dir, ["received_at"]).withColumn("received_on", F.to_date("received_at")).drop("received_at")
    typed.hint("rebalance", "received_on").write.partitionBy("received_on").parquet(os.path.join(folder, "received"))
    days = refresh_all(spark.read.parquet(os.path.join(folder, "received")), folder, rows_per_chunk(spark))
    logs = [_path(folder, "log", day) for day in days]
    return spark.read.schema(LOG).parquet(*logs) if logs else spark.createDataFrame([], LOG)
