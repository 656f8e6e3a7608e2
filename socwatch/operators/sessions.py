"""Debounced charge/discharge sessions from a device's current direction.

Rules, per device, over samples in (ts, line_id) order with sign s = -1 for
negative current (charging) and +1 otherwise:

* Counter.  c starts at 0.  If c already equals s*k the sample *confirms*
  direction s (-1 charge, +1 discharge) and c stays; otherwise c += s.  The
  first mode needs a net k+1 samples of one sign and a reversal a net 2k+1,
  not necessarily consecutive: short braking bursts are ignored.
* Transition.  A confirming sample whose direction differs from the mode
  before it (or the first confirming sample).  The session starts at the
  *anchor*, the first sample of the equal-sign run holding the transition,
  and the previous session ends there too (closed_by ``flip``).
* Parking gap (optional).  A +1 sample whose mode is now discharge and whose
  ts is at least ``gap_minutes`` after the previous +1 sample p closes the
  open discharge at p (closed_by ``gap``, resume_soc = this sample's SOC) and
  starts a new discharge here.  Samples between p and it are in no session.
* The last session of a device ends at its last sample (``end_of_data``).

No loop is needed.  With W = 2k+1 and ``level`` the unclamped running sum of
signs, a sample confirms exactly when the previous sample with the same
``level mod W`` sits a whole W below (s=+1) or above (s=-1); before any
such sample the level compared against is ``pmod(level+k, W) - k``.  Everything
else is running sums and forward/backward fills, which
:mod:`socwatch.operators.ordered_scan` computes chunk-parallel, so one hot
device id never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socwatch.runtime import materialize
from socwatch.operators.ordered_scan import (
    CHUNK,
    DEFAULT_ROWS_PER_CHUNK,
    assign_chunks,
    last_value,
    ordered_scan,
    running_sum,
)

ORDER = ["ts", "line_id"]
KEY = ["device_id"]
BATCH_K = 4
STREAM_K = 5
GAP_MINUTES = 30

SESSION_COLUMNS = [
    "device_id", "type", "start_line_id", "start_ts", "end_line_id", "end_ts",
    "start_soc", "end_soc", "resume_soc", "max_temp", "min_temp", "closed_by",
]


def sign_of(current: Column) -> Column:
    """-1 for negative current (charging direction), +1 otherwise (zero included)."""
    return F.when(current < 0, F.lit(-1)).otherwise(F.lit(1))


def mode_name(direction: Column) -> Column:
    return F.when(direction == -1, F.lit("charge")).when(direction == 1, F.lit("discharge"))


def _point(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def polarity_runs(samples: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per sample: sign, run_no (1-based per device) and the run's first sample
    (anchor_line_id, anchor_ts, anchor_soc)."""
    s = assign_chunks(samples.withColumn("sign", sign_of(F.col("current"))), KEY, ORDER, rows_per_chunk)
    s = ordered_scan(s, KEY, ORDER, [last_value("prev_sign", F.col("sign"), include_current=False)])
    s = s.withColumn("run_start", F.col("prev_sign").isNull() | (F.col("prev_sign") != F.col("sign")))
    s = ordered_scan(
        s, KEY, ORDER,
        [
            running_sum("run_no", F.col("run_start").cast("long")),
            last_value("anchor", F.when(F.col("run_start"), _point("line_id", "ts", "soc"))),
        ],
    )
    return s.select(
        *samples.columns, "sign", "run_no",
        F.col("anchor.line_id").alias("anchor_line_id"),
        F.col("anchor.ts").alias("anchor_ts"),
        F.col("anchor.soc").alias("anchor_soc"),
    )


def debounce(
    samples: DataFrame,
    k: int,
    gap_minutes: int | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Per-sample debouncer state.

    Adds: sign, level, run_start, run_no, anchor (line_id, ts, soc), vote
    (+1/-1 on confirming samples, else 0), counter (clamped c after the
    sample), mode (+1/-1/null after the sample), transition, and, with a gap
    rule, prev_pos (ts, line_id, soc of the previous +1 sample) and gap_start.
    Keeps ``_chunk`` for the session passes.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = 2 * k + 1
    s = assign_chunks(samples.withColumn("sign", sign_of(F.col("current"))), KEY, ORDER, rows_per_chunk)

    pass1 = [
        running_sum("pos", F.lit(1)),
        running_sum("level", F.col("sign")),
        last_value("prev_sign", F.col("sign"), include_current=False),
    ]
    if gap_minutes is not None:
        pass1.append(
            last_value("prev_pos", F.when(F.col("sign") > 0, _point("ts", "line_id", "soc")), include_current=False)
        )
    s = ordered_scan(s, KEY, ORDER, pass1)
    s = s.withColumn("run_start", F.col("prev_sign").isNull() | (F.col("prev_sign") != F.col("sign")))
    s = s.withColumn("_res", F.pmod(F.col("level"), F.lit(w)))

    # Previous level with the same residue mod W: a whole W away means the
    # clamped counter overflowed, i.e. this sample confirms.
    s = ordered_scan(s, KEY + ["_res"], ORDER, [last_value("prev_level", F.col("level"), include_current=False)])
    base = F.coalesce(F.col("prev_level"), F.pmod(F.col("level") + k, F.lit(w)) - k)
    s = s.withColumn("vote", F.signum(F.col("level") - base).cast("int")).drop("_res", "prev_level")

    vote_dir = F.when(F.col("vote") != 0, F.col("vote"))
    s = ordered_scan(
        s, KEY, ORDER,
        [
            last_value("mode", vote_dir),
            last_value("mode_before", vote_dir, include_current=False),
            last_value("conf_level", F.when(F.col("vote") != 0, F.col("level"))),
            running_sum("run_no", F.col("run_start").cast("long")),
            last_value("anchor", F.when(F.col("run_start"), _point("line_id", "ts", "soc"))),
        ],
    )
    # Between confirmations the counter moves freely, so it is the level
    # offset from the last confirming sample (pinned at mode*k there).
    counter = F.when(F.col("conf_level").isNull(), F.col("level")).otherwise(
        F.col("mode") * k + F.col("level") - F.col("conf_level")
    )
    s = (
        s.withColumn("counter", counter.cast("int"))
        .withColumn("confirms", F.col("vote") != 0)
        .withColumn(
            "transition",
            (F.col("vote") != 0) & (F.col("mode_before").isNull() | (F.col("mode_before") != F.col("vote"))),
        )
        .drop("conf_level")
    )
    if gap_minutes is not None:
        gap = (
            (F.col("sign") > 0)
            & (F.col("mode") == 1)
            & F.col("prev_pos").isNotNull()
            & (F.timestamp_diff("SECOND", F.col("prev_pos.ts"), F.col("ts")) >= gap_minutes * 60)
        )
        s = s.withColumn("gap_start", F.coalesce(gap, F.lit(False)))
    else:
        s = s.withColumn("gap_start", F.lit(False))
    return s


def sessions(
    samples: DataFrame,
    k: int = BATCH_K,
    gap_minutes: int | None = None,
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Charge and discharge sessions, one row per session, with columns
    :data:`SESSION_COLUMNS` plus ``resume_ts`` (first sample after a parking
    gap, null unless closed by a gap).  ``gap_minutes=None`` is the batch rule (k=4 by
    default); ``k=5, gap_minutes=30`` is the streaming rule."""
    from socwatch.operators.session_engine import fold_series

    return fold_series(samples, k, gap_minutes, rows_per_chunk).sessions


def mode_transitions(samples: DataFrame, k: int = BATCH_K, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One row per confirmed change of mode, backdated to its anchor."""
    d = debounce(samples, k, None, rows_per_chunk)
    return d.filter(F.col("transition")).select(
        "device_id",
        mode_name(F.col("mode_before")).alias("from_mode"),
        mode_name(F.col("mode")).alias("to_mode"),
        F.col("anchor.line_id").alias("anchor_line_id"),
        F.col("anchor.ts").alias("anchor_ts"),
        F.col("anchor.soc").alias("anchor_soc"),
        F.col("line_id").alias("confirmed_line_id"),
        F.col("ts").alias("confirmed_ts"),
        "run_no",
    )


def reconcile(a: DataFrame, b: DataFrame, key: tuple[str, ...] = ("device_id", "start_line_id")) -> DataFrame:
    """Rows keyed in only one of two session tables, or in both with any
    other column different (nulls equal): (key..., side) with side
    ``stream_only`` (only in ``a``), ``batch_only`` or ``different``."""
    key = list(key)
    cols = [c for c in a.columns if c not in key]
    left = a.select(*key, F.struct(*cols).alias("_a"))
    right = b.select(*key, F.struct(*cols).alias("_b"))
    j = left.join(right, key, "full_outer")
    side = (
        F.when(F.col("_b").isNull(), F.lit("stream_only"))
        .when(F.col("_a").isNull(), F.lit("batch_only"))
        .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("different"))
    )
    return j.select(*key, side.alias("side")).filter(F.col("side").isNotNull())


def with_metrics(sessions_df: DataFrame) -> DataFrame:
    """Adds duration_min (whole minutes, truncated), soc_delta (end - start)
    and row_key (``<device> yyyy/MM/dd H:mm:ss`` of the start)."""
    from socwatch.functions.formats import stream_time

    return (
        sessions_df.withColumn("duration_min", F.timestamp_diff("MINUTE", F.col("start_ts"), F.col("end_ts")))
        .withColumn("soc_delta", F.col("end_soc") - F.col("start_soc"))
        .withColumn("row_key", F.concat_ws(" ", F.col("device_id"), stream_time(F.col("start_ts"))))
    )


__all__ = [
    "BATCH_K", "STREAM_K", "GAP_MINUTES", "SESSION_COLUMNS", "CHUNK", "DEFAULT_ROWS_PER_CHUNK",
    "sign_of", "mode_name", "polarity_runs", "debounce", "sessions", "mode_transitions", "reconcile", "with_metrics",
]
