"""Sessions of whole series at once, from a start or from stored device states.

The samples are cut, in order of device and time, into chunks of about equal row
counts, so one busy device spreads over many tasks.  They are read three times:
to count and store them typed, to find the cuts, and to be dealt and sorted.  A
task then reduces its chunk to stretches (:mod:`socwatch.operators.session_fold`),
and everything after that reads stretches.

Only a device that goes on over the border of two chunks needs anything from
another task.  The Spark driver passes it on: one summary and at most a few
sessions a chunk, which is less than what a range partitioning keeps there.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from socwatch.operators import session_fold as fold
from socwatch.operators.ordered_scan import DEFAULT_ROWS_PER_CHUNK, EPOCH
from socwatch.runtime import materialize

SAMPLE = ["line_id", "_us", "soc", "max_temp", "min_temp"]
_POINT = "line long, us long, soc double, hi int, lo int"
STRETCH = (
    "device_id string, sign int, count long, "
    + ", ".join(f"{side}_{c}" for side in ("first", "last") for c in _POINT.split(", "))
    + ", hi int, lo int, state binary"
)
FOUND = (
    "device_id string, type string, start_line_id long, start_us long, end_line_id long, end_us long, start_soc double, end_soc double, "
    "resume_soc double, resume_us long, max_temp int, min_temp int, closed_by string, state binary, loose binary"
)
#: Before every sample in time.
FIRST_US = -(2**63)


class Folded(NamedTuple):
    """Sessions, and the state of every device after its last sample (device_id, state).

    ``points`` has these states and those at the marks (device_id, state, until, open_ts, open_line_id): each
    is the state after all samples before ``until``, with the start of the session open there.
    """

    sessions: DataFrame
    states: DataFrame
    points: DataFrame


def micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), ts)


def from_micros(us: Column) -> Column:
    return F.timestamp_add("MICROSECOND", us, F.expr(EPOCH))


def _reduced(gap_us: int | None):
    """Sorted samples to stretches, one Arrow batch at a time."""
    schema = to_arrow_schema(StructType.fromDDL(STRETCH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            device, us = batch["device_id"].dictionary_encode().indices.to_numpy(), batch["_us"].to_numpy()
            sign, stored = batch["_sign"].to_numpy(), batch["state"].is_valid().to_numpy(zero_copy_only=False)
            new = np.ones(len(us), dtype=bool)
            new[1:] = (device[1:] != device[:-1]) | (sign[1:] != sign[:-1]) | stored[1:] | stored[:-1]
            if gap_us is not None:
                new[1:] |= (sign[1:] > 0) & ((us[1:] < us[:-1]) | (us[1:] - us[:-1] >= gap_us))
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(us)) - 1
            points = [batch[c].take(pa.array(at)) for at in (first, last) for c in SAMPLE]
            peaks = [f.reduceat(batch[c].fill_null(0).to_numpy(), first) for f, c in ((np.maximum, "max_temp"), (np.minimum, "min_temp"))]
            columns = [batch["device_id"].take(pa.array(first)), sign[first], last - first + 1, *points, *peaks, batch["state"].take(pa.array(first))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) if isinstance(c, np.ndarray) else c for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    return run


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[fold.Stretch | fold.State | fold.Mark]]]:
    """The stretches (and stored states and marks) of one device after the other."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for device, own in groupby(rows, key=lambda row: row[0]):
        yield device, (
            fold.Stretch(sign, count, fold.Point(*points[:5]), fold.Point(*points[5:]), hi, lo) if state is None else pickle.loads(state) if state else fold.Mark(points[1])
            for _, sign, count, *points, hi, lo, state in own
        )


def _borders(stretches: DataFrame, k: int) -> list[tuple[int, list[tuple[str, fold.Summary]]]]:
    """For every chunk that is not empty, in order: its first and its last device with their summaries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: list[tuple[str, fold.Summary]] = []
        for device, own in _parts(batches):
            summary = fold.Summary(k)
            for item in own:
                if isinstance(item, fold.State):
                    summary.stored = item
                elif isinstance(item, fold.Stretch):
                    summary.add(item)
            ends[1:] = [(device, summary)]
        if ends:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([pickle.dumps(ends)])], ["chunk", "ends"])

    return sorted((chunk, pickle.loads(ends)) for chunk, ends in stretches.mapInArrow(run, "chunk long, ends binary").collect())


def _entering(borders: list[tuple[int, list[tuple[str, fold.Summary]]]]) -> tuple[dict[int, fold.State], set[int]]:
    """What is known of the first device before each chunk that it enters from another, and the chunks whose last device goes on."""
    entering, leaving = {}, set()
    before, device, state = None, None, fold.State()
    for chunk, ends in borders:
        if ends[0][0] == device:
            entering[chunk] = state
            leaving.add(before)
        else:
            state = fold.State()
        device, summary = ends[-1]
        state = summary.after(state if len(ends) == 1 else fold.State())
        before = chunk
    return entering, leaving


def _row(device: str, found: fold.Session | fold.State, mark: fold.Mark | None = None) -> tuple:
    if isinstance(found, fold.State):
        start, until = found.start if found.mode else None, mark.until if mark else found.last.ts + 1
        return (device, None, start and start.line_id, start and start.ts, None, until, *[None] * 6, "mark" if mark else None, pickle.dumps(found), None)
    resume = found.resume
    return (
        device, "charge" if found.type < 0 else "discharge", found.start.line_id, found.start.ts, found.end.line_id, found.end.ts, found.start.soc, found.end.soc,
        resume and resume.soc, resume and resume.ts, int(found.peak.max_temp), int(found.peak.min_temp), found.closed_by, None, None,
    )


def _at_end(state: fold.State, keep_states: bool) -> Iterable[fold.Session | fold.State]:
    return [*fold.open_session(state), *[state] * keep_states]


def fold_series(
    samples: DataFrame, k: int, gap_minutes: int | None, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    order: tuple[str, ...] = ("ts", "line_id"), states: DataFrame | None = None, keep_states: bool = False,
    marks: DataFrame | None = None,
) -> Folded:
    """Sessions of all devices in ``samples``, taken in ``order``.

    A session still open at a device's last sample is closed there by
    ``end_of_data``.  With ``keep_states`` the device's state is given out as well.  A device
    with a row in ``states`` (device_id, state) goes on from there; its open session
    is then given out again with a new end.  ``marks`` (device_id, until) asks for states in between.
    """
    spark, gap_us = samples.sparkSession, None if gap_minutes is None else gap_minutes * 60_000_000
    sign = F.when(F.col("current") < 0, -1).otherwise(1)
    sort = [f"_o{n}" for n in range(len(order))]
    s = samples.select(
        "device_id", *[F.col(c).alias(o) for c, o in zip(order, sort, strict=True)], F.col("line_id"), micros(F.col("ts")).alias("_us"),
        sign.alias("_sign"), "soc", "max_temp", "min_temp", F.lit(None).cast("binary").alias("state"),
    )
    if states is not None:
        # A stored state comes before all samples: its sort columns are null.
        known = states.select("device_id", "state").withColumns({"line_id": F.lit(0).cast("long"), "_us": F.lit(FIRST_US), "_sign": F.lit(0)})
        s = s.unionByName(known, allowMissingColumns=True)
    if marks is not None:
        # A mark has an empty state.  It comes before the samples of its time, as its other sort columns are null.
        asked = marks.select("device_id", F.col("until").alias(sort[0]), micros(F.col("until")).alias("_us"), F.lit(b"").alias("state"))
        s = s.unionByName(asked.withColumns({"line_id": F.lit(0).cast("long"), "_sign": F.lit(0)}), allowMissingColumns=True)
    rows = Observation()
    s = materialize(s.observe(rows, F.count(F.lit(1)).alias("n")))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.get["n"] // rows_per_chunk))
    dealt = s.repartitionByRange(ranges, "device_id", *sort).sortWithinPartitions("device_id", *sort)
    stretches = materialize(dealt.select("device_id", *SAMPLE, "_sign", "state").mapInArrow(_reduced(gap_us), STRETCH))

    entering, leaving = _entering(_borders(stretches, k))
    shared = spark.sparkContext.broadcast((entering, leaving))
    schema = to_arrow_schema(StructType.fromDDL(FOUND))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, (entering, leaving) = TaskContext.get().partitionId(), shared.value
        rows: list[tuple] = []
        held: tuple[str, fold.State, bool] | None = None  # the last device so far, whose end is not yet told
        first = True

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

        def loose(device: str, found: fold.Session | fold.State, goes_on: bool = False, mark: fold.Mark | None = None) -> tuple:
            return (device, *[None] * 13, pickle.dumps((chunk, found, goes_on, mark)))

        def end(last: bool) -> None:
            device, state, open_ = held
            goes_on = last and chunk in leaving
            if open_ or goes_on:
                rows.append(loose(device, state, goes_on))
            else:
                rows.extend(_row(device, found) for found in _at_end(state, keep_states))

        for device, own in _parts(batches):
            if held:
                end(last=False)
            inherits = first and chunk in entering
            state, first = fold.referring(entering[chunk]) if inherits else fold.State(), False
            for item in own:
                if isinstance(item, fold.State):
                    state = item
                    continue
                if isinstance(item, fold.Mark):
                    if state.accepted:
                        rows.append(loose(device, state, mark=item) if inherits else _row(device, state, item))
                    continue
                state, closed = fold.step(state, item, k, gap_us)
                rows.extend(_row(device, found) if fold.is_whole(found) else loose(device, found) for found in closed)
                if len(rows) > 10_000:
                    yield table()
                    rows.clear()
            held = device, state, inherits
        if held:
            end(last=True)
        if rows:
            yield table()

    found = materialize(stretches.mapInArrow(run, FOUND))
    border = _resolve(found, keep_states)
    whole = found.filter("loose is null")
    if border:
        whole = whole.union(spark.createDataFrame(border, FOUND))
    closed = whole.filter("state is null").select(
        "device_id", "type", "start_line_id", from_micros(F.col("start_us")).alias("start_ts"), "end_line_id", from_micros(F.col("end_us")).alias("end_ts"),
        "start_soc", "end_soc", "resume_soc", from_micros(F.col("resume_us")).alias("resume_ts"), "max_temp", "min_temp", "closed_by",
    )
    kept = whole.filter("state is not null")
    points = kept.select(
        "device_id", "state", from_micros(F.col("end_us")).alias("until"), from_micros(F.col("start_us")).alias("open_ts"), F.col("start_line_id").alias("open_line_id")
    )
    return Folded(closed, kept.filter("closed_by is null").select("device_id", "state"), points)


def _resolve(found: DataFrame, keep_states: bool) -> list[tuple]:
    """Rows for what the chunks could not settle alone: a few for every border."""
    loose = [(device, *pickle.loads(data)) for device, data in found.filter("loose is not null").select("device_id", "loose").collect()]
    rows, before = [], fold.State()
    # In a chunk, what belongs to the device that enters it comes first, and the state of the one that goes on last.
    for device, _, item, goes_on, mark in sorted(loose, key=lambda x: x[1]):
        full = fold.resolved(item, before)
        if isinstance(item, fold.Session):
            rows.append(_row(device, full))
        elif mark:
            rows.append(_row(device, full, mark))
        elif goes_on:
            before = full
        else:
            rows.extend(_row(device, end) for end in _at_end(full, keep_states))
    return rows
