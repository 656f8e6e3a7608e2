"""Removal of passages that stand earlier in the corpus, exact to the byte.

A byte goes if a string of WIDTH bytes around it also starts earlier.  Sorting
the suffix at every byte would settle that, but nearly all suffixes are
unlike any other, so they are first thinned out:

1. The lowest hash of GRAM consecutive bytes in each window of WIDTH bytes is
   its anchor.  Equal windows have the same anchor, and neighbours mostly share
   one, so windows come in stretches.  A stretch equal to an earlier one
   repeats as a whole.  A stretch whose anchor stands nowhere else is unique.
2. What remains are stretches with a common anchor but different ends.  The
   suffixes at their anchors are sorted.  Each task sorts its own to runs and
   front-codes them (only what differs from the suffix before is kept).  Runs are
   exchanged by the first bytes of the suffixes, and combined by a loser tree
   that remembers how much each contender shares with the last winner, so no
   known prefix is compared again.  The order and the common prefixes tell which
   windows are equal from the anchor on; a hash settles the bytes before it.

Earlier means a smaller doc_id, or an earlier start in the same document.
At every step a task settles what it can before it sends anything, so a common
passage costs each task one record, not one for each document that holds it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socwatch.llm.texts import bound_batches, map_columns
from socwatch.runtime import materialize

WIDTH = 100
GRAM = 32
#: Bytes hashed at once; longer texts are hashed in parts.
PART = 1 << 20
#: Stretches that a task gathers before it settles and sends them.
GATHERED = 1 << 19
NO_ID = 2**63 - 1

OPEN, KNOWN, REPEATED, CONTESTED = range(4)
#: A stretch: hash of its anchor, hashes of its bytes, whose document (id and a hash of the text), first window, windows,
#: bytes from the first window to the anchor, state.
STRETCH = np.dtype(
    [("gram", "<u8"), ("bytes", "<u8"), ("more", "<u4"), ("id", "<i8"), ("text", "<i4"), ("start", "<u4"), ("count", "u1"), ("before", "u1"), ("state", "i1")]
)
#: The most bytes of a window before its anchor.
BEFORE = WIDTH - GRAM
#: A suffix from an anchor on: where it stands, which of the windows that begin ``low`` to ``high`` bytes before it count, and those bytes.
PLACE = np.dtype([("id", "<i8"), ("text", "<i4"), ("at", "<i8"), ("low", "u1"), ("high", "u1"), ("left", "u1", (BEFORE,))])
SPANS = "array<struct<id:long, text:int, start:long, count:int, before:int, contested:boolean>>"

_random = np.random.default_rng(5)
_CODES = _random.integers(0, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, PART + 2 * WIDTH)
_INVERSE = _powers(pow(_BASE, -1, 2**64), PART + 2 * WIDTH)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def stretches(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows with one anchor, in several texts laid end to end.

    Returns for each its text, first window, number of windows, bytes before the
    anchor, the anchor's hash and two hashes of all its bytes.
    """
    codes = np.frombuffer(data, dtype=np.uint8)
    sums = [np.concatenate(([np.uint64(0)], np.cumsum(table[codes] * _POWERS[: len(codes)]))) for table in _CODES]

    def hashed(total: np.ndarray, a: np.ndarray | slice, b: np.ndarray | slice) -> np.ndarray:
        return _mix((total[b] - total[a]) * _INVERSE[: len(total)][a])

    grams = len(codes) - GRAM + 1
    hashes = hashed(sums[0], slice(0, grams), slice(GRAM, GRAM + grams))
    low = np.uint64((1 << 24) - 1)
    lowest = (hashes & ~low) | np.arange(grams, dtype=np.uint64)  # of equal hashes, the leftmost counts
    reach, wanted = 1, WIDTH - GRAM + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    anchors = (lowest & low).astype(np.int64)
    sizes = np.maximum(ends - starts - WIDTH + 1, 0)
    text = np.repeat(np.arange(len(starts)), sizes)
    window = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[text]
    anchors = anchors[window]
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    count = np.diff(first, append=len(anchors))
    a = window[first]
    b = a + count + WIDTH - 1
    return text[first], a - starts[text[first]], count, anchors[first] - a, hashes[anchors[first]], hashed(sums[0], a, b), hashed(sums[1], a, b)


def _parts(rows: Iterable[tuple[int, int, bytes]]) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Texts (id, text hash, bytes) as (id, text hash, offset, bytes) in portions of about PART bytes."""
    portion, size = [], 0
    for row, text, data in rows:
        for offset in range(0, len(data) - WIDTH + 1, PART // 2):
            piece = data[offset : offset + PART // 2 + WIDTH - 1]
            if size + len(piece) > PART:
                yield portion
                portion, size = [], 0
            portion.append((row, text, offset, piece))
            size += len(piece)
    if portion:
        yield portion


def _found(portion: list[tuple[int, int, int, bytes]]) -> np.ndarray:
    ids, texts, offsets, pieces = zip(*portion, strict=True)
    ends = np.cumsum([len(p) for p in pieces])
    text, start, count, before, gram, one, other = stretches(b"".join(pieces), np.concatenate(([0], ends[:-1])), ends)
    out = np.zeros(len(text), dtype=STRETCH)
    out["gram"], out["bytes"], out["more"], out["count"], out["before"] = gram, one, other.astype(np.uint32), count, before
    out["id"], out["text"], out["start"] = np.array(ids)[text], np.array(texts)[text], np.array(offsets)[text] + start
    return out


def settle(found: np.ndarray, last: bool) -> np.ndarray:
    """Settle stretches by what is known here.

    Later copies of a stretch are REPEATED.  Different stretches with one
    anchor are CONTESTED.  Unless this is the ``last`` look, one KNOWN record of
    such an anchor stays, to tell others of it.
    """
    done, found = found[found["state"] >= REPEATED], found[found["state"] < REPEATED]
    found = found[np.lexsort([found[k] for k in ("text", "start", "id", "more", "bytes", "gram")])]
    new_gram = np.diff(found["gram"], prepend=~found["gram"][:1]) != 0
    new = new_gram | (np.diff(found["bytes"], prepend=0) != 0) | (np.diff(found["more"], prepend=0) != 0)
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(found) else np.zeros(0, dtype=int)
    later = np.any([found[k] != found[k][first] for k in ("id", "start", "text")], axis=0)
    group = np.cumsum(new_gram) - 1
    rivals = np.bincount(group, weights=new + 2.0 * (found["state"] == KNOWN), minlength=1)[group] > 1
    state = np.where(later, REPEATED, np.where(rivals, CONTESTED, OPEN))
    known = found[new_gram & rivals] if not last else found[:0]
    keep = (found["state"] != KNOWN) & ((state != OPEN) | (not last))
    found["state"] = state
    known["state"] = KNOWN
    return np.concatenate([done, found[keep], known])


def _row(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.hash("text").alias("text_hash"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))


def _repeats(documents: DataFrame) -> DataFrame:
    """Stretches that repeat earlier ones, and contested ones: id, text, start, count, before, contested."""
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bound_batches(documents.sparkSession)

    def send(gathered: list[np.ndarray]) -> pa.RecordBatch:
        found = settle(np.concatenate(gathered), last=False)
        done = found["state"] >= REPEATED
        bucket = np.where(done, found["start"].astype(np.uint64) + found["id"].astype(np.uint64), found["gram"]) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        names, at = np.unique(bucket[order], return_index=True)
        blobs = [part.tobytes() for part in np.split(found[order], at[1:])]
        return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), pa.array(blobs, pa.binary())], ["bucket", "found"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for portion in _parts(rows):
            gathered.append(_found(portion))
            size += len(gathered[-1])
            if size > GATHERED:
                yield send(gathered)
                gathered, size = [], 0
        if gathered:
            yield send(gathered)

    def decide(buckets: list[list[bytes]]) -> list[list[list[dict]]]:
        made = []
        for blobs in buckets:
            found = settle(np.concatenate([np.frombuffer(b, dtype=STRETCH) for b in blobs]), last=True)
            columns = [found[k].tolist() for k in ("id", "text", "start", "count", "before")] + [(found["state"] == CONTESTED).tolist()]
            made.append([dict(zip(("id", "text", "start", "count", "before", "contested"), row, strict=True)) for row in zip(*columns, strict=True)])
        return [made]

    sent = _row(documents).mapInArrow(search, "bucket int, found binary")
    gathered = sent.groupBy("bucket").agg(F.collect_list("found").alias("found"))
    return map_columns(gathered, ["found"], f"spans {SPANS}", decide).select(F.inline("spans"))


class Run(NamedTuple):
    """Sorted suffixes: how much each shares with the one before, and the rest of their bytes."""

    shared: bytes
    rest: bytes

    def suffixes(self) -> Iterator[tuple[int, bytes]]:
        suffix, at = b"", 0
        for shared in self.shared:
            end = at + WIDTH - shared
            suffix, at = suffix[:shared] + self.rest[at:end], end
            yield shared, suffix


def front_coded(suffixes: list[bytes]) -> Run:
    """Code sorted suffixes of WIDTH bytes."""
    rows = np.frombuffer(b"".join(suffixes), dtype=np.uint8).reshape(-1, WIDTH)
    differ = rows[1:] != rows[:-1]
    shared = np.zeros(len(rows), dtype=np.uint8)
    shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH)
    return Run(shared.tobytes(), rows[np.arange(WIDTH) >= shared[:, None]].tobytes())


def merged(runs: list[Run]) -> Iterator[tuple[int, int]]:
    """For all suffixes in order: the run, and how many bytes are as in the suffix before.

    In the loser tree, ``shared[r]`` is how much the head of run r has in common
    with the suffix it last lost to, which on the winner's path is the last
    one given out.  The contender that shares more is smaller; only when both share
    the same are bytes compared, from there on.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    streams = [run.suffixes() for run in runs] + [iter(())] * (width - len(runs))
    heads: list[bytes | None] = [None] * width
    shared = [0] * width

    def advance(run: int) -> None:
        shared[run], heads[run] = next(streams[run], (0, None))

    def play(one: int, other: int) -> tuple[int, int]:
        """Winner and loser; what the loser shares with the winner is noted."""
        a, b, known = heads[one], heads[other], shared[one]
        if a is None or b is None:
            return (other, one) if a is None else (one, other)
        if known != shared[other]:
            return (one, other) if known > shared[other] else (other, one)
        left, right = int.from_bytes(a[known:]), int.from_bytes(b[known:])
        winner, loser = (one, other) if left <= right else (other, one)
        shared[loser] = WIDTH - ((left ^ right).bit_length() + 7) // 8
        return winner, loser

    for run in range(width):
        advance(run)
    losers, winners = [0] * width, [0] * width + list(range(width))
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if width > 1 else 0
    while heads[winner] is not None:
        yield winner, shared[winner]
        advance(winner)
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_windows(places: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Windows equal to an earlier one, as rows (place, first, last byte before the anchor).

    ``places`` are in order of their suffixes, and ``shared`` says how much each
    has in common with the one before.
    """
    repeated = np.zeros((len(places), BEFORE + 2), dtype=np.int8)  # a column for each number of bytes before the anchor, from 1 on
    left = np.zeros(len(places), dtype=np.uint64)
    for before in range(BEFORE + 1):
        if before:
            left = _mix(left * np.uint64(_BASE) + places["left"][:, before - 1] + np.uint64(1))
        own = np.flatnonzero((places["low"] <= before) & (before <= places["high"]))
        if len(own) > 1:
            alike = np.cumsum(shared < WIDTH - before)[own]
            order = np.lexsort([places["text"][own], places["at"][own], places["id"][own], left[own], alike])
            own, alike = own[order], alike[order]
            new = (np.diff(alike, prepend=-1) != 0) | (np.diff(left[own], prepend=~left[own[:1]]) != 0)
            first = own[np.flatnonzero(new)[np.cumsum(new) - 1]]
            later = np.any([places[k][own] != places[k][first] for k in ("id", "at", "text")], axis=0)
            repeated[own[later], before + 1] = 1
    edges = np.diff(repeated, axis=1, append=0)
    place, begin = np.nonzero(edges == 1)
    return np.stack([place, begin, np.nonzero(edges == -1)[1] - 1], axis=1)


def _sorted_out(documents: DataFrame, contested: DataFrame) -> DataFrame:
    """Windows of contested stretches that repeat earlier ones: id, text, start, count."""
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = contested.groupBy("id", F.col("text").alias("text_hash")).agg(F.collect_set(F.struct("start", "count", "before")).alias("stretches"))
    chosen = _row(documents).join(own, ["id", "text_hash"]).select("id", "text_hash", "data", "stretches")

    def send(gathered: list[tuple[bytes, tuple]]) -> pa.RecordBatch:
        dealt: dict[int, list[tuple[bytes, tuple]]] = {}
        for item in sorted(gathered, key=itemgetter(0)):
            dealt.setdefault(zlib.crc32(item[0][:GRAM]) % parts, []).append(item)
        runs = [front_coded([suffix for suffix, _ in items]) for items in dealt.values()]
        places = [np.array([place for _, place in items], dtype=PLACE).tobytes() for items in dealt.values()]
        columns = [pa.array(list(dealt), pa.int32()), *(pa.array(c, pa.binary()) for c in ([r.shared for r in runs], [r.rest for r in runs], places))]
        return pa.RecordBatch.from_arrays(columns, ["part", "shared", "rest", "places"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[bytes, tuple]] = []
        for batch in batches:
            for row, text, data, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for s in own:
                    at = s["start"] + s["before"]
                    left = tuple(data[s["start"] : at][::-1].ljust(BEFORE, b"\0"))
                    place = (row, text, at, s["before"] - s["count"] + 1, s["before"], left)
                    gathered.append((data[at : at + WIDTH].ljust(WIDTH, b"\0"), place))
                if len(gathered) > GATHERED // 8:
                    yield send(gathered)
                    gathered = []
        if gathered:
            yield send(gathered)

    def combine(groups: list[list[dict]]) -> list[list[list[dict]]]:
        made = []
        for runs in groups:
            own = [np.frombuffer(r["places"], dtype=PLACE) for r in runs]
            order = np.array(list(merged([Run(r["shared"], r["rest"]) for r in runs])))
            within = np.empty(len(order), dtype=np.int64)  # which suffix of its run comes at each step
            within[np.argsort(order[:, 0], kind="stable")] = np.concatenate([np.arange(len(o)) for o in own])
            firsts = np.cumsum([0, *map(len, own)])[order[:, 0]]
            places = np.concatenate(own)[firsts + within]
            found = repeated_windows(places, order[:, 1])
            of = places[found[:, 0]]
            columns = of["id"].tolist(), of["text"].tolist(), (of["at"] - found[:, 2]).tolist(), (found[:, 2] - found[:, 1] + 1).tolist()
            made.append([dict(zip(("id", "text", "start", "count"), row, strict=True)) for row in zip(*columns, strict=True)])
        return [made]

    sent = chosen.mapInArrow(sort, "part int, shared binary, rest binary, places binary")
    gathered = sent.groupBy("part").agg(F.collect_list(F.struct("shared", "rest", "places")).alias("runs"))
    return map_columns(gathered, ["runs"], "found array<struct<id:long, text:int, start:long, count:int>>", combine).select(F.inline("found"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_bytes, n_removed, n_spans and kept (the bytes that stay).

    Texts are taken as UTF-8, a null one as empty, and what is left need not be
    whole characters.  A null doc_id comes after all others.  Different texts
    of one doc_id are ordered by where the string starts in them, then by a hash
    of the text; a repeated row has no effect on its equal.
    """
    spans = materialize(_repeats(documents))
    whole = spans.filter("not contested").drop("contested", "before")
    removed = whole.unionByName(_sorted_out(documents, spans.filter("contested")))
    own = removed.groupBy("id", F.col("text").alias("text_hash")).agg(F.collect_list(F.struct("start", "count")).alias("spans"))

    def cut(texts: list[bytes], spans: list[list[dict]]) -> list[list]:
        made = []
        for data, found in zip(texts, spans, strict=True):
            data, edges = data or b"", np.zeros(len(data) + 1, dtype=np.int64)
            for span in found:
                edges[span["start"]] += 1
                edges[span["start"] + span["count"] + WIDTH - 1] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
            made.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
        return list(map(list, zip(*made, strict=True)))

    joined = _row(documents).join(own, ["id", "text_hash"], "left").withColumn("doc_id", F.when(F.col("id") < NO_ID, F.col("id")))
    return map_columns(joined, ["data", "spans"], "n_bytes long, n_removed long, n_spans long, kept binary", cut, keep=["doc_id"])
