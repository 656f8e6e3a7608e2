"""Document fingerprints by locally consistent parsing.

A text is cut into phrases of a few characters, phrases into longer phrases,
and so on.  Where to cut is decided by deterministic coin tossing: each symbol
is compared with its left neighbour, which shrinks it to a small label that
depends on a few symbols only, and phrases begin at the labels that are lower
than both neighbours.  Equal passages therefore get equal phrases except near
their ends, wherever they stand.  A phrase is named by a hash of the names in it.

The fingerprint keeps the lowest phrase name of each of SLOTS groups, so the
share of equal slots estimates the share of common phrases.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from socwatch.llm.texts import map_columns

SLOTS = 128
#: Phrases of these levels (about 10 and 35 characters long) go into the fingerprint.
LEVELS = (2, 3)
#: After so many comparisons with the left neighbour, labels of 64 bits have shrunk to less than 8.
TOSSES = 3
#: Characters parsed at once; a longer text is parsed alone.
CHARS_AT_ONCE = 1 << 16


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_FACTORS = np.random.default_rng(3).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _named(names: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One name for each phrase, from the names in it and their order."""
    place = np.arange(len(names)) - np.repeat(begins, np.diff(begins, append=len(names)))
    return _mix(np.add.reduceat(names * _FACTORS[place & 255], begins))


def _left(x: np.ndarray, firsts: np.ndarray, before: int) -> np.ndarray:
    """The left neighbour of each symbol; ``before`` stands before each text."""
    out = np.empty_like(x)
    out[1:] = x[:-1]
    out[firsts] = before
    return out


def next_level(names: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the symbols of several texts, which begin at ``firsts``, to phrases; no phrase spans two texts."""
    starts_run = names != _left(names, firsts, 0)
    starts_run[firsts] = True
    runs = np.flatnonzero(starts_run)  # a run of equal symbols becomes one, so that neighbours differ
    more = np.diff(runs, append=len(names)).astype(np.uint64) - np.uint64(1)
    names, firsts = names[runs] + more * _FACTORS[0], np.searchsorted(runs, firsts)
    labels = names
    for _ in range(TOSSES):  # after the first toss a label fits into a byte
        one, differ = labels.dtype.type(1), labels ^ _left(labels, firsts, 0)
        place = np.bitwise_count((differ & (~differ + one)) - one).astype(np.uint8) & np.uint8(63)
        labels = (place << np.uint8(1)) | ((labels >> place.astype(labels.dtype)) & one).astype(np.uint8)
    following = np.append(labels[1:], np.uint8(0))
    following[firsts[1:] - 1] = 0
    begins = (labels < _left(labels, firsts, 0)) & (labels <= following)
    begins[firsts] = True
    at = np.flatnonzero(begins)
    return _named(names, at), np.searchsorted(at, firsts)


def _sketch(texts: list[str]) -> np.ndarray:
    """Slots of each text (16 bits each; 0: no phrase fell in it)."""
    lowest = np.full((len(texts), SLOTS), np.iinfo(np.uint64).max)
    sizes = np.array([len(t) for t in texts])
    filled = np.flatnonzero(sizes)
    if len(filled):
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        names, firsts = _mix(codes.astype(np.uint64) + np.uint64(1)), np.cumsum(sizes[filled]) - sizes[filled]
        for level in range(1, max(LEVELS) + 1):
            names, firsts = next_level(names, firsts)
            if level in LEVELS:
                text = np.repeat(filled, np.diff(firsts, append=len(names)))
                np.minimum.at(lowest.reshape(-1), text * SLOTS + (names % np.uint64(SLOTS)).astype(np.int64), names)
    kept = (lowest >> np.uint64(16)) % np.uint64(65535) + np.uint64(1)
    return np.where(lowest == np.iinfo(np.uint64).max, 0, kept).astype(">u2")


def _portions(texts: list[str]) -> Iterator[list[str]]:
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > CHARS_AT_ONCE:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


def fingerprints(texts: list[str]) -> list[str]:
    """Fingerprints as hexadecimal text, four digits a slot.  Equal texts have equal ones; the empty text has only zeros."""
    return [row.tobytes().hex() for portion in _portions(texts) for row in _sketch(portion)]


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """Estimated share (0 to 1) of phrases that two texts have in common; 1 for two empty texts."""
    a, b = (np.frombuffer("".join(x).encode(), dtype="S4").reshape(-1, SLOTS) for x in (left, right))
    used = (a != b"0000") | (b != b"0000")
    return np.where(used.any(axis=1), ((a == b) & used).sum(axis=1) / np.maximum(used.sum(axis=1), 1), 1.0)


def add_fingerprints(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """doc_id and the fingerprint of column ``text`` for every row; null counts as empty."""
    return map_columns(documents, [text], f"{name} string", lambda texts: [fingerprints(texts)], keep=["doc_id"])


def compare_texts(pairs: DataFrame, text: str, others: dict[str, str], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Fingerprint ``text`` and each column that ``others`` names, and compare them.

    Returns the columns ``keep``, fingerprint and, for each item ``name: column`` of
    ``others``, ``name_fingerprint`` and ``near_name``.  A text that stands in
    several columns of a batch is parsed once.
    """
    made = "fingerprint string, " + ", ".join(f"{name}_fingerprint string, near_{name} double" for name in others)

    def compute(*columns: list[str]) -> list:
        distinct = list(dict.fromkeys(t for column in columns for t in column))
        known = dict(zip(distinct, fingerprints(distinct), strict=True))
        own, *rest = ([known[t] for t in column] for column in columns)
        return [own] + [x for other in rest for x in (other, likeness(own, other))]

    return map_columns(pairs, [text, *others.values()], made, compute, keep=keep)
