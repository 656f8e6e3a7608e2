"""Documents that repeat passages of test texts word for word.

Each task sorts the suffixes of its portion of the documents by their first
WINDOW words.  Every suffix of every test text is then looked up by binary
search, which gives all places where its first WINDOW words stand in the
portion; neighbouring places join to the longest passages in common.  A suffix
whose first two words stand together in no test text cannot match and is left
out of the array.

Words are ASCII letters (in either case), digits and all characters beyond
ASCII; anything else separates them.  Test texts of fewer words than WINDOW
must occur whole.  Words are compared by 64-bit hashes.

Test texts are taken in blocks of about BLOCK bytes.  Each is searched for in
all documents in turn, without a shuffle, so their number is not limited.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socwatch.llm.texts import filter_rows, map_columns
from socwatch.llm.word_hashes import byte_table, mixed, word_bounds, word_hashes

WINDOW = 10
BLOCK = 1 << 22
BETWEEN = byte_table("".join(map(chr, range(128)))) & ~byte_table(string.ascii_lowercase + string.digits)


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, with WINDOW zeros after each text, and where each text starts."""
    codes = np.frombuffer("\n".join(texts).encode().lower(), dtype=np.uint8)
    starts, ends = word_bounds(codes, BETWEEN)
    sizes = np.array([len(t.encode()) + 1 for t in texts], dtype=np.int64)
    text = np.searchsorted(np.cumsum(sizes), starts, "right")
    words = np.zeros(len(starts) + WINDOW * len(texts), dtype=np.uint64)
    words[np.arange(len(starts)) + WINDOW * text] = word_hashes(codes, starts, ends)
    counts = np.bincount(text, minlength=len(texts))
    return words, np.cumsum(counts + WINDOW) - counts - WINDOW


def _pairs(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A code for the two words from each place on."""
    return mixed(words[at]) + words[at + 1]


def _runs(low: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` on, ``count`` of them."""
    return np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)


class Tests(NamedTuple):
    """Distinct windows of test texts: where they start in ``words``, their sizes, and which texts hold them."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    owner_at: np.ndarray
    first_pairs: np.ndarray
    single: np.ndarray
    ids: list

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Tests:
        words, at = words_of(texts)
        lengths = np.diff(at, append=len(words)) - WINDOW
        windows = np.where(lengths > 0, np.maximum(lengths - WINDOW, 0) + 1, 0)
        starts, owners = _runs(at, windows), np.repeat(np.arange(len(texts)), windows)
        order = suffix_array(words, starts)
        starts, owners = starts[order], owners[order]
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (words[starts[1:, None] + np.arange(WINDOW)] != words[starts[:-1, None] + np.arange(WINDOW)]).any(axis=1)
        first = np.flatnonzero(new)
        sizes = np.count_nonzero(words[starts[first][:, None] + np.arange(WINDOW)], axis=1)
        begin = starts[first]
        return cls(words, begin, sizes, owners, np.append(first, len(starts)), np.unique(_pairs(words, begin[sizes > 1])), np.unique(words[begin[sizes == 1]]), ids)


def suffix_array(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The order of the suffixes from ``starts`` on by their first WINDOW words."""
    return np.lexsort([words[starts + k] for k in reversed(range(WINDOW))])


def search(words: np.ndarray, suffixes: np.ndarray, tests: Tests) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) of the sorted ``suffixes`` that begin with each window of ``tests``."""
    reach = np.arange(WINDOW)
    wanted = tests.words[tests.starts[:, None] + reach]
    beyond = reach >= tests.sizes[:, None]
    bounds = []
    for after in (False, True):
        low, high = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), len(suffixes))
        for _ in range(len(suffixes).bit_length()):
            open_, middle = low < high, (low + high) // 2
            found = words[suffixes[np.minimum(middle, len(suffixes) - 1)][:, None] + reach]
            differ = (found != wanted) & ~beyond
            place = differ.argmax(axis=1)[:, None]
            less, more = (np.take_along_axis(side, place, axis=1)[:, 0] for side in (found < wanted, found > wanted))
            right = np.where(differ.any(axis=1), less & ~more, after)
            low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
        bounds.append(low)
    return bounds[0], bounds[1]


def matches(words: np.ndarray, tests: Tests) -> tuple[np.ndarray, np.ndarray]:
    """Every place in ``words`` where a window of ``tests`` stands, and the number of that window."""
    places = np.flatnonzero(words)
    likely = np.isin(_pairs(words, places), tests.first_pairs)
    if len(tests.single):
        likely |= np.isin(words[places], tests.single)
    suffixes = places[likely]
    if not len(suffixes) or not len(tests.starts):
        return places[:0], places[:0]
    suffixes = suffixes[suffix_array(words, suffixes)]
    low, high = search(words, suffixes, tests)
    return suffixes[_runs(low, high - low)], np.repeat(np.arange(len(low)), high - low)


def _blocks(tests: DataFrame) -> Iterator[Broadcast]:
    """The test texts, about BLOCK bytes at a time."""
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // BLOCK)
    for k in range(n):
        rows = tests.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == k).select("item_id", "text").filter("text is not null").collect()
        yield tests.sparkSession.sparkContext.broadcast(Tests.of([r["item_id"] for r in rows], [r["text"] for r in rows]))


def find_contamination(documents: DataFrame, tests: DataFrame) -> DataFrame:
    """Passages that documents (doc_id, text) have in common with test texts (item_id, text).

    Returns doc_id, n_words, n_hit (words in such passages), ``items`` (ids of the
    tests found) and ``passages`` (first word and end of each longest run of such
    words, counted from 0).  A null text has no words and is never hit; a test
    without words is never found.  Repeated documents are rows of their own, tests
    with one id count once.  Columns other than those named are not read.
    """
    item = tests.schema["item_id"].dataType.simpleString()
    made = f"n_words long, items array<{item}>, passages array<struct<start:long, end:long>>"
    found = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(f"array<{item}>").alias("items"), F.array().cast("array<struct<start:long,end:long>>").alias("passages"))

    def look(block: Broadcast | None):
        def run(texts: list[str], items: list[list], passages: list[list[dict]]) -> tuple[list, list, list]:
            words, at = words_of(texts)
            n_words = np.diff(at, append=len(words)) - WINDOW
            if block is None:
                return n_words.tolist(), items, passages
            known = block.value
            places, window = matches(words, known)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, places, 1)
            np.add.at(change, places + known.sizes[window], -1)
            for k, own in enumerate(passages):
                for p in own:
                    change[at[k] + p["start"]] += 1
                    change[at[k] + p["end"]] -= 1
            hit = np.cumsum(change) > 0
            edges = np.flatnonzero(np.diff(hit, prepend=False))
            passages = [[] for _ in texts]
            for k, a, b in zip((np.searchsorted(at, edges[::2], "right") - 1).tolist(), edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                passages[k].append({"start": a - int(at[k]), "end": b - int(at[k])})
            pairs = np.unique(np.stack([np.searchsorted(at, places, "right") - 1, window], axis=1), axis=0)
            sets = [dict.fromkeys(own) for own in items]
            for k, w in pairs.tolist():
                sets[k].update(dict.fromkeys(known.ids[o] for o in known.owners[known.owner_at[w] : known.owner_at[w + 1]].tolist()))
            return n_words.tolist(), list(map(list, sets)), passages

        return run

    for block in list(_blocks(tests)) or [None]:
        found = map_columns(found, ["text", "items", "passages"], made, look(block), keep=["doc_id", "text"])
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["end"] - p["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "passages")


def drop_contaminated(documents: DataFrame, tests: DataFrame) -> DataFrame:
    """``documents``, with all their columns, that have no passage in common with a test text."""
    def clean(block: Broadcast):
        def run(texts: list[str]) -> list[bool]:
            words, at = words_of(texts)
            places, _ = matches(words, block.value)
            return (np.bincount(np.searchsorted(at, places, "right") - 1, minlength=len(texts)) == 0).tolist()

        return run

    for block in _blocks(tests):
        documents = filter_rows(documents, ["text"], clean(block))
    return documents
