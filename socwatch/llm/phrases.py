"""Fixed phrases of every language, mined from whole texts by Toivonen's method.

1. A sample proposes phrases: those that stand there often enough for the
   support asked for, with a margin.
2. A pass over all texts counts the proposed phrases and their negative border:
   the phrases that are not proposed though all shorter phrases in them are.
   A phrase is never more frequent than its parts, so if no border phrase turns
   out frequent, every frequent phrase has been counted.
3. If some do, they join the proposed ones, and another pass counts the longer
   phrases that this adds.  It ends when nothing frequent is left on the border.
4. The frequent phrases are spelled out: most of them from a sample, so that not
   every task sends them all, and a last pass looks for the others.

Phrases are counted by 62-bit hashes that include the language, and two bits for
their length, first within a task, then across tasks.  The proposed set travels as a bitmap of bounded size: a
false member costs a count, never a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socwatch.llm.texts import bound_batches
from socwatch.llm.word_hashes import byte_table, mixed, word_bounds, word_hashes
from socwatch.runtime import materialize

LONGEST = 4
SAMPLE = 0.1
#: A bitmap has at least PLACES places for each member, of which it marks two, but never more than 2 ** MOST_BITS (16 MB).
PLACES = 32
MOST_BITS = 27
#: Phrases that a task gathers before it counts and sends them.
GATHERED = 1 << 22
#: Different phrases that a task spells out before it sends them.
SPELLED = 1 << 18
BREAKS = byte_table(".,;:!?\n\v\f\r")
BETWEEN = BREAKS | byte_table(" \t")
UNKNOWN = "und"


@cache
def _language(name: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()))


class Words:
    """The words of a batch of texts, as bytes, hashes and numbers of the piece that each stands in."""

    def __init__(self, texts: list[str], languages: list[str]) -> None:
        data = [t.encode().lower() for t in texts]
        self.data = b"\n".join(data)
        codes = np.frombuffer(self.data, dtype=np.uint8)
        self.starts, self.ends = word_bounds(codes, BETWEEN)
        self.piece = np.cumsum(BREAKS[codes], dtype=np.int32)[self.starts]
        self.text = np.searchsorted(np.cumsum([len(d) + 1 for d in data]), self.starts, "right")
        seeds = np.array([_language(x) for x in languages], dtype=np.uint64)
        self.hashes = mixed(word_hashes(codes, self.starts, self.ends) ^ seeds[self.text])

    def phrases(self, known: np.ndarray | None, before: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number of words, first words and hashes of all phrases whose parts are ``known`` (None: all phrases).

        Those that an earlier pass with the bitmap ``before`` gave are left out.
        """
        n = len(self.hashes)
        at, codes, inside = np.arange(n), self.hashes, [np.ones(n + 1, dtype=bool) for _ in range(2)]
        for size in range(1, LONGEST + 1):
            if size > 1:
                at = np.flatnonzero(inside[0][:-1] & inside[0][1:])
                at = at[at + size <= n]
                at = at[self.piece[at] == self.piece[at + size - 1]]
                codes = self.hashes[at]
                for k in range(1, size):
                    codes = mixed(codes * np.uint64(3) + self.hashes[at + k])
            codes = codes & ~np.uint64(LONGEST - 1) | np.uint64(size - 1)
            new = ~(inside[1][at] & inside[1][at + 1]) if before is not None else slice(None)
            if size > 1 or before is None:
                yield size, at[new], codes[new]
            for marks, bitmap in zip(inside, (known, before), strict=True):
                was, marks[:] = marks[at] & marks[at + 1], False
                marks[at] = was & contains(bitmap, codes)


def contains(bitmap: np.ndarray | None, codes: np.ndarray) -> np.ndarray:
    """Which codes are in the bitmap (None: all)."""
    if bitmap is None:
        return np.ones(len(codes), dtype=bool)
    shift = np.uint64(65 - (8 * len(bitmap)).bit_length())

    def marked(slots: np.ndarray) -> np.ndarray:
        return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1

    found = marked(codes >> shift)
    found[found] = marked((codes[found] << np.uint64(MOST_BITS)) >> shift)
    return found


def _bitmap(codes: DataFrame) -> Broadcast:
    """All ``code`` as a bitmap; a code's highest bits are one place, and the next ones the other."""
    bits = min(MOST_BITS, max(15, (PLACES * codes.count()).bit_length()))
    slots = F.array(*[F.shiftrightunsigned(c, 64 - bits) + 1 for c in (F.col("code"), F.shiftleft("code", MOST_BITS))])
    slot = F.col("slot")
    parts = codes.select(F.explode(slots).alias("slot")).groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("marks"))
    bitmap = np.zeros(1 << (bits - 3), dtype=np.uint8)
    for part, marks in parts.collect():
        bitmap[(part - 1) * len(marks) : part * len(marks)] = np.frombuffer(marks, dtype=np.uint8)
    return codes.sparkSession.sparkContext.broadcast(bitmap)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    for batch in batches:
        if batch.num_rows:
            languages = batch["lang"].to_pylist()
            yield Words(batch["text"].to_pylist(), languages), languages


def _count(texts: DataFrame, known: Broadcast | None, before: Broadcast | None) -> DataFrame:
    """code and count of all phrases whose parts are in ``known``, without those counted with ``before``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            codes, n = np.unique(np.concatenate(gathered), return_counts=True)
            table = pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])
            for at in range(0, len(codes), 1 << 18):
                yield table.slice(at, 1 << 18)

        for words, _ in _batches(batches):
            for _, _, codes in words.phrases(known and known.value, before and before.value):
                gathered.append(codes)
                size += len(codes)
            if size > GATHERED:
                yield from counted()
                gathered, size = [], 0
        if size:
            yield from counted()

    return texts.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _spell(texts: DataFrame, frequent: Broadcast, wanted: Broadcast) -> DataFrame:
    """code, lang, size and phrase of all frequent phrases that are ``wanted``, once for many texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled: dict[int, tuple[str, int, str]] = {}

        def sent() -> pa.RecordBatch:
            columns = zip(*((code - (code >> 63 << 64), *phrase) for code, phrase in spelled.items()), strict=True)
            types = pa.int64(), pa.string(), pa.int32(), pa.string()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["code", "lang", "size", "phrase"])

        for words, languages in _batches(batches):
            for size, at, codes in words.phrases(frequent.value, None):
                own = contains(wanted.value, codes)
                found, first = np.unique(codes[own], return_index=True)
                for code, k in zip(found.tolist(), at[own][first].tolist(), strict=True):
                    if code not in spelled:
                        text = b" ".join(words.data[a:b] for a, b in zip(words.starts[k : k + size].tolist(), words.ends[k : k + size].tolist(), strict=True))
                        spelled[code] = languages[words.text[k]], size, text.decode()
            if len(spelled) > SPELLED:
                yield sent()
                spelled.clear()
        if spelled:
            yield sent()

    return texts.mapInArrow(run, "code long, lang string, size int, phrase string").dropDuplicates(["code"])


def _word_totals(texts: DataFrame) -> DataFrame:
    """Number of all words of each language, as rows of size 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [np.frombuffer(t.encode(), dtype=np.uint8) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array([len(word_bounds(d, BETWEEN)[0]) for d in data], pa.int64())], ["lang", "n"])

    totals = texts.mapInArrow(run, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))
    return totals.select("lang", F.lit(0).alias("size"), F.lit("").alias("phrase"), "n")


def frequent_phrases(documents: DataFrame, least: int, sample: float = SAMPLE, seed: int = 1) -> DataFrame:
    """lang, size, phrase and n of all phrases of up to LONGEST words that stand in ``documents`` at least ``least`` times.

    Rows of size 0 hold the number of all words of a language.  ``sample`` is the
    share of documents that proposes phrases; it changes the time, not the result.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    # Half of the expected count is the margin for phrases that the sample holds by chance less often.
    sampled = _count(texts.sample(sample, seed), None, None).filter(F.col("n") >= max(2, int(least * sample / 2)))
    proposed = materialize(sampled.select("code"))
    frequent, known, before = None, _bitmap(proposed), None
    while True:
        found = materialize(_count(texts, known, before).filter(F.col("n") >= least))
        frequent = found if frequent is None else frequent.union(found)

        def missed(batches: Iterator[pa.RecordBatch], known: Broadcast = known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = batch["code"].to_numpy().view(np.uint64)
                # The longest phrases have no longer ones to count.
                yield batch.filter(pa.array(~contains(known.value, codes) & (codes % np.uint64(LONGEST) != LONGEST - 1)))

        if found.mapInArrow(missed, found.schema).isEmpty():
            break
        before, known = known, _bitmap(proposed.union(frequent.select("code")))
    frequent = materialize(frequent.dropDuplicates(["code"]))
    members = _bitmap(frequent)
    common = materialize(_spell(texts.sample(sample, seed), members, members).join(frequent, "code"))
    rare = frequent.join(common, "code", "left_anti")
    others = _spell(texts, members, _bitmap(rare)).join(rare, "code")
    return materialize(common.union(others).select("lang", "size", "phrase", "n").union(_word_totals(texts)))


def _exact(x: Column | str | int) -> Column:
    return (F.lit(x) if isinstance(x, int) else F.col(x) if isinstance(x, str) else x).cast("decimal(28,0)")


def _part(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, sample: float = SAMPLE) -> DataFrame:
    """The ``top`` phrases of two or more words of every language whose words belong together.

    A phrase that stands ``a`` times is cut into a first part (``l`` times) and a
    rest (``r`` times); its score is 2,000,000 a / (l + r), rounded down, at the cut
    where that is lowest (of equals, after the fewest words).  A phrase goes if a
    longer frequent one holds at least ``covered`` percent of its occurrences.

    ASCII letters count in lower case.  Words end at spaces and tabs, and
    phrases at ``.,;:!?`` and line ends.  A null text has no words; a null
    language is called ``und``.  Repeated documents count each time.  Other
    columns are not read.  Returns lang, rank, phrase, a, l, r, n (words of the
    language) and score.
    """
    counted = frequent_phrases(documents, least, sample)
    totals = counted.filter("size = 0").select("lang", F.col("n").alias("words"))
    parts = counted.filter("size > 0").select("lang", "phrase", "n")
    phrases = counted.filter("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("_words"))

    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumn("first", _part(F.col("_words"), F.lit(1), F.col("k"))).withColumn("rest", _part(F.col("_words"), F.col("k") + 1, F.col("size") - F.col("k")))
    cut = cut.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.call_function("div", _exact("a") * F.lit(2_000_000).cast("decimal(7,0)"), _exact("l") + _exact("r"))
    scored = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))

    inner = phrases.filter("size > 2").withColumn("m", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn("i", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)))
    longer = inner.groupBy("lang", _part(F.col("_words"), F.col("i"), F.col("m")).alias("phrase")).agg(F.max("a").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * covered))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", F.col("words").alias("n"), "best.score")
