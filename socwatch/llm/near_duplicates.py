"""Join of documents whose sets of word five-grams are alike (Jaccard similarity of 0.8 or more).

Candidates come from MinHash signatures in bands of fixed length: one path per
tree, of which only the beginning counts, and texts that share it in some tree
are candidates.  The beginning is the longest with which a pair at the threshold
is found with the wanted chance, whatever the data.  Only texts that share the
beginning of a path are compared, exactly, in blocks of bounded size; a pair that
shares several counts in the first of its trees.  Equal texts are compared once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socwatch.llm.components import connected_components
from socwatch.llm.texts import WORD, WORD_PATTERN, map_columns
from socwatch.runtime import materialize

#: A block of texts holds about so many shingles; a text counts as LEAST_WEIGHT at least, which bounds their number.
BLOCK_SHINGLES = 1_500_000
LEAST_WEIGHT = 500
#: Shingles times hash functions, or texts times shingles, worked on at once.
CELLS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class Forest:
    similarity: float = 0.8
    words: int = 5
    trees: int = 20
    path: int = 8
    recall: float = 0.999

    def depth(self) -> int:
        """The longest beginning of a path that still finds a pair at the threshold with chance ``recall``."""
        depth = self.path
        while depth > 1 and (1 - self.similarity**depth) ** self.trees > 1 - self.recall:
            depth -= 1
        return depth


class _Hashes(dict):
    """Hashes of words, remembered while there are not too many."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_hashes = _Hashes()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: list[str], width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    ids = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(ids))
    runs = np.zeros(len(ids) - width + 1, dtype=np.uint64)
    for k in range(width):
        runs = _mix(runs + ids[k : k + len(runs)])
    return np.unique(runs)


def tree_keys(found: np.ndarray, forest: Forest) -> list[int]:
    """For each tree, a hash of the beginning of the text's path."""
    depth = forest.depth()
    factors = np.random.default_rng(11).integers(1, 2**63, forest.trees * forest.path, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    factors = factors.reshape(forest.trees, forest.path)[:, :depth].ravel()
    lowest = np.full(len(factors), np.iinfo(np.uint64).max)
    step = max(1, CELLS_AT_ONCE // len(factors))
    for start in range(0, len(found), step):
        np.minimum(lowest, np.multiply.outer(factors, found[start : start + step]).min(axis=1), out=lowest)
    keys = np.arange(forest.trees, dtype=np.uint64)
    for level in lowest.reshape(forest.trees, depth).T:
        keys = _mix(keys + level)
    return keys.view(np.int64).tolist()


def compare_blocks(
    sets: list[np.ndarray], copies: list[int], earlier: np.ndarray, blocks: list[int], pair: tuple[int, int], similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the texts of block ``pair[0]`` with those of ``pair[1]``, which may be the same.

    ``earlier`` holds each text's keys in the trees before this one; two texts that
    share one of them are linked there and not here.  Returns, per text, how many
    documents it is linked to (copies of a partner all count) and the first text of
    its linked group.
    """
    sizes, block = np.array([len(s) for s in sets]), np.array(blocks)
    rows, columns = (np.flatnonzero(block == b) for b in pair)
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.flatnonzero(np.bincount(at) > 1)
    number = np.full(len(values), -1)
    number[shared] = np.arange(len(shared))
    owner, at = np.repeat(np.arange(len(sets)), sizes), number[at]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    common = np.zeros((len(rows), len(columns)), dtype=np.float32)
    step = max(1, CELLS_AT_ONCE // len(sets))
    for start in range(0, len(shared), step):
        a, b = np.searchsorted(at, (start, start + step))
        holds = np.zeros((len(sets), min(step, len(shared) - start)), dtype=np.float32)
        holds[owner[a:b], at[a:b] - start] = 1
        common += holds[rows] @ holds[columns].T
    linked = common >= similarity * (sizes[rows][:, None] + sizes[columns][None, :] - common) - 1e-6
    linked &= rows[:, None] != columns[None, :]
    for keys in earlier.T:
        linked &= keys[rows][:, None] != keys[columns][None, :]
    amount = np.array(copies)
    links = np.zeros(len(sets), dtype=np.int64)
    links[rows] = linked @ amount[columns]
    if pair[0] != pair[1]:
        links[columns] = linked.T @ amount[rows]
    group = np.full(len(sets), -1)
    for first in range(len(sets)):
        reached = np.array([first]) if group[first] < 0 else np.zeros(0, dtype=int)
        while len(reached):
            group[reached] = first
            near = np.zeros(len(sets), dtype=bool)
            near[columns] |= linked[np.isin(rows, reached)].any(axis=0)
            near[rows] |= linked[:, np.isin(columns, reached)].any(axis=1)
            reached = np.flatnonzero(near & (group < 0))
    return links, group


#: Stands for a null doc_id in joins, after all others.
NO_ID = 2**63 - 1


def _keyed(documents: DataFrame) -> DataFrame:
    """``documents`` with ``_row``: what tells one text of one id from others."""
    return documents.withColumn("_row", F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text")))


def _contents(documents: DataFrame, forest: Forest) -> DataFrame:
    """doc_id, _row, content (a hash of the words), size (shingles) and tree keys of each document."""

    def compute(texts: list[str]) -> tuple[list, ...]:
        rows = []
        for text in texts:
            words = WORD.findall(text)
            found = shingles(words, forest.words)
            rows.append((_content(words), len(found), tree_keys(found, forest) if len(found) else []))
        return tuple(map(list, zip(*rows, strict=True)))

    return map_columns(_keyed(documents.select("doc_id", "text")), ["text"], "content binary, size long, keys array<long>", compute, keep=["doc_id", "_row"])


def _content(words: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))


def _meetings(texts: DataFrame, forest: Forest) -> DataFrame:
    """content, tree, key and blocks for every path whose beginning several texts share.

    Where all texts of a path also share one in an earlier tree, each of their pairs
    counts there, and the path is left out.
    """
    paths = texts.select("content", F.posexplode("keys").alias("tree", "key"))
    shared = paths.groupBy("tree", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    members = materialize(paths.join(shared, ["tree", "key"]).join(texts.select("content", "size", "keys"), "content"))
    together = F.array(*(F.min(F.col("keys")[tree]) == F.max(F.col("keys")[tree]) for tree in range(forest.trees)))
    weight = F.sum(F.greatest("size", F.lit(LEAST_WEIGHT)))
    found = members.groupBy("tree", "key").agg(F.ceil(weight / BLOCK_SHINGLES).alias("blocks"), together.alias("together"))
    first = found.filter(F.array_position("together", F.lit(True)) == F.col("tree") + 1).drop("together")
    return members.select("content", "tree", "key").join(first, ["tree", "key"])


def _links(documents: DataFrame, texts: DataFrame, forest: Forest) -> DataFrame:
    """content, links and first (a text of the same class) from exact comparisons of texts that share a path."""
    places = _meetings(texts, forest).groupBy("content").agg(F.collect_list(F.struct("tree", "key", "blocks")).alias("places"))
    chosen = _keyed(documents.select("doc_id", "text")).join(texts.drop("size").join(places, "content"), "_row")

    def sets(found: list[str]) -> list[list[bytes]]:
        return [[shingles(WORD.findall(text), forest.words).tobytes() for text in found]]

    runs = map_columns(chosen, ["text"], "runs binary", sets, keep=["content", "copies", "keys", "places"])
    runs = runs.select("content", "copies", "keys", "runs", F.inline("places")).withColumn("block", F.pmod(F.xxhash64("content"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = runs.withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    earlier = F.slice("keys", F.lit(1), F.col("tree")).alias("earlier")
    gathered = dealt.groupBy("tree", "key", "low", "high").agg(F.collect_list(F.struct("content", "copies", "block", earlier, "runs")).alias("texts"))

    def compare(groups: list[list[dict]], low: list[int], high: list[int]) -> list[list[list[dict]]]:
        made = []
        for group, *pair in zip(groups, low, high, strict=True):
            group = list({t["content"]: t for t in group}.values())  # a repeated row comes more than once
            found = [np.frombuffer(t["runs"], dtype=np.uint64) for t in group]
            before = np.array([t["earlier"] for t in group], dtype=np.int64).reshape(len(group), -1)
            links, firsts = compare_blocks(found, [t["copies"] for t in group], before, [t["block"] for t in group], tuple(pair), forest.similarity)
            made.append([{"content": t["content"], "links": n, "first": group[k]["content"]} for t, n, k in zip(group, links, firsts, strict=True) if n])
        return [made]

    made = "found array<struct<content:binary, links:long, first:binary>>"
    return map_columns(gathered, ["texts", "low", "high"], made, compare).select(F.inline("found"))


def _classified(documents: DataFrame, forest: Forest) -> tuple[DataFrame, DataFrame]:
    """The rows of ``_contents``, and content, class_row and n_links of every distinct text."""
    rows = materialize(_contents(documents, forest))
    distinct = rows.filter("size > 0").groupBy("content")
    texts = materialize(distinct.agg(F.min("_row").alias("_row"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("keys").alias("keys")))
    links = materialize(_links(documents, texts, forest))
    classes = connected_components(links.select(F.col("content").alias("a"), F.col("first").alias("b")))
    joined = (
        texts.select("content", "_row", "copies")
        .join(links.groupBy("content").agg(F.sum("links").alias("links")), "content", "left")
        .join(classes.select(F.col("node").alias("content"), "root"), "content", "left")
        .withColumn("root", F.coalesce("root", "content"))
    )
    firsts = joined.groupBy("root").agg(F.min("_row").alias("class_row"))
    return rows, joined.join(firsts, "root").select("content", "class_row", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def similar_documents(documents: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """One row per row of ``documents``: doc_id, class_id and n_links.

    ``n_links`` counts the other documents that are alike, equal ones
    included.  Documents joined by links, directly or through others, form a
    class, named by its smallest doc_id (null if none has one).  Texts are
    alike by their words, so white space does not matter.  A text of fewer
    than five words is a single run.  A text without words is like no other.
    """
    rows, classes = _classified(documents, forest)
    named = classes.withColumn("class_id", F.when(F.col("class_row.id") < NO_ID, F.col("class_row.id")))
    return rows.join(named, "content", "left").select(
        "doc_id", F.when(F.col("size") > 0, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def drop_near_duplicates(documents: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """``documents`` with one row of each class, that of the smallest doc_id, and every row without words."""
    _, classes = _classified(documents, forest)
    kept = classes.select(F.col("class_row").alias("_row")).distinct()
    place = F.row_number().over(Window.partitionBy("_row").orderBy("doc_id"))  # the same row may stand there more than once
    worded = _keyed(documents).join(kept, "_row").withColumn("_place", place).filter("_place = 1")
    return worded.select(*documents.columns).unionByName(documents.filter(~F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))))
