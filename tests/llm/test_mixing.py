import heapq
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from socwatch.llm import mixing


def plain_targets(sizes, weights=(1, 2, 3)):
    """Share by weight, stop sources at three times their size, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, left, free = {}, sum(sizes.values()), set(sizes)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in full} if full else {s: level * weight[s] for s in free}
        left -= sum(3 * sizes[s] for s in full)
        free = free - full if full else set()
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, None: 3, "é": 40, "z": 0}, {"only": 7}, {"a": 0, "b": 0}, {f"s{n}": n * n for n in range(30)}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(plain_targets(sizes))


@pytest.mark.parametrize("blocks", [0, 1, 3, 10, 1000])
def test_blocks_go_to_the_highest_quotients(spark, blocks):
    shares = {"a": 50, "b": 30, "c": 9, "d": 1, "e": 1, "f": 0}
    seats, heap = defaultdict(int), [(-share, name) for name, share in shares.items() if share]
    for _ in range(blocks):
        _, name = heapq.heappop(heap)
        seats[name] += 1
        heapq.heappush(heap, (-shares[name] / (2 * seats[name] + 1), name))
    rows = spark.createDataFrame([(0, n, s, blocks) for n, s in shares.items()], "g int, name string, share long, blocks long")
    got = {r["name"]: r["quota"] for r in mixing.apportion(rows, ["g"], "name", "share", "blocks").collect()}
    assert got == {name: seats[name] for name in shares}


def test_mix_comes_near_its_targets_and_repeats(documents):
    first = mixing.mix(documents)
    assert set(documents.columns) | set(mixing.ADDED) == set(first.columns)
    assert first.count() == documents.count() and first.filter("taken > 3 * size").count() == 0
    sums = first.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum("size").alias("own")).collect()
    assert all(abs(r["taken"] - r["target"]) < 2 * mixing.BLOCK_WORDS and r["size"] == r["own"] for r in sums)
    again = mixing.mix(documents.repartition(5))
    columns = ["doc_id", "size", "taken"]
    assert sorted(map(repr, first.select(columns).collect())) == sorted(map(repr, again.select(columns).collect()))


def test_mixed_texts_are_whole_and_come_near_the_words_taken(documents, no_documents):
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns
    rows = mixed.collect()
    assert {(r["doc_id"], r["text"]) for r in rows} <= {(r["doc_id"], r["text"]) for r in documents.collect()}
    words, taken, half = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        words[r["source"]] += len(re.findall(mixing.WORD_PATTERN, r["text"]))
    for r in mixing.mix(documents).select("source", "size", "taken").collect():
        taken[r["source"]] += r["taken"]
        if r["size"] and r["taken"] % r["size"]:
            half[r["source"]] = max(half[r["source"]], r["size"] / 2)
    assert any(half.values()) and all(abs(words[s] - taken[s]) <= half[s] for s in taken)
    assert mixed.filter("length(text) != n_chars").count() == 0
    assert mixed.filter("size is not null and size != 'x'").count() == 0
    assert mixing.mixed_documents(no_documents).count() == 0
