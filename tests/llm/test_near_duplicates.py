from collections import Counter

import numpy as np
import pytest

from socwatch.llm import components
from socwatch.llm import near_duplicates as nd


def plain_classes(rows):
    """doc_id, smallest doc_id of the class and number of links, from all pairs."""
    sets = []
    for row in rows:
        words = (row["text"] or "").split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    out = Counter()
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            todo = [j for k in todo for j in links[k] if j not in seen]
            seen |= set(todo)
        ids = [rows[j]["doc_id"] for j in seen if rows[j]["doc_id"] is not None]
        out[row["doc_id"], min(ids, default=None), len(links[i])] += 1
    return out


@pytest.mark.parametrize("block", [nd.BLOCK_SHINGLES, 600])
def test_classes_equal_those_of_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    assert Counter(map(tuple, nd.similar_documents(documents).collect())) == plain_classes(documents.collect())


def test_classes_of_stored_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert Counter(map(tuple, nd.similar_documents(documents).collect())) == plain_classes(documents.collect())


def test_texts_with_a_common_template_are_not_all_compared(spark):
    chance = np.random.default_rng(4)
    template = " ".join(f"t{k}" for k in range(60))
    rows = [(k, template + " " + " ".join(f"w{w}" for w in chance.integers(0, 10**6, 40))) for k in range(400)]
    rows += [(400 + k, rows[k][1] + " end") for k in range(0, 400, 50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, nd.similar_documents(documents).collect())) == plain_classes(documents.collect())
    texts = nd._contents(documents, nd.Forest())
    met = [r["count"] for r in nd._meetings(texts, nd.Forest()).groupBy("tree", "key").count().collect()]
    assert sum(n * (n - 1) for n in met) < 0.3 * len(rows) ** 2


def test_one_document_of_each_class_stays(documents, no_documents):
    kept = nd.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    worded = [r for r in documents.collect() if (r["text"] or "").split()]
    classes = {key[1] for key in plain_classes(worded)}
    # id 7 names two texts that are not alike, so it stays twice
    assert Counter(r["doc_id"] for r in kept.collect() if (r["text"] or "").split()) == Counter(classes) + Counter({7: 1})
    assert kept.count() == len(classes) + 1 + documents.count() - len(worded)
    assert nd.drop_near_duplicates(no_documents).count() == 0


def test_prefixes_are_cut_until_recall_is_met():
    depth = nd.Forest().depth()
    assert (1 - 0.8**depth) ** 20 <= 0.001 < (1 - 0.8 ** (depth + 1)) ** 20


@pytest.mark.parametrize("busy", [0, 20, 1000])
def test_components(spark, monkeypatch, busy):
    monkeypatch.setattr(components, "BUSY", busy)
    chance = np.random.default_rng(2)
    links = [(int(a), int(b)) for a, b in chance.integers(0, 150, (90, 2))] + [(k, k + 1) for k in range(200, 260)]
    links += [(300, k) for k in range(301, 350)] + [(k, 450) for k in range(400, 450)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    alone = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: r for n, r in root.items() if n not in alone}
