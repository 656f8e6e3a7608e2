import random
from collections import Counter

import pytest

from socwatch.llm import repeated_passages as rp


def plain_removal(rows):
    """Look every string of 100 bytes up among all of them."""
    rows = [(row, (text or "").encode()) for row, text in rows]
    first = {}
    for row, data in rows:
        for at in range(len(data) - 99):
            here = (row is None, row or 0, at)
            first[data[at : at + 100]] = min(here, first.get(data[at : at + 100], here))
    out = Counter()
    for row, data in rows:
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if first[data[at : at + 100]] < (row is None, row or 0, at):
                gone[at : at + 100] = b"\1" * 100
        out[row, len(data), sum(gone), (b"\0" + gone).count(b"\0\1"), bytes(c for c, g in zip(data, gone, strict=True) if not g)] += 1
    return out


def removed(documents):
    return Counter((*row[:4], bytes(row[4])) for row in rp.remove_repeats(documents).collect())


@pytest.mark.parametrize("partitions", [1, 6])
def test_equals_plain_removal(spark, monkeypatch, partitions):
    chance = random.Random(partitions)
    words = ["ab", "cd", "the", "é", "zzz", "\0"]
    def text(n):
        return " ".join(chance.choices(words, k=n))

    passages = [text(n) for n in (33, 40, 60, 120)]
    rows = [(3 * k, "".join(chance.choice(passages) if chance.random() < 0.4 else text(chance.randint(0, 60)) for _ in range(chance.randint(0, 4)))) for k in range(250)]
    rows += [(1, "a" * 700), (2, "ab" * 300), (4, "ab" * 90), (5, None), (None, passages[3]), rows[7], (8, "q" + passages[2] + "q")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    assert removed(documents) == plain_removal(rows)


def test_odd_documents(documents, no_documents):
    once = documents.filter("doc_id != 7")
    assert removed(once) == plain_removal([(r["doc_id"], r["text"]) for r in once.collect()])
    assert rp.remove_repeats(no_documents).count() == 0


def test_merge_gives_sorted_suffixes_and_what_they_share():
    chance = random.Random(5)
    suffixes = sorted(bytes(chance.choices(b"ab", k=8)).ljust(rp.WIDTH, b"x") for _ in range(300))
    runs = [sorted(chance.sample(suffixes, n)) for n in (1, 40, 90, 7, 60)]
    streams, before = [iter(run) for run in runs], b""
    merged = []
    for run, shared in rp.merged([rp.front_coded(run) for run in runs]):
        suffix = next(streams[run])
        assert suffix[:shared] == before[:shared] and (shared == rp.WIDTH or suffix[shared : shared + 1] != before[shared : shared + 1])
        merged.append(suffix)
        before = suffix
    assert merged == sorted(s for run in runs for s in run)
    assert list(rp.merged([])) == []
