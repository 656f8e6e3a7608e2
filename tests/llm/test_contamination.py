import re
import time

import pytest

from socwatch.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, tests):
    """Compare every place of every document with every window."""
    windows = {}
    for item, text in tests:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    out = []
    for doc, text in documents:
        w, hit, items = words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= owners
        out.append((doc, len(w), len(hit), items))
    return out


LONG = "One two three, four five six; seven eight nine ten eleven TWELVE thirteen."
TESTS = [(1, LONG), (2, "short item"), (3, "word"), (4, LONG), (5, None), (6, " ., "), (None, "no id here"), (7, "four five six seven eight nine ten eleven twelve thirteen fourteen"), (2, "another text of id two"), (8, "Ñandú 12 ☃")]
TEXTS = [
    LONG, LONG.upper() * 3, "one two three four five six seven eight nine nine ten", "a short-item, and a short", "a short", "Word", "item word", None, "", "  \n", "no id here",
    "zero " + " ".join(LONG.split()[:10]) + " other " + " ".join(LONG.split()[3:]), "x " * 5000 + LONG, "four five six seven eight nine ten eleven twelve thirteen fourteen", "ñandú 12 ☃", "Ñandú 12 ☃.",
]


@pytest.mark.parametrize("block", [1 << 22, 60])
def test_hits_equal_those_of_all_comparisons(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK", block)
    rows = [*enumerate(TEXTS), (3, LONG), (None, "word"), (0, LONG)]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, items string").repartition(3)
    tests = spark.createDataFrame(TESTS, "item_id long, text string")
    found = contamination.find_contamination(documents, tests).collect()
    key = lambda r: (str(r[0]), r[1:3], sorted(map(str, r[3])))
    assert sorted(map(key, found)) == sorted(map(key, brute_force(rows, TESTS)))
    assert all(sum(p.end - p.start for p in r.passages) == r.n_hit for r in found)
    clean = contamination.drop_contaminated(documents, tests)
    assert clean.columns == documents.columns
    assert sorted(map(str, clean.collect())) == sorted(str(r) for r in documents.collect() if not brute_force([(0, r.text)], TESTS)[0][2])


def test_odd_tables(spark, documents, no_documents):
    tests = spark.createDataFrame(TESTS, "item_id long, text string")
    assert contamination.find_contamination(documents, tests).count() == documents.count()
    assert contamination.find_contamination(no_documents, tests).count() == 0
    untested = contamination.find_contamination(documents, tests.limit(0)).toPandas()
    assert len(untested) == documents.count() and (untested.n_hit == 0).all() and (untested.n_words > 0).any()


def test_many_repeats_take_linear_time():
    tests = contamination.Tests.of([1, 2], ["a a a a a a a a a a a a", "b"])
    words, _ = contamination.words_of(["a " * 300_000 + "b"])
    begin = time.monotonic()
    places, _ = contamination.matches(words, tests)
    assert len(places) == 300_000 - 9 + 1 and time.monotonic() - begin < 30
