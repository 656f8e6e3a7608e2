import random
import re
from collections import Counter, defaultdict

import pytest

from socwatch.llm import phrases


def brute_force(rows, least, top, covered=80):
    """Count every phrase of every text, then score and rank in plain Python."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, 5):
                counts[lang].update(tuple(own[k : k + size]) for k in range(len(own) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        kept = []
        for p, a in found.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = [n for q, n in found.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if all(100 * n < covered * a for n in inside):
                kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n, p.decode(), -a, left, right, words[lang], -score) for n, (score, a, p, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def texts(seed):
    """Made-up texts in which some phrases recur, with odd separators."""
    chance = random.Random(seed)
    stock = ["the", "of", "New York", "United  States of\tAmerica", "in spite of", "a", "b", "ß", "☃ 𝄞", "'quoted'", "as well as"]
    rows = [("".join(chance.choice(stock) + chance.choice([" ", " ", " ", ", ", ".\n", " ", "  "]) for _ in range(chance.randint(0, 40))), chance.choice(["en", "de", None, "und"])) for _ in range(150)]
    return [*rows, (None, "en"), ("", None), rows[0], rows[0], ("no " * 3000, "en")]


@pytest.mark.parametrize(("sample", "top"), [(0.1, 2000), (0.0, 7), (1.0, 2000)])
def test_phrases_equal_those_of_full_counts(spark, sample, top):
    rows = texts(4)
    documents = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, n string").repartition(3)
    found = phrases.collocations(documents, least=5, top=top, sample=sample)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5, top)


def test_odd_tables(documents, no_documents):
    assert phrases.collocations(no_documents).count() == 0
    rows = [(r.text, r.lang) for r in documents.collect()]
    assert sorted(map(tuple, phrases.collocations(documents, least=3).collect())) == brute_force(rows, 3, 2000)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    huge = 9 * 10**15
    counted = spark.createDataFrame([("en", 0, "", huge * 3), ("en", 1, "a", huge), ("en", 1, "b", huge + 1), ("en", 2, "a b", huge - 1)], "lang string, size int, phrase string, n long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: counted)
    assert phrases.collocations(counted).first()["score"] == 2_000_000 * (huge - 1) // (2 * huge + 1)
