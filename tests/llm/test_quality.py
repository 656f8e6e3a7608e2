import os
import random
import re
from collections import Counter

import numpy as np

from socwatch.llm import quality_rules as rules
from socwatch.llm import quality_trees as trees
from socwatch.llm import queries


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_plain_ones(documents):
    found = rules.assess_quality(documents).collect()
    want = Counter((r["doc_id"], *plain_counts(r["text"])) for r in documents.collect())
    assert Counter(tuple(r)[:6] for r in found) == want
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_distance_is_jensen_shannon():
    p, even = np.array([[2.0, 0.0], [3.0, 3.0]]), np.array([[0.5, 0.5]])
    assert np.allclose(rules.distances(p, even), [np.sqrt(np.log2(4 / 3) / 2 + np.log2(2 / 3) / 4 + 1 / 4), 0])
    assert np.allclose(rules.distances(p[:1], np.array([[0.0, 1.0]])), 1)


def test_good_documents_stay_and_junk_goes(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = queries.document_quality(spark, folder).join(labels, "doc_id").filter("not base_failed").toPandas()
    assert found[found.quality == 1].kept.mean() > 0.995
    assert found[found.quality == 0].kept.mean() < 0.1


def made_up_text(seed, common, letters, words=300):
    """Made-up text of a language: a third common words, the others invented from its letters."""
    chance = random.Random(seed)
    return " ".join(chance.choice(common) if common and chance.random() < 0.35 else "".join(chance.choices(letters, k=chance.randint(3, 9))) for _ in range(words)) + "."


def test_every_language_is_held_against_its_own_words(spark):
    latin, cyrillic = "abcdefghijklmnoprstuwyz", "абвгдежзиклмнопрстуфхцчшыя"
    english, polish = "the of and to in is was that for it".split(), "i w na nie się z do jest że to".split()
    russian, arabic = "и в не на что он я с как это".split(), "في من على أن إلى".split()
    rows = [(n, made_up_text(n, english, latin), "en") for n in range(100)]
    rows += [(100 + n, made_up_text(n, polish, latin), "pl") for n in range(40)]
    rows += [(200 + n, made_up_text(n, russian, cyrillic), "ru") for n in range(3)]  # too few for a reference
    rows += [(300, made_up_text(1, arabic, "ابتثجحخدذرزسشصضطظعغ"), "ar"), (301, made_up_text(2, polish, latin), None)]
    rows += [(400, made_up_text(3, [], latin), "en"), (401, made_up_text(4, [], latin), "pl"), (402, made_up_text(5, russian, "0123456789#%"), "ru")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in rules.assess_quality(documents).filter("not kept").collect()} == {400, 401, 402}
    assert rules.keep_good(documents).count() == len(rows) - 3


def test_rules_keep_all_columns(documents, no_documents):
    kept = rules.keep_good(documents)
    assert kept.schema == documents.schema
    assert 10 < kept.count() < documents.count()
    assert rules.keep_good(no_documents).count() == 0


def test_held_out_labels_are_predicted(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = queries.quality_scores(spark, folder).join(labels, "doc_id").filter("held_out").toPandas()
    assert (found.predicted == found.quality).mean() > 0.98
    assert found.score.between(0, 1).all()


def test_scores_of_odd_rows(spark, documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (1, 1), (25, 0), (None, 1), (2, None), (900, 1)], "doc_id long, quality int")
    learned = trees.learn_quality(documents, labels)
    assert trees.score_quality(documents, learned).filter("score between 0 and 1").count() == documents.count()
    none = trees.learn_quality(no_documents, labels)
    assert {r["score"] for r in trees.score_quality(documents, none).collect()} == {0.5}


def test_first_split_is_the_best_of_all_and_trees_are_walked_alike():
    chance = np.random.default_rng(6)
    rows = chance.normal(size=(300, len(trees.STATISTICS)))
    labels = (rows[:, 4] + 0.5 * rows[:, 9] > 0.3).astype(float)
    how = trees.Boosting(trees=5, depth=3, bins=8)
    grown = trees.grow(rows, labels, how)
    share = (labels.sum() + 0.5) / (len(labels) + 1)

    def worth(some):
        return (labels[some] - share).sum() ** 2 / (some.sum() * share * (1 - share) + how.smoothing)

    cuts = [(worth(rows[:, c] > x) + worth(rows[:, c] <= x), c, x) for c in range(rows.shape[1]) for x in np.quantile(rows[:, c], np.arange(1, 8) / 8)]
    assert (grown.split[0, 0], grown.above[0, 0]) == max(cuts)[1:]

    def walk(tree, row, node=0):
        inner = grown.split.shape[1]
        if node >= inner:
            return grown.value[tree, node - inner]
        return walk(tree, row, 2 * node + 1 + int(row[grown.split[tree, node]] > grown.above[tree, node]))

    plain = [1 / (1 + np.exp(-grown.base - sum(walk(t, row) for t in range(how.trees)))) for row in rows]
    assert np.allclose(grown.score(rows), plain)
