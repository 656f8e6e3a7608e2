"""Quality classifier: gradient-boosted trees over statistics of a document.

Statistics are cut into a few dozen bins, so finding the best split of a node
takes one histogram per statistic.  Trees are complete and stored as flat
arrays: the children of node ``i`` are ``2i + 1`` and ``2i + 2``.  Scoring
walks all documents and all trees down one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socwatch.llm.text_stats import CLASSES, class_counts, repeated_lines, repeated_window_words
from socwatch.llm.texts import WORD, map_columns

STATISTICS = (
    *(f"share of {name}" for name in CLASSES),
    "words (log)", "mean word length", "distinct words", "repeated words", "repeated lines", "words that end in a mark", "capital words",
)


@dataclass(frozen=True)
class Boosting:
    """How the trees are grown.  ``max_rows`` bounds the labelled documents that the driver learns from."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    rate: float = 0.15
    smoothing: float = 1.0
    max_rows: int = 20_000


def statistics(text: str) -> list[float]:
    """The STATISTICS of one text; all 0 where it has no word."""
    words = WORD.findall(text)
    if not words:
        return [0.0] * len(STATISTICS)
    n, ends = len(words), text.count(". ") + text.count(", ") + text.count(".\n")
    return [
        *(class_counts(text) / len(text)),
        np.log(n), len(text) / n, len(set(words)) / n, repeated_window_words(words) / n,
        repeated_lines(text) / (text.count("\n") + 1), ends / n, sum(map(str.isupper, words)) / n,
    ]


@dataclass(frozen=True)
class Trees:
    """Flattened trees: ``split`` (statistic) and ``above`` (threshold) per inner node, ``value`` per leaf."""

    base: float
    split: np.ndarray
    above: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance (0 to 1) of label 1 for each row of statistics."""
        trees, inner = self.split.shape
        node, tree, row = np.zeros((len(rows), trees), dtype=np.int64), np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (rows[row, self.split[tree, node]] > self.above[tree, node])
        return 1 / (1 + np.exp(-self.base - self.value[tree, node - inner].sum(axis=1)))


def grow(rows: np.ndarray, labels: np.ndarray, how: Boosting = Boosting()) -> Trees:
    """Fit trees to labels 0 and 1 by their log loss.  Without rows every score is 0.5."""
    inner, columns = 2**how.depth - 1, len(STATISTICS)
    split, above = np.zeros((how.trees, inner), dtype=np.int64), np.full((how.trees, inner), np.inf)
    value = np.zeros((how.trees, inner + 1))
    if not len(rows):
        return Trees(0.0, split, above, value)
    edges = np.quantile(rows, np.linspace(0, 1, how.bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, c], rows[:, c]) for c in range(columns)], axis=1)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(rows), base)
    cells = binned + np.arange(columns) * how.bins
    for t in range(how.trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(how.depth):
            first, wide = 2**level - 1, 2**level
            at = ((node - first)[:, None] * columns * how.bins + cells).ravel()
            left = [
                np.bincount(at, weights=np.repeat(w, columns), minlength=wide * columns * how.bins).reshape(wide, columns, how.bins).cumsum(axis=2)
                for w in (slope, bend)
            ]
            every = [x[:, :, -1:] for x in left]
            gain = sum(g**2 / (h + how.smoothing) for g, h in (left, (every[0] - left[0], every[1] - left[1])))
            gain = (gain - every[0] ** 2 / (every[1] + how.smoothing))[:, :, :-1].reshape(wide, -1)
            best = gain.argmax(axis=1)
            for k in np.flatnonzero(gain.max(axis=1) > 1e-6):
                column, cut = divmod(int(best[k]), how.bins - 1)
                split[t, first + k], above[t, first + k] = column, edges[cut, column]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), split[t, node]] > above[t, node])
        leaf = node - inner
        sums = [np.bincount(leaf, weights=w, minlength=inner + 1) for w in (slope, bend)]
        value[t] = how.rate * sums[0] / (sums[1] + how.smoothing)
        total += value[t][leaf]
    return Trees(base, split, above, value)


def learn_quality(documents: DataFrame, labels: DataFrame, how: Boosting = Boosting()) -> Trees:
    """Learn from ``labels`` (doc_id, quality) and the texts they belong to.

    At most ``max_rows`` labels are used, chosen by a hash of the id; rows with
    a null id or quality are left out.
    """
    known = labels.select("doc_id", "quality").dropna().dropDuplicates()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(how.max_rows)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # max_rows ids at most
    rows = map_columns(labelled, ["text"], "found array<double>", lambda texts: [list(map(statistics, texts))], keep=["doc_id", "quality"])
    sample = rows.orderBy(F.xxhash64("doc_id"), "found", "quality").limit(how.max_rows).collect()
    found = np.array([row["found"] for row in sample], dtype=float).reshape(-1, len(STATISTICS))
    return grow(found, np.array([row["quality"] for row in sample], dtype=float), how)


def score_quality(documents: DataFrame, trees: Trees) -> DataFrame:
    """doc_id and score of every row of ``documents``; a null text counts as empty and gets a score too."""
    return map_columns(documents, ["text"], "score double", lambda texts: [trees.score(np.array(list(map(statistics, texts))))], keep=["doc_id"])
