"""Quality rules: how far a document's characters and words stray from those of its language.

Two histograms describe a document: its characters by class, and the share
of its words that are each of a language's commonest words.  References are
the same histograms over the whole corpus, one per language that it holds: the
median document's share of each class, which junk hardly moves, and the average
share of each word.  The words are the commonest of the language's documents.
A document is rejected when the Jensen-Shannon distance to the nearest
reference is too large.  Its words count only where its own language has a
reference, as it need not share words with any other.  Short documents have
unsteady histograms, so each distance counts only from a minimum length on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socwatch.llm.text_stats import CLASSES, class_counts, count_characters, repeated_lines, repeated_window_words
from socwatch.llm.texts import WORD, bound_batches, filter_rows, map_columns

#: So many of the commonest words describe a language.
COMMON_WORDS = 20
#: A language gets references from so many documents on; fewer do not tell which of its words are common.
LEAST_DOCUMENTS = 20
#: Letters, marks and apostrophes: what a common word consists of, unlike a table's bars or numbers.
_LETTERS = r"^[\p{L}\p{M}'’]+$"
#: Steps in which the shares of a character class are counted.
STEPS = 1000
_SYMBOLS = "#*$%&|<>"
_WHITE_SPACE = " \t\n\v\f\r"
#: Classes that letters fall into; their shares differ between scripts.
_LETTER_CLASSES = [CLASSES.index(name) for name in ("lower", "upper", "other")]


@dataclass(frozen=True)
class Limits:
    """Largest distances (0 to 1) that a document may have.

    Below ``steady_words`` words a single number or address moves the
    histograms, so such documents get the wider ``short_class_distance`` and
    are not judged by their words.
    """

    class_distance: float = 0.19
    short_class_distance: float = 0.23
    word_distance: float = 0.32
    steady_words: int = 120


class References(NamedTuple):
    """Histograms of each language in ``languages``; ``words`` has a column for each of ``vocabulary`` and one for all others."""

    languages: list[str]
    vocabulary: list[str]
    classes: np.ndarray
    words: np.ndarray


def word_places(vocabulary: list[str]) -> dict[str, int]:
    """The column of each word, written small or with a capital."""
    return {form: k for k, word in enumerate(vocabulary) for form in (word.capitalize(), word)}


def word_histogram(words: list[str], places: dict[str, int], size: int) -> np.ndarray:
    """Counts of the ``size`` words that have ``places``, then of all others."""
    seen, counts = Counter(words), np.zeros(size + 1)
    for form in places.keys() & seen.keys():
        counts[places[form]] += seen[form]
    counts[-1] = len(words) - counts.sum()
    return counts


def distances(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (root of the divergence in bits) of each histogram to its nearest reference.

    Where a histogram is 0, a reference adds its own share to the sum, so only
    the other places need logarithms.
    """
    nearest = np.ones(len(histograms))
    with np.errstate(divide="ignore", invalid="ignore"):
        shares = histograms / histograms.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(shares)
        p = shares[rows, columns]
        for reference in references:
            q = reference[columns]
            terms = p * np.log2(2 * p / (p + q)) + np.where(q > 0, q * np.log2(2 * q / (p + q)), 0) - q
            total = reference.sum() + np.bincount(rows, terms, minlength=len(shares))
            nearest = np.fmin(nearest, np.sqrt(np.maximum(total / 2, 0)))
    return nearest


def common_words(documents: DataFrame) -> dict[str, list[str]]:
    """The commonest words of each language with enough documents, in lower case."""
    sizes = documents.filter("lang != ''").groupBy("lang").count().filter(F.col("count") >= LEAST_DOCUMENTS)
    languages = [r["lang"] for r in sizes.select("lang").collect()]
    words = documents.filter(F.col("lang").isin(languages)).select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
    counted = words.groupBy("lang", "word").count().filter(F.col("word").rlike(_LETTERS))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    found: dict[str, list[str]] = {lang: [] for lang in sorted(languages)}
    for lang, word in counted.withColumn("place", place).filter(F.col("place") <= COMMON_WORDS).select("lang", "word").collect():
        found[lang].append(word)
    return found


def language_references(documents: DataFrame) -> References:
    """Class and word histograms of each language of the corpus, over all its documents.

    Tasks count how many documents have which share (in steps of a thousandth)
    of each class and add up word shares.  What reaches the driver is one row
    per language and counter, whatever the size of the corpus.
    """
    bound_batches(documents.sparkSession)
    common = common_words(documents)
    vocabulary = sorted({word for words in common.values() for word in words})
    places = word_places(vocabulary)
    classes, words_at = len(CLASSES), len(CLASSES) * (STEPS + 1)
    size = words_at + len(vocabulary) + 1

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros(size) for lang in common}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = WORD.findall(text or "") if lang in sums else ()
                if words:
                    shares = class_counts(text) / len(text)
                    sums[lang][np.arange(classes) * (STEPS + 1) + np.rint(shares * STEPS).astype(int)] += 1
                    sums[lang][words_at:] += word_histogram(words, places, len(vocabulary)) / len(words)
        rows = [{"lang": lang, "k": int(k), "total": own[k]} for lang, own in sums.items() for k in np.flatnonzero(own)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("lang", pa.string()), ("k", pa.int32()), ("total", pa.float64())]))

    summed = documents.select("lang", "text").mapInArrow(totals, "lang string, k int, total double").groupBy("lang", "k").agg(F.sum("total"))
    found: dict[str, np.ndarray] = {}
    for lang, k, total in summed.collect() if common else ():
        found.setdefault(lang, np.zeros(size))[k] = total
    by_class, by_word = np.zeros((len(found), classes)), np.zeros((len(found), len(vocabulary) + 1))
    for row, own in enumerate(found[lang] for lang in sorted(found)):
        below = np.cumsum(own[:words_at].reshape(classes, STEPS + 1), axis=1)
        by_class[row] = np.argmax(2 * below >= below[:, -1:], axis=1)
        by_word[row] = own[words_at:]
    return References(sorted(found), vocabulary, by_class / by_class.sum(axis=1, keepdims=True), by_word / by_word.sum(axis=1, keepdims=True))


class Rules:
    """The rules with the references of one corpus.

    A language whose listed words are so rare that a text without any of them
    would pass has no say on words.
    """

    def __init__(self, references: References, limits: Limits = Limits()):
        self.references, self.limits = references, limits
        self.places = word_places(references.vocabulary)
        without = np.eye(len(references.vocabulary) + 1)[-1:]
        telling = [distances(without, own[None])[0] > limits.word_distance for own in references.words]
        self.word_references = references.words[np.array(telling, dtype=bool)]
        self.known = frozenset(references.languages)
        self.judged = frozenset(lang for lang, tells in zip(references.languages, telling, strict=True) if tells)

    def class_distances(self, histograms: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Distances by character class; all letters are one class where a document's language, and so its script, is not known."""

        def joined(x: np.ndarray) -> np.ndarray:
            return np.column_stack([x[:, _LETTER_CLASSES].sum(axis=1), np.delete(x, _LETTER_CLASSES, axis=1)])

        references = self.references.classes
        return np.where(known, distances(histograms, references), distances(joined(histograms), joined(references)))

    def assess(self, texts: list[str], languages: list[str]) -> tuple[list, ...]:
        """Per text: words, word characters, symbols, repeated lines, repeated words, base_failed, the two distances, kept."""
        counts, classes, common = [], [], []
        for text in texts:
            words = WORD.findall(text)
            word_chars = len(text) - count_characters(text, _WHITE_SPACE)
            counts.append((len(words), word_chars, count_characters(text, _SYMBOLS), repeated_lines(text), repeated_window_words(words)))
            classes.append(class_counts(text))
            common.append(word_histogram(words, self.places, len(self.references.vocabulary)))
        n_words, word_chars, symbols, lines, repeated = np.array(counts, dtype=np.int64).T
        by_class = self.class_distances(np.array(classes, dtype=float), np.array([lang in self.known for lang in languages]))
        by_word = distances(np.array(common), self.word_references)
        failed = (n_words < 50) | (100 * repeated > 50 * n_words)
        steady = n_words >= self.limits.steady_words
        strays = by_class > np.where(steady, self.limits.class_distance, self.limits.short_class_distance)
        strays |= steady & (by_word > self.limits.word_distance) & np.array([lang in self.judged for lang in languages])
        strays &= len(self.references.languages) > 0
        return n_words, word_chars, symbols, lines, repeated, failed, by_class, by_word, ~(failed | strays)


def assess_quality(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text, lang) with its counts, distances and verdict.

    A null or empty text has no words and fails.  Where no language has enough
    documents for a reference, only the base rules decide.  A document that
    declares no language, or a rare one, is not judged by its words.
    """
    rules = Rules(language_references(documents), limits)
    made = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, class_distance double, word_distance double, kept boolean"
    return map_columns(documents, ["text", "lang"], made, rules.assess, keep=["doc_id"])


def keep_good(documents: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, with all their columns."""
    rules = Rules(language_references(documents), limits)
    return filter_rows(documents, ["text", "lang"], lambda *columns: rules.assess(*columns)[-1])
