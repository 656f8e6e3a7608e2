"""Counts over one text that the quality rules and the quality classifier share."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count

import numpy as np

from socwatch.llm.texts import WORD

CLASSES = ("lower", "upper", "digit", "space", "line end", "sentence mark", "symbol", "other")
_SENTENCE_MARKS = ".,;:!?'\"()-¿¡«»…–—‘’“”、。，"
#: Characters from here on that have no entry of their own count as "other", whatever they are.
_LIMIT = 0x2100


def _class_of(code: int) -> int:
    c = chr(code)
    if c == "\n":
        return 4
    tests = (c.islower(), c.isupper(), c.isdigit(), c.isspace(), False, c in _SENTENCE_MARKS, not c.isalnum())
    return tests.index(True) if any(tests) else 7


_CLASS = np.array([_class_of(code) for code in range(_LIMIT)] + [7], dtype=np.uint8)


def count_characters(text: str, characters: str) -> int:
    return sum(map(text.count, characters))


def class_counts(text: str) -> np.ndarray:
    """Characters of each class in CLASSES."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.bincount(_CLASS[np.minimum(codes, _LIMIT)], minlength=len(CLASSES))


def repeated_window_words(words: list[str], width: int = 3) -> int:
    """Words that stand in a window of ``width`` words found twice or more in the text, first places included."""
    if len(words) <= width:
        return 0
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    windows = ids
    for k in range(1, width):
        _, windows = np.unique(windows[: len(ids) - k] * len(numbers) + ids[k:], return_inverse=True)
    found = np.bincount(windows)[windows] > 1
    inside = np.zeros(len(ids) + 1, dtype=np.int64)
    at = np.flatnonzero(found)
    np.add.at(inside, at, 1)
    np.add.at(inside, at + width, -1)
    return int(np.count_nonzero(np.cumsum(inside[:-1])))


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    seen = Counter(text.split("\n"))
    return sum(n - 1 for line, n in seen.items() if n > 1 and WORD.search(line))
