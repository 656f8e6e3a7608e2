import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, fingerprint int, score string, quota string"


def prose(seed: int, words: int) -> str:
    """Made-up text of common and invented words."""
    chance = random.Random(seed)
    known = ["the", "of", "and", "to", "in", "is", "was"] + ["".join(chance.choices("abcdefghilmnorstu", k=chance.randint(3, 9))) for _ in range(200)]
    return " ".join(chance.choices(known, k=words)).capitalize() + "."


@pytest.fixture(scope="session")
def documents(spark):
    """Small documents with nulls, empty, repeated and long texts, and columns whose names operators add."""
    texts = [prose(n, 60 + 10 * n) for n in range(20)]
    texts += [texts[3], texts[3] + " One more.", texts[4], "", None, "  \n\t ", "word", "déjà vu ☃ 𝄞", prose(99, 5000), "a" * 3000, "no no " * 300]
    rows = [(n, t, "en" if n % 3 else None, f"s{n % 4}" if n % 5 else None, len(t or ""), "x", 1, None, "y") for n, t in enumerate(texts)]
    rows += [rows[2], rows[2], (None, texts[5], None, None, None, None, None, None, None), (7, "another text of id seven", "en", "s1", 24, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
