"""Text files as lines.

``text_lines`` reads files line by line with ``\\n`` as the only line
separator (so a ``\\r`` inside a line is kept and only a ``\\r`` right before
the ``\\n`` is dropped); the reader splits large files across tasks.  A file's
last line without an ending that itself ends in ``\\r`` loses that ``\\r``;
read such files whole with ``whole_files`` and
:func:`socwatch.operators.text.body_lines` when that matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socwatch.operators import text


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(path, line): one row per line of every file under ``path``."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.regexp_replace(F.col("value"), "\r\\z", "").alias("line"),
    )


def whole_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, body): one row per file, its whole text."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """(word, count) over every text file under ``path``."""
    return text.word_count(text.tokens(text_lines(spark, path)))
