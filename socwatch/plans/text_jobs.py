"""The word-count job over uploaded maintenance and shift notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from socwatch.operators import text
from socwatch.runtime import read_table


def note_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.body_lines(read_table(spark, tables_dir, "note_files").select("file_id", "body"))


def note_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokens(note_lines(spark, tables_dir))


def text_line_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return note_lines(spark, tables_dir)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return note_tokens(spark, tables_dir).select("file_id", "line_no", "pos", "word")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.word_count(note_tokens(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.top_words(text.word_count(note_tokens(spark, tables_dir)), 100)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.approx_frequent(note_tokens(spark, tables_dir), 0.001, 0.0001)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.approx_distinct(note_tokens(spark, tables_dir))
