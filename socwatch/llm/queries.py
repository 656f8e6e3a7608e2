"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socwatch.llm import contamination, license_scan, mixing, near_duplicates, packing, phrases, quality_rules, quality_trees, repeated_passages, secret_scan, token_alignment
from socwatch.runtime import read_table


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances to the nearest language reference and verdict of every document."""
    return quality_rules.assess_quality(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels.

    Documents whose id has CRC-32 2 (mod 4) are held out, so labels there can
    measure the scores.
    """
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    trees = quality_trees.learn_quality(documents, labels.filter(~held_out))
    scored = quality_trees.score_quality(documents, trees)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")).select("doc_id", *mixing.ADDED)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every tokenized document in sequences of 1024 tokens."""
    return packing.pack(packing.token_pieces(read_table(spark, tables_dir, "documents"), vocabulary_file()))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return near_duplicates.similar_documents(read_table(spark, tables_dir, "documents"))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "model")
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier in the corpus."""
    left = repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), vocabulary_file(), os.path.join(folder, "piece_bpe_32k.model"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items, and which items."""
    found = contamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
