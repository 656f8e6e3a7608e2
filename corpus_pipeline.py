"""A training corpus from raw documents: filter, deduplicate, hide secrets, mix and pack.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run``
writes every stage's result and hands it to the next, so a lost executor costs
one stage at most.

Rows with a null or empty text have no words, so the quality rules drop them.  Of
repeated rows and near copies one stays.  An empty table gives an empty result.
Columns beyond those of ``documents`` pass through all stages but packing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from socwatch.llm import mixing, near_duplicates, packing, quality_rules, secret_scan
from socwatch.llm.queries import vocabulary_file
from socwatch.runtime import checkpoint_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return secret_scan.hide_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack(packing.token_pieces(docs, vocabulary_file()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; results go to a new folder beside the session's checkpoints."""
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4()}")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
