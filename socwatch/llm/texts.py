"""Applying Python code to whole texts, batch by batch, with bounded memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A word is a longest run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Cap the bytes of an Arrow batch, so a run of very long texts does not fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_columns(
    df: DataFrame, inputs: Sequence[str], made: str, compute: Callable[..., Sequence[Sequence]], keep: Sequence[str] = ()
) -> DataFrame:
    """The columns ``keep`` as they are, followed by the columns ``made`` (a schema string).

    ``compute`` gets one list per input column, where a null text is the
    empty text, and returns one list per made column.  Columns of ``df`` that
    are neither kept nor inputs are not read.
    """
    bound_batches(df.sparkSession)
    n = len(keep)
    schema = StructType([df.schema[c] for c in keep] + StructType.fromDDL(made).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = [["" if x is None else x for x in c.to_pylist()] for c in batch.columns[n:]]
                columns = [pa.array(x, type=t) for x, t in zip(compute(*texts), arrow.types[n:], strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:n], *columns], schema=arrow)

    picked = [df[c] for c in keep] + [F.col(c).alias(f"_input{i}") for i, c in enumerate(inputs)]
    return df.select(*picked).mapInArrow(run, schema)


def filter_rows(df: DataFrame, inputs: Sequence[str], keep: Callable[..., Sequence[bool]]) -> DataFrame:
    """The rows of ``df`` whose texts in ``inputs`` (null: empty) pass ``keep``, with all their columns."""
    bound_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = [["" if x is None else x for x in batch[c].to_pylist()] for c in inputs]
                yield batch.filter(pa.array(keep(*texts), pa.bool_()))

    return df.mapInArrow(run, df.schema)
