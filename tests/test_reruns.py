"""Jobs that build on stored tables see rows added since their last run."""

import os

import pytest
from pyspark.sql import functions as F

from socwatch.functions import fields

ADDED = "99999999"


def test_line_ends_are_not_part_of_numbers(spark):
    texts = spark.createDataFrame([("35",), ("35\r",), ("7:25:13",), ("7:25:13\r",), ("7:25:13 ",)], "t string")
    matched = texts.select(*(F.regexp_like("t", F.lit(p)) for p in (fields.INTEGER_PATTERN, fields.DECIMAL_PATTERN, fields.TIME_PATTERN)))
    assert [tuple(r) for r in matched.collect()] == [(True, True, False), (False, False, False), (False, False, True), (False, False, False), (False, False, False)]
