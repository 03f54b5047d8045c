"""Long fields and trailing line breaks in raw text."""

from __future__ import annotations

from pyspark.sql import functions as F

from txn_analytics.functions import csvline, parsing


def test_long_quoted_field_is_split(spark):
    long = "x" * 100_000
    line = spark.createDataFrame([(f'a,"{long}""{long}",',)], "line string")
    fields = line.select(csvline.raw_fields(F.col("line")).alias("f")).first()["f"]
    assert [len(f) for f in fields] == [1, 200_004, 0]


def test_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("a\r\r",), ("a\r\n",), ("a\r",)], "line string")
    assert [r[0] for r in lines.select(csvline.strip_cr(F.col("line"))).collect()] == ["a\r", "a\r\n", "a"]


def test_text_ending_in_a_line_break_is_not_a_value(spark):
    rows = spark.createDataFrame([("1.00\n", "2025-01-01T00:00:00\n")], "amount string, at string")
    assert tuple(rows.select(parsing.parse_amount(F.col("amount")), parsing.parse_timestamp(F.col("at"))).first()) == (None, None)
