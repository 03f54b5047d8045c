"""Typing and checking of raw feed rows, and feed reports, against reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.conftest import DATA_DIR
from tests.oracle import assert_matches
from txn_analytics.operators import validation as v

CASES = [
    (v.run_conform_transactions, v.CONFORM_TRANSACTIONS_SQL),
    (v.run_check_feed_rows, v.FEED_VIOLATIONS_SQL),
    (v.run_feed_repeat_report, v.FEED_REPEAT_REPORT_SQL),
    (v.run_feed_lateness_report, v.FEED_LATENESS_REPORT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, scale):
    root = os.path.join(DATA_DIR, scale)
    assert_matches(run(spark, root), sql, root)


def test_typing_edge_cases(spark):
    # Made-up raw feed rows covering each typing rule.
    rows = [
        (1, "2024-02-29T23:59:59", "12.5", "TRUE"),
        (2, "2025-02-29 10:00:00", "-0.01", "0"),
        (3, "2025-01-01T24:00:00", "1,50", "yes"),
        (4, "01/02/2025 10:00", "9999999999.99", "False"),
        (5, "2025-01-01T00:00:60", "10000000000", "1"),
        (6, "", "abc", ""),
    ]
    schema = "feed_offset long, timestamp string, amount string, is_fraud string"
    raw = spark.createDataFrame(rows, schema)
    for c in ["transaction_id", "card_id", "currency", "merchant", "category", "country", "city"]:
        raw = raw.withColumn(c, raw["timestamp"].substr(0, 0))
    got = {r.feed_offset: r for r in v.conform_transactions(raw).collect()}
    assert str(got[1].timestamp) == "2024-02-29 23:59:59" and str(got[1].amount) == "12.50" and got[1].is_fraud is True
    assert got[2].timestamp is None and str(got[2].amount) == "-0.01" and got[2].is_fraud is False
    assert got[3].timestamp is None and got[3].amount is None and got[3].is_fraud is None
    assert got[4].timestamp is None and str(got[4].amount) == "9999999999.99"
    assert got[5].timestamp is None and got[5].amount is None and got[5].is_fraud is True
    assert got[6].transaction_id is None and got[6].amount is None
