"""Novelty features, alert thresholds, type inference, version history and the raw-to-marts batch."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from tests.conftest import DATA_DIR
from tests.oracle import assert_matches
from txn_analytics.operators import novelty, thresholds, type_inference
from txn_analytics.plans import raw_to_marts, transaction_history
from txn_analytics.sources.csv_extract import distinct_records

CASES = [
    (novelty.run_card_novelty_features, novelty.CARD_NOVELTY_FEATURES_SQL),
    (thresholds.run_alert_threshold_choice, thresholds.ALERT_THRESHOLD_CHOICE_SQL),
    (type_inference.run_extract_type_inference, type_inference.EXTRACT_TYPE_INFERENCE_SQL),
    (transaction_history.run_transaction_history_job, transaction_history.TRANSACTION_HISTORY_SQL),
    (raw_to_marts.run_raw_to_marts_job, raw_to_marts.RAW_TO_MARTS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, scale):
    root = os.path.join(DATA_DIR, scale)
    assert_matches(run(spark, root), sql, root)


def test_novelty_of_ties_and_missing_values(spark):
    # Made-up transactions: one moment twice, a change of day, and rows without card, time, amount or country.
    rows = [
        ("a", "C1", "2025-01-01 10:00:00", "10.00", "FR", "Shop"),
        ("b", "C1", "2025-01-01 10:00:00", "20.00", "DE", "shop "),
        ("c", "C1", "2025-01-03 10:00:00", None, "FR", "SHOP"),
        ("d", "C1", "2025-01-03 10:00:01", "1.00", None, "Else"),
        ("e", None, "2025-01-03 10:00:01", "1.00", "FR", "Shop"),
        ("f", "C1", None, "1.00", "FR", "Shop"),
    ]
    tx = spark.createDataFrame(
        [(t, c, ts and dt.datetime.fromisoformat(ts), a and Decimal(a), n, m) for t, c, ts, a, n, m in rows],
        "transaction_id string, card_id string, timestamp timestamp_ntz, amount decimal(12,2), country string, merchant string",
    )
    got = {r[0]: tuple(r)[1:] for r in novelty.card_novelty_features(tx).collect()}
    none = (0, True, True, None, None)
    assert got == {"a": none, "b": none, "c": (2, False, False, 172800.0, 15.0), "d": (3, True, True, 1.0, 15.0), "e": none, "f": none}


def test_type_inference_of_odd_values(spark):
    # Made-up lines: a repeated line, a quoted empty field, a line that is too short, and an impossible date.
    header = "transaction_id,timestamp,card_id,amount,currency,merchant,category,country,city,is_fraud"
    texts = [header, "1,2025-01-01 00:00:00,7,1,,a,TRUE,,\"\",1\r", "-2,2025-01-01T00:00:00,x,1.5,,b,false,,,0", "short,line", "3,2025-02-30 00:00:00,8,-2,,c,true,,,1", ""]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)] + [("f", 1, texts[1])], "file_name string, line_no long, line string")
    got = {r["column_name"]: tuple(r)[2:] for r in type_inference.infer_types(distinct_records(lines)).collect()}
    assert got["transaction_id"] == ("integer", 0, 3, 0, 0, 0, 0)
    assert got["timestamp"] == ("string", 0, 0, 0, 2, 0, 1)
    assert got["amount"] == ("decimal", 0, 2, 1, 0, 0, 0)
    assert got["category"] == ("boolean", 0, 0, 0, 0, 3, 0)
    assert got["city"] == ("string", 2, 0, 0, 0, 0, 1)
    assert got["country"] == ("string", 3, 0, 0, 0, 0, 0)


def test_redelivery_adds_no_version(spark, small_dir):
    facts, feed = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("card_txns", "txn_feed"))
    latest = feed.orderBy("feed_offset", ascending=False).limit(1).selectExpr("feed_offset + 1 AS feed_offset", "* EXCEPT (feed_offset)")
    versions = transaction_history.transaction_versions
    assert versions(facts, feed.unionByName(latest)).exceptAll(versions(facts, feed)).isEmpty()


def test_novelty_never_shuffles_by_moment(spark, small_dir, capsys):
    novelty.run_card_novelty_features(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(card_id" in plan and not re.search(r"hashpartitioning\([^)]*moment", plan)
