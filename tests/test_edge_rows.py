"""A small hand-made fact table with boundary hours, a zero amount, a quoted
merchant name and ties, checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from txn_analytics.operators import aggregates, features
from txn_analytics.operators.alerts import build_alerts
from txn_analytics.schema import TRANSACTIONS_SCHEMA
from txn_analytics.sources import alert_store

# Made-up transactions for the test.
ROWS = [
    ("TXN-00000001", "2024-01-01 12:00:00", "CARD-000001", "10.00", "Grocer", "groceries", "FR", "Paris", False),
    ("TXN-00000002", "2024-01-01 00:59:59", "CARD-000001", "0.01", "Ciné+", "entertainment", "FR", None, False),
    ("TXN-00000003", "2024-01-01 01:00:00", "CARD-000002", "900.00", "Grocer", "groceries", "RU", "Lyon", True),
    ("TXN-00000004", "2024-01-01 01:00:00", "CARD-000002", "8000.00", "Gadgets", "tech", "NG", "Lyon", True),
    ("TXN-00000005", "2024-01-07 05:59:59", "CARD-000002", "700.01", "Grocer", "groceries", "RU", "Nice", True),
    ("TXN-00000006", "2024-01-07 06:00:00", "CARD-000003", "0.00", "Ciné+", "entertainment", "BE", "Nice", False),
    ("TXN-00000007", "2024-01-07 23:59:59", "CARD-000003", "2500.00", 'Shop "X", Inc', "tech", "FR", "Paris", False),
    ("TXN-00000008", "2024-01-08 05:00:00", "CARD-000001", "20.00", "Grocer", "groceries", "FR", "Paris", False),
]


@pytest.fixture(scope="module")
def tx(spark):
    rows = [
        (t, dt.datetime.fromisoformat(ts), c, Decimal(a), "EUR", m, cat, co, city, f)
        for t, ts, c, a, m, cat, co, city, f in ROWS
    ]
    return spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)


def test_summary(tx):
    r = aggregates.fraud_summary(tx).first()
    assert (r.total_rows, r.fraud_rows, r.fraud_pct) == (8, 3, Decimal("37.50"))


def test_by_category(tx):
    got = [tuple(r) for r in aggregates.fraud_by_category(tx).collect()]
    D = Decimal
    assert got == [
        ("groceries", 4, 2, D("1630.01"), D("1600.01"), D("407.50"), D("50.00")),
        ("tech", 2, 1, D("10500.00"), D("8000.00"), D("5250.00"), D("50.00")),
        ("entertainment", 2, 0, D("0.01"), D("0.00"), D("0.01"), D("0.00")),
    ]


def test_by_hour(tx):
    got = [(r.hour_of_day, r.total_transactions, r.fraud_count) for r in aggregates.fraud_by_hour(tx).collect()]
    assert got == [(0, 1, 0), (1, 2, 2), (5, 2, 1), (6, 1, 0), (12, 1, 0), (23, 1, 0)]


def test_top_merchants(tx):
    got = [tuple(r) for r in aggregates.top_fraud_merchants(tx, 20).collect()]
    D = Decimal
    assert got == [("Grocer", "groceries", 2, D("1600.01"), D("800.01")), ("Gadgets", "tech", 1, D("8000.00"), D("8000.00"))]


def test_top_risk_countries(tx):
    got = [r.country for r in aggregates.top_risk_countries(aggregates.fraud_by_country(tx), 5).collect()]
    assert got == ["NG", "RU", "FR", "BE"]


def test_lookups(spark, tx, tmp_path):
    alerts = build_alerts(tx)
    store = str(tmp_path / "alerts")
    alert_store.replace_alerts(spark, alerts, store)
    got = [r.transaction_id[-1] for r in alert_store.alerts_for_card(spark, store, "CARD-000002").collect()]
    assert got == ["5", "3", "4"]
    got = [r.transaction_id[-1] for r in alert_store.alerts_for_day(spark, store, dt.date(2024, 1, 1)).collect()]
    assert got == ["3", "4"]


def test_features(tx):
    got = features.engineer_features(tx).orderBy("transaction_id").collect()
    assert [r.is_night for r in got] == [0, 0, 1, 1, 1, 0, 0, 1]
    assert [r.day_of_week for r in got] == [0, 0, 0, 0, 6, 6, 6, 0]


def test_empty_table(spark):
    empty = spark.createDataFrame([], TRANSACTIONS_SCHEMA)
    r = aggregates.fraud_summary(empty).first()
    assert (r.total_rows, r.fraud_rows, r.fraud_pct) == (0, 0, None)
    assert aggregates.fraud_by_category(empty).count() == 0
    assert aggregates.top_fraud_merchants(empty).count() == 0
