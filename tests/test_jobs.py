"""Batch jobs: aggregates, marts, alert load, feed merge and reconciliation."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import DATA_DIR
from txn_analytics.operators import aggregates
from txn_analytics.plans import alert_load, publishing
from txn_analytics.sources import alert_store
from txn_analytics.sources.tables import read_table, transactions


def test_read_aggregate_keeps_types(spark, small_dir):
    direct = aggregates.fraud_by_category(transactions(spark, small_dir))
    back = publishing.run_read_aggregate(spark, small_dir)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in direct.schema]
    with pytest.raises(ValueError):
        from txn_analytics.sources.aggregate_store import read_aggregate

        read_aggregate(spark, "/nonexistent", "fraud_by_merchant")


def test_alert_load_is_idempotent_and_copies_agree(spark, small_dir, tmp_path):
    store = str(tmp_path / "alerts")
    alert_store.replace_alerts(spark, read_table(spark, small_dir, "alert_history"), store)
    tx = transactions(spark, small_dir)
    first = alert_load.alert_load_job(spark, tx, store).collect()
    second = alert_load.alert_load_job(spark, tx, store).collect()
    assert sorted(first, key=str) == sorted(second, key=str)
    by_card = alert_store.read_by_card(spark, store).drop("card_bucket")
    by_day = alert_store.read_by_day(spark, store).drop("alert_date")
    assert by_card.exceptAll(by_day.select(*by_card.columns)).count() == 0


def test_new_score_replaces_stored_alert(spark, small_dir, tmp_path):
    store = str(tmp_path / "alerts")
    tx = transactions(spark, small_dir)
    from txn_analytics.operators.alerts import build_alerts

    alert_store.upsert_alerts(spark, build_alerts(tx), store)
    one = build_alerts(tx).orderBy("transaction_id").limit(1).withColumn("fraud_score", F.lit(0.5).cast("float"))
    alert_store.upsert_alerts(spark, one, store)
    tid = one.first().transaction_id
    rows = alert_store.read_by_day(spark, store).filter(F.col("transaction_id") == tid).collect()
    assert len(rows) == 1 and rows[0].fraud_score == 0.5
    rows = alert_store.read_by_card(spark, store).filter(F.col("transaction_id") == tid).collect()
    assert len(rows) == 1 and rows[0].fraud_score == 0.5


def _partition_filters(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return next(line for line in plan.splitlines() if "PartitionFilters" in line)


def test_lookups_read_one_partition(spark, small_dir, tmp_path):
    history = read_table(spark, small_dir, "alert_history")
    store = str(tmp_path / "alerts")
    alert_store.replace_alerts(spark, history, store)
    bucket = spark.range(1).select(alert_store.card_bucket(F.lit("CARD-000000000000"))).first()[0]
    scan = _partition_filters(alert_store.alerts_for_card(spark, store, "CARD-000000000000"))
    assert f"= {bucket})" in scan.split("PartitionFilters")[1].split("]")[0]
    import datetime as dt

    scan = _partition_filters(alert_store.alerts_for_day(spark, store, dt.date(2025, 3, 14)))
    assert "alert_date" in scan.split("PartitionFilters")[1].split("]")[0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_single_scan_aggregates_equal_standalone_queries(spark, scale, tmp_path):
    root = os.path.join(DATA_DIR, scale)
    tx = transactions(spark, root)
    out = str(tmp_path / "processed")
    publishing.fraud_aggregates_job(spark, tx, out)
    standalone = {
        "fraud_by_category": aggregates.fraud_by_category(tx),
        "fraud_by_country": aggregates.fraud_by_country(tx),
        "fraud_by_hour": aggregates.fraud_by_hour(tx),
        "top_fraud_merchants": aggregates.top_fraud_merchants(tx, 20),
    }
    from txn_analytics.sources.aggregate_store import read_aggregate

    for name, df in standalone.items():
        back = read_aggregate(spark, out, name)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema], name
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, name


def test_alert_moving_to_another_card_leaves_no_copy(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal

    from txn_analytics.sources.alert_store import ALERT_SCHEMA

    store = str(tmp_path / "alerts")
    ts = dt.datetime(2025, 1, 2, 3, 4, 5)
    # Made-up alerts: one alert, then the same key under another card.
    first = [(ts.date(), ts, "TXN-1", "CARD-A", Decimal("1.00"), "EUR", "Shop", "tech", "FR", 0.95)]
    moved = [(ts.date(), ts, "TXN-1", "CARD-B", Decimal("1.00"), "EUR", "Shop", "tech", "FR", 0.5)]
    alert_store.upsert_alerts(spark, spark.createDataFrame(first, ALERT_SCHEMA), store)
    alert_store.upsert_alerts(spark, spark.createDataFrame(moved, ALERT_SCHEMA), store)
    rows = alert_store.read_by_card(spark, store).collect()
    assert [(r.card_id, r.fraud_score) for r in rows] == [("CARD-B", 0.5)]
    assert alert_store.alerts_for_card(spark, store, "CARD-A").count() == 0
    assert alert_store.read_by_day(spark, store).count() == 1
