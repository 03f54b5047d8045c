"""The alert load: every fraud transaction upserted into the alert store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.operators.alerts import build_alerts
from txn_analytics.session import new_run_dir
from txn_analytics.sources import alert_store
from txn_analytics.sources.tables import read_table, transactions

log = logging.getLogger(__name__)


def alert_load_job(spark: SparkSession, tx: DataFrame, store: str) -> DataFrame:
    """Upserts one alert per fraud row into both copies of the store, checks
    that both copies hold the same number of rows, and returns the by-day copy."""
    alert_store.upsert_alerts(spark, build_alerts(tx), store)
    by_day = alert_store.read_by_day(spark, store)
    n_day, n_card = by_day.count(), alert_store.read_by_card(spark, store).count()
    if n_day != n_card:
        raise RuntimeError(f"alert copies disagree: {n_day} by day, {n_card} by card")
    log.info("alert store holds %s alerts in both copies", n_day)
    return by_day


def run_alert_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Stores the alert history, then loads the fact table's fraud alerts into it."""
    store = new_run_dir(spark, "alert-load")
    alert_store.replace_alerts(spark, read_table(spark, root, "alert_history"), store)
    return alert_load_job(spark, transactions(spark, root), store)


ALERT_LOAD_JOB_SQL = """
WITH new AS (
  SELECT CAST(timestamp AS DATE) AS alert_date, timestamp AS alert_timestamp, transaction_id, card_id,
         amount, currency, merchant, category, country, CAST(0.95 AS FLOAT) AS fraud_score
  FROM card_txns WHERE is_fraud)
SELECT * FROM alert_history h
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.alert_date = h.alert_date
                  AND n.alert_timestamp = h.alert_timestamp AND n.transaction_id = h.transaction_id)
UNION ALL SELECT * FROM new
"""
