"""Alerts: fraud rows turned into alert records, and digests of the store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.session import new_run_dir
from txn_analytics.sources import alert_store
from txn_analytics.sources.tables import read_table, transactions

# Score given to alerts raised from the label rather than from a model.
DEFAULT_FRAUD_SCORE = 0.95


def as_alerts(tx: DataFrame, score: Column | float = DEFAULT_FRAUD_SCORE, keep: list[str] | None = None) -> DataFrame:
    """Alert records for the given transactions, with a constant or a column
    score; ``keep`` names extra columns carried along."""
    score_col = score if isinstance(score, Column) else F.lit(score)
    return tx.select(
        F.to_date("timestamp").alias("alert_date"),
        F.col("timestamp").alias("alert_timestamp"),
        "transaction_id",
        "card_id",
        "amount",
        "currency",
        "merchant",
        "category",
        "country",
        score_col.cast("float").alias("fraud_score"),
        *(keep or []),
    )


def build_alerts(tx: DataFrame, score: Column | float = DEFAULT_FRAUD_SCORE) -> DataFrame:
    """One alert per fraud row: date, timestamp, the transaction's fields and a score."""
    return as_alerts(tx.filter(F.col("is_fraud")), score)


def daily_alert_digest(alerts: DataFrame) -> DataFrame:
    """Per alert date: alerts, distinct cards, amount, mean score and null scores.

    The distinct count runs as two aggregations (by day and card, then by day),
    so a busy day is deduplicated map-side before it is shuffled.
    """
    return (
        alerts.groupBy("alert_date")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.countDistinct("card_id").alias("cards"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(14,2)").alias("total_amount"),
            F.avg(F.col("fraud_score").cast("double")).alias("avg_score"),
            F.count_if(F.col("fraud_score").isNull()).alias("null_scores"),
        )
        .orderBy("alert_date")
    )


def run_build_alerts(spark: SparkSession, root: str) -> DataFrame:
    return build_alerts(transactions(spark, root))


def run_daily_alert_digest(spark: SparkSession, root: str) -> DataFrame:
    return daily_alert_digest(read_table(spark, root, "alert_history"))


def run_alerts_for_card(spark: SparkSession, root: str, card_id: str = "CARD-000000000000") -> DataFrame:
    """Stores the alert history under the by-card key, then looks up one card."""
    path = new_run_dir(spark, "alerts-by-card")
    alert_store.replace_alerts(spark, read_table(spark, root, "alert_history"), path)
    return alert_store.alerts_for_card(spark, path, card_id)


def run_alerts_for_day(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 3, 14)) -> DataFrame:
    """Stores the alert history under the by-day key, then looks up one day."""
    path = new_run_dir(spark, "alerts-by-day")
    alert_store.replace_alerts(spark, read_table(spark, root, "alert_history"), path)
    return alert_store.alerts_for_day(spark, path, day)


BUILD_ALERTS_SQL = """
SELECT CAST(timestamp AS DATE) AS alert_date, timestamp AS alert_timestamp, transaction_id, card_id,
       amount, currency, merchant, category, country, CAST(0.95 AS FLOAT) AS fraud_score
FROM card_txns WHERE is_fraud
"""

DAILY_ALERT_DIGEST_SQL = """
SELECT alert_date, count(*) AS alerts, count(DISTINCT card_id) AS cards,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(14,2)) AS total_amount,
       avg(CAST(fraud_score AS DOUBLE)) AS avg_score,
       count(*) FILTER (WHERE fraud_score IS NULL) AS null_scores
FROM alert_history GROUP BY alert_date ORDER BY alert_date
"""

ALERTS_FOR_CARD_SQL = """
SELECT card_id, alert_timestamp, transaction_id, amount, currency, merchant, category, country, fraud_score
FROM alert_history WHERE card_id = 'CARD-000000000000'
ORDER BY alert_timestamp DESC, transaction_id
"""

ALERTS_FOR_DAY_SQL = """
SELECT * FROM alert_history WHERE alert_date = DATE '2025-03-14'
ORDER BY alert_timestamp DESC, transaction_id
"""
