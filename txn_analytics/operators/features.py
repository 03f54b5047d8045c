"""Model inputs derived from transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.sources.tables import transactions

# Night hours, inclusive: fraud concentrates between 1 and 5 o'clock.
NIGHT_FIRST_HOUR = 1
NIGHT_LAST_HOUR = 5

NUMERIC_FEATURES = ["amount", "log_amount", "hour", "day_of_week", "is_night"]
CATEGORICAL_FEATURES = ["country", "category"]


def engineer_features(tx: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per transaction: amount as double, ln(1 + amount), hour, weekday
    (Monday 0), night flag and a 0/1 double label. Timestamps are naive, so no
    session time zone shifts the hour or the day. ``keep`` names input columns
    carried along (such as a split or fold)."""
    amount = F.col("amount").cast("double")
    hour = F.hour("timestamp")
    return tx.select(
        "transaction_id",
        "country",
        "category",
        amount.alias("amount"),
        F.log1p(amount).alias("log_amount"),
        hour.alias("hour"),
        F.weekday("timestamp").alias("day_of_week"),
        F.when(hour.between(NIGHT_FIRST_HOUR, NIGHT_LAST_HOUR), 1).otherwise(0).alias("is_night"),
        F.when(F.col("is_fraud"), 1.0).otherwise(0.0).alias("label"),
        *(keep or []),
    )


def run_engineer_features(spark: SparkSession, root: str) -> DataFrame:
    return engineer_features(transactions(spark, root))


ENGINEER_FEATURES_SQL = """
SELECT transaction_id, country, category, CAST(amount AS DOUBLE) AS amount,
       ln(1 + CAST(amount AS DOUBLE)) AS log_amount, CAST(hour(timestamp) AS INTEGER) AS hour,
       CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN hour(timestamp) BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN is_fraud THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM card_txns
"""
