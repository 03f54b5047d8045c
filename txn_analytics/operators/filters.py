"""Row filters and ordered extracts of the fact table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.operators.aggregates import fraud_summary
from txn_analytics.sources.tables import transactions

log = logging.getLogger(__name__)

FRAUD_COLUMNS = ["transaction_id", "amount", "merchant", "country"]


def fraud_transactions(tx: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows labelled fraud (false and null are left out), with a projection.

    The label filter and the projection reach the Parquet scan.
    """
    return tx.filter(F.col("is_fraud")).select(*(columns or FRAUD_COLUMNS))


def fraud_feed(tx: DataFrame) -> DataFrame:
    """All fraud rows without city and label, newest first, ties by id."""
    return (
        tx.filter(F.col("is_fraud"))
        .drop("city", "is_fraud")
        .orderBy(F.desc("timestamp"), F.asc("transaction_id"))
    )


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-k, not a full sort)."""
    return df.orderBy(*(order_by or ["transaction_id"])).limit(n)


def explore_report(tx: DataFrame, n: int = 5) -> DataFrame:
    """Logs the schema, row count, fraud count and fraud share; returns the
    ``n`` fraud rows with the smallest ids."""
    log.info("columns: %s", ", ".join(f"{c} {t}" for c, t in tx.dtypes))
    summary = fraud_summary(tx).first()
    log.info(
        "rows %s, frauds %s, fraud %% %s", summary["total_rows"], summary["fraud_rows"], summary["fraud_pct"]
    )
    return preview(fraud_transactions(tx), n)


def run_fraud_transactions(spark: SparkSession, root: str) -> DataFrame:
    return fraud_transactions(transactions(spark, root))


def run_fraud_feed(spark: SparkSession, root: str) -> DataFrame:
    return fraud_feed(transactions(spark, root))


def run_preview(spark: SparkSession, root: str) -> DataFrame:
    return preview(transactions(spark, root), 5)


def run_explore_report(spark: SparkSession, root: str) -> DataFrame:
    return explore_report(transactions(spark, root), 5)


FRAUD_TRANSACTIONS_SQL = """
SELECT transaction_id, amount, merchant, country FROM card_txns WHERE is_fraud
"""

FRAUD_FEED_SQL = """
SELECT transaction_id, timestamp, card_id, amount, currency, merchant, category, country
FROM card_txns WHERE is_fraud ORDER BY timestamp DESC, transaction_id
"""

PREVIEW_SQL = """
SELECT * FROM card_txns ORDER BY transaction_id LIMIT 5
"""

EXPLORE_REPORT_SQL = """
SELECT transaction_id, amount, merchant, country FROM card_txns WHERE is_fraud
ORDER BY transaction_id LIMIT 5
"""
