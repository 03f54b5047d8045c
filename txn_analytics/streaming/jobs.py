"""The streaming jobs, each run over the feed table until it is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.operators.validation import FEED_VIOLATIONS_SQL, VALID_FEED_SQL
from txn_analytics.session import is_folder, new_run_dir
from txn_analytics.sources import alert_store
from txn_analytics.sources.tables import table_path, transactions
from txn_analytics.streaming import feed_stream as fs
from txn_analytics.streaming import totals


def feed_table_stream(spark: SparkSession, root: str) -> DataFrame:
    """The ``txn_feed`` table under ``root``, one file or a folder of files, read as a stream."""
    path = table_path(root, "txn_feed")
    if is_folder(spark, path):
        return fs.feed_stream(spark, path)
    folder, name = path.rsplit("/", 1)
    return fs.feed_stream(spark, folder, glob=name)


def run_feed_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    store = fs.FeedStore(new_run_dir(spark, "feed-ingest"))
    fs.run_ingest(spark, feed_table_stream(spark, root), store)
    return fs.publish_ingest(spark, store, transactions(spark, root)).read(fs.ACCEPTED)


def run_stream_hourly_fraud_counts(spark: SparkSession, root: str) -> DataFrame:
    store = fs.FeedStore(new_run_dir(spark, "feed-hourly"))
    totals.run_totals(spark, feed_table_stream(spark, root), store)
    return totals.hourly_fraud_counts(spark, store)


def run_stream_category_totals(spark: SparkSession, root: str) -> DataFrame:
    store = fs.FeedStore(new_run_dir(spark, "feed-category"))
    totals.run_totals(spark, feed_table_stream(spark, root), store)
    return totals.category_totals(spark, store)


def run_stream_fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    store = fs.FeedStore(new_run_dir(spark, "feed-alerts"))
    fs.run_alerts(spark, feed_table_stream(spark, root), store)
    return alert_store.read_by_day(spark, store.path("alerts"))


def run_stream_quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    store = fs.FeedStore(new_run_dir(spark, "feed-quarantine"))
    fs.run_quarantine(spark, feed_table_stream(spark, root), store)
    return fs.quarantine_counts(spark, store)


# Reference SQL (DuckDB) for the final results, computed over the whole feed at once.

FIRST_VALID_SQL = """
SELECT * EXCLUDE (rn, received_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY feed_offset) AS rn FROM (""" + VALID_FEED_SQL + """))
WHERE rn = 1
"""

FEED_STREAM_INGEST_SQL = """
SELECT feed_offset, transaction_id, timestamp, card_id, amount, currency, merchant, category, country, city, is_fraud
FROM (""" + FIRST_VALID_SQL + """) f
WHERE NOT EXISTS (SELECT 1 FROM card_txns c WHERE c.transaction_id = f.transaction_id)
"""

STREAM_HOURLY_FRAUD_COUNTS_SQL = """
SELECT date_trunc('hour', timestamp) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE is_fraud) AS frauds, CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
       CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(18,2)) AS fraud_amount
FROM (""" + FIRST_VALID_SQL + """) GROUP BY 1 ORDER BY 1
"""

STREAM_CATEGORY_TOTALS_SQL = """
SELECT category, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud) AS fraud_count,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount,
       CAST(CAST((20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS fraud_rate_pct
FROM (""" + FIRST_VALID_SQL + """) GROUP BY 1
"""

STREAM_FRAUD_ALERTS_SQL = """
SELECT CAST(timestamp AS DATE) AS alert_date, timestamp AS alert_timestamp, transaction_id, card_id,
       amount, currency, merchant, category, country, CAST(0.95 AS FLOAT) AS fraud_score
FROM (SELECT *, row_number() OVER (PARTITION BY CAST(timestamp AS DATE), timestamp, transaction_id
                                   ORDER BY feed_offset DESC) AS rn
      FROM (""" + VALID_FEED_SQL + """) WHERE is_fraud)
WHERE rn = 1
"""

STREAM_QUARANTINE_COUNTS_SQL = """
WITH v AS (SELECT r.feed_offset, CAST(f.received_at AS DATE) AS arrival_date, r.reason
           FROM (""" + FEED_VIOLATIONS_SQL + """) r JOIN txn_feed f USING (feed_offset)),
d AS (SELECT arrival_date, count(DISTINCT feed_offset) AS rows FROM v GROUP BY 1)
SELECT v.arrival_date, v.reason, count(*) AS violations, max(d.rows) AS rows
FROM v JOIN d USING (arrival_date) GROUP BY 1, 2
"""
