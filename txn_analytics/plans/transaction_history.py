"""Every version of each transaction, with the time during which it was the valid one.

Reports and training sets can be rebuilt as of any moment from this table: take the
versions whose ``valid_from`` (null for the first load) is not after it and whose
``valid_to`` is, or is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txn_analytics.operators.validation import VALID_FEED_SQL, conform_transactions, valid_rows
from txn_analytics.schema import TRANSACTION_COLUMNS
from txn_analytics.session import new_run_dir
from txn_analytics.sources.snapshots import Store
from txn_analytics.sources.tables import read_table, transactions

HISTORY = "transaction_history"
PAYLOAD = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]


def transaction_versions(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """The versions of each transaction: its row in ``facts``, if any, then its valid ``feed`` rows by offset.

    A row equal to the one before it is no new version; values that return after a
    change are. Offsets alone order the versions, even where arrival times disagree.
    """
    typed = valid_rows(conform_transactions(feed, keep=["received_at"]))
    loaded = facts.select(F.lit(None).cast("long").alias("feed_offset"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), *TRANSACTION_COLUMNS)
    rows = loaded.unionByName(typed.withColumnRenamed("received_at", "valid_from"))
    # Nulls come first, so the first load precedes the feed.
    by_offset = Window.partitionBy("transaction_id").orderBy("feed_offset")
    payload = F.struct(*PAYLOAD)
    versions = rows.withColumn("is_new", ~payload.eqNullSafe(F.lag(payload).over(by_offset))).where("is_new")
    valid_to = F.lead("valid_from").over(by_offset)
    return versions.select(
        "transaction_id",
        F.row_number().over(by_offset).alias("version"),
        *PAYLOAD,
        "valid_from",
        valid_to.alias("valid_to"),
        F.lead(F.lit(True)).over(by_offset).isNull().alias("is_current"),
    )


def transaction_history_job(spark: SparkSession, facts: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Replaces the history table in the store at ``target`` and returns it."""
    store = Store(spark, target)
    store.replace(HISTORY, transaction_versions(facts, feed))
    return store.read(HISTORY)


def run_transaction_history_job(spark: SparkSession, root: str) -> DataFrame:
    return transaction_history_job(spark, transactions(spark, root), read_table(spark, root, "txn_feed"), new_run_dir(spark, "transaction-history"))


TRANSACTION_HISTORY_SQL = """
WITH r AS (
  SELECT -1 AS feed_offset, NULL AS received_at, transaction_id,
         struct_pack(timestamp, card_id, amount, currency, merchant, category, country, city, is_fraud) AS p FROM card_txns
  UNION ALL
  SELECT feed_offset, received_at, transaction_id,
         struct_pack(timestamp, card_id, amount, currency, merchant, category, country, city, is_fraud) FROM (""" + VALID_FEED_SQL + """)),
l AS (SELECT *, lag(p) OVER w AS before, row_number() OVER w AS place FROM r WINDOW w AS (PARTITION BY transaction_id ORDER BY feed_offset)),
v AS (SELECT * FROM l WHERE place = 1 OR p IS DISTINCT FROM before)
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS version, p.timestamp AS timestamp, p.card_id AS card_id, p.amount AS amount,
       p.currency AS currency, p.merchant AS merchant, p.category AS category, p.country AS country, p.city AS city, p.is_fraud AS is_fraud,
       CAST(received_at AS TIMESTAMP) AS valid_from, CAST(lead(received_at) OVER w AS TIMESTAMP) AS valid_to,
       lead(feed_offset) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY transaction_id ORDER BY feed_offset)
"""
