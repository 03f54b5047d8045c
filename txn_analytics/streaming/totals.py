"""Hourly and category totals kept up to date from the transaction stream.

A table holds the accepted row of every transaction id: the valid one with the
smallest offset. Each batch is joined with it, adds the accepted rows that it brought and
stores what they change, summed by hour and category. Should a file arrive out of
offset order, the row that an earlier one replaces is taken off again. Reading the
totals adds up these few rows and never the transactions.

A batch that is repeated after a stop replaces what it stored, so nothing is counted
twice. The accepted rows are a table and not Spark's streaming state, which would hold every id in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.functions.exact import pct_2dp
from txn_analytics.operators.validation import conform_transactions, with_violations
from txn_analytics.session import path_exists
from txn_analytics.streaming.feed_stream import FeedStore, batch_partitions, first_rows, hour_start, write_batch

COUNTED = ["timestamp", "category", "amount", "is_fraud"]
ACCEPTED_SCHEMA = "transaction_id string, feed_offset bigint, timestamp timestamp_ntz, category string, amount decimal(12,2), is_fraud boolean"
CHANGES_SCHEMA = "window_start timestamp_ntz, category string, rows bigint, frauds bigint, amount decimal(22,2), fraud_amount decimal(22,2)"


def _summed(rows: DataFrame) -> DataFrame:
    """``rows`` by event hour and category, each counted as its ``change``: 1 or -1."""
    amount = F.when(F.col("change") > 0, F.col("amount")).otherwise(-F.col("amount"))
    fraud = F.col("is_fraud")
    return rows.groupBy(hour_start(F.col("timestamp")).alias("window_start"), "category").agg(
        F.sum("change").alias("rows"),
        F.sum(F.when(fraud, F.col("change")).otherwise(0)).alias("frauds"),
        F.sum(amount).alias("amount"),
        F.coalesce(F.sum(F.when(fraud, amount)), F.lit(0)).cast("decimal(22,2)").alias("fraud_amount"),
    )


def store_changes(spark: SparkSession, batch: DataFrame, batch_id: int, store: FeedStore) -> None:
    """Stores the rows that a batch adds to the accepted ones, and what they change in the totals."""
    valid = with_violations(conform_transactions(batch)).where(F.size("reasons") == 0)
    held = first_rows(batch_partitions(spark, store.path("accepted"), ACCEPTED_SCHEMA, before=batch_id), COUNTED).withColumnRenamed("first", "held")
    first = first_rows(valid, COUNTED).join(held, "transaction_id", "left")
    fresh = first.where("held IS NULL OR first.feed_offset < held.feed_offset").persist()
    try:
        added = fresh.select(*[f"first.{c}" for c in COUNTED], F.lit(1).alias("change"))
        replaced = fresh.where("held IS NOT NULL").select(*[f"held.{c}" for c in COUNTED], F.lit(-1).alias("change"))
        write_batch(_summed(added.unionByName(replaced)), store.path("changes"), batch_id)
        write_batch(fresh.select("transaction_id", "first.*"), store.path("accepted"), batch_id)
    finally:
        fresh.unpersist()


def run_totals(spark: SparkSession, stream: DataFrame, store: FeedStore) -> None:
    """Counts everything available, then stops; a rerun goes on from the checkpoint."""
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: store_changes(spark, batch, batch_id, store))
        .option("checkpointLocation", store.path("_checkpoint_totals"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _totals(spark: SparkSession, store: FeedStore, key: str) -> DataFrame:
    if path_exists(spark, store.path("changes")):
        changes = spark.read.schema(CHANGES_SCHEMA).parquet(store.path("changes"))
    else:
        changes = spark.createDataFrame([], CHANGES_SCHEMA)
    sums = [F.sum(c).alias(c) for c in ("rows", "frauds", "amount", "fraud_amount")]
    return changes.groupBy(key).agg(*sums).where("rows > 0")


def hourly_fraud_counts(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Accepted rows, frauds and amounts per event hour."""
    money = [F.col(c).cast("decimal(18,2)").alias(c) for c in ("amount", "fraud_amount")]
    return _totals(spark, store, "window_start").select("window_start", "rows", "frauds", *money).orderBy("window_start")


def category_totals(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Accepted rows, frauds, amount and fraud percentage per category."""
    return _totals(spark, store, "category").select(
        "category", F.col("rows").alias("total_transactions"), F.col("frauds").alias("fraud_count"),
        F.col("amount").cast("decimal(18,2)").alias("total_amount"), pct_2dp(F.col("frauds"), F.col("rows")).alias("fraud_rate_pct"),
    )
