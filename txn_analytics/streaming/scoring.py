"""Fraud scores and alerts for transactions as they arrive.

Of every transaction id the row with the smallest offset is scored. Each batch is
joined with the scores written before and leaves out the ids that have one, so each is
scored once however often it is delivered. Should files arrive out of offset order, an
earlier row is scored when it comes and takes the place of the later one.

A batch's scores and alerts go to partitions of their own. A batch that is repeated
after a stop replaces them, so nothing is lost or written twice. No id is kept in Spark's streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.operators import models
from txn_analytics.operators.alerts import as_alerts
from txn_analytics.operators.features import engineer_features
from txn_analytics.operators.validation import conform_transactions, with_violations
from txn_analytics.plans.training import fit_and_save_logistic, load_saved
from txn_analytics.schema import TRANSACTION_COLUMNS
from txn_analytics.session import new_run_dir, path_exists
from txn_analytics.sources.tables import transactions
from txn_analytics.streaming.feed_stream import FeedStore, batch_partitions, first_rows, write_batch
from txn_analytics.streaming.jobs import feed_table_stream

SCORES_SCHEMA = "feed_offset bigint, transaction_id string, score double, prediction int"

# Everything known of a transaction when it arrives: all but the label.
KNOWN = [c for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "is_fraud")]


def unscored_rows(spark: SparkSession, batch: DataFrame, batch_id: int, store: FeedStore) -> DataFrame:
    """Of each transaction id in the batch the valid row with the smallest offset, unless that one or an earlier one was scored before.

    A missing label is no fault here: it is not known yet.
    """
    checked = with_violations(conform_transactions(batch))
    sound = checked.where(F.size(F.array_remove("reasons", "is_fraud")) == 0)
    known = batch_partitions(spark, store.path("scores"), SCORES_SCHEMA, before=batch_id).groupBy("transaction_id").agg(F.min("feed_offset").alias("scored"))
    first = first_rows(sound, KNOWN).join(known, "transaction_id", "left")
    return first.where("scored IS NULL OR first.feed_offset < scored").select("transaction_id", "first.*")


def run_scoring(spark: SparkSession, stream: DataFrame, store: FeedStore, model_dir: str) -> None:
    """Scores everything available with the model saved under ``model_dir``, then stops; a rerun goes on from the checkpoint."""
    prep, model = load_saved(spark, model_dir)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        rows = unscored_rows(spark, batch, batch_id, store).withColumn("is_fraud", F.lit(None).cast("boolean"))
        feats = prep.transform(engineer_features(rows, keep=["feed_offset", F.struct(*KNOWN).alias("row")]))
        scored = models.score(model, feats).select("feed_offset", "transaction_id", "score", "prediction", "row").persist()
        try:
            write_batch(scored.drop("row"), store.path("scores"), batch_id)
            flagged = scored.where("prediction = 1").select("feed_offset", "transaction_id", "score", "row.*")
            write_batch(as_alerts(flagged, F.col("score"), keep=["feed_offset"]), store.path("alerts"), batch_id)
        finally:
            scored.unpersist()

    query = (
        stream.writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", store.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def scores(spark: SparkSession, store: FeedStore) -> DataFrame:
    """One row per scored transaction: feed_offset, transaction_id, score and prediction."""
    if not path_exists(spark, store.path("scores")):
        return spark.createDataFrame([], SCORES_SCHEMA)
    first = F.min(F.struct("feed_offset", "score", "prediction")).alias("first")
    written = spark.read.schema(SCORES_SCHEMA).parquet(store.path("scores"))
    return written.groupBy("transaction_id").agg(first).select("first.feed_offset", "transaction_id", "first.score", "first.prediction")


def alerts(spark: SparkSession, store: FeedStore) -> DataFrame:
    """One alert, with the model's score, per transaction that :func:`scores` flags."""
    flagged = scores(spark, store).where("prediction = 1").select("transaction_id", "feed_offset")
    return spark.read.parquet(store.path("alerts")).drop("batch_id").join(flagged, ["transaction_id", "feed_offset"], "left_semi")


def run_real_time_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Trains on the fact table, then scores the feed as a stream."""
    run = new_run_dir(spark, "real-time-scoring")
    fit_and_save_logistic(spark, engineer_features(transactions(spark, root)), run)
    store = FeedStore(run)
    run_scoring(spark, feed_table_stream(spark, root), store, run)
    return scores(spark, store)
