"""Streaming ingest of the raw transaction feed.

The feed is read with ``readStream`` from Parquet files, a bounded number of
bytes per batch. Rows are typed and checked with the batch operators; valid rows
and violating rows go to a table each through Spark's exactly-once file sink, so
a restart neither loses nor repeats a row.

What was accepted follows from the table of valid rows alone: of each transaction
id the row with the smallest offset, unless the fact table already held the id.
All other valid rows are corrections. The result is the same however the rows are
spread over files and in whatever order the files arrive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_analytics.operators.alerts import as_alerts
from txn_analytics.operators.validation import ROW_RULES, conform_transactions, with_violations
from txn_analytics.schema import TRANSACTION_COLUMNS
from txn_analytics.session import path_exists
from txn_analytics.sources import alert_store
from txn_analytics.sources.snapshots import Snapshot, Store, Table

FEED_SCHEMA = T.StructType(
    [T.StructField("feed_offset", T.LongType()), T.StructField("received_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in TRANSACTION_COLUMNS]
)

# Tables of an ingest: the fact table with the feed's rows appended, those rows with their offsets, and later rows of known ids.
FACTS, ACCEPTED, CORRECTIONS = "card_txns", "accepted_rows", "corrections"

PAYLOAD = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]

# Feed files read in one batch. Every batch opens and commits all of Spark's state and
# rewrites what it touches in the stores, so many small files must share a batch.
BATCH_BYTES = 512 * 1024**2


def feed_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The feed files in ``folder`` as a stream, oldest file first, about ``batch_bytes`` at a time."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("pathGlobFilter", glob)
        .parquet(folder)
    )


@dataclass
class FeedStore:
    """The tables a streaming job keeps under one folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of the table at ``path``; repeating a batch changes nothing."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def first_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Of each transaction id the row with the smallest offset: feed_offset and ``columns`` as the struct ``first``."""
    return rows.groupBy("transaction_id").agg(F.min(F.struct("feed_offset", *columns)).alias("first"))


def batch_partitions(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """What the batches numbered below ``before`` left in the table at ``path``, which need not exist yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).where(F.col("batch_id") < before)


def valid_rows(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Every valid row of the feed so far."""
    return spark.read.parquet(store.path("valid"))


def ingested(spark: SparkSession, store: FeedStore, known_ids: DataFrame | None = None) -> DataFrame:
    """Rows to append to the fact table: the first valid row of each id that is not in ``known_ids``."""
    first = valid_rows(spark, store).groupBy("transaction_id").agg(F.min(F.struct("feed_offset", *PAYLOAD)).alias("first"))
    if known_ids is not None:
        first = first.join(known_ids.select("transaction_id"), "transaction_id", "left_anti")
    return first.select(F.col("first.feed_offset").alias("feed_offset"), "transaction_id", *[F.col(f"first.{c}").alias(c) for c in PAYLOAD])


def hour_start(ts):
    """A naive timestamp truncated to its hour, built from its own fields so no
    session time zone (or its daylight-saving gaps) can shift it."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def run_ingest(spark: SparkSession, stream: DataFrame, store: FeedStore) -> None:
    """Consumes everything available, then stops; a rerun resumes from the checkpoints."""
    checked = with_violations(conform_transactions(stream, keep=["received_at"]))
    sinks = {
        "quarantine": checked.filter(F.size("reasons") > 0),
        "valid": checked.filter(F.size("reasons") == 0).select("feed_offset", *TRANSACTION_COLUMNS),
    }
    queries = [
        rows.writeStream.format("parquet")
        .option("path", store.path(name))
        .option("checkpointLocation", store.path(f"_checkpoint_{name}"))
        .trigger(availableNow=True)
        .start()
        for name, rows in sinks.items()
    ]
    for query in queries:
        query.awaitTermination()


def publish_ingest(spark: SparkSession, store: FeedStore, facts: DataFrame) -> Store:
    """Appends the accepted rows to the fact table and writes the corrections, in one step; returns the tables.

    The first call loads ``facts`` into the store; later ones leave these rows where
    they are. The feed's own part of the fact table is written anew each time, because an
    earlier row may still arrive and take a later one's place.
    """
    tables = Store(spark, store.path("tables"))
    base = tables.current()
    loaded = base.tables[FACTS] if FACTS in base.tables else tables.stage(facts.select(*TRANSACTION_COLUMNS))
    loaded = Table(loaded.schema, None, {"": loaded.folders[""]})
    known = tables.read(FACTS, Snapshot(tables={FACTS: loaded})).select("transaction_id")
    accepted = tables.stage(ingested(spark, store, known))
    found = tables.read(ACCEPTED, Snapshot(tables={ACCEPTED: accepted})).select("transaction_id", "feed_offset")
    corrected = tables.stage(valid_rows(spark, store).join(found, ["transaction_id", "feed_offset"], "left_anti").select("feed_offset", *TRANSACTION_COLUMNS))
    appended = Table(loaded.schema, None, loaded.folders | {"feed": accepted.folders[""]})
    tables.commit(base, {FACTS: appended, ACCEPTED: accepted, CORRECTIONS: corrected})
    return tables


def alert_batch(spark: SparkSession, batch: DataFrame, store: FeedStore) -> None:
    """Upserts the batch's valid fraud rows as alerts; per key the largest offset wins, whichever file brought it."""
    checked = with_violations(conform_transactions(batch))
    frauds = checked.filter((F.size("reasons") == 0) & F.col("is_fraud"))
    alert_store.upsert_alerts(spark, as_alerts(frauds, keep=["feed_offset"]), store.path("alerts"), newer_by="feed_offset")


def run_alerts(spark: SparkSession, stream: DataFrame, store: FeedStore) -> None:
    query = (
        stream.writeStream.foreachBatch(lambda df, _: alert_batch(spark, df, store))
        .option("checkpointLocation", store.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def violations_by_date(bad: DataFrame) -> DataFrame:
    """Per arrival date: violating rows and the violations of each rule."""
    return bad.groupBy(F.to_date("received_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.array_contains("reasons", r)).alias(r) for r in ROW_RULES],
    )


def quarantine_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: FeedStore) -> None:
    """Writes the batch's violating rows to the quarantine table, and their counts beside it."""
    bad = with_violations(conform_transactions(batch, keep=["received_at"])).filter(F.size("reasons") > 0)
    write_batch(bad, store.path("quarantine"), batch_id)
    if path_exists(spark, store.path("quarantine")):
        schema = T.StructType([*bad.schema.fields, T.StructField("batch_id", T.LongType())])
        written = spark.read.schema(schema).parquet(store.path("quarantine")).where(F.col("batch_id") == batch_id)
        write_batch(violations_by_date(written), store.path("quarantine_counts"), batch_id)


def run_quarantine(spark: SparkSession, stream: DataFrame, store: FeedStore) -> None:
    """Quarantines everything available, then stops; a rerun goes on from the checkpoint.

    A batch that is repeated after a stop replaces its rows and counts. Only the counts
    are added up later, so no running state is kept.
    """
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: quarantine_batch(spark, batch, batch_id, store))
        .option("checkpointLocation", store.path("_checkpoint_quarantine"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def quarantine_counts(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Violations per arrival date and rule, summed over the batches."""
    schema = ", ".join(["arrival_date date", "rows bigint", *[f"{r} bigint" for r in ROW_RULES]])
    if path_exists(spark, store.path("quarantine_counts")):
        counts = spark.read.schema(schema).parquet(store.path("quarantine_counts"))
    else:
        counts = spark.createDataFrame([], schema)
    current = counts.groupBy("arrival_date").agg(*[F.sum(c).alias(c) for c in ("rows", *ROW_RULES)])
    stacked = F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("violations")) for r in ROW_RULES]))
    return (
        current.select("arrival_date", "rows", stacked.alias("_v"))
        .select("arrival_date", "_v.reason", "_v.violations", "rows")
        .filter(F.col("violations") > 0)
    )
