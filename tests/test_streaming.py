"""Streaming jobs: final results against reference SQL, and a stop and
restart in the middle of the feed giving the same result."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import DATA_DIR
from tests.oracle import assert_matches, duckdb_rows, normalise, same_row
from txn_analytics.sources.tables import read_table, transactions
from txn_analytics.streaming import feed_stream as fs
from txn_analytics.streaming import jobs, totals

CASES = [
    (jobs.run_feed_stream_ingest, jobs.FEED_STREAM_INGEST_SQL),
    (jobs.run_stream_hourly_fraud_counts, jobs.STREAM_HOURLY_FRAUD_COUNTS_SQL),
    (jobs.run_stream_category_totals, jobs.STREAM_CATEGORY_TOTALS_SQL),
    (jobs.run_stream_fraud_alerts, jobs.STREAM_FRAUD_ALERTS_SQL),
    (jobs.run_stream_quarantine_counts, jobs.STREAM_QUARANTINE_COUNTS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, scale):
    root = os.path.join(DATA_DIR, scale)
    assert_matches(run(spark, root), sql, root)


def _land(feed, folder, part):
    """Append every fourth offset of the feed, from ``part`` on, so that the files' offsets interleave."""
    feed.filter(F.col("feed_offset") % 4 == part).coalesce(1).write.mode("append").parquet(folder)


def _same_rows(df, sql, root):
    _, want = duckdb_rows(sql, root)
    left, right = normalise([tuple(r) for r in df.collect()]), normalise(want)
    assert len(left) == len(right) and all(same_row(a, b) for a, b in zip(left, right))


def test_interleaved_files_and_restarts_lose_nothing(spark, mid_dir, tmp_path):
    feed, facts = read_table(spark, mid_dir, "txn_feed"), transactions(spark, mid_dir)
    root, store = str(tmp_path / "tables"), fs.FeedStore(str(tmp_path / "store"))
    landing = f"{root}/txn_feed.parquet"
    for part in (2, 0, 3, 1):
        _land(feed, landing, part)
        fs.run_ingest(spark, fs.feed_stream(spark, landing), store)
        totals.run_totals(spark, fs.feed_stream(spark, landing), store)
        tables = fs.publish_ingest(spark, store, facts)
    # Publishing again changes nothing.
    tables = fs.publish_ingest(spark, store, facts)
    accepted = tables.read(fs.ACCEPTED)
    _same_rows(accepted, jobs.FEED_STREAM_INGEST_SQL, mid_dir)
    n = accepted.count()
    assert tables.read(fs.CORRECTIONS).count() == fs.valid_rows(spark, store).count() - n > 0
    assert tables.read(fs.FACTS).count() == tables.read(fs.FACTS).select("transaction_id").distinct().count() == facts.count() + n
    # Rows that an earlier one replaced are taken off the totals again.
    _same_rows(totals.hourly_fraud_counts(spark, store), jobs.STREAM_HOURLY_FRAUD_COUNTS_SQL, mid_dir)
    _same_rows(totals.category_totals(spark, store), jobs.STREAM_CATEGORY_TOTALS_SQL, mid_dir)
    # The same feed as a folder table gives the same totals as its single file.
    same = jobs.run_stream_hourly_fraud_counts(spark, root).exceptAll(jobs.run_stream_hourly_fraud_counts(spark, mid_dir))
    assert same.count() == 0


def test_totals_hold_no_ids_in_streaming_state(spark, small_dir, tmp_path):
    store = fs.FeedStore(str(tmp_path / "store"))
    totals.run_totals(spark, jobs.feed_table_stream(spark, small_dir), store)
    assert os.path.exists(store.path("_checkpoint_totals/commits")) and not os.path.exists(store.path("_checkpoint_totals/state"))


def test_quarantine_counts_add_up_over_restarts_without_state(spark, mid_dir, tmp_path):
    feed = read_table(spark, mid_dir, "txn_feed")
    landing, store = str(tmp_path / "feed"), fs.FeedStore(str(tmp_path / "store"))
    for part in (2, 0, 3, 1):
        _land(feed, landing, part)
        fs.run_quarantine(spark, fs.feed_stream(spark, landing), store)
    _same_rows(fs.quarantine_counts(spark, store), jobs.STREAM_QUARANTINE_COUNTS_SQL, mid_dir)
    quarantined = spark.read.parquet(store.path("quarantine"))
    assert quarantined.count() == quarantined.select("feed_offset").distinct().count() > 0
    assert os.path.exists(store.path("_checkpoint_quarantine/commits")) and not glob.glob(store.path("_checkpoint*/state"))


def _batches(stream, folder):
    sizes = []
    query = (
        stream.writeStream.foreachBatch(lambda df, _: sizes.append(df.count()))
        .option("checkpointLocation", str(folder)).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return sizes


def test_small_feed_files_share_a_batch(spark, small_dir, tmp_path):
    feed = read_table(spark, small_dir, "txn_feed")
    landing = str(tmp_path / "feed")
    feed.repartition(12).write.parquet(landing)
    assert _batches(fs.feed_stream(spark, landing), tmp_path / "one") == [feed.count()]
    several = _batches(fs.feed_stream(spark, landing, batch_bytes=1), tmp_path / "several")
    assert len(several) == 12 and sum(several) == feed.count()


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_hour_start_ignores_session_zone(spark, tz):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        # 02:30 on the day New York skips that hour: a naive time must stay in hour 2.
        df = spark.range(1).select(F.lit("2025-03-09 02:30:15").cast("timestamp_ntz").alias("t"))
        assert str(df.select(fs.hour_start(F.col("t"))).first()[0]) == "2025-03-09 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
