"""The fraud aggregates job and the data-mart publisher.

The aggregates job computes the four fraud aggregates from the fact table and
writes each as a named Parquet dataset. The publisher reads them back, casts
them to the marts' declared types, checks each mart's constraints and only
then replaces the mart; a mart that fails keeps its previous contents.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.functions.exact import pct_2dp
from txn_analytics.operators import aggregates as agg
from txn_analytics.schema import MART_KEYS, MART_SOURCES, MART_TYPES
from txn_analytics.session import new_run_dir
from txn_analytics.sources.aggregate_store import AGGREGATE_NAMES, read_aggregate, read_stored, write_aggregate
from txn_analytics.sources.snapshots import Store
from txn_analytics.sources.tables import transactions

log = logging.getLogger(__name__)

def fraud_aggregates_job(spark: SparkSession, tx: DataFrame, root: str) -> DataFrame:
    """Writes the four aggregates under ``root`` (replacing earlier ones) and
    returns the rows written per aggregate.

    The fact table is scanned once: one grouping-sets aggregation gives every
    aggregate's group statistics, which are staged (they are small) and then
    formatted into the four datasets. Total rows, fraud rows and the fraud
    percentage are logged from the same statistics.
    """
    staging = f"{new_run_dir(spark, 'aggregate-stats')}/stats"
    agg.aggregate_stats(tx).write.mode("overwrite").parquet(staging)
    stats = spark.read.parquet(staging)
    hours = stats.filter(F.col("_set") == agg.AGGREGATE_SETS["fraud_by_hour"][1])
    total = hours.agg(F.sum("_rows").alias("rows"), F.sum("_frauds").alias("frauds")).first()
    rows, frauds = int(total["rows"] or 0), int(total["frauds"] or 0)
    pct = hours.sparkSession.range(1).select(pct_2dp(F.lit(frauds), F.lit(rows))).first()[0]
    log.info("rows %s, frauds %s, fraud %% %s", rows, frauds, pct)
    for name, df in agg.aggregates_from_stats(stats).items():
        write_aggregate(df, root, name)
    counts = [(name, read_stored(spark, root, name).count()) for name in AGGREGATE_NAMES]
    return spark.createDataFrame(counts, "aggregate string, row_count bigint")


def typed_mart(aggregate: DataFrame, mart: str) -> DataFrame:
    """The aggregate cast to the mart's declared types; a value that does not
    fit its type becomes null and is caught by :func:`mart_violations`."""
    types = MART_TYPES[mart]
    return aggregate.select(*[F.col(c).try_cast(t).alias(c) for c, t in types.items()])


def mart_violations(aggregate: DataFrame, mart: str) -> dict[str, int]:
    """Counts of key nulls, repeated keys, out-of-range hours and values that
    do not fit their declared type."""
    types = MART_TYPES[mart]
    keys = MART_KEYS[mart]
    lost = F.lit(False)
    for c, t in types.items():
        lost = lost | (F.col(c).isNotNull() & F.col(c).try_cast(t).isNull())
    checks = [
        F.count_if(F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()).alias("key_null"),
        F.count_if(lost).alias("type_overflow"),
    ]
    if "hour_of_day" in types:
        checks.append(F.count_if(~F.col("hour_of_day").between(0, 23)).alias("hour_range"))
    row = aggregate.agg(*checks).first().asDict()
    dup = aggregate.groupBy(*keys).count().filter(F.col("count") > 1).count()
    row["key_duplicate"] = dup
    return {k: int(v or 0) for k, v in row.items()}


def publish_marts(spark: SparkSession, aggregate_root: str, mart_root: str) -> DataFrame:
    """Publishes each mart after its checks and returns the rows it holds.

    The marts are tables of one store under ``mart_root`` and are switched together,
    so readers never see half of a publication. Logs any failed check and the five riskiest countries of the country mart.
    """
    store, published = Store(spark, mart_root), {}
    for mart, source in MART_SOURCES.items():
        data = read_stored(spark, aggregate_root, source)
        broken = {k: v for k, v in mart_violations(data, mart).items() if v}
        if broken:
            log.error("mart %s not published: %s", mart, broken)
        else:
            published[mart] = store.stage(typed_mart(data, mart))
    held = store.commit(store.current(), published).tables
    counts = [(mart, store.read(mart).count() if mart in held else 0) for mart in MART_SOURCES]
    if "mart_fraud_by_country" in held:
        for r in agg.top_risk_countries(store.read("mart_fraud_by_country"), 5).collect():
            log.info("risk country %s: %s of %s (%s%%)", r.country, r.fraud_count, r.total_transactions, r.fraud_rate_pct)
    return spark.createDataFrame(counts, "mart string, row_count bigint")


def run_fraud_aggregates_job(spark: SparkSession, root: str) -> DataFrame:
    out = f"{new_run_dir(spark, 'aggregates')}/processed"
    return fraud_aggregates_job(spark, transactions(spark, root), out)


def run_read_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Writes the aggregates, then reads ``fraud_by_category`` back by name."""
    out = f"{new_run_dir(spark, 'aggregates')}/processed"
    fraud_aggregates_job(spark, transactions(spark, root), out)
    return read_aggregate(spark, out, "fraud_by_category")


def run_mart_publish_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "marts")
    fraud_aggregates_job(spark, transactions(spark, root), f"{run}/processed")
    return publish_marts(spark, f"{run}/processed", f"{run}/marts")


FRAUD_AGGREGATES_JOB_SQL = """
SELECT 'fraud_by_category' AS aggregate, count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS row_count FROM card_txns
UNION ALL SELECT 'fraud_by_country', count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) FROM card_txns
UNION ALL SELECT 'fraud_by_hour', count(DISTINCT hour(timestamp)) + max(CASE WHEN timestamp IS NULL THEN 1 ELSE 0 END) FROM card_txns
UNION ALL SELECT 'top_fraud_merchants', least(20, (SELECT count(*) FROM (SELECT DISTINCT merchant, category FROM card_txns WHERE is_fraud)))
"""

MART_PUBLISH_JOB_SQL = """
SELECT 'mart_' || aggregate AS mart, row_count FROM (""" + FRAUD_AGGREGATES_JOB_SQL + """)
"""
