"""The alert store: the same alerts kept under a by-day and a by-card key.

Both copies are partitioned on their lookup key, so a lookup reads one
partition only: ``alert_date`` for the by-day copy, and a hash bucket of ``card_id``
for the by-card copy (one folder per card would mean millions of tiny folders).
A hot day or a busy card is spread over several tasks and files, and each file is
sorted newest first, then by transaction id.

An upsert rewrites only the partitions it touches and switches both copies in
one step, so a job that stops leaves the store as it was. There must be a single
writer at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_analytics.schema import ALERT_COLUMNS, ALERT_DAY_KEY
from txn_analytics.sources.snapshots import Snapshot, Store, Table, with_partitions

CARD_BUCKETS = 64
BY_DAY, BY_CARD = "alerts_by_day", "alerts_by_card"

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_date", T.DateType()),
        T.StructField("alert_timestamp", T.TimestampNTZType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("fraud_score", T.FloatType()),
    ]
)

BY_CARD_COLUMNS = ["card_id", "alert_timestamp", "transaction_id", "amount", "currency",
                   "merchant", "category", "country", "fraud_score"]


def card_bucket(card_id: Column, buckets: int = CARD_BUCKETS) -> Column:
    """Partition bucket of a card: a stable hash of the id modulo ``buckets``."""
    return F.pmod(F.xxhash64(card_id), F.lit(buckets)).cast("int")


def _newest_first() -> list[Column]:
    return [F.desc("alert_timestamp"), F.asc("transaction_id")]


def _stage_by_day(store: Store, alerts: DataFrame) -> Table:
    return store.stage(alerts, "alert_date", _newest_first())


def _stage_by_card(store: Store, alerts: DataFrame) -> Table:
    rows = alerts.select(*BY_CARD_COLUMNS, card_bucket(F.col("card_id")).alias("card_bucket"))
    return store.stage(rows, "card_bucket", [F.asc("card_id"), *_newest_first()])


def replace_alerts(spark: SparkSession, alerts: DataFrame, root: str) -> None:
    """Make ``alerts`` the whole contents of the store."""
    store = Store(spark, root)
    store.commit(store.current(), {BY_DAY: _stage_by_day(store, alerts.select(*ALERT_COLUMNS)), BY_CARD: _stage_by_card(store, alerts)})


def read_by_day(spark: SparkSession, root: str) -> DataFrame:
    return Store(spark, root).read(BY_DAY).select(*ALERT_COLUMNS)


def read_by_card(spark: SparkSession, root: str) -> DataFrame:
    return Store(spark, root).read(BY_CARD)


def alerts_for_card(spark: SparkSession, root: str, card_id: str) -> DataFrame:
    """One card's alerts from the by-card copy, newest first.

    The bucket predicate prunes the scan to the card's partition.
    """
    table = read_by_card(spark, root)
    return (
        table.filter((F.col("card_bucket") == card_bucket(F.lit(card_id))) & (F.col("card_id") == card_id))
        .select(*BY_CARD_COLUMNS)
        .orderBy(*_newest_first())
    )


def alerts_for_day(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """One day's alerts from the by-day copy, newest first (one partition read)."""
    return read_by_day(spark, root).filter(F.col("alert_date") == F.lit(day)).orderBy(*_newest_first())


def upsert_alerts(spark: SparkSession, new_alerts: DataFrame, root: str, newer_by: str | None = None) -> None:
    """Insert or replace alerts in both copies of the store, in one step.

    A new alert replaces the stored row with the same (alert_date,
    alert_timestamp, transaction_id); every other stored row stays as it is.
    Only the days and card buckets holding new or replaced rows are rewritten.

    ``newer_by`` names a column of the new alerts that tells which of two alerts with
    one key is the newer. The by-day copy keeps it, and a stored alert that is
    newer than a new one stays.
    """
    store = Store(spark, root)
    base = store.current()
    rest = [c for c in ALERT_COLUMNS if c not in ALERT_DAY_KEY]
    newest = F.max(F.struct(*([newer_by] if newer_by else []), *rest)).alias("newest")
    day = _stage_by_day(store, new_alerts.groupBy(*ALERT_DAY_KEY).agg(newest).select(*ALERT_DAY_KEY, "newest.*"))
    new = store.read(BY_DAY, Snapshot(tables={BY_DAY: day}))
    if BY_DAY not in base.tables:
        store.commit(base, {BY_DAY: day, BY_CARD: _stage_by_card(store, new)})
        return
    stored = store.read(BY_DAY, base, only=set(day.folders))
    if newer_by:
        held = stored.select(*ALERT_DAY_KEY, F.col(newer_by).alias("held"))
        new = new.join(held, ALERT_DAY_KEY, "left").where(F.col("held").isNull() | (F.col("held") <= F.col(newer_by))).drop("held")
    replaced = stored.join(new.select(*ALERT_DAY_KEY), ALERT_DAY_KEY, "left_semi")
    # At most one row per bucket.
    touched = new.select("card_id").union(replaced.select("card_id")).select(card_bucket(F.col("card_id")).cast("string")).distinct().collect()
    buckets = {row[0] for row in touched}
    key = ["alert_timestamp", "transaction_id"]
    kept_days = stored.join(new.select(*ALERT_DAY_KEY), ALERT_DAY_KEY, "left_anti")
    kept_cards = store.read(BY_CARD, base, only=buckets).join(new.select(*key), key, "left_anti")
    by_day = _stage_by_day(store, kept_days.unionByName(new))
    by_card = _stage_by_card(store, kept_cards.select(*BY_CARD_COLUMNS).unionByName(new.select(*BY_CARD_COLUMNS)))
    changed = {
        BY_DAY: with_partitions(base.tables[BY_DAY], by_day, set(day.folders)),
        BY_CARD: with_partitions(base.tables[BY_CARD], by_card, buckets),
    }
    store.commit(base, changed)
