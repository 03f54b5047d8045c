"""Typing raw transaction text and checking it against the fact table's
constraints, and reports on the raw feed.

The fact table's constraints (declared on the relational table it mirrors):
id and card at most 20 characters, timestamp present, amount present and not
negative, currency of exactly 3 and country of exactly 2 characters, merchant
at most 100, category at most 50 and city at most 100 characters, label
present. Lengths count Unicode characters; nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.functions.naive_time import seconds_between
from txn_analytics.functions.parsing import empty_to_null, parse_amount, parse_label, parse_timestamp
from txn_analytics.schema import TRANSACTION_COLUMNS
from txn_analytics.session import new_run_dir
from txn_analytics.sources.tables import read_table

TEXT_COLUMNS = ["transaction_id", "card_id", "currency", "merchant", "category", "country", "city"]

# Longest allowed text per column.
MAX_LENGTH = {"transaction_id": 20, "card_id": 20, "merchant": 100, "category": 50, "city": 100}

# Exact length required per column.
EXACT_LENGTH = {"currency": 3, "country": 2}

# Rule names of a typed row, in reporting order.
ROW_RULES = ["transaction_id", "timestamp", "card_id", "amount", "currency",
             "merchant", "category", "country", "city", "is_fraud"]


def typed_columns(blank_text_is_null: bool = True) -> list[Column]:
    """The ten raw text columns typed as fact-table columns."""
    def text(name: str) -> Column:
        return empty_to_null(F.col(name)) if blank_text_is_null else F.col(name)

    return [
        text("transaction_id").alias("transaction_id"),
        parse_timestamp(F.col("timestamp")).alias("timestamp"),
        text("card_id").alias("card_id"),
        parse_amount(F.col("amount")).alias("amount"),
        text("currency").alias("currency"),
        text("merchant").alias("merchant"),
        text("category").alias("category"),
        text("country").alias("country"),
        text("city").alias("city"),
        parse_label(F.col("is_fraud")).alias("is_fraud"),
    ]


def conform_transactions(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Feed rows typed: empty text becomes null, unparsable values become null.

    ``keep`` names feed columns carried along unchanged (such as ``received_at``).
    """
    return feed.select("feed_offset", *typed_columns(), *(keep or []))


def _too_long(name: str) -> Column:
    return F.char_length(F.col(name)) > MAX_LENGTH[name]


def violated_rules(typed: DataFrame | None = None) -> Column:
    """Array of the names of the constraints a typed row breaks."""
    c = F.col
    broken = {
        "transaction_id": c("transaction_id").isNull() | _too_long("transaction_id"),
        "timestamp": c("timestamp").isNull(),
        "card_id": c("card_id").isNull() | _too_long("card_id"),
        "amount": c("amount").isNull() | (c("amount") < 0),
        "currency": F.coalesce(F.char_length(c("currency")) != EXACT_LENGTH["currency"], F.lit(True)),
        "merchant": c("merchant").isNull() | _too_long("merchant"),
        "category": c("category").isNull() | _too_long("category"),
        "country": F.coalesce(F.char_length(c("country")) != EXACT_LENGTH["country"], F.lit(True)),
        "city": F.coalesce(_too_long("city"), F.lit(False)),
        "is_fraud": c("is_fraud").isNull(),
    }
    arr = F.array(*[F.when(broken[r], F.lit(r)) for r in ROW_RULES])
    return F.filter(arr, lambda x: x.isNotNull())


def with_violations(typed: DataFrame) -> DataFrame:
    """Adds ``reasons``, the broken rules of each row (empty when valid)."""
    return typed.withColumn("reasons", violated_rules())


def check_rows(typed: DataFrame, row_id: str = "feed_offset") -> DataFrame:
    """One row per (row, broken rule); valid rows do not appear."""
    return with_violations(typed).select(row_id, F.explode("reasons").alias("reason"))


def valid_rows(typed: DataFrame) -> DataFrame:
    """Rows that break no rule."""
    return with_violations(typed).filter(F.size("reasons") == 0).drop("reasons")


def quarantine(typed: DataFrame) -> DataFrame:
    """Rows that break a rule, with the list of reasons."""
    return with_violations(typed).filter(F.size("reasons") > 0)


def feed_repeat_report(feed: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, with deliveries, distinct
    payload versions and the first and last offset and arrival.

    Versions are counted by a two-level aggregation: (id, payload) pairs are
    deduplicated map-side first, so a heavily repeated id is cheap.
    """
    payload = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    per_version = (
        feed.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", *payload)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("feed_offset").alias("lo"),
            F.max("feed_offset").alias("hi"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    return (
        per_version.groupBy("transaction_id")
        .agg(
            F.sum("n").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.min("lo").alias("first_offset"),
            F.max("hi").alias("last_offset"),
            F.min("first").alias("first_received"),
            F.max("last").alias("last_received"),
        )
        .filter(F.col("deliveries") >= 2)
    )


def feed_lateness_report(feed: DataFrame) -> DataFrame:
    """Per event date: rows, rows over an hour and over a day late, the
    largest delay in seconds, and rows received before their event time."""
    ts = parse_timestamp(F.col("timestamp"))
    delay = seconds_between(ts, F.col("received_at"))
    return (
        feed.select(ts.alias("ts"), delay.alias("delay"))
        .filter(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > 3600).alias("late_1h"),
            F.count_if(F.col("delay") > 86400).alias("late_1d"),
            F.max("delay").alias("max_delay_s"),
            F.count_if(F.col("delay") < 0).alias("early"),
        )
        .orderBy("event_date")
    )


def run_conform_transactions(spark: SparkSession, root: str) -> DataFrame:
    return conform_transactions(read_table(spark, root, "txn_feed"))


def run_check_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lists every violation and keeps the violating rows in a quarantine table."""
    path = f"{new_run_dir(spark, 'feed-quarantine')}/quarantine"
    quarantine(conform_transactions(read_table(spark, root, "txn_feed"))).write.parquet(path)
    return spark.read.parquet(path).select("feed_offset", F.explode("reasons").alias("reason"))


def run_feed_repeat_report(spark: SparkSession, root: str) -> DataFrame:
    return feed_repeat_report(read_table(spark, root, "txn_feed"))


def run_feed_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    return feed_lateness_report(read_table(spark, root, "txn_feed"))


# DuckDB expressions that type one raw text column; used by the SQL below.
TYPED_FEED_SQL = r"""
SELECT feed_offset, received_at,
  nullif(transaction_id, '') AS transaction_id,
  CASE WHEN regexp_matches(timestamp, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
        AND CAST(substr(timestamp, 18, 2) AS INTEGER) < 60
       THEN try_strptime(replace(timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS timestamp,
  nullif(card_id, '') AS card_id,
  CASE WHEN regexp_matches(amount, '^-?\d+(\.\d{1,2})?$')
        AND abs(TRY_CAST(amount AS DECIMAL(38,2))) < 10000000000
       THEN CAST(TRY_CAST(amount AS DECIMAL(38,2)) AS DECIMAL(12,2)) END AS amount,
  nullif(currency, '') AS currency, nullif(merchant, '') AS merchant,
  nullif(category, '') AS category, nullif(country, '') AS country, nullif(city, '') AS city,
  CASE WHEN lower(is_fraud) IN ('true', '1') THEN true
       WHEN lower(is_fraud) IN ('false', '0') THEN false END AS is_fraud
FROM txn_feed
"""

CONFORM_TRANSACTIONS_SQL = """
SELECT feed_offset, transaction_id, timestamp, card_id, amount, currency, merchant, category, country, city, is_fraud
FROM (""" + TYPED_FEED_SQL + ")"

FEED_VIOLATIONS_SQL = """
WITH t AS (""" + TYPED_FEED_SQL + """)
SELECT feed_offset, 'transaction_id' AS reason FROM t WHERE transaction_id IS NULL OR length(transaction_id) > 20
UNION ALL SELECT feed_offset, 'timestamp' FROM t WHERE timestamp IS NULL
UNION ALL SELECT feed_offset, 'card_id' FROM t WHERE card_id IS NULL OR length(card_id) > 20
UNION ALL SELECT feed_offset, 'amount' FROM t WHERE amount IS NULL OR amount < 0
UNION ALL SELECT feed_offset, 'currency' FROM t WHERE currency IS NULL OR length(currency) <> 3
UNION ALL SELECT feed_offset, 'merchant' FROM t WHERE merchant IS NULL OR length(merchant) > 100
UNION ALL SELECT feed_offset, 'category' FROM t WHERE category IS NULL OR length(category) > 50
UNION ALL SELECT feed_offset, 'country' FROM t WHERE country IS NULL OR length(country) <> 2
UNION ALL SELECT feed_offset, 'city' FROM t WHERE length(city) > 100
UNION ALL SELECT feed_offset, 'is_fraud' FROM t WHERE is_fraud IS NULL
"""

FEED_REPEAT_REPORT_SQL = """
WITH v AS (
  SELECT transaction_id, count(*) AS n, min(feed_offset) AS lo, max(feed_offset) AS hi,
         min(received_at) AS first, max(received_at) AS last
  FROM txn_feed WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id, timestamp, card_id, amount, currency, merchant, category, country, city, is_fraud)
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS versions,
       min(lo) AS first_offset, max(hi) AS last_offset,
       min(first) AS first_received, max(last) AS last_received
FROM v GROUP BY transaction_id HAVING sum(n) >= 2
"""

FEED_LATENESS_REPORT_SQL = """
WITH t AS (SELECT timestamp AS ts,
                  (epoch_us(received_at) - epoch_us(timestamp)) / CAST(1000000 AS DOUBLE) AS delay
           FROM (""" + TYPED_FEED_SQL + """) WHERE timestamp IS NOT NULL)
SELECT CAST(ts AS DATE) AS event_date, count(*) AS rows,
       count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_1d,
       max(delay) AS max_delay_s, count(*) FILTER (WHERE delay < 0) AS early
FROM t GROUP BY 1 ORDER BY 1
"""

# Feed rows that break no rule, typed.
VALID_FEED_SQL = """
SELECT * FROM (""" + TYPED_FEED_SQL + """)
WHERE transaction_id IS NOT NULL AND length(transaction_id) <= 20 AND timestamp IS NOT NULL
  AND card_id IS NOT NULL AND length(card_id) <= 20 AND amount IS NOT NULL AND amount >= 0
  AND length(currency) = 3 AND merchant IS NOT NULL AND length(merchant) <= 100
  AND category IS NOT NULL AND length(category) <= 50 AND length(country) = 2
  AND coalesce(length(city) <= 100, true) AND is_fraud IS NOT NULL
"""
