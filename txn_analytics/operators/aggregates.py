"""Fraud aggregates over the transaction fact table.

Each is one hash aggregate: Spark computes partial counts and sums inside the
scan stage and shuffles only one row per group and task, so a hot category,
country or merchant costs no more than a cold one. Counts are 64-bit, money is
summed as decimals and every rounded figure is rounded half up from its exact
value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.functions.exact import mean_money, money_sum, pct_2dp
from txn_analytics.functions.sizing import small_side
from txn_analytics.schema import AGGREGATE_TYPES
from txn_analytics.sources.tables import transactions


def is_fraud() -> Column:
    """Fraud flag; a null label is not fraud."""
    return F.coalesce(F.col("is_fraud"), F.lit(False))


def fraud_count() -> Column:
    return F.count_if(is_fraud())


def fraud_summary(tx: DataFrame) -> DataFrame:
    """One row: all rows, fraud rows and the fraud percentage (null without rows)."""
    return tx.agg(
        F.count(F.lit(1)).alias("total_rows"), fraud_count().alias("fraud_rows")
    ).select("total_rows", "fraud_rows", pct_2dp(F.col("fraud_rows"), F.col("total_rows")).alias("fraud_pct"))


def group_stats() -> list[Column]:
    """Per-group statistics every fraud aggregate is formatted from."""
    return [
        F.count(F.lit(1)).alias("_rows"),
        fraud_count().alias("_frauds"),
        F.sum("amount").alias("_amount"),
        F.sum(F.when(is_fraud(), F.col("amount"))).alias("_fraud_amount"),
        F.count("amount").alias("_amounts"),
    ]


# Averages before they are fitted to a column's declared type.
WIDE_MEAN = "decimal(20,2)"


def with_declared_types(aggregate: DataFrame, name: str) -> DataFrame:
    """Aggregate ``name`` cast to its declared types; a value that does not fit raises."""
    return aggregate.select(*[F.col(c).cast(t).alias(c) for c, t in AGGREGATE_TYPES[name].items()])


def category_from_stats(stats: DataFrame) -> DataFrame:
    return stats.select(
        "category",
        F.col("_rows").alias("total_transactions"),
        F.col("_frauds").alias("fraud_count"),
        F.col("_amount").alias("total_amount"),
        F.coalesce(F.col("_fraud_amount"), F.lit(Decimal("0.00"))).alias("fraud_amount"),
        mean_money(F.col("_amount"), F.col("_amounts"), WIDE_MEAN).alias("avg_amount"),
        pct_2dp(F.col("_frauds"), F.col("_rows")).alias("fraud_rate_pct"),
    ).orderBy(F.desc("fraud_rate_pct"), F.asc("category"))


def country_from_stats(stats: DataFrame) -> DataFrame:
    return stats.select(
        "country",
        F.col("_rows").alias("total_transactions"),
        F.col("_frauds").alias("fraud_count"),
        F.col("_amount").alias("total_amount"),
        pct_2dp(F.col("_frauds"), F.col("_rows")).alias("fraud_rate_pct"),
    ).orderBy(F.desc("fraud_rate_pct"), F.asc("country"))


def hour_from_stats(stats: DataFrame) -> DataFrame:
    return stats.select(
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
        F.col("_rows").alias("total_transactions"),
        F.col("_frauds").alias("fraud_count"),
        pct_2dp(F.col("_frauds"), F.col("_rows")).alias("fraud_rate_pct"),
    ).orderBy("hour_of_day")


def merchants_from_stats(stats: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` from (merchant, category) statistics; groups without fraud drop out."""
    return (
        stats.filter(F.col("_frauds") > 0)
        .select(
            "merchant",
            "category",
            F.col("_frauds").alias("fraud_count"),
            F.col("_fraud_amount").alias("fraud_amount"),
            mean_money(F.col("_fraud_amount"), F.col("_frauds"), WIDE_MEAN).alias("avg_fraud_amount"),
        )
        .orderBy(F.desc("fraud_count"), F.asc("merchant"), F.asc("category"))
        .limit(n)
    )


def fraud_by_category(tx: DataFrame) -> DataFrame:
    """Volumes, amounts and fraud rate per category, riskiest first."""
    return with_declared_types(category_from_stats(tx.groupBy("category").agg(*group_stats())), "fraud_by_category")


def fraud_by_country(tx: DataFrame) -> DataFrame:
    """Volume, amount and fraud rate per country as stored, riskiest first."""
    return with_declared_types(country_from_stats(tx.groupBy("country").agg(*group_stats())), "fraud_by_country")


def fraud_by_hour(tx: DataFrame) -> DataFrame:
    """Volume and fraud rate per hour of the naive timestamp, in hour order."""
    return hour_from_stats(tx.groupBy(F.hour("timestamp").alias("hour_of_day")).agg(*group_stats()))


def top_fraud_merchants(tx: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` (merchant, category) groups with the most frauds.

    Only fraud rows are read (the label filter reaches the scan); sort and
    limit plan as a top-k, where each task keeps its best ``n`` groups.
    """
    stats = tx.filter(F.col("is_fraud")).groupBy("merchant", "category").agg(*group_stats())
    return with_declared_types(merchants_from_stats(stats, n), "top_fraud_merchants")


# Grouping sets of the four published aggregates, and the grouping id Spark
# gives each (a set bit marks a key column outside the set).
AGGREGATE_KEYS = ["category", "country", "hour_of_day", "merchant"]
AGGREGATE_SETS = {
    "fraud_by_category": (["category"], 0b0111),
    "fraud_by_country": (["country"], 0b1011),
    "fraud_by_hour": (["hour_of_day"], 0b1101),
    "top_fraud_merchants": (["merchant", "category"], 0b0110),
}

FROM_STATS = {
    "fraud_by_category": category_from_stats,
    "fraud_by_country": country_from_stats,
    "fraud_by_hour": hour_from_stats,
    "top_fraud_merchants": merchants_from_stats,
}


def aggregate_stats(tx: DataFrame) -> DataFrame:
    """Statistics of all four aggregates in one scan and one shuffle.

    A grouping-sets aggregation expands each row once per set inside the scan
    stage, where partial aggregation folds it away; only group rows are shuffled.
    """
    keyed = tx.withColumn("hour_of_day", F.hour("timestamp"))
    return keyed.groupingSets([keys for keys, _ in AGGREGATE_SETS.values()], *AGGREGATE_KEYS).agg(
        F.grouping_id().alias("_set"), *group_stats()
    )


def aggregates_from_stats(stats: DataFrame) -> dict[str, DataFrame]:
    """The four aggregates from their grouping sets' rows, sums and averages not yet fitted to declared types."""
    return {
        name: FROM_STATS[name](stats.filter(F.col("_set") == gid).select(*keys, *[c for c in stats.columns if c.startswith("_") and c != "_set"]))
        for name, (keys, gid) in AGGREGATE_SETS.items()
    }


def top_risk_countries(country_mart: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` countries with the highest rounded fraud rate; ties by the
    larger total amount, then by country."""
    return (
        country_mart.orderBy(F.desc("fraud_rate_pct"), F.desc("total_amount"), F.asc("country"))
        .limit(n)
        .select("country", "fraud_count", "total_transactions", "fraud_rate_pct")
    )


def category_counts(tx: DataFrame) -> DataFrame:
    """Rows per category, largest first."""
    return tx.groupBy("category").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("category"))


def daily_fraud_summary(tx: DataFrame) -> DataFrame:
    """Rows, frauds, amounts and fraud percentage per calendar day."""
    return (
        tx.groupBy(F.to_date("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            fraud_count().alias("frauds"),
            money_sum(F.col("amount")).alias("total_amount"),
            money_sum(F.when(is_fraud(), F.col("amount"))).alias("fraud_amount"),
        )
        .withColumn("fraud_pct", pct_2dp(F.col("frauds"), F.col("rows")))
        .orderBy("day")
    )


def fraud_rate_country_hour(tx: DataFrame) -> DataFrame:
    """Fraud rate per (country, hour of day)."""
    return (
        tx.groupBy("country", F.hour("timestamp").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("total_transactions"), fraud_count().alias("fraud_count"))
        .withColumn("fraud_rate_pct", pct_2dp(F.col("fraud_count"), F.col("total_transactions")))
        .orderBy("country", "hour_of_day")
    )


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per category, approximately.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so memory
    stays bounded however large a category is; its rank error is at most
    ``n / accuracy`` and every answer is an amount of the category.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        tx.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])
    )


def approx_distinct_cards(tx: DataFrame, rsd: float = 0.02, exact_below: int = 200) -> DataFrame:
    """Rows and an estimate of distinct cards per merchant.

    A HyperLogLog++ sketch per merchant (relative standard deviation ``rsd``)
    gives the estimate in one aggregation. Merchants whose estimate is below
    ``exact_below`` get an exact distinct count instead, so small counts are
    exact; only their rows take the second, deduplicating aggregation.
    """
    est = tx.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("card_id", rsd).alias("approx")
    )
    small = small_side(est.filter(F.col("approx") < exact_below).select("merchant"))
    exact = (
        tx.select("merchant", "card_id")
        .join(small, tx["merchant"].eqNullSafe(small["merchant"]), "left_semi")
        .groupBy("merchant")
        .agg(F.countDistinct("card_id").alias("exact"))
    )
    return est.join(exact, est["merchant"].eqNullSafe(exact["merchant"]), "left").select(
        est["merchant"], "rows", F.coalesce(F.col("exact"), F.col("approx")).alias("cards")
    )


def run_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    return fraud_summary(transactions(spark, root))


def run_fraud_by_category(spark: SparkSession, root: str) -> DataFrame:
    return fraud_by_category(transactions(spark, root))


def run_fraud_by_country(spark: SparkSession, root: str) -> DataFrame:
    return fraud_by_country(transactions(spark, root))


def run_fraud_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return fraud_by_hour(transactions(spark, root))


def run_top_fraud_merchants(spark: SparkSession, root: str) -> DataFrame:
    return top_fraud_merchants(transactions(spark, root), 20)


def run_top_risk_countries(spark: SparkSession, root: str) -> DataFrame:
    return top_risk_countries(fraud_by_country(transactions(spark, root)), 5)


def run_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return category_counts(transactions(spark, root))


def run_daily_fraud_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_fraud_summary(transactions(spark, root))


def run_fraud_rate_country_hour(spark: SparkSession, root: str) -> DataFrame:
    return fraud_rate_country_hour(transactions(spark, root))


def run_approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles(transactions(spark, root))


def run_approx_distinct_cards(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_cards(transactions(spark, root))


# Reference SQL (DuckDB, tables as views) for the exact aggregates above.

FRAUD_SUMMARY_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE is_fraud) AS fraud_rows,
       CASE WHEN count(*) > 0 THEN CAST(CAST(
         (20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*))
       AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) END AS fraud_pct
FROM card_txns
"""

FRAUD_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT category, count(*) AS total_transactions,
         count(*) FILTER (WHERE is_fraud) AS fraud_count,
         sum(amount) AS total, count(amount) AS amounts,
         coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS fraud_total
  FROM card_txns GROUP BY category)
SELECT category, total_transactions, fraud_count,
       CAST(total AS DECIMAL(14,2)) AS total_amount,
       CAST(fraud_total AS DECIMAL(14,2)) AS fraud_amount,
       CAST(CAST(sign(total * 100) * ((2 * abs(CAST(total * 100 AS BIGINT)) + amounts) // (2 * amounts))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS avg_amount,
       CAST(CAST((20000 * fraud_count + total_transactions) // (2 * total_transactions)
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS fraud_rate_pct
FROM g ORDER BY fraud_rate_pct DESC, category
"""

FRAUD_BY_COUNTRY_SQL = """
SELECT country, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud) AS fraud_count,
       CAST(sum(amount) AS DECIMAL(14,2)) AS total_amount,
       CAST(CAST((20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS fraud_rate_pct
FROM card_txns GROUP BY country ORDER BY fraud_rate_pct DESC, country
"""

FRAUD_BY_HOUR_SQL = """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour_of_day, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud) AS fraud_count,
       CAST(CAST((20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS fraud_rate_pct
FROM card_txns GROUP BY 1 ORDER BY 1
"""

TOP_FRAUD_MERCHANTS_SQL = """
WITH g AS (
  SELECT merchant, category, count(*) AS fraud_count, sum(amount) AS total
  FROM card_txns WHERE is_fraud GROUP BY merchant, category)
SELECT merchant, category, fraud_count,
       CAST(total AS DECIMAL(14,2)) AS fraud_amount,
       CAST(CAST(sign(total * 100) * ((2 * abs(CAST(total * 100 AS BIGINT)) + fraud_count) // (2 * fraud_count))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(10,2)) AS avg_fraud_amount
FROM g ORDER BY fraud_count DESC, merchant, category LIMIT 20
"""

TOP_RISK_COUNTRIES_SQL = """
SELECT country, fraud_count, total_transactions, fraud_rate_pct FROM (
  SELECT country, count(*) AS total_transactions,
         count(*) FILTER (WHERE is_fraud) AS fraud_count,
         sum(amount) AS total,
         CAST(CAST((20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*))
              AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS fraud_rate_pct
  FROM card_txns GROUP BY country)
ORDER BY fraud_rate_pct DESC, total DESC, country LIMIT 5
"""

CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS n FROM card_txns GROUP BY category ORDER BY n DESC, category
"""

DAILY_FRAUD_SUMMARY_SQL = """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE is_fraud) AS frauds,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(14,2)) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(14,2)) AS fraud_amount,
       CAST(CAST((20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS fraud_pct
FROM card_txns GROUP BY 1 ORDER BY 1
"""

FRAUD_RATE_COUNTRY_HOUR_SQL = """
SELECT country, CAST(hour(timestamp) AS INTEGER) AS hour_of_day,
       count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud) AS fraud_count,
       CAST(CAST((20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*))
            AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS fraud_rate_pct
FROM card_txns GROUP BY 1, 2 ORDER BY 1, 2
"""
