"""Exploratory profiles of the fact table: class balance, rates by key,
amount statistics, histograms and box-plot statistics.

Exact quantiles come from :mod:`txn_analytics.operators.quantiles`, which
never holds a whole group's values in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_analytics.functions.exact import cents, integral_div
from txn_analytics.functions.sizing import small_side
from txn_analytics.operators.aggregates import fraud_count
from txn_analytics.operators.quantiles import exact_quantiles
from txn_analytics.sources.tables import transactions


def class_balance(tx: DataFrame) -> DataFrame:
    """Rows and percentage share of each label value."""
    counts = tx.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("rows"))
    # At most three rows (true, false, null) reach this window.
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select("is_fraud", "rows", (F.lit(100.0) * F.col("rows") / total).alias("share_pct"))


def fraud_rate_by(tx: DataFrame, key, name: str | None = None) -> DataFrame:
    """Rows, frauds and the unrounded fraud percentage per value of ``key``."""
    key_col = F.col(key) if isinstance(key, str) else key
    out = name or (key if isinstance(key, str) else "key")
    return tx.groupBy(key_col.alias(out)).agg(
        F.count(F.lit(1)).alias("total"), fraud_count().alias("frauds")
    ).withColumn("rate_pct", F.lit(100.0) * F.col("frauds") / F.col("total"))


def fraud_rate_by_country(tx: DataFrame) -> DataFrame:
    return fraud_rate_by(tx, "country").orderBy(F.desc("rate_pct"), F.asc("country"))


def fraud_rate_by_hour(tx: DataFrame) -> DataFrame:
    return fraud_rate_by(tx, F.hour("timestamp"), "hour").orderBy("hour")


def describe_amounts(tx: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of amounts, and
    the first and last timestamp.

    The three quartiles (statistics, three numbers) are computed first by the
    distributed exact-quantile operator; everything else is one aggregation.
    """
    a = F.col("amount").cast("double")
    quart = exact_quantiles(tx, [], F.col("amount"), [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).first()
    q = {k: (quart[k] if quart else None) for k in ["p25", "p50", "p75"]}
    return tx.agg(
        F.count(a).alias("count"),
        F.avg(a).alias("mean"),
        F.stddev_samp(a).alias("std"),
        F.min(a).alias("min"),
        F.max(a).alias("max"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    ).select(
        "count", "mean", "std", "min",
        *[F.lit(q[k]).cast("double").alias(k) for k in ["p25", "p50", "p75"]],
        "max", "first_ts", "last_ts",
    )


HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("bin", T.IntegerType()),
        T.StructField("bin_low", T.DoubleType()),
        T.StructField("bin_high", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)


def amount_histogram(tx: DataFrame, bins: int = 50) -> DataFrame:
    """Rows per label in ``bins`` equal-width amount bins shared by both labels.

    The global minimum and maximum (two numbers) come back to the driver; the
    bin of each row is then computed exactly in integer cents, the last bin
    closed, and counted in one aggregation.
    """
    lo, hi = tx.agg(F.min("amount"), F.max("amount")).first()
    if lo is None:
        return tx.sparkSession.createDataFrame([], HISTOGRAM_SCHEMA)
    lo_c, hi_c = int(Decimal(lo) * 100), int(Decimal(hi) * 100)
    lo_d, width = float(lo), float(hi) - float(lo)
    if hi_c == lo_c:
        bin_col = F.lit(1)
    else:
        offset = cents(F.col("amount")) - F.lit(lo_c)
        bin_col = F.least(F.lit(bins), integral_div(offset * bins, F.lit(hi_c - lo_c)) + 1)
    counted = (
        tx.filter(F.col("amount").isNotNull())
        .groupBy("is_fraud", bin_col.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.select(
        "is_fraud",
        "bin",
        (F.lit(lo_d) + (F.col("bin") - 1) * F.lit(width) / F.lit(float(bins))).alias("bin_low"),
        (F.lit(lo_d) + F.col("bin") * F.lit(width) / F.lit(float(bins))).alias("bin_high"),
        "n",
    ).orderBy("is_fraud", "bin")


def amount_box_stats(tx: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts of amounts per (category, label).

    Pass one computes the exact quartiles per group; the group table is joined
    back (broadcast after a size check, so a hot category never lands in one
    shuffle partition) to find the whiskers and outliers in pass two.
    """
    keys = ["category", "is_fraud"]
    a = F.col("amount").cast("double")
    quart = (
        exact_quantiles(tx, keys, F.col("amount"), [0.25, 0.5, 0.75], ["q1", "median", "q3"])
        .drop("n")
        .withColumn("iqr", F.col("q3") - F.col("q1"))
    )
    fences = small_side(
        quart.select(
            *[F.col(k).alias(f"_{k}") for k in keys],
            (F.col("q1") - F.lit(1.5) * F.col("iqr")).alias("_lo"),
            (F.col("q3") + F.lit(1.5) * F.col("iqr")).alias("_hi"),
            "q1", "median", "q3", "iqr",
        )
    )
    cond = [tx[k].eqNullSafe(fences[f"_{k}"]) for k in keys]
    return (
        tx.join(fences, cond, "left")
        .groupBy(*[tx[k] for k in keys])
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("q1").alias("q1"),
            F.first("median").alias("median"),
            F.first("q3").alias("q3"),
            F.first("iqr").alias("iqr"),
            F.min(F.when(a >= F.col("_lo"), a)).alias("lower_whisker"),
            F.max(F.when(a <= F.col("_hi"), a)).alias("upper_whisker"),
            F.count_if((a < F.col("_lo")) | (a > F.col("_hi"))).alias("outliers"),
        )
        .select(*keys, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")
    )


def run_class_balance(spark: SparkSession, root: str) -> DataFrame:
    return class_balance(transactions(spark, root))


def run_fraud_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    return fraud_rate_by_country(transactions(spark, root))


def run_fraud_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return fraud_rate_by_hour(transactions(spark, root))


def run_describe_amounts(spark: SparkSession, root: str) -> DataFrame:
    return describe_amounts(transactions(spark, root))


def run_amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    return amount_histogram(transactions(spark, root), 50)


def run_amount_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return amount_box_stats(transactions(spark, root))


CLASS_BALANCE_SQL = """
SELECT is_fraud, count(*) AS rows,
       CAST(100.0 AS DOUBLE) * count(*) / sum(count(*)) OVER () AS share_pct
FROM card_txns GROUP BY is_fraud
"""

FRAUD_RATE_BY_COUNTRY_SQL = """
SELECT country, count(*) AS total, count(*) FILTER (WHERE is_fraud) AS frauds,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE is_fraud) / count(*) AS rate_pct
FROM card_txns GROUP BY country ORDER BY rate_pct DESC, country
"""

FRAUD_RATE_BY_HOUR_SQL = """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS total,
       count(*) FILTER (WHERE is_fraud) AS frauds,
       CAST(100.0 AS DOUBLE) * count(*) FILTER (WHERE is_fraud) / count(*) AS rate_pct
FROM card_txns GROUP BY 1 ORDER BY 1
"""

DESCRIBE_AMOUNTS_SQL = """
SELECT count(amount) AS count, avg(CAST(amount AS DOUBLE)) AS mean,
       stddev_samp(CAST(amount AS DOUBLE)) AS std, min(CAST(amount AS DOUBLE)) AS min,
       quantile_cont(CAST(amount AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(amount AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(amount AS DOUBLE), 0.75) AS p75,
       max(CAST(amount AS DOUBLE)) AS max, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM card_txns
"""

AMOUNT_HISTOGRAM_SQL = """
WITH s AS (SELECT min(amount) AS lo, max(amount) AS hi FROM card_txns),
b AS (
  SELECT t.is_fraud,
         CAST(CASE WHEN s.hi = s.lo THEN 1
              ELSE least(50, 1 + (50 * CAST((t.amount - s.lo) * 100 AS BIGINT)) // CAST((s.hi - s.lo) * 100 AS BIGINT))
              END AS INTEGER) AS bin,
         CAST(s.lo AS DOUBLE) AS lo_d, CAST(s.hi AS DOUBLE) - CAST(s.lo AS DOUBLE) AS width
  FROM card_txns t, s WHERE t.amount IS NOT NULL)
SELECT is_fraud, bin,
       lo_d + (bin - 1) * width / CAST(50 AS DOUBLE) AS bin_low,
       lo_d + bin * width / CAST(50 AS DOUBLE) AS bin_high,
       count(*) AS n
FROM b GROUP BY is_fraud, bin, lo_d, width ORDER BY is_fraud, bin
"""

AMOUNT_BOX_STATS_SQL = """
WITH q AS (
  SELECT category, is_fraud, count(*) AS n,
         quantile_cont(CAST(amount AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median,
         quantile_cont(CAST(amount AS DOUBLE), 0.75) AS q3
  FROM card_txns GROUP BY category, is_fraud),
f AS (SELECT *, q3 - q1 AS iqr, q1 - CAST(1.5 AS DOUBLE) * (q3 - q1) AS lo,
             q3 + CAST(1.5 AS DOUBLE) * (q3 - q1) AS hi FROM q)
SELECT f.category, f.is_fraud, f.n, f.q1, f.median, f.q3, f.iqr,
       min(CAST(t.amount AS DOUBLE)) FILTER (WHERE CAST(t.amount AS DOUBLE) >= f.lo) AS lower_whisker,
       max(CAST(t.amount AS DOUBLE)) FILTER (WHERE CAST(t.amount AS DOUBLE) <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE CAST(t.amount AS DOUBLE) < f.lo OR CAST(t.amount AS DOUBLE) > f.hi) AS outliers
FROM card_txns t JOIN f ON t.category IS NOT DISTINCT FROM f.category AND t.is_fraud IS NOT DISTINCT FROM f.is_fraud
GROUP BY f.category, f.is_fraud, f.n, f.q1, f.median, f.q3, f.iqr
"""
