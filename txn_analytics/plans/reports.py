"""The exploratory report: every profile of the fact table in one long table.

Sections: class balance, fraud rate by country and by hour, amount and time
statistics, the amount histogram per label, and box-plot statistics per
category and label. Each row is (section, key, metric, value), so one table
holds them all and a notebook can pivot any section back out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.functions.naive_time import epoch_micros
from txn_analytics.operators import profiling
from txn_analytics.sources.tables import transactions


def _long(section: str, df: DataFrame, key: Column, metrics: list[str]) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
    return df.select(F.lit(section).alias("section"), key.cast("string").alias("key"), stacked.alias("_m")).select(
        "section", "key", "_m.metric", "_m.value"
    )


def eda_report(tx: DataFrame) -> DataFrame:
    """All exploratory profiles as (section, key, metric, value) rows."""
    def seconds(c: str) -> Column:
        return epoch_micros(F.col(c)) / 1e6

    describe = profiling.describe_amounts(tx).withColumn("first_ts", seconds("first_ts")).withColumn(
        "last_ts", seconds("last_ts")
    )
    parts = [
        _long("class_balance", profiling.class_balance(tx), F.col("is_fraud"), ["rows", "share_pct"]),
        _long("fraud_rate_by_country", profiling.fraud_rate_by_country(tx), F.col("country"), ["total", "frauds", "rate_pct"]),
        _long("fraud_rate_by_hour", profiling.fraud_rate_by_hour(tx), F.col("hour"), ["total", "frauds", "rate_pct"]),
        _long("describe_amounts", describe, F.lit("amount"),
              ["count", "mean", "std", "min", "p25", "p50", "p75", "max", "first_ts", "last_ts"]),
        _long("amount_histogram", profiling.amount_histogram(tx),
              F.concat_ws("|", F.col("is_fraud").cast("string"), F.col("bin").cast("string")), ["bin_low", "bin_high", "n"]),
        _long("amount_box_stats", profiling.amount_box_stats(tx),
              F.concat_ws("|", F.col("category"), F.col("is_fraud").cast("string")),
              ["n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_eda_report(spark: SparkSession, root: str) -> DataFrame:
    return eda_report(transactions(spark, root))
