"""Named aggregate datasets: one Parquet folder per aggregate under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.operators.aggregates import with_declared_types

# Aggregates the fraud aggregates job publishes.
AGGREGATE_NAMES = ["fraud_by_category", "fraud_by_country", "fraud_by_hour", "top_fraud_merchants"]


def aggregate_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_aggregate(df: DataFrame, root: str, name: str) -> None:
    """Replace aggregate ``name`` under ``root``; executors write the files."""
    df.write.mode("overwrite").parquet(aggregate_path(root, name))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Aggregate ``name`` as written: sums and averages may exceed their declared types.

    An unknown name is an error, not an empty result.
    """
    if name not in AGGREGATE_NAMES:
        raise ValueError(f"unknown aggregate {name!r}; known: {', '.join(AGGREGATE_NAMES)}")
    return spark.read.parquet(aggregate_path(root, name))


def read_aggregate(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Aggregate ``name`` in its declared types; a value that does not fit raises."""
    return with_declared_types(read_stored(spark, root, name), name)
