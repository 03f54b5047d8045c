"""Named Parquet tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transaction fact table ``card_txns``."""
    return read_table(spark, root, "card_txns")
