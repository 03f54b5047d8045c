"""Synthetic data job: generate a labelled table and write it as a CSV extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.operators.synthetic import synthesize_transactions
from txn_analytics.session import new_run_dir
from txn_analytics.sources.csv_extract import read_transactions_csv_files, write_transactions_csv
from txn_analytics.sources.tables import read_table, transactions


def synthetic_transactions_job(
    spark: SparkSession, catalog: DataFrame, n: int, path: str, seed: int = 42, as_of: dt.date = dt.date(2025, 3, 31)
) -> DataFrame:
    """Writes ``n`` synthetic rows as a headed CSV extract at ``path`` and
    returns the rows read back from it."""
    write_transactions_csv(synthesize_transactions(spark, catalog, n, seed=seed, as_of=as_of), path)
    return read_transactions_csv_files(spark, path)


def run_synthetic_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    """As many synthetic rows as the fact table holds, from the merchant catalog."""
    n = transactions(spark, root).count()
    path = f"{new_run_dir(spark, 'synthetic')}/extract"
    return synthetic_transactions_job(spark, read_table(spark, root, "merchant_catalog"), n, path)
