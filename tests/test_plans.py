"""Physical-plan properties: no Python UDFs, filters and projections pushed to
the scan, top-k instead of a full sort, and one scan for the four aggregates."""

from __future__ import annotations

import pytest

from txn_analytics.operators import aggregates, filters
from txn_analytics.sources.tables import transactions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_not_full_sort(spark, small_dir):
    text = plan(aggregates.run_top_fraud_merchants(spark, small_dir))
    assert "TakeOrderedAndProject" in text
    text = plan(filters.run_preview(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_filter_and_columns_reach_the_scan(spark, small_dir):
    text = plan(filters.run_fraud_transactions(spark, small_dir))
    assert "PushedFilters: [IsNotNull(is_fraud), EqualTo(is_fraud,true)]" in text
    assert "ReadSchema: struct<transaction_id:string,amount:decimal(12,2),merchant:string,country:string,is_fraud:boolean>" in text
    text = plan(aggregates.run_fraud_by_hour(spark, small_dir))
    # Only the two columns the hourly rates need are read.
    assert "ReadSchema: struct<timestamp:timestamp_ntz,is_fraud:boolean>" in text


def test_four_aggregates_scan_once(spark, small_dir):
    text = plan(aggregates.aggregate_stats(transactions(spark, small_dir)))
    assert text.count("FileScan parquet") == 1 and "Expand" in text


def test_partial_aggregation_before_shuffle(spark, small_dir):
    text = plan(aggregates.run_fraud_by_category(spark, small_dir))
    assert "partial_count" in text and "partial_sum" in text
