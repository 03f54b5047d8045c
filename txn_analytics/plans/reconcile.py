"""Reconciliation of a full load: row counts of every mart and alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.plans.alert_load import ALERT_LOAD_JOB_SQL, alert_load_job
from txn_analytics.plans.publishing import MART_PUBLISH_JOB_SQL, fraud_aggregates_job, publish_marts
from txn_analytics.schema import MART_SOURCES
from txn_analytics.session import new_run_dir
from txn_analytics.sources import alert_store
from txn_analytics.sources.snapshots import Store
from txn_analytics.sources.tables import read_table, transactions


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, as a single union of counts."""
    out = None
    for name, df in tables.items():
        one = df.groupBy().count().selectExpr(f"'{name}' AS table_name", "count AS row_count")
        out = one if out is None else out.unionByName(one)
    return out


def run_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the marts and loads the alerts, then counts all six tables."""
    run = new_run_dir(spark, "reconcile")
    tx = transactions(spark, root)
    fraud_aggregates_job(spark, tx, f"{run}/processed")
    publish_marts(spark, f"{run}/processed", f"{run}/marts")
    alerts = f"{run}/alerts"
    alert_store.replace_alerts(spark, read_table(spark, root, "alert_history"), alerts)
    alert_load_job(spark, tx, alerts)
    marts = Store(spark, f"{run}/marts")
    tables = {mart: marts.read(mart) for mart in MART_SOURCES}
    tables["alerts_by_card"] = alert_store.read_by_card(spark, alerts)
    tables["alerts_by_day"] = alert_store.read_by_day(spark, alerts)
    return table_counts(spark, tables)


TABLE_COUNTS_SQL = """
SELECT mart AS table_name, row_count FROM (""" + MART_PUBLISH_JOB_SQL + """)
UNION ALL SELECT 'alerts_by_card', count(*) FROM (""" + ALERT_LOAD_JOB_SQL + """)
UNION ALL SELECT 'alerts_by_day', count(*) FROM (""" + ALERT_LOAD_JOB_SQL + """)
"""
