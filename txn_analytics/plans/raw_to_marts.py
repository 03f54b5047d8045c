"""The whole batch from raw CSV extract files to published marts.

Sound records become the fact table, the others are quarantined with their reasons,
fraud alerts are raised and the marts are published. All tables live in one store, where each is
replaced in one step, so readers keep the earlier tables until the new ones are complete.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.functions.csvline import field_value
from txn_analytics.operators.alerts import build_alerts
from txn_analytics.operators.type_inference import EXTRACT_FIELDS_SQL
from txn_analytics.plans.extracts import FACTS
from txn_analytics.plans.publishing import fraud_aggregates_job, publish_marts
from txn_analytics.schema import MART_KEYS, TRANSACTION_COLUMNS
from txn_analytics.session import new_run_dir
from txn_analytics.sources import alert_store
from txn_analytics.sources.csv_extract import FIELD_COUNT, broken_rules, distinct_records, fact_rows
from txn_analytics.sources.snapshots import Store
from txn_analytics.sources.tables import read_table

log = logging.getLogger(__name__)

QUARANTINE = "quarantined_records"
REPORTED_MARTS = ("mart_fraud_by_category", "mart_fraud_by_country", "mart_fraud_by_hour")


def judged_records(lines: DataFrame) -> DataFrame:
    """Distinct records of ``lines`` with ``reasons``, the load rules that each breaks.

    A record without one field per column breaks ``fields`` alone. Every record whose
    id another record shares breaks ``id_duplicate``.
    """
    records = distinct_records(lines)
    complete = F.col("n_fields") == FIELD_COUNT
    raw = {name: field_value(F.get("fields", F.lit(i))) for i, name in enumerate(TRANSACTION_COLUMNS)}
    reasons = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in broken_rules(raw).items()]))
    records = records.select(
        "*", F.when(complete, reasons).otherwise(F.array(F.lit("fields"))).alias("broken"), F.when(complete, raw["transaction_id"]).alias("record_id")
    )
    shared = records.where("record_id IS NOT NULL").groupBy("record_id").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    joined = records.join(shared, "record_id", "left")
    repeated = F.when(F.col("holders") > 1, F.array(F.lit("id_duplicate"))).otherwise(F.array().cast("array<string>"))
    return joined.select("file_name", "line_no", "text", "fields", "n_fields", F.concat("broken", repeated).alias("reasons"))


def raw_to_marts_job(spark: SparkSession, lines: DataFrame, target: str, staging: str) -> DataFrame:
    """Loads ``lines`` into the store at ``target`` and returns the rows of the three grouped marts."""
    judged_records(lines).write.parquet(f"{staging}/records")
    records = spark.read.parquet(f"{staging}/records")
    store = Store(spark, target)
    quarantined = records.where(F.size("reasons") > 0).select("file_name", "line_no", "text", "reasons")
    loaded = {QUARANTINE: store.stage(quarantined), FACTS: store.stage(fact_rows(records.where(F.size("reasons") == 0)))}
    store.commit(store.current(), loaded)
    facts = store.read(FACTS)
    alert_store.replace_alerts(spark, build_alerts(facts), target)
    fraud_aggregates_job(spark, facts, f"{staging}/aggregates")
    counts = {r["mart"]: r["row_count"] for r in publish_marts(spark, f"{staging}/aggregates", target).collect()}
    for name in (QUARANTINE, FACTS, alert_store.BY_DAY, alert_store.BY_CARD):
        counts[name] = store.read(name).count()
    for name, rows in counts.items():
        log.info("table %s holds %s rows", name, rows)
    marts = [
        store.read(mart).select(
            F.lit(mart).alias("mart"), F.col(MART_KEYS[mart][0]).cast("string").alias("value"), "total_transactions", "fraud_count", "fraud_rate_pct"
        )
        for mart in REPORTED_MARTS
    ]
    return marts[0].unionByName(marts[1]).unionByName(marts[2])


def run_raw_to_marts_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "raw-to-marts")
    return raw_to_marts_job(spark, read_table(spark, root, "extract_lines"), f"{run}/store", f"{run}/staging")


RAW_TO_MARTS_SQL = r"""
WITH r AS (SELECT *, count(*) OVER (PARTITION BY x[1]) AS holders FROM (""" + EXTRACT_FIELDS_SQL + r""")),
facts AS (
  SELECT x[7] AS category, x[8] AS country, hour(try_strptime(replace(x[2], ' ', 'T'), '%Y-%m-%dT%H:%M:%S')) AS hour_of_day,
         lower(x[10]) IN ('true', '1') AS is_fraud
  FROM r
  WHERE x[1] IS NOT NULL AND holders = 1 AND length(x[1]) <= 20
    AND regexp_full_match(x[2], '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}') AND substr(x[2], 18, 2) < '60'
    AND try_strptime(replace(x[2], ' ', 'T'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
    AND length(x[3]) <= 20 AND regexp_full_match(x[4], '-?\d+(\.\d{1,2})?')
    AND TRY_CAST(x[4] AS DECIMAL(38,2)) BETWEEN 0 AND 9999999999.99
    AND length(x[5]) = 3 AND length(x[6]) <= 100 AND length(x[7]) <= 50 AND length(x[8]) = 2
    AND coalesce(length(x[9]) <= 100, true) AND lower(x[10]) IN ('true', 'false', '1', '0')),
m AS (SELECT 'mart_fraud_by_category' AS mart, category AS value, is_fraud FROM facts
      UNION ALL SELECT 'mart_fraud_by_country', country, is_fraud FROM facts
      UNION ALL SELECT 'mart_fraud_by_hour', CAST(hour_of_day AS VARCHAR), is_fraud FROM facts)
SELECT mart, value, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud) AS fraud_count,
       CAST(CAST((20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(5,2)) AS fraud_rate_pct
FROM m GROUP BY 1, 2
"""
