"""Jobs over CSV extracts: reading with a malformed-line report, auditing,
writing, and the all-or-nothing load into the fact table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.operators.aggregates import category_counts
from txn_analytics.operators.validation import typed_columns
from txn_analytics.schema import CSV_HEADER, TRANSACTION_COLUMNS, TRANSACTIONS_SCHEMA
from txn_analytics.session import new_run_dir
from txn_analytics.sources import csv_extract
from txn_analytics.sources.snapshots import Store
from txn_analytics.sources.tables import read_table, transactions

log = logging.getLogger(__name__)


FACTS = "card_txns"


def load_transactions(spark: SparkSession, lines: DataFrame, target: str, staging: str) -> DataFrame:
    """Full refresh of the fact table in the store at ``target`` from extract lines.

    Every rule is checked before anything is written. The table is replaced
    only when every violation count is zero; otherwise it is left exactly as it
    was. Lines are deduplicated and split once and staged, so the checks and
    the write read the parsed records instead of parsing again.
    Returns the violation count of each rule.
    """
    csv_extract.split_records(lines).write.parquet(f"{staging}/records")
    staged = spark.read.parquet(f"{staging}/records")
    counts = csv_extract.record_violations(staged).collect()
    result = spark.createDataFrame(counts, "rule string, violations bigint")
    broken = {r["rule"]: r["violations"] for r in counts if r["violations"]}
    if broken:
        log.warning("load refused, fact table kept: %s", broken)
        return result
    Store(spark, target).replace(FACTS, csv_extract.fact_rows(staged))
    log.info("fact table replaced at %s", target)
    return result


def load_csv_folder(spark: SparkSession, folder: str, target: str, staging: str) -> DataFrame:
    """Full refresh of the fact table in the store at ``target`` from a folder of CSV files.

    Each file's header names its columns; where ``is_fraud`` is missing, rows load as
    legitimate. If any record breaks a load rule nothing is loaded, the violations
    are logged by rule, and the result is empty; else it is the loaded table.
    """
    csv_extract.folder_records(spark, folder).write.parquet(f"{staging}/records")
    staged = spark.read.parquet(f"{staging}/records")
    sound = staged.where(F.col("n_fields") == csv_extract.FIELD_COUNT).select(*TRANSACTION_COLUMNS)
    broken = {r["rule"]: r["violations"] for r in csv_extract.value_violations(staged, sound).collect() if r["violations"]}
    if broken:
        log.warning("load refused, fact table kept: %s", broken)
        return spark.createDataFrame([], TRANSACTIONS_SCHEMA)
    store = Store(spark, target)
    store.replace(FACTS, sound.select(*typed_columns(blank_text_is_null=False)))
    facts = store.read(FACTS)
    by_category = category_counts(facts.withColumn("category", F.concat_ws(" fraud=", "category", "is_fraud"))).collect()
    log.info("loaded %s rows: %s", sum(r["n"] for r in by_category), {r["category"]: r["n"] for r in by_category})
    return facts


def run_read_transactions_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the extract; malformed lines go to a report table."""
    lines = read_table(spark, root, "extract_lines")
    report = f"{new_run_dir(spark, 'malformed-lines')}/malformed"
    csv_extract.malformed_lines(lines).write.parquet(report)
    log.info("malformed lines reported at %s", report)
    return csv_extract.read_transactions_csv(lines)


def run_extract_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return csv_extract.extract_file_audit(read_table(spark, root, "extract_lines"))


def run_transaction_load(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "transaction-load")
    return load_transactions(spark, read_table(spark, root, "extract_lines"), f"{run}/card_txns", f"{run}/staging")


def run_write_transactions_csv(spark: SparkSession, root: str) -> DataFrame:
    """Writes the fact table as an extract and returns its data records; one with a line break is one row."""
    path = f"{new_run_dir(spark, 'extract')}/extract"
    csv_extract.write_transactions_csv(transactions(spark, root), path)
    return csv_extract.csv_records(spark, path).filter(F.col("text") != CSV_HEADER).select(F.col("text").alias("line"))


# DuckDB: one row per distinct record line with its raw fields.
EXTRACT_RECORDS_SQL = r"""
WITH d AS (SELECT file_name, line_no, min(line) AS raw_line, count(*) AS copies
           FROM extract_lines GROUP BY 1, 2),
t AS (SELECT *, regexp_replace(raw_line, '\r$', '') AS text FROM d),
k AS (SELECT *, CASE WHEN text = '' THEN 'blank'
                     WHEN text = 'transaction_id,timestamp,card_id,amount,currency,merchant,category,country,city,is_fraud'
                     THEN 'header' ELSE 'record' END AS kind FROM t)
SELECT *, CASE WHEN kind = 'record' THEN
            CASE WHEN regexp_full_match(',' || text, '(?:,(?:"(?:[^"]|"")*"|[^,"]*))+')
                 THEN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1) END END AS fields
FROM k
"""

EXTRACT_FILE_AUDIT_SQL = """
SELECT file_name, CAST(coalesce(sum(copies) FILTER (WHERE line_no = 1), 0) AS BIGINT) AS deliveries,
       count(*) AS lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'record') AS records,
       count(*) FILTER (WHERE kind = 'record' AND coalesce(len(fields), -1) <> 10) AS malformed,
       bool_and(raw_line LIKE '%' || chr(13)) AS crlf
FROM (""" + EXTRACT_RECORDS_SQL + """) GROUP BY file_name
"""

EXTRACT_VALUES_SQL = r"""
WITH r AS (SELECT file_name, line_no, fields FROM (""" + EXTRACT_RECORDS_SQL + r""")
           WHERE kind = 'record' AND len(fields) = 10),
v AS (SELECT file_name, line_no,
        list_transform(fields, lambda f: CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                                         WHEN f = '' THEN NULL ELSE f END) AS x FROM r)
SELECT file_name, line_no, x[1] AS transaction_id, x[2] AS ts_text, x[3] AS card_id, x[4] AS amount_text,
       x[5] AS currency, x[6] AS merchant, x[7] AS category, x[8] AS country, x[9] AS city, x[10] AS label_text
FROM v
"""

READ_TRANSACTIONS_CSV_SQL = r"""
SELECT file_name, line_no, transaction_id,
  CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$')
        AND CAST(substr(ts_text, 18, 2) AS INTEGER) < 60
       THEN try_strptime(replace(ts_text, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS timestamp,
  card_id,
  CASE WHEN regexp_matches(amount_text, '^-?\d+(\.\d{1,2})?$')
        AND abs(TRY_CAST(amount_text AS DECIMAL(38,2))) < 10000000000
       THEN CAST(TRY_CAST(amount_text AS DECIMAL(38,2)) AS DECIMAL(12,2)) END AS amount,
  currency, merchant, category, country, city,
  CASE WHEN lower(label_text) IN ('true', '1') THEN true
       WHEN lower(label_text) IN ('false', '0') THEN false END AS is_fraud
FROM (""" + EXTRACT_VALUES_SQL + ")"

TRANSACTION_LOAD_SQL = """
WITH rec AS (SELECT * FROM (""" + EXTRACT_RECORDS_SQL + """) WHERE kind = 'record'),
t AS (SELECT r.*, e.* EXCLUDE (file_name, line_no) FROM (""" + READ_TRANSACTIONS_CSV_SQL + """) r
      JOIN (""" + EXTRACT_VALUES_SQL + """) e USING (file_name, line_no)),
ids AS (SELECT transaction_id, count(*) AS n FROM t WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT 'fields' AS rule, (SELECT count(*) FROM rec WHERE coalesce(len(fields), -1) <> 10) AS violations
UNION ALL SELECT 'id_null', count(*) FILTER (WHERE transaction_id IS NULL) FROM t
UNION ALL SELECT 'id_duplicate', (SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM ids)
UNION ALL SELECT 'id_length', count(*) FILTER (WHERE length(transaction_id) > 20) FROM t
UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM t
UNION ALL SELECT 'card_null', count(*) FILTER (WHERE card_id IS NULL) FROM t
UNION ALL SELECT 'card_length', count(*) FILTER (WHERE length(card_id) > 20) FROM t
UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL) FROM t
UNION ALL SELECT 'amount_negative', count(*) FILTER (WHERE amount < 0) FROM t
UNION ALL SELECT 'currency', count(*) FILTER (WHERE coalesce(length(currency) <> 3, true)) FROM t
UNION ALL SELECT 'merchant', count(*) FILTER (WHERE merchant IS NULL OR length(merchant) > 100) FROM t
UNION ALL SELECT 'category', count(*) FILTER (WHERE category IS NULL OR length(category) > 50) FROM t
UNION ALL SELECT 'country', count(*) FILTER (WHERE coalesce(length(country) <> 2, true)) FROM t
UNION ALL SELECT 'city_length', count(*) FILTER (WHERE length(city) > 100) FROM t
UNION ALL SELECT 'label', count(*) FILTER (WHERE is_fraud IS NULL) FROM t
"""

WRITE_TRANSACTIONS_CSV_SQL = r"""
SELECT concat_ws(',',
  CASE WHEN transaction_id IS NULL THEN '' WHEN regexp_matches(transaction_id, '[,"\r\n]') OR transaction_id LIKE ' %' OR transaction_id LIKE '% ' OR transaction_id = '' THEN '"' || replace(transaction_id, '"', '""') || '"' ELSE transaction_id END,
  coalesce(strftime(timestamp, '%Y-%m-%dT%H:%M:%S'), ''),
  CASE WHEN card_id IS NULL THEN '' WHEN regexp_matches(card_id, '[,"\r\n]') OR card_id LIKE ' %' OR card_id LIKE '% ' OR card_id = '' THEN '"' || replace(card_id, '"', '""') || '"' ELSE card_id END,
  coalesce(CAST(amount AS VARCHAR), ''),
  CASE WHEN currency IS NULL THEN '' WHEN regexp_matches(currency, '[,"\r\n]') OR currency LIKE ' %' OR currency LIKE '% ' OR currency = '' THEN '"' || replace(currency, '"', '""') || '"' ELSE currency END,
  CASE WHEN merchant IS NULL THEN '' WHEN regexp_matches(merchant, '[,"\r\n]') OR merchant LIKE ' %' OR merchant LIKE '% ' OR merchant = '' THEN '"' || replace(merchant, '"', '""') || '"' ELSE merchant END,
  CASE WHEN category IS NULL THEN '' WHEN regexp_matches(category, '[,"\r\n]') OR category LIKE ' %' OR category LIKE '% ' OR category = '' THEN '"' || replace(category, '"', '""') || '"' ELSE category END,
  CASE WHEN country IS NULL THEN '' WHEN regexp_matches(country, '[,"\r\n]') OR country LIKE ' %' OR country LIKE '% ' OR country = '' THEN '"' || replace(country, '"', '""') || '"' ELSE country END,
  CASE WHEN city IS NULL THEN '' WHEN regexp_matches(city, '[,"\r\n]') OR city LIKE ' %' OR city LIKE '% ' OR city = '' THEN '"' || replace(city, '"', '""') || '"' ELSE city END,
  CASE WHEN is_fraud THEN 'True' WHEN NOT is_fraud THEN 'False' ELSE '' END) AS line
FROM card_txns
"""
