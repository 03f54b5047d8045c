"""Column types of a CSV extract, inferred from all of its values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.functions.csvline import field_value
from txn_analytics.functions.parsing import parse_timestamp
from txn_analytics.schema import TRANSACTION_COLUMNS
from txn_analytics.sources.csv_extract import FIELD_COUNT, distinct_records
from txn_analytics.sources.tables import read_table

VALUE_CLASSES = ("nulls", "integers", "decimals", "timestamps", "booleans", "texts")


def infer_types(records: DataFrame) -> DataFrame:
    """Per column: the type that fits every value, and how many values have each class.

    A column is an integer, timestamp or boolean one when all its values are, and a
    decimal one when integers and decimals mix; anything else, and a column without
    values, is a string. An unquoted empty field is null, a quoted one is text.
    Only ``records`` with one field for each column count.
    """
    value = F.col("value")
    value_class = (
        F.when(value.isNull(), "nulls")
        .when(value.rlike(r"^-?[0-9]+\z"), "integers")
        .when(value.rlike(r"^-?[0-9]+\.[0-9]+\z"), "decimals")
        .when(parse_timestamp(value).isNotNull(), "timestamps")
        .when(value.rlike(r"^(?i:true|false)\z"), "booleans")
        .otherwise("texts")
    )
    fields = records.where(F.col("n_fields") == FIELD_COUNT).select(F.posexplode(F.transform("fields", field_value)).alias("position", "value"))
    count = lambda name: F.count_if(F.col("value_class") == name).alias(name)
    counts = fields.select("position", value_class.alias("value_class")).groupBy("position").agg(*map(count, VALUE_CLASSES))
    names = records.sparkSession.createDataFrame(list(enumerate(TRANSACTION_COLUMNS)), "position int, column_name string")
    # One row per column.
    counts = names.join(counts, "position", "left").na.fill(0, list(VALUE_CLASSES))
    values = sum((F.col(name) for name in VALUE_CLASSES[2:]), F.col(VALUE_CLASSES[1]))
    inferred = (
        F.when(values == 0, "string")
        .when(F.col("integers") == values, "integer")
        .when(F.col("integers") + F.col("decimals") == values, "decimal")
        .when(F.col("timestamps") == values, "timestamp")
        .when(F.col("booleans") == values, "boolean")
        .otherwise("string")
    )
    return counts.select("position", "column_name", inferred.alias("inferred_type"), *VALUE_CLASSES)


def run_extract_type_inference(spark: SparkSession, root: str) -> DataFrame:
    return infer_types(distinct_records(read_table(spark, root, "extract_lines")))


# DuckDB: the values of every record with ten fields, repeated lines taken once.
EXTRACT_FIELDS_SQL = r"""
SELECT file_name, line_no, text,
       list_transform(fields, lambda f: CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                                        WHEN f = '' THEN NULL ELSE f END) AS x
FROM (SELECT *, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS fields
      FROM (SELECT DISTINCT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM extract_lines)
      WHERE text NOT IN ('', 'transaction_id,timestamp,card_id,amount,currency,merchant,category,country,city,is_fraud')
        AND regexp_full_match(',' || text, '(?:,(?:"(?:[^"]|"")*"|[^,"]*))+'))
WHERE len(fields) = 10
"""

EXTRACT_TYPE_INFERENCE_SQL = r"""
WITH v AS (SELECT unnest(range(10)) AS position, unnest(x) AS value FROM (""" + EXTRACT_FIELDS_SQL + r""")),
c AS (SELECT position,
        CASE WHEN value IS NULL THEN 'n' WHEN regexp_full_match(value, '-?[0-9]+') THEN 'i'
             WHEN regexp_full_match(value, '-?[0-9]+\.[0-9]+') THEN 'd'
             WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}') AND substr(value, 18, 2) < '60'
              AND try_strptime(replace(value, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 't'
             WHEN lower(value) IN ('true', 'false') THEN 'b' ELSE 's' END AS k FROM v),
n AS (SELECT position, count(*) FILTER (WHERE k = 'n') AS nulls, count(*) FILTER (WHERE k = 'i') AS integers,
             count(*) FILTER (WHERE k = 'd') AS decimals, count(*) FILTER (WHERE k = 't') AS timestamps,
             count(*) FILTER (WHERE k = 'b') AS booleans, count(*) FILTER (WHERE k = 's') AS texts,
             string_agg(DISTINCT k, '' ORDER BY k) FILTER (WHERE k <> 'n') AS kinds FROM c GROUP BY 1)
SELECT CAST(position AS INTEGER) AS position,
       ['transaction_id', 'timestamp', 'card_id', 'amount', 'currency', 'merchant', 'category', 'country', 'city', 'is_fraud'][position + 1] AS column_name,
       CASE kinds WHEN 'i' THEN 'integer' WHEN 'd' THEN 'decimal' WHEN 'di' THEN 'decimal' WHEN 't' THEN 'timestamp'
                  WHEN 'b' THEN 'boolean' ELSE 'string' END AS inferred_type,
       nulls, integers, decimals, timestamps, booleans, texts
FROM n
"""
