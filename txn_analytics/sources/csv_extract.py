"""CSV extracts of the fact table: reading, auditing, loading and writing.

An extract is a set of headed UTF-8 CSV files with the ten fact-table columns.
Extract files may arrive as a table of text lines (``file_name``, ``line_no``,
``line``); splitting is then a column expression (a regular expression that
follows CSV quoting), so every line is parsed inside the scan stage with no
Python. Repeated deliveries of a file give repeated (file, line) pairs, which
are collapsed by one aggregation keyed on (file_name, line_no).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txn_analytics.functions.naive_time import iso_seconds
from txn_analytics.functions.csvline import field_value, quote_field, raw_fields, strip_cr
from txn_analytics.functions.parsing import parse_amount, parse_label, parse_timestamp
from txn_analytics.functions.sizing import small_side
from txn_analytics.operators.validation import EXACT_LENGTH, MAX_LENGTH, typed_columns
from txn_analytics.schema import CSV_HEADER, RAW_TRANSACTIONS_SCHEMA, TRANSACTION_COLUMNS, TRANSACTIONS_SCHEMA

FIELD_COUNT = len(TRANSACTION_COLUMNS)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the line, its copies, and its kind
    ('blank', 'header' or 'record') once one trailing carriage return is dropped."""
    per_line = lines.groupBy("file_name", "line_no").agg(
        F.min("line").alias("raw_line"), F.count(F.lit(1)).alias("copies")
    )
    text = strip_cr(F.col("raw_line"))
    kind = F.when(text == "", "blank").when(text == CSV_HEADER, "header").otherwise("record")
    return per_line.select(
        "file_name", "line_no", "copies", F.col("raw_line").endswith("\r").alias("crlf"),
        text.alias("text"), kind.alias("kind"),
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Record lines with their raw fields (null when quoting is broken) and field count."""
    return (
        distinct_lines(lines)
        .filter(F.col("kind") == "record")
        .withColumn("fields", raw_fields(F.col("text")))
        .withColumn("n_fields", F.coalesce(F.size("fields"), F.lit(-1)))
    )


def distinct_records(lines: DataFrame) -> DataFrame:
    """Records of ``lines``, rows equal in file, number and text taken once, with raw fields and field count.

    Unlike :func:`split_records`, two texts under one line number are two records.
    """
    texts = lines.select("file_name", "line_no", strip_cr(F.col("line")).alias("text")).distinct()
    fields = texts.where((F.col("text") != "") & (F.col("text") != CSV_HEADER)).withColumn("fields", raw_fields(F.col("text")))
    return fields.withColumn("n_fields", F.coalesce(F.size("fields"), F.lit(-1)))


def raw_columns() -> list[Column]:
    """The ten values of a split record, as text."""
    return [field_value(F.col("fields")[i]).alias(name) for i, name in enumerate(TRANSACTION_COLUMNS)]


# Column in which Spark's CSV reader leaves a record's text.
_RECORD = "record"


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path`` as it stands there: file_name and ``text``, header records included.

    Quoted fields may hold line breaks, so one task reads a whole file. Spark keeps
    the text of records that do not have the schema's one field; a record that has
    is its own text.
    """
    schema = T.StructType([T.StructField("only", T.StringType()), T.StructField(_RECORD, T.StringType())])
    rows = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .option("columnNameOfCorruptRecord", _RECORD)
        .csv(path)
    )
    return rows.select(F.input_file_name().alias("file_name"), strip_cr(F.coalesce(_RECORD, "only")).alias("text"))


def folder_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of CSV files, each with its values in fact-table order.

    A file's header names its columns, in any order; ``is_fraud`` may be missing and
    is then false. ``n_fields`` is the fact table's number of columns where a record
    has as many fields as its header, else -1. A file whose header lacks another
    column, or that has no header, has no sound records.
    """
    fields = csv_records(spark, path).select("file_name", raw_fields(F.col("text")).alias("fields"))
    names = F.transform("fields", field_value)
    is_header = F.coalesce(F.forall(names, lambda n: n.isin(TRANSACTION_COLUMNS)), F.lit(False))
    fields = fields.withColumn("header", F.when(is_header, names))
    # One row per file. Joined by a shuffle, all records of a file would meet in one task.
    headers = small_side(fields.where("header IS NOT NULL").groupBy("file_name").agg(F.min("header").alias("names")))
    records = fields.where("header IS NULL").drop("header").join(headers, "file_name", "left")
    place = lambda name: F.array_position("names", name).cast("int")
    complete = F.array_size(F.array_except(F.array(*map(F.lit, TRANSACTION_COLUMNS[:-1])), "names")) == 0
    sound = F.coalesce(complete & (F.size("fields") == F.size("names")), F.lit(False))
    values = {name: field_value(F.get("fields", place(name) - 1)) for name in TRANSACTION_COLUMNS}
    values["is_fraud"] = F.when(place("is_fraud") == 0, "false").otherwise(values["is_fraud"])
    columns = [without_excess_spaces(value, name).alias(name) for name, value in values.items()]
    return records.select("file_name", F.when(sound, FIELD_COUNT).otherwise(-1).alias("n_fields"), *columns)


def without_excess_spaces(value: Column, name: str) -> Column:
    """``value`` without the trailing spaces that exceed the column's length, as a relational table stores it."""
    limit = (MAX_LENGTH | EXACT_LENGTH).get(name)
    if limit is None:
        return value
    return F.when(F.rtrim(F.substring(value, limit + 1, 1 << 30)) == "", F.substring(value, 1, limit)).otherwise(value)


def records_to_rows(records: DataFrame) -> DataFrame:
    """Typed transaction rows of the split records with exactly ten fields."""
    raw = records.filter(F.col("n_fields") == FIELD_COUNT).select("file_name", "line_no", *raw_columns())
    return raw.select("file_name", "line_no", *typed_columns(blank_text_is_null=False))


def read_transactions_csv(lines: DataFrame) -> DataFrame:
    """Typed transaction rows of every record line with exactly ten fields.

    Text keeps case, spaces and Unicode; an unquoted empty field is null and a
    quoted empty one the empty string; timestamps, amounts and labels that do
    not parse are null.
    """
    return records_to_rows(split_records(lines))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Record lines that do not split into exactly ten fields."""
    return split_records(lines).filter(F.col("n_fields") != FIELD_COUNT).select("file_name", "line_no", "n_fields", "text")


def extract_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: deliveries, distinct lines, blank, header and record lines,
    malformed records and whether every line ends with a carriage return."""
    per_line = distinct_lines(lines).withColumn(
        "n_fields", F.when(F.col("kind") == "record", F.coalesce(F.size(raw_fields(F.col("text"))), F.lit(-1)))
    )
    return per_line.groupBy("file_name").agg(
        F.sum(F.when(F.col("line_no") == 1, F.col("copies")).otherwise(0)).cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "record").alias("records"),
        F.count_if((F.col("kind") == "record") & (F.col("n_fields") != FIELD_COUNT)).alias("malformed"),
        F.bool_and("crlf").alias("crlf"),
    )


# Load rules of a CSV extract, in reporting order.
LOAD_RULES = [
    "fields", "id_null", "id_duplicate", "id_length", "timestamp", "card_null", "card_length",
    "amount", "amount_negative", "currency", "merchant", "category", "country", "city_length", "label",
]


def load_violations(lines: DataFrame) -> DataFrame:
    """Number of records breaking each load rule (zero counts included).

    A record without exactly ten fields counts under ``fields`` only; an id
    shared by several records counts once per record under ``id_duplicate``.
    """
    return record_violations(split_records(lines))


def record_violations(recs: DataFrame) -> DataFrame:
    """:func:`load_violations` over records already split by :func:`split_records`."""
    return value_violations(recs, recs.filter(F.col("n_fields") == FIELD_COUNT).select(*raw_columns()))


def broken_rules(raw: dict[str, Column]) -> dict[str, Column]:
    """For each load rule on a single record's values, whether the ten ``raw`` texts break it."""
    L = F.char_length
    timestamp, amount, label = parse_timestamp(raw["timestamp"]), parse_amount(raw["amount"]), parse_label(raw["is_fraud"])
    checks = {
        "id_null": raw["transaction_id"].isNull(),
        "id_length": L(raw["transaction_id"]) > 20,
        "timestamp": timestamp.isNull(),
        "card_null": raw["card_id"].isNull(),
        "card_length": L(raw["card_id"]) > 20,
        "amount": amount.isNull(),
        "amount_negative": amount < 0,
        "currency": F.coalesce(L(raw["currency"]) != 3, F.lit(True)),
        "merchant": raw["merchant"].isNull() | (L(raw["merchant"]) > 100),
        "category": raw["category"].isNull() | (L(raw["category"]) > 50),
        "country": F.coalesce(L(raw["country"]) != 2, F.lit(True)),
        "city_length": L(raw["city"]) > 100,
        "label": label.isNull(),
    }
    return {rule: F.coalesce(broken, F.lit(False)) for rule, broken in checks.items()}


def value_violations(recs: DataFrame, ok: DataFrame) -> DataFrame:
    """Violations among ``recs``, of which ``ok`` holds the ten raw values of those with the right number of fields."""
    checks = broken_rules({name: F.col(name) for name in TRANSACTION_COLUMNS})
    per_rule = ok.agg(*[F.count_if(broken).alias(rule) for rule, broken in checks.items()])
    bad_fields = recs.agg(F.count_if(F.col("n_fields") != FIELD_COUNT).alias("fields"))
    dupes = (
        ok.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("id_duplicate"))
    )
    counts = [_one_row_per_rule(bad_fields), _one_row_per_rule(dupes), _one_row_per_rule(per_rule)]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def _one_row_per_rule(counts: DataFrame) -> DataFrame:
    """A single row of counts, one column per rule, as rows of (rule, violations)."""
    rules = [F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in counts.columns]
    return counts.select(F.inline(F.array(*rules)))


def fact_rows(records: DataFrame) -> DataFrame:
    """Split records typed as the fact table (after a clean check)."""
    return records_to_rows(records).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRANSACTIONS_SCHEMA.fields]
    )


def format_transaction_lines(tx: DataFrame, columns: list[str] = TRANSACTION_COLUMNS) -> DataFrame:
    """Each fact row as one CSV line: ISO timestamps to the second, two-decimal
    amounts, True/False labels, null as an empty field, quoting only where needed."""
    def text(name: str) -> Column:
        return quote_field(F.col(name))

    special = {
        "timestamp": lambda: F.coalesce(iso_seconds(F.col("timestamp")), F.lit("")),
        "amount": lambda: F.coalesce(F.col("amount").cast("string"), F.lit("")),
        "is_fraud": lambda: F.when(F.col("is_fraud"), "True").when(~F.col("is_fraud"), "False").otherwise(""),
    }
    return tx.select(F.concat_ws(",", *[special[c]() if c in special else text(c) for c in columns]).alias("line"))


# Most records of a written file. A file whose fields may hold line breaks is read by one task.
RECORDS_PER_FILE = 500_000


def write_transactions_csv(
    tx: DataFrame, path: str, columns: list[str] = TRANSACTION_COLUMNS, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Replace the extract at ``path``: headed files of ``columns``, one record per row, LF ends.

    No file holds more than ``records_per_file`` records. Lines are formatted by
    :func:`format_transaction_lines`; Spark's CSV writer only adds the header to each
    file, so its own quoting is switched off.
    """
    (
        format_transaction_lines(tx, columns)
        .withColumnRenamed("line", ",".join(columns))
        .write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", records_per_file)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        .csv(path)
    )


# Spelling of null for Spark's CSV reader: an unquoted empty field is read as
# this text (then null), so a quoted empty field can stay the empty string.
NULL_SENTINEL = "\u0000"


def read_transactions_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed fact rows of headed CSV files at ``path``, with an explicit schema."""
    raw = (
        spark.read.schema(RAW_TRANSACTIONS_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select(*typed_columns(blank_text_is_null=False))
