"""CSV extracts: parsing, audit and load rules against reference SQL; the
write-then-read round trip; the all-or-nothing load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import DATA_DIR
from tests.oracle import assert_matches
from txn_analytics.plans import extracts
from txn_analytics.schema import CSV_HEADER
from txn_analytics.sources import csv_extract
from txn_analytics.sources.tables import transactions

CASES = [
    (extracts.run_read_transactions_csv, extracts.READ_TRANSACTIONS_CSV_SQL),
    (extracts.run_extract_file_audit, extracts.EXTRACT_FILE_AUDIT_SQL),
    (extracts.run_transaction_load, extracts.TRANSACTION_LOAD_SQL),
    (extracts.run_write_transactions_csv, extracts.WRITE_TRANSACTIONS_CSV_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, scale):
    root = os.path.join(DATA_DIR, scale)
    assert_matches(run(spark, root), sql, root)


def test_round_trip(spark, mid_dir, tmp_path):
    tx = transactions(spark, mid_dir)
    csv_extract.write_transactions_csv(tx, str(tmp_path / "x"))
    back = csv_extract.read_transactions_csv_files(spark, str(tmp_path / "x"))
    assert back.exceptAll(tx).count() == 0 and tx.exceptAll(back).count() == 0
    files = [f for f in os.listdir(tmp_path / "x") if f.endswith(".csv")]
    assert files
    for f in files:
        with open(tmp_path / "x" / f, encoding="utf-8") as fh:
            assert fh.readline() == "transaction_id,timestamp,card_id,amount,currency,merchant,category,country,city,is_fraud\n"


def _lines(spark, text_lines, name="f.csv"):
    rows = [(name, i + 1, line) for i, line in enumerate(text_lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


HEADER = "transaction_id,timestamp,card_id,amount,currency,merchant,category,country,city,is_fraud"


def test_quoting_rules(spark):
    # Made-up extract lines.
    lines = _lines(spark, [
        HEADER,
        'TXN-1,2025-01-01T00:00:01,CARD-1,1.00,EUR,"Shop ""X"", Inc",tech,FR,,True\r',
        'TXN-2,2025-01-01 00:00:02,CARD-1,2.5,EUR,"",tech,FR,"",false',
        'TXN-3,2025-01-01T00:00:03,CARD-1,1.00,EUR,Sh"op,tech,FR,,True',
        'TXN-4,2025-01-01T00:00:04,CARD-1,1.00,EUR,Shop,tech,FR',
        '',
    ])
    rows = {r.line_no: r for r in csv_extract.read_transactions_csv(lines).collect()}
    assert set(rows) == {2, 3}
    assert rows[2].merchant == 'Shop "X", Inc' and rows[2].city is None and rows[2].is_fraud is True
    assert rows[3].merchant == "" and rows[3].city == "" and str(rows[3].amount) == "2.50"
    bad = {r.line_no for r in csv_extract.malformed_lines(lines).collect()}
    assert bad == {4, 5}


# Made-up CSV files: columns in another order, no labels, line breaks in quoted fields, Windows line ends, a comma at the end.
LABELLED = 'is_fraud,transaction_id,timestamp,card_id,amount,currency,merchant,category,country,city\r\nTrue,TXN-1,2025-01-01T00:00:01,CARD-1,1.00,EUR,"Shop ""X"", Inc",tech,FR,"Two\nlines"\r\n'
LONG = "m" * 100
PLAIN = f'transaction_id,timestamp,card_id,amount,currency,merchant,category,country,city\nTXN-2,2025-03-01T00:00:02,CARD-1,2.5,EUR ,"{LONG}  ",tech,FR,\nTXN-3,2025-03-01T00:00:03,CARD-1,3.00,EUR,Shop ,tech,FR,""\n'


def _write(folder, **files):
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8", newline="")
    return str(folder)


def test_record_with_a_line_break_is_one_row(spark, tmp_path, small_dir):
    tx = transactions(spark, small_dir).limit(20).withColumn("city", F.lit("Two\nlines\r\nand more"))
    tx.write.parquet(str(tmp_path / "card_txns.parquet"))
    lines = [r["line"] for r in extracts.run_write_transactions_csv(spark, str(tmp_path)).collect()]
    assert len(lines) == 20 and all('"Two\nlines\r\nand more"' in line for line in lines)


def test_written_files_hold_a_bounded_number_of_records(spark, small_dir, tmp_path):
    tx = transactions(spark, small_dir).limit(1000).coalesce(1)
    csv_extract.write_transactions_csv(tx, str(tmp_path / "x"), records_per_file=300)
    per_file = csv_extract.csv_records(spark, str(tmp_path / "x")).where(F.col("text") != CSV_HEADER).groupBy("file_name").count()
    assert sorted(r["count"] for r in per_file.collect()) == [100, 300, 300, 300]


def test_records_are_not_gathered_by_file(spark, tmp_path):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records = csv_extract.folder_records(spark, _write(tmp_path / "files", a=LABELLED, b=PLAIN))
        assert "BroadcastHashJoin" in records._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
