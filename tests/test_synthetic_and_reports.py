"""Synthetic data: planted shares within 4 standard errors, partition
independence and the CSV extract; the exploratory report's sections."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from txn_analytics.operators import profiling
from txn_analytics.operators.synthetic import HOUR_WEIGHTS, synthesize_transactions
from txn_analytics.plans import reports
from txn_analytics.plans.synthetic_job import synthetic_transactions_job
from txn_analytics.sources.tables import read_table, transactions

N = 40_000


def _within(count, n, p, k=4.0):
    se = math.sqrt(p * (1 - p) / n)
    return abs(count / n - p) <= k * se


def test_planted_shares(spark, small_dir):
    cat = read_table(spark, small_dir, "merchant_catalog")
    df = synthesize_transactions(spark, cat, N, as_of=dt.date(2025, 3, 31)).cache()
    frauds = df.filter("is_fraud").count()
    assert _within(frauds, N, 0.015)
    legit = df.filter("NOT is_fraud")
    n_legit = legit.count()
    fr = legit.filter(F.col("country") == "FR").count()
    assert _within(fr, n_legit, 5 / 9)
    night = legit.filter(F.hour("timestamp") == 12).count()
    assert _within(night, n_legit, HOUR_WEIGHTS[12] / sum(HOUR_WEIGHTS))
    fraud_rows = df.filter("is_fraud")
    assert fraud_rows.filter(~F.col("country").isin("RU", "NG", "CN", "BR", "RO")).count() == 0
    assert fraud_rows.filter(~F.hour("timestamp").between(1, 5)).count() == 0
    days = df.agg(F.min(F.to_date("timestamp")), F.max(F.to_date("timestamp"))).first()
    assert days[0] >= dt.date(2025, 3, 1) and days[1] <= dt.date(2025, 3, 30)
    n_cats = cat.select("category").distinct().count()
    per_cat = [r["count"] for r in df.groupBy("category").count().collect()]
    assert len(per_cat) == n_cats and all(_within(c, N, 1 / n_cats) for c in per_cat)
    assert df.filter(F.col("city").isNull()).count() == 0
    assert df.agg(F.countDistinct("transaction_id")).first()[0] == N
    df.unpersist()


def test_same_rows_for_any_partitioning(spark, small_dir):
    cat = read_table(spark, small_dir, "merchant_catalog")
    a = synthesize_transactions(spark, cat, 5000, partitions=2)
    b = synthesize_transactions(spark, cat, 5000, partitions=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_job_writes_a_headed_extract(spark, small_dir, tmp_path):
    cat = read_table(spark, small_dir, "merchant_catalog")
    path = str(tmp_path / "extract")
    back = synthetic_transactions_job(spark, cat, 2000, path)
    made = synthesize_transactions(spark, cat, 2000)
    assert back.exceptAll(made).count() == 0 and made.exceptAll(back).count() == 0
    for f in os.listdir(path):
        if f.endswith(".csv"):
            with open(os.path.join(path, f), encoding="utf-8") as fh:
                assert fh.readline().startswith("transaction_id,timestamp,")
                line = fh.readline()
                assert line == "" or line.rstrip("\n").endswith(("True", "False"))


def test_eda_report_sections(spark, small_dir):
    tx = transactions(spark, small_dir)
    rep = reports.eda_report(tx)
    sections = {r.section for r in rep.select("section").distinct().collect()}
    assert sections == {"class_balance", "fraud_rate_by_country", "fraud_rate_by_hour",
                        "describe_amounts", "amount_histogram", "amount_box_stats"}
    hist = rep.filter("section = 'amount_histogram' AND metric = 'n'").agg(F.sum("value")).first()[0]
    assert hist == tx.count()
    share = rep.filter("section = 'class_balance' AND metric = 'share_pct'").agg(F.sum("value")).first()[0]
    assert abs(share - 100.0) < 1e-9
    n_box = profiling.amount_box_stats(tx).count()
    assert rep.filter("section = 'amount_box_stats' AND metric = 'n'").count() == n_box
