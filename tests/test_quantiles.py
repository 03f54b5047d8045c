"""Distributed exact quantiles against Spark's single-task percentile."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from txn_analytics.operators.quantiles import exact_quantiles

QS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
NAMES = [f"q{i}" for i in range(len(QS))]


def test_matches_percentile_on_odd_values(spark):
    rnd = random.Random(7)
    # Made-up values: negatives, zeros, subnormal and huge magnitudes, repeats and nulls.
    pool = [0.0, -0.0, -1e-300, 5e-324, -3.5, 1e300, 2.0, 7.25, 7.25, -1e6]
    rows = [(i % 4, rnd.choice(pool) * rnd.random()) for i in range(4000)] + [(1, None), (9, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], F.col("v"), QS, NAMES).collect()}
    want = {r.g: r for r in df.groupBy("g").agg(F.count("v").alias("n"), F.percentile("v", QS).alias("q")).collect()}
    assert set(got) == {g for g, r in want.items() if r.n > 0}
    for g, r in got.items():
        assert r.n == want[g].n
        for name, expected in zip(NAMES, want[g].q):
            assert r[name] == pytest.approx(expected, rel=1e-12, abs=1e-300)


def test_single_value_and_empty(spark):
    df = spark.createDataFrame([(1, 3.0)], "g int, v double")
    r = exact_quantiles(df, ["g"], F.col("v"), [0.5], ["m"]).first()
    assert r.n == 1 and r.m == 3.0
    empty = exact_quantiles(df.filter("g = 2"), [], F.col("v"), [0.5], ["m"]).collect()
    assert len(empty) == 1 and empty[0].n is None and empty[0].m is None
    assert exact_quantiles(df.filter("g = 2"), ["g"], F.col("v"), [0.5], ["m"]).count() == 0
