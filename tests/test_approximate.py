"""Approximate aggregates against exact counts and ranks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import DATA_DIR
from txn_analytics.operators import aggregates
from txn_analytics.sources.tables import transactions


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_distinct_cards_error_bounds(spark, scale):
    tx = transactions(spark, os.path.join(DATA_DIR, scale))
    exact = tx.groupBy("merchant").agg(F.countDistinct("card_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    got = aggregates.approx_distinct_cards(tx)
    rows = got.join(exact, got["merchant"].eqNullSafe(exact["merchant"])).collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.rows == r.n
        if r.exact < 100:
            assert r.cards == r.exact
        assert abs(r.cards - r.exact) <= 0.10 * r.exact
    within = sum(abs(r.cards - r.exact) <= 0.05 * r.exact for r in rows)
    assert within >= 0.95 * len(rows)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_quantiles_rank_error(spark, scale):
    tx = transactions(spark, os.path.join(DATA_DIR, scale))
    got = {r.category: r for r in aggregates.approx_amount_quantiles(tx).collect()}
    a = F.col("amount").cast("double")
    ranked = tx.select("category", a.alias("a")).withColumn(
        "lo", F.rank().over(Window.partitionBy("category").orderBy("a"))
    )
    bounds = ranked.groupBy("category", "a").agg(F.min("lo").alias("first"), F.count(F.lit(1)).alias("k"))
    pos = {(r.category, r.a): (r.first - 1, r.first - 1 + r.k) for r in bounds.collect()}
    for cat, r in got.items():
        n = r.n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = pos[(cat, v)]
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cat, q, v)
