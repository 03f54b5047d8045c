"""Jobs that go on from what earlier runs left: scoring a stream with a saved
model, explained scores, boosted models, and the daily batch."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from txn_analytics.operators.features import engineer_features
from txn_analytics.operators.preprocessing import TRAINING_CUTOFF
from txn_analytics.operators.validation import conform_transactions
from txn_analytics.plans import  explained_scoring
from txn_analytics.sources.tables import transactions
from txn_analytics.streaming import feed_stream, scoring


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def explained(spark, small_dir, tmp_path_factory):
    work, tx = str(tmp_path_factory.mktemp("explained")), transactions(spark, small_dir)
    old = F.col("timestamp") < F.lit(TRAINING_CUTOFF).cast("timestamp_ntz")
    explained_scoring.train_explained(spark, tx.where(old), work)
    return work, tx.where(old), tx.where(~old)


def test_contributions_add_up_to_the_log_odds(spark, explained):
    work, _, new = explained
    rows = explained_scoring.explained_scores(spark, new, work).collect()
    assert len(rows) == new.count() > 0
    for r in rows:
        parts = sum(v for name, v in r.asDict().items() if name.endswith("_contribution"))
        assert r.base + parts == pytest.approx(math.log(r.score / (1 - r.score)), abs=1e-6)
        assert r.prediction == int(r.score > 0.5)


def test_contributions_average_to_zero_over_training_rows(spark, explained):
    work, old, _ = explained
    scored = explained_scoring.explained_scores(spark, old, work)
    names = [c for c in scored.columns if c.endswith("_contribution")]
    assert list(scored.agg(*[F.avg(c) for c in names]).first()) == pytest.approx([0.0] * 7, abs=1e-9)


def test_unseen_and_missing_values_share_one_contribution(spark, explained):
    work, _, new = explained
    one = new.limit(1).withColumn("is_fraud", F.lit(None).cast("boolean"))
    rows = [explained_scoring.explained_scores(spark, one.withColumn("country", F.lit(c).cast("string")), work).first() for c in ("xx", None)]
    assert rows[0] == rows[1]
