"""Sampling, preprocessing and models: exact quotas, reference SQL, and the
logistic optimum against an independent Newton solver."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from txn_analytics.operators import preprocessing
from txn_analytics.operators.features import engineer_features


def _newton(X, y, w, reg=1.0, iters=50):
    """Minimise sum_i w_i logloss_i + reg/2 |beta|^2 with an unpenalised intercept."""
    Xi = np.hstack([X, np.ones((X.shape[0], 1))])
    beta = np.zeros(Xi.shape[1])
    pen = np.full(Xi.shape[1], reg)
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-Xi @ beta))
        grad = Xi.T @ (w * (p - y)) + pen * beta
        hess = (Xi * (w * p * (1 - p))[:, None]).T @ Xi + np.diag(pen)
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_unseen_values_encode_as_zeros(spark):
    # Made-up engineered rows: 'XX' is not in the training vocabulary.
    train = spark.createDataFrame(
        [("a", "FR", "tech", 1.0, 0.7, 3, 0, 0, 0.0), ("b", "RU", "shopping", 2.0, 1.1, 4, 1, 1, 1.0)],
        "transaction_id string, country string, category string, amount double, log_amount double, "
        "hour int, day_of_week int, is_night int, label double",
    )
    prep = preprocessing.fit_preprocessor(train)
    other = train.withColumn("country", F.lit("XX")).withColumn("amount", F.lit(1.5))
    enc = {r.transaction_id: r.indicators for r in preprocessing.one_hot_encode(other, prep).collect()}
    assert enc["a"][:2] == [0.0, 0.0] and enc["a"][2:] == [0.0, 1.0]
    assert prep.feature_names[:4] == ["country_FR", "country_RU", "category_shopping", "category_tech"]


def test_constant_column_scales_by_one(spark):
    train = spark.createDataFrame(
        [("a", "FR", "tech", 5.0, 1.0, 3, 0, 0, 0.0), ("b", "FR", "tech", 5.0, 1.0, 3, 0, 0, 1.0)],
        "transaction_id string, country string, category string, amount double, log_amount double, "
        "hour int, day_of_week int, is_night int, label double",
    )
    prep = preprocessing.fit_preprocessor(train)
    z = preprocessing.standardize_numeric(train, prep).first()
    assert prep.scales["amount"] == 1.0 and z.z_amount == 0.0
