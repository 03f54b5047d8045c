"""Fraud scores with the contribution of every model input.

The logistic model's log-odds are a sum, so each input's share in a score can be
stated exactly: coefficient times the distance of its features from their
training means. What is left is the base, the log-odds of an average transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.operators import models
from txn_analytics.operators.features import CATEGORICAL_FEATURES, engineer_features
from txn_analytics.operators.preprocessing import TRAINING_CUTOFF, Preprocessor
from txn_analytics.plans.training import fit_and_save_logistic, load_saved
from txn_analytics.session import new_run_dir
from txn_analytics.sources.tables import transactions


def indicator_means(feats: DataFrame, prep: Preprocessor) -> DataFrame:
    """Share of the rows ``feats`` that hold each learned country and category: feature, mean."""
    total = feats.count()
    shares = [
        feats.where(F.col(col).isNotNull()).groupBy(F.concat(F.lit(f"{col}_"), col).alias("feature")).agg((F.count(F.lit(1)) / total).alias("mean"))
        for col in CATEGORICAL_FEATURES
        if prep.vocab[col]
    ]
    none = feats.sparkSession.createDataFrame([], "feature string, mean double")
    for share in shares:
        none = none.unionByName(share)
    return none


def train_explained(spark: SparkSession, tx: DataFrame, work: str) -> None:
    """Trains the logistic model on ``tx`` and saves it, its preprocessing and its indicators' means under ``work``."""
    feats = engineer_features(tx)
    prep, _ = fit_and_save_logistic(spark, feats, work)
    indicator_means(feats, prep).write.mode("overwrite").parquet(f"{work}/models/indicator_means")


def explained_scores(spark: SparkSession, tx: DataFrame, work: str) -> DataFrame:
    """Score, prediction, base and one contribution per input for each transaction, by the model saved under ``work``.

    base plus all contributions is the log-odds of the score. A country or category
    unseen in training, or none, has zeros in its indicators. Labels play no part.
    """
    prep, model = load_saved(spark, work)
    weights = dict(zip(prep.feature_names, (float(x) for x in model.coefficients)))
    means = {r["feature"]: r["mean"] for r in spark.read.parquet(f"{work}/models/indicator_means").collect()}
    scored = models.score(model, prep.transform(engineer_features(tx)))
    base, parts = float(model.intercept), []
    for col in CATEGORICAL_FEATURES:
        average = sum(weights[f"{col}_{v}"] * means[f"{col}_{v}"] for v in prep.vocab[col])
        base += average
        # One row per learned value: no larger than the model, which every task holds anyway.
        known = spark.createDataFrame([(v, weights[f"{col}_{v}"]) for v in prep.vocab[col]], f"{col} string, {col}_weight double")
        scored = scored.join(F.broadcast(known), col, "left")
        parts.append((F.coalesce(f"{col}_weight", F.lit(0.0)) - average).alias(f"{col}_contribution"))
    for name in prep.numeric:
        scaled = (F.col(name).cast("double") - prep.means[name]) / prep.scales[name]
        parts.append((scaled * weights[name]).alias(f"{name}_contribution"))
    return scored.select("transaction_id", "score", "prediction", F.lit(base).alias("base"), *parts)


def run_explained_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Trains on the transactions before the cutoff date and explains the scores of all later ones."""
    tx, work = transactions(spark, root), new_run_dir(spark, "explained-scoring")
    old = F.col("timestamp") < F.lit(TRAINING_CUTOFF).cast("timestamp_ntz")
    train_explained(spark, tx.where(old), work)
    return explained_scores(spark, tx.where(~old), work)
