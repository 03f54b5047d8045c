"""How the fraud model's quality ages when it is retrained every month.

For each month with transactions a model is trained on everything before it and
scores that month and all later ones.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.operators import models
from txn_analytics.operators.features import engineer_features
from txn_analytics.operators.logistic import RowSet, fit_row_sets, score_parts
from txn_analytics.operators.preprocessing import fit_preprocessor
from txn_analytics.plans.training import evaluate, save_logistic, store_scores
from txn_analytics.session import new_run_dir
from txn_analytics.sources.tables import transactions

log = logging.getLogger(__name__)

AGEING_SCHEMA = (
    "trained_before date, month date, rows bigint, frauds bigint, roc_auc double, average_precision double, precision double, recall double"
)


def model_ageing_job(spark: SparkSession, tx: DataFrame, work: str) -> DataFrame:
    """Saves one model per cutoff under ``work`` and returns its quality in each month from the cutoff on.

    A cutoff is the first day of a month that has rows, provided the rows before it
    hold both frauds and legitimate transactions.
    """
    month = F.trunc("timestamp", "month").alias("month")
    engineer_features(tx.where("timestamp IS NOT NULL"), keep=[month]).write.parquet(f"{work}/features")
    feats = spark.read.parquet(f"{work}/features")
    # One row per month.
    months = feats.groupBy("month").agg(F.count_if(F.col("label") == 1).alias("frauds"), F.count(F.lit(1)).alias("rows")).orderBy("month").collect()
    number = {m: 12 * (m.year - months[0]["month"].year) + m.month - months[0]["month"].month for m in (held["month"] for held in months)}
    frauds = legitimate = 0
    sets = {}
    for held in months:
        cutoff = held["month"]
        if frauds and legitimate:
            earlier = feats.where(F.col("month") < F.lit(cutoff))
            weights, total = models.balanced_weights(earlier)
            sets[cutoff] = RowSet([n for m, n in number.items() if m < cutoff], fit_preprocessor(earlier), weights, total)
            log.info("trained on %s rows before %s", frauds + legitimate, cutoff)
        frauds, legitimate = frauds + held["frauds"], legitimate + held["rows"] - held["frauds"]
    if not sets:
        return spark.createDataFrame([], AGEING_SCHEMA)
    start = months[0]["month"]
    feats = feats.withColumn("part", 12 * (F.year("month") - start.year) + F.month("month") - start.month)
    fitted = fit_row_sets(feats, "part", list(sets.values()))
    for (cutoff, trained), model in zip(sets.items(), fitted):
        save_logistic(spark, trained.prep, model, f"{work}/trained-before-{cutoff}")
    later = [[n for m, n in number.items() if m >= cutoff] for cutoff in sets]
    scored = score_parts(feats, "part", list(sets.values()), fitted, later).select(
        F.concat_ws(" ", F.element_at(F.array(*[F.lit(str(c)) for c in sets]), F.col("model") + 1), F.add_months(F.lit(start), F.col("part"))).alias("model"),
        "label", "score", (F.col("score") > models.DECISION_THRESHOLD).cast("int").alias("prediction"),
    )
    dates = F.split("model", " ")
    return evaluate(store_scores(scored, work)).select(
        dates[0].cast("date").alias("trained_before"), dates[1].cast("date").alias("month"),
        F.col("test_rows").alias("rows"), F.col("test_frauds").alias("frauds"), "roc_auc", "average_precision", "precision", "recall",
    )


def run_model_ageing_job(spark: SparkSession, root: str) -> DataFrame:
    return model_ageing_job(spark, transactions(spark, root), new_run_dir(spark, "model-ageing"))
