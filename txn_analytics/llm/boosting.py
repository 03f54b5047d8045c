"""Gradient-boosted trees with isotonic calibration on dense document features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 20
DEPTH = 3
# One in so many training rows calibrates the scores and is not used for the trees.
CALIBRATION_PART = 4


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees and the map from their scores to probabilities; without both classes to fit and to calibrate, a constant."""

    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def score(self, rows: DataFrame, output: str) -> DataFrame:
        """``rows`` (with an array column ``tree_features``) and the probability of label 1 as ``output``."""
        if self.trees is None:
            return rows.withColumn(output, F.lit(self.base_rate)).drop("tree_features")
        rows = rows.withColumn("tree_features", array_to_vector("tree_features"))
        raw = self.trees.transform(rows).withColumn("tree_score", vector_to_array("tree_probability")[1])
        scored = self.calibration.transform(raw)
        # Isotonic steps hold ties; the raw score keeps a little weight so that order within a step survives.
        return scored.withColumn(output, 0.98 * F.col("tree_calibrated") + 0.02 * F.col("tree_score")).drop(
            "tree_features", "tree_raw", "tree_probability", "tree_prediction", "tree_score", "tree_calibrated"
        )


def fit_trees(rows: DataFrame) -> CalibratedTrees:
    """Fit on ``rows`` of (tree_features array, label 0 or 1, draw int); the caller bounds their number."""
    rows = rows.withColumns({"tree_features": array_to_vector("tree_features"), "label": F.col("label").cast("double")}).persist()
    try:
        n, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        calibrates = F.pmod("draw", F.lit(CALIBRATION_PART)) == 0
        fit, held = rows.where(~calibrates), rows.where(calibrates)
        if any(part.select("label").distinct().count() < 2 for part in (fit, held)):
            return CalibratedTrees(None, None, positive / n if n else 0.0)
        trees = GBTClassifier(
            featuresCol="tree_features", predictionCol="tree_prediction", maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, minInstancesPerNode=5, seed=5
        ).fit(fit)
        trees = trees.setRawPredictionCol("tree_raw").setProbabilityCol("tree_probability")
        scores = trees.transform(held).withColumn("tree_score", vector_to_array("tree_probability")[1])
        calibration = IsotonicRegression(featuresCol="tree_score", predictionCol="tree_calibrated").fit(scores.select("tree_score", "label"))
        return CalibratedTrees(trees, calibration, positive / n)
    finally:
        rows.unpersist()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label, draw) of at most about ``max_rows`` labelled documents, drawn by a hash of their ids."""
    labels = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("label_id"), F.col(label).alias("label"))
    share = min(1.0, max_rows / max(1, labels.count()))
    draw = F.pmod(F.xxhash64("label_id"), F.lit(1_000_000))
    drawn = labels.withColumn("draw", draw).where(draw < share * 1_000_000).limit(2 * max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("label_id")).select("text", "label", "draw")
