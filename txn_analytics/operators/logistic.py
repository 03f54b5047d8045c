"""Logistic models of many row sets, trained together.

Newton's method finds the optimum of a logistic model in about ten passes over its
rows. Each pass serves all models at once: tasks add up every model's gradient and
curvature over their own rows, and only these sums, whose size depends on the number of
inputs alone, come back. A model has its own preprocessing, which is linear in
shared inputs, so rows are never encoded anew for each model.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.operators.features import CATEGORICAL_FEATURES
from txn_analytics.operators.preprocessing import Preprocessor

log = logging.getLogger(__name__)

# A model is done when no coefficient moves by more than this share; the error left after that step is about its square.
STEP_TOLERANCE = 1e-5

MAX_PASSES = 100

# The search begins on one row in so many, which gives a near starting point; it always ends on all rows, at their own optimum.
START_SHARE = 16


@dataclass
class RowSet:
    """A model to train: on the rows of ``parts``, with their preprocessing and class weights, and penalty 1 / ``c``."""

    parts: list[int]
    prep: Preprocessor
    weights: dict[int, float]
    total_weight: float
    c: float = 1.0


def _shared_inputs(sets: list[RowSet]) -> Preprocessor:
    """Preprocessing that knows the values of all ``sets``."""
    vocab = {col: sorted({v for s in sets for v in s.prep.vocab[col]}) for col in CATEGORICAL_FEATURES}
    first = sets[0].prep
    return Preprocessor(vocab, first.means, first.scales, first.numeric)


def _from_shared(shared: Preprocessor, prep: Preprocessor) -> np.ndarray:
    """The matrix that turns shared inputs and a 1 into the inputs of ``prep`` and a 1."""
    size, numbers = len(shared.feature_names), len(shared.numeric)
    place = {name: i for i, name in enumerate(shared.feature_names)}
    out = np.zeros((len(prep.feature_names) + 1, size + 1))
    for row, name in enumerate(prep.feature_names):
        out[row, place[name]] = 1.0
    for i, name in enumerate(prep.numeric):
        row = len(prep.feature_names) - numbers + i
        out[row, size - numbers + i] = shared.scales[name] / prep.scales[name]
        out[row, size] = (shared.means[name] - prep.means[name]) / prep.scales[name]
    out[-1, size] = 1.0
    return out


def _encode(rows: DataFrame, part: str, shared: Preprocessor) -> DataFrame:
    """The scaled numbers of each row, and for each categorical column the place of its indicator; -1 for unknown values."""
    places, start = [], 0
    for col in CATEGORICAL_FEATURES:
        place = F.lit(-1)
        for i, value in reversed(list(enumerate(shared.vocab[col], start))):
            place = F.when(F.col(col) == F.lit(value), F.lit(i)).otherwise(place)
        places.append(place.alias(col))
        start += len(shared.vocab[col])
    return rows.select(F.col(part).cast("int").alias("part"), "label", *places, F.array(*shared.scaled_columns()).alias("numbers"))


def _inputs(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The ``size`` inputs of each row: indicators, scaled numbers and a 1."""
    numbers = batch.column("numbers").flatten()
    if numbers.null_count:
        raise ValueError("a transaction without amount or time has no place in a logistic model")
    x = np.zeros((batch.num_rows, size))
    for col in CATEGORICAL_FEATURES:
        place = batch.column(col).to_numpy()
        known = np.flatnonzero(place >= 0)
        x[known, place[known]] = 1.0
    values = numbers.to_numpy().reshape(batch.num_rows, -1)
    x[:, -1 - values.shape[1] : -1] = values
    x[:, -1] = 1.0
    return x


def _add_up(batches: Iterator[pa.RecordBatch], points: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per model: loss, gradient and curvature (its upper half) at its point, over the rows of one task."""
    models, size = points.shape
    loss, gradient, curvature = np.zeros(models), np.zeros((models, size)), np.zeros((models, size, size))
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _inputs(batch, size)
        y = batch.column("label").to_numpy()
        w = weights[batch.column("part").to_numpy(), y.astype(int)]
        margin = x @ points.T
        small = np.exp(-np.abs(margin))
        p = np.where(margin >= 0, 1.0, small) / (1.0 + small)
        loss += (w * (np.log1p(small) + np.maximum(margin, 0.0) - y[:, None] * margin)).sum(axis=0)
        gradient += (w * (p - y[:, None])).T @ x
        bend, columns = w * p * (1.0 - p), np.ascontiguousarray(x.T)
        for i in range(size):
            curvature[:, i, i:] += ((columns[i:] * columns[i]) @ bend).T
    sums = np.hstack([loss[:, None], gradient, curvature.reshape(models, -1)])
    yield pa.RecordBatch.from_pydict({"model": pa.array(range(models), pa.int32()), "sums": pa.array(list(sums), pa.list_(pa.float64()))})


def _one_pass(rows: DataFrame, points: np.ndarray, weights: np.ndarray) -> list[tuple[float, np.ndarray, np.ndarray]]:
    size = points.shape[1]
    per_task = rows.mapInArrow(lambda batches: _add_up(batches, points, weights), "model int, sums array<double>")
    added = F.reduce(F.collect_list("sums"), F.array_repeat(F.lit(0.0), 1 + size + size * size), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    # One row per model.
    found = {r["model"]: np.array(r["sums"]) for r in per_task.groupBy("model").agg(added.alias("sums")).collect()}
    if not found:
        return [(0.0, np.zeros(size), np.zeros((size, size)))] * len(points)
    halves = [found[m][1 + size :].reshape(size, size) for m in range(len(points))]
    return [(found[m][0], found[m][1 : 1 + size], half + np.triu(half, 1).T) for m, half in enumerate(halves)]


def _search(
    encoded: DataFrame, start: list[np.ndarray], zero_loss: list[float], maps: list[np.ndarray], penalties: list[np.ndarray], weights: np.ndarray
) -> list[np.ndarray]:
    """The optimum of each model over ``encoded``, by Newton's method from ``start``."""
    at = list(start)
    best = [(loss, np.zeros(len(point))) for loss, point in zip(zero_loss, start)]
    going, passes = list(range(len(at))), 0
    while going and passes < MAX_PASSES:
        passes += 1
        still = []
        for i, (loss, gradient, curvature) in zip(going, _one_pass(encoded, np.array([at[i] @ maps[i] for i in going]), weights[:, :, going])):
            loss += 0.5 * float(penalties[i] @ at[i] ** 2)
            if loss > best[i][0] * (1 + 1e-10):
                # Too far: back to halfway.
                at[i] = (at[i] + best[i][1]) / 2
                still.append(i)
                continue
            best[i] = (loss, at[i])
            # Without rows of one class in a small share, curvature can vanish.
            bend = maps[i] @ curvature @ maps[i].T + np.diag(penalties[i] + 1e-12)
            step = np.linalg.solve(bend, maps[i] @ gradient + penalties[i] * at[i])
            at[i] = at[i] - step
            if np.abs(step).max() > STEP_TOLERANCE * max(1.0, np.abs(at[i]).max()):
                still.append(i)
        going = still
    log.info("%s logistic models after %s passes, %s of them unfinished", len(at), passes, len(going))
    return at


def spark_model(spark: SparkSession, coefficients: np.ndarray, intercept: float) -> LogisticRegressionModel:
    """Spark's logistic model with these coefficients."""
    vector = _py2java(spark.sparkContext, Vectors.dense(coefficients))
    uid = f"LogisticRegression_{uuid.uuid4().hex[:12]}"
    return LogisticRegressionModel(JavaWrapper._new_java_obj("org.apache.spark.ml.classification.LogisticRegressionModel", uid, vector, float(intercept)))


def fit_row_sets(rows: DataFrame, part: str, sets: list[RowSet]) -> list[LogisticRegressionModel]:
    """The class-weighted, L2-regularised logistic model of each of ``sets``, for vectors encoded by its own preprocessing.

    ``rows`` are engineered transactions whose column ``part`` numbers the parts from 0.
    Each model minimises the weighted sum of log-losses plus half the squared norm
    of its coefficients times 1 / c; the intercept is not penalised.
    """
    shared = _shared_inputs(sets)
    parts = 1 + max(p for s in sets for p in s.parts)
    encoded = _encode(rows.where(F.col(part) < parts), part, shared)
    maps = [_from_shared(shared, s.prep) for s in sets]
    penalties = [np.append(np.full(len(m) - 1, 1.0 / s.c), 0.0) for m, s in zip(maps, sets)]
    weights = np.zeros((parts, 2, len(sets)))
    for i, s in enumerate(sets):
        weights[s.parts, :, i] = [s.weights[0], s.weights[1]]
    encoded = encoded.persist()
    try:
        some = encoded.where(F.pmod(F.xxhash64("numbers", *CATEGORICAL_FEATURES), F.lit(START_SHARE)) == 0)
        zero = [np.zeros(len(m)) for m in maps]
        near = _search(some, zero, [np.inf] * len(sets), maps, [p / START_SHARE for p in penalties], weights)
        # Without any input every row costs its weight times ln 2. A starting point worse than that is given up by halves.
        at = _search(encoded, near, [s.total_weight * np.log(2.0) for s in sets], maps, penalties, weights)
    finally:
        encoded.unpersist()
    return [spark_model(rows.sparkSession, point[:-1], point[-1]) for point in at]


def _score_batch(batches: Iterator[pa.RecordBatch], points: np.ndarray, scored: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        x, part, label = _inputs(batch, points.shape[1]), batch.column("part").to_numpy(), batch.column("label").to_numpy().astype(np.int32)
        for m in np.flatnonzero(scored[np.unique(part)].any(axis=0)):
            chosen = scored[part, m]
            with np.errstate(over="ignore"):
                score = 1.0 / (1.0 + np.exp(-(x[chosen] @ points[m])))
            columns = {"model": np.full(len(score), m, np.int32), "part": part[chosen], "label": label[chosen], "score": score}
            yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})


def score_parts(rows: DataFrame, part: str, sets: list[RowSet], fitted: list[LogisticRegressionModel], scored: list[list[int]]) -> DataFrame:
    """(model, part, label, score): fraud probabilities by each model, numbered as in ``sets``, of the rows in its parts ``scored``.

    Each row is read and encoded once for all the models that score it.
    """
    shared = _shared_inputs(sets)
    points = np.array([np.append(model.coefficients.toArray(), model.intercept) @ _from_shared(shared, s.prep) for s, model in zip(sets, fitted)])
    chosen = np.zeros((1 + max(p for parts in scored for p in parts), len(sets)), dtype=bool)
    for m, parts in enumerate(scored):
        chosen[parts, m] = True
    encoded = _encode(rows.where(F.col(part) < len(chosen)), part, shared)
    return encoded.mapInArrow(lambda batches: _score_batch(batches, points, chosen), "model int, part int, label int, score double")
