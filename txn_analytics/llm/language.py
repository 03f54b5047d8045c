"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its byte trigrams and 4-grams, hashed
to a fixed number of buckets; a softmax layer on that average gives the
languages' probabilities. Embeddings and layer are trained together by
mini-batch gradient descent in numpy, on a stratified sample of at most
``SAMPLE_DOCS`` documents. Held-back sample documents set the temperature that
calibrates the probabilities and the score below which a prediction is rejected.

Null texts and texts without a letter get language ``und`` and score 0; every
other text, however long, is read whole. Without labelled texts all are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.llm.flat import flatten, mix, slices
from txn_analytics.sources.tables import read_table

BUCKETS = 4096
WIDTH = 16
# Documents the model is fitted on, spread over the languages; bounds the driver's memory.
SAMPLE_DOCS = 3000
# Share of right predictions that scores at the rejection limit must reach.
ACCEPTED_PRECISION = 0.9
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # bucket embeddings times the softmax layer, over the temperature
    bias: np.ndarray
    reject_below: float

    def probabilities(self, histograms: np.ndarray) -> np.ndarray:
        return _softmax(histograms @ self.weights + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def subword_histograms(texts: list[bytes]) -> np.ndarray:
    """Share of each hashed subword bucket in each text."""
    data, begins = flatten([t.lower() for t in texts])
    ends = np.append(begins[1:], len(data))
    out = np.zeros((len(texts), BUCKETS), np.float32)
    codes = data.astype(np.uint64)
    for n in (3, 4):
        grams = sum((codes[i : len(codes) - n + 1 + i] << np.uint64(8 * i) for i in range(n)), np.uint64(n << 40))
        buckets = (mix(grams) % np.uint64(BUCKETS)).astype(np.int64)
        for row, (a, b) in enumerate(zip(begins, ends, strict=True)):
            out[row] += np.bincount(buckets[a : max(a, b - n + 1)], minlength=BUCKETS)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


def train(x: np.ndarray, y: np.ndarray, languages: tuple[str, ...], epochs: int = 30, rate: float = 20.0, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on histograms ``x`` with classes ``y``; a tenth is held back for calibration."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, fit = order[: len(y) // 10], order[len(y) // 10 :]
    embed = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    layer = np.zeros((WIDTH, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(fit), max(1, len(fit) // 32)):
            mean = x[batch] @ embed
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= len(batch)
            back = error @ layer.T
            layer -= step * 0.1 * mean.T @ error
            bias -= step * 0.01 * error.sum(axis=0)
            embed -= step * x[batch].T @ back
    weights = embed @ layer
    held = held if len(held) else fit
    logits = x[held] @ weights + bias
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), y[held]] + 1e-12).mean()
    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    best = _softmax(logits / temperature)
    score, right = best.max(axis=1), best.argmax(axis=1) == y[held]
    down = np.argsort(-score)
    precise = np.flatnonzero(np.cumsum(right[down]) >= ACCEPTED_PRECISION * np.arange(1, len(down) + 1))
    limit = float(score[down][precise[-1]]) if len(precise) else 1.0
    return LanguageModel(languages, (weights / temperature).astype(np.float32), bias / np.float32(temperature), limit)


def fit_language_model(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Learn from (text, lang) rows; rows without a language or text are left out."""
    labelled = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = tuple(sorted(counts))
    quota = sample_docs / len(languages)
    share = F.create_map(*[F.lit(v) for lang in languages for v in (lang, min(1.0, quota / counts[lang]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share[F.col("lang")]).limit(2 * sample_docs)

    def histograms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = 0
            for texts in slices(frame["text"]):
                rows = subword_histograms(texts)
                yield pd.DataFrame({"lang": frame["lang"].iloc[at : at + len(texts)].values, "x": [r.tobytes() for r in rows]})
                at += len(texts)

    drawn = sample.mapInPandas(histograms, "lang string, x binary").toPandas()
    if drawn.empty:
        return None
    x = np.frombuffer(b"".join(drawn["x"]), np.float32).reshape(-1, BUCKETS)
    return train(x, np.searchsorted(languages, drawn["lang"].to_numpy(str)), languages)


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and ``accepted`` (the score reaches the rejection limit) per row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for frame in frames:
            at = 0
            for texts in slices(frame["text"]):
                part = frame.iloc[at : at + len(texts)]
                at += len(texts)
                known = np.array([model is not None and isinstance(t, str) and any(map(str.isalpha, t)) for t in part["text"]], bool)
                lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if known.any():
                    p = model.probabilities(subword_histograms(texts))[known]
                    lang[known] = np.array(model.languages, object)[p.argmax(axis=1)]
                    score[known] = p.max(axis=1)
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"].values, "lang_pred": lang, "score": score, "accepted": known & (score >= (model.reject_below if model else 1))}
                )

    # Ids travel as text, so that null ids stay null.
    rows = docs.select(F.col("doc_id").cast("string"), "text")
    found = rows.mapInPandas(predict, "doc_id string, lang_pred string, score double, accepted boolean")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def fold(count: int) -> Column:
    """Remainder of the id's checksum, by which documents are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text of ``documents``, learned from the rows outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = fit_language_model(docs.where(fold(3) != 1))
    found = predict_language(docs, model)
    return found.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
