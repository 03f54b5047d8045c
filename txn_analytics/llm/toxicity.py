"""Toxicity scores: boosted trees over dense text features, calibrated.

Features of a text: density and count of lexicon words (a fixed list of insults
and threats, and words learned from labelled texts), the share of them near a
second-person word, shares of capitals, exclamation and question marks, other
punctuation, and words spelled with digits or symbols. At most
``TRAINING_DOCS`` labelled documents train the model: one part teaches the
learned word list, the others the trees and their calibration.

Null and empty texts have all features zero and are scored like any text.
Without labels of both kinds every score is the share of toxic labels.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from txn_analytics.llm.boosting import fit_trees, labelled_sample
from txn_analytics.llm.language import fold
from txn_analytics.sources.tables import read_table

TRAINING_DOCS = 20_000
LEARNED_WORDS = 200
NEAR = 4
# Common insults and threats, in English, French, German and Spanish.
INSULTS = frozenset(
    """asshole bastard bitch clown coward crap creep cretin damn degenerate disgusting dumb dumbass fool freak garbage hate hateful
    idiot idiotic ignorant imbecile jerk kill liar loser lunatic maggot moron nasty pathetic pig psycho punch rat repulsive revolting
    scum shit shut sickening slime stupid sucks trash ugly useless vermin vile weak weirdo worthless wretched
    abruti connard crétin débile imbécile minable ordure pourriture salaud arschloch abschaum blödmann dummkopf idioten trottel widerlich
    basura cabrón escoria estúpido idiota imbécil inútil payaso""".split()
)
YOU = frozenset("you your yours yourself u ur tu toi ton te du dich dein dir usted tú".split())
WORD = re.compile(r"[^\W_]+(?:[@$!*][^\W_]+)*")
ODD_SPELLING = re.compile(r"[^\W\d_][\d@$!*]+[^\W\d_]")
PLAIN = str.maketrans("@$!4310", "asiaeio", "*")


def text_features(text: str | None, learned: frozenset[str]) -> list[float]:
    """Dense features of one text."""
    text = text or ""
    words = WORD.findall(text.lower())
    n, length = max(1, len(words)), max(1, len(text))
    odd = {i for i, w in enumerate(words) if not w.isalpha() and ODD_SPELLING.search(w)}
    insults = [i for i, w in enumerate(words) if w in INSULTS or (i in odd and w.translate(PLAIN) in INSULTS)]
    known = sum(w in learned for w in words) if learned else 0
    near = sum(not YOU.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in insults)
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    return [
        len(insults) / n, float(len(insults)), known / n, float(known), near / max(1, len(insults)),
        capitals / length, (text.count("!") + text.count("?")) / length, sum(map(text.count, ".,;:*#$%&@")) / length, len(odd) / n,
    ]


def _features(learned: frozenset[str]) -> Callable:
    @F.pandas_udf(ArrayType(DoubleType()))
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_features(t if isinstance(t, str) else None, learned))

    return features


def learned_lexicon(rows: DataFrame, size: int = LEARNED_WORDS) -> frozenset[str]:
    """Words far more frequent in texts labelled 1 than in the others."""
    words = rows.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("label").alias("in_toxic"), F.count("*").alias("docs"))
    toxic, docs = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    odds = F.log((F.col("in_toxic") + 0.5) / (toxic + 1)) - F.log((F.col("docs") - F.col("in_toxic") + 0.5) / (docs - toxic + 1))
    top = counts.where((F.col("in_toxic") >= 4) & (odds > 1.5)).orderBy(odds.desc(), "word").limit(size)
    return frozenset(r["word"] for r in top.select("word").collect())


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), learned from ``labelled`` rows of (text, label, draw)."""
    teaches_words = F.pmod(F.shiftright("draw", 3), F.lit(3)) == 0
    features = _features(learned_lexicon(labelled.where(teaches_words)))
    model = fit_trees(labelled.where(~teaches_words).select(features("text").alias("tree_features"), "label", "draw"))
    return model.score(docs.withColumn("tree_features", features("text")), "toxicity")


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from the labels outside the held-out fold."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    labelled = labelled_sample(docs, labels.where(fold(5) != 0), "toxic", TRAINING_DOCS)
    scored = score_toxicity(docs.select("doc_id", "text"), labelled)
    held_out = F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
