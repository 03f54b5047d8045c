"""Document quality: classifier evidence combined with what is known of its site.

A document's own evidence is the calibrated score of boosted trees over dense
text features. Scores are summed per path and per host; each host's mean is
shrunk toward the global mean and each path's toward its host's, the more the
fewer documents it has. The shrinkage comes from the spread between the groups
(method of moments). A document's posterior odds are its own odds times the
change from global to path odds.

For tables without URLs the source stands for the host and the language section
for the path; a null in either forms a group of its own. Null and empty texts
have all features zero. With too few labels of either kind to fit and calibrate
the trees every score is 1, so nothing is rejected for lack of evidence. Repeated
rows each count and each get their own result.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from txn_analytics.llm.boosting import CalibratedTrees, fit_trees, labelled_sample
from txn_analytics.llm.rows import broadcast_if_small
from txn_analytics.session import new_run_dir
from txn_analytics.sources.tables import read_table

TRAINING_DOCS = 20_000
MAX_BROADCAST_SITES = 200_000
KEEP_FROM = 0.5
MARKS = "#$%&*|<>{}[]~^=+\\@"


def text_features(text: str | None) -> list[float]:
    """Dense features of one text."""
    text = text or ""
    words = text.split()
    n, length = max(1, len(words)), max(1, len(text))
    lines = text.split("\n")
    upper = sum(map(str.isupper, words)) if not text.islower() else 0
    return [
        sum(map(text.count, MARKS)) / length,
        text.count("|") / n,
        upper / n,
        (text.count("!") + text.count("?")) / n,
        len(set(words)) / n,
        len(set(lines)) / len(lines),
        sum(map(text.count, "0123456789")) / length,
        length / n,
        (text.count(".") + text.count(",")) / n,
        float(len(words)),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: text_features(t if isinstance(t, str) else None))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> CalibratedTrees:
    """Trees that tell good from bad documents, fitted on at most about ``max_docs`` labelled ones."""
    rows = labelled_sample(docs, labels, "quality", max_docs)
    model = fit_trees(rows.select(_features("text").alias("tree_features"), "label", "draw"))
    return model if model.trees is not None else CalibratedTrees(None, None, 1.0)


def _clip(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))


def _odds(p: Column) -> Column:
    return _clip(p) / (1 - _clip(p))


def _prior_strength(groups: DataFrame, parent: Column) -> DataFrame:
    """One row: how many documents a parent's mean counts for, from the spread of group means around it."""
    mean, spread = F.col("total") / F.col("n"), F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - parent, 2)) / F.sum("n")
    noise = F.sum(mean * (1 - mean)) / F.sum("n")
    within = F.sum(F.col("n") * parent * (1 - parent)) / F.sum("n")
    between = F.greatest(spread - noise, F.lit(1e-6))
    return groups.agg(F.least(F.greatest(within / between, F.lit(5.0)), F.lit(10_000.0)).alias("strength"))


def site_posteriors(scored: DataFrame) -> DataFrame:
    """Per (site_host, site_path): posterior means of host and path, from the documents' ``evidence``."""
    paths = scored.groupBy("site_host", "site_path").agg(F.sum("evidence").alias("total"), F.count("*").alias("n")).persist()
    overall = paths.agg((F.sum("total") / F.sum("n")).alias("overall"))
    hosts = paths.groupBy("site_host").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).join(F.broadcast(overall))  # one row
    strength = _prior_strength(hosts, F.col("overall"))
    shrunk = (F.col("total") + F.col("strength") * F.col("overall")) / (F.col("n") + F.col("strength"))
    hosts = hosts.join(F.broadcast(strength)).select(F.col("site_host").alias("host"), "overall", shrunk.alias("host_quality"))
    paths = paths.join(hosts, F.col("site_host") == F.col("host")).drop("host")
    strength = _prior_strength(paths, F.col("host_quality"))
    shrunk = (F.col("total") + F.col("strength") * F.col("host_quality")) / (F.col("n") + F.col("strength"))
    return paths.join(F.broadcast(strength)).select(
        F.col("site_host").alias("host"), F.col("site_path").alias("path"), "overall", "host_quality", shrunk.alias("path_quality")
    )


def score_quality(docs: DataFrame, model: CalibratedTrees, keep: list[str], host: str = "source", path: str = "lang") -> DataFrame:
    """Per document ``row``, a struct of its columns ``keep``, with ``evidence``, ``host_quality``, ``path_quality`` and the posterior ``quality``.

    The evidence is computed once and stored, because both the sites' statistics and the posteriors read it.
    """
    name = lambda column: F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
    rows = docs.select(
        F.struct(*[docs[c] for c in keep]).alias("row"), name(host).alias("site_host"), name(path).alias("site_path"), _features("text").alias("tree_features")
    )
    folder = new_run_dir(docs.sparkSession, "quality-evidence")
    model.score(rows, "evidence").write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    sites = broadcast_if_small(site_posteriors(scored), MAX_BROADCAST_SITES)
    odds = _odds(F.col("evidence")) * _odds(F.col("path_quality")) / _odds(F.col("overall"))
    joined = scored.join(sites, (F.col("site_host") == sites["host"]) & (F.col("site_path") == sites["path"]))
    return joined.select("row", "evidence", "host_quality", "path_quality", (odds / (1 + odds)).alias("quality"))


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents whose posterior quality reaches ``keep_from``, with their own columns, whatever their names."""
    good = score_quality(docs, fit_quality_model(docs, labels), docs.columns).where(F.col("quality") >= keep_from)
    return good.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def run_quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of ``documents``, with the evidence it rests on and the decision."""
    docs = read_table(spark, root, "documents")
    scored = score_quality(docs, fit_quality_model(docs, read_table(spark, root, "labels")), ["doc_id"])
    return scored.select("row.doc_id", "evidence", "host_quality", "path_quality", "quality", (F.col("quality") >= KEEP_FROM).alias("keep"))
