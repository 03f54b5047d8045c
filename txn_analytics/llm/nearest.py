"""Exact top-k search by inner product, with pivot-table elimination.

Vectors become integers, floor(scale * x) per component. One more component
gives all candidates the same norm, which turns the largest inner product into
the smallest distance. Distances from every vector to a few pivots are computed
once; by the triangle inequality the largest difference between a query's and a
candidate's pivot distances is a lower bound on their distance, and so gives an
upper bound on their inner product. Candidates are evaluated in the order of
these bounds until the k-th best score is above the next bound.

Queries and candidates meet in blocks of bounded size; the best k of each block
are merged. Scores are exact integers, ties go to the smaller id. Vectors that
are null, empty or hold a null or non-finite component take no part, nor do pairs
of different length. A query never finds rows with its own id. Repeated candidate
rows each count; repeated query rows are answered once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txn_analytics.sources.tables import read_table

SCALE = 1024
TOP = 10
PIVOTS = 16
# Every candidate is sent once to each block of queries, every query to each block of candidates.
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 8192
FIRST_CHUNK = 256
# Integers up to this size are exact in floating point.
EXACT = float(1 << 53)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.floor(SCALE * np.stack(vectors.to_numpy()).astype(np.float64))


def _products(candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
    if np.abs(candidates).max(initial=0) * np.abs(query).sum() < EXACT:
        return (candidates @ query).astype(np.int64)
    whole = lambda m: np.array([int(x) for x in m.ravel()], object).reshape(m.shape)
    return whole(candidates) @ whole(query)


def search_block(ids: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int = TOP) -> list[tuple[int, int, int]]:
    """(query id, candidate id, score) of the ``k`` best candidates of each query."""
    norms = (candidates**2).sum(axis=1)
    top_norm, query_norms = norms.max(), (queries**2).sum(axis=1)
    pivots = candidates[np.linspace(0, len(ids) - 1, min(PIVOTS, len(ids))).astype(int)]
    pivot_norms = (pivots**2).sum(axis=1)
    filler = np.sqrt(np.maximum(top_norm - norms, 0))  # the added component; pivots and queries have 0 there
    to_pivots = np.sqrt(np.maximum(norms[:, None] + pivot_norms - 2 * candidates @ pivots.T + filler[:, None] ** 2, 0))
    query_to_pivots = np.sqrt(np.maximum(query_norms[:, None] + pivot_norms - 2 * queries @ pivots.T, 0))
    out = []
    for query_id, query, norm, distances in zip(query_ids, queries, query_norms, query_to_pivots, strict=True):
        apart = np.abs(to_pivots - distances).max(axis=1)
        # The margin covers rounding in the distances.
        bound = (top_norm + norm - apart**2) / 2 + 1e-6 * (top_norm + norm) + 1
        order = np.argsort(-bound, kind="stable")
        order = order[ids[order] != query_id]
        best, at, chunk = [], 0, FIRST_CHUNK
        while at < len(order) and (len(best) < k or bound[order[at]] >= -best[-1][0]):
            part = order[at : at + chunk]
            scores = _products(candidates[part], query)
            if len(scores) > k:
                near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                part, scores = part[near], scores[near]
            best = sorted(best + [(-int(s), int(i)) for s, i in zip(scores, ids[part], strict=True)])[:k]
            at, chunk = at + chunk, 2 * chunk
        out += [(int(query_id), i, -s) for s, i in best]
    return out


def _search(k: int):
    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            found = search_block(candidates["id"].to_numpy(), _matrix(candidates["vector"]), queries["id"].to_numpy(), _matrix(queries["vector"]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best of ``vectors`` for each of ``queries`` (vec_id, embedding)."""
    clean = lambda df: df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), F.size("embedding").alias("width")
    )
    vectors, queries = clean(vectors), clean(queries).dropDuplicates(["id"])
    blocks = lambda df, size: max(1, -(-df.count() // size))
    n_candidates, n_queries = blocks(vectors, CANDIDATE_BLOCK), blocks(queries, QUERY_BLOCK)
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    left = vectors.withColumn("candidate_block", place(n_candidates)).withColumn("query_block", everywhere(n_queries))
    right = queries.withColumn("query_block", place(n_queries)).withColumn("candidate_block", everywhere(n_candidates))
    unit = ["width", "candidate_block", "query_block"]
    found = left.groupBy(*unit).cogroup(right.groupBy(*unit)).applyInPandas(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_exact_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector of ``embeddings`` among all others."""
    vectors = read_table(spark, root, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
