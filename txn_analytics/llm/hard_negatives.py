"""Hard negatives for contrastive training, found with packed R-trees.

An anchor's positives are the vectors of its own label that score highest with
it. A hard negative has another label and scores close to a positive, but not so
close that its label is in doubt: between two shares of the positive's score.

Vectors become integers, floor(scale * x) per component, and a score is the
integer inner product. Candidates are packed into R-trees by sorting and tiling
(STR): along the components of largest variance, into leaves of equal size. A box
of least and largest components gives an interval for the inner product with any
anchor. Boxes are opened in the order of their upper ends; a box is skipped when its
interval misses the wanted scores or ends strictly below the k-th best found.

Anchors and candidates meet in blocks of bounded size, and the best of all blocks
are merged; ties go to the smaller id. Rows with a null id or label, or with a
vector that is null, empty or holds a null or non-finite component, take no part,
nor do pairs of vectors of different length. An anchor never finds rows with its own
id. Repeated candidates each count; repeated anchors are answered once.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txn_analytics.llm.nearest import usable
from txn_analytics.session import shared_root

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Every candidate is sent once to each block of anchors, every anchor to each block of candidates.
BLOCK = 16_384
LEAF = 256
FANOUT = 8
# Integers up to this size are exact in floating point.
EXACT = float(1 << 53)


def tile(points: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The order of ``points`` in which consecutive runs of ``leaf`` lie close together."""
    by_variance = np.argsort(-points.var(axis=0), kind="stable")
    parts, done = [(np.arange(len(points)), 0)], []
    while parts:
        part, depth = parts.pop()
        leaves = -(-len(part) // leaf)
        if leaves <= 1 or depth == len(by_variance):
            done.append(part)
            continue
        slabs = max(2, int(np.ceil(leaves ** (1 / (len(by_variance) - depth)))))
        part = part[np.argsort(points[part, by_variance[depth]], kind="stable")]
        width = leaf * -(-leaves // slabs)  # whole leaves, so that only the last one is short
        parts += [(part[i : i + width], depth + 1) for i in range(0, len(part), width)][::-1]
    return np.concatenate(done)


class PackedTree:
    """An R-tree over the rows of ``points``; level 0 holds the leaves, the last level the root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, leaf: int = LEAF):
        order = tile(points, leaf)
        self.ids, self.labels, self.points, self.leaf = ids[order], labels[order], points[order], leaf
        self.exact = np.abs(points).max(initial=0)
        starts = np.arange(0, len(points), leaf)
        self.levels = [(np.minimum.reduceat(self.points, starts), np.maximum.reduceat(self.points, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def scores(self, leaf: int, anchor: np.ndarray) -> np.ndarray:
        """Inner products of ``anchor`` with the points of a leaf."""
        points = self.points[leaf * self.leaf : (leaf + 1) * self.leaf]
        if self.exact * np.abs(anchor).sum() < EXACT:
            return (points @ anchor).astype(np.int64)
        return np.array([sum(int(a) * int(b) for a, b in zip(p, anchor, strict=True)) for p in points], object)

    def intervals(self, anchor: np.ndarray) -> tuple[list[list[float]], list[list[float]]]:
        """Lower and upper ends of the inner products with each box, by level."""
        plus, minus = np.maximum(anchor, 0), np.minimum(anchor, 0)
        # The margin covers rounding where the products exceed what floating point holds exactly.
        margin = 1e-9 * self.exact * np.abs(anchor).sum() if self.exact * np.abs(anchor).sum() >= EXACT else 0.0
        lower = [(low @ plus + high @ minus - margin).tolist() for low, high in self.levels]
        return lower, [(high @ plus + low @ minus + margin).tolist() for low, high in self.levels]

    def search(self, anchor_id: int, anchor: np.ndarray, label: int, same: bool, windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """Per window of scores, (-score, id) of the best ``k`` points that have the anchor's label, or another."""
        lower, upper = self.intervals(anchor)
        opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        answers = []
        for least, most in windows:
            best: list[tuple[int, int]] = []
            top = len(self.levels) - 1
            queue = [(-upper[top][0], top, 0)]
            while queue:
                bound, level, box = heapq.heappop(queue)
                if -bound < least or (len(best) == k and -bound < -best[-1][0]):
                    break
                if lower[level][box] > most:
                    continue
                if level:
                    for child in range(box * FANOUT, min((box + 1) * FANOUT, len(upper[level - 1]))):
                        heapq.heappush(queue, (-upper[level - 1][child], level - 1, child))
                    continue
                if box not in opened:
                    at = slice(box * self.leaf, (box + 1) * self.leaf)
                    wanted = ((self.labels[at] == label) == same) & (self.ids[at] != anchor_id)
                    opened[box] = self.scores(box, anchor)[wanted], self.ids[at][wanted]
                scores, ids = opened[box]
                fits = (scores >= (max(least, -best[-1][0]) if len(best) == k else least)) & (scores <= most)
                if fits.any():
                    best = sorted(best + [(-int(s), int(i)) for s, i in zip(scores[fits], ids[fits], strict=True)])[:k]
            answers.append(best)
        return answers


def _matrix(vectors: pd.Series, scale: int) -> np.ndarray:
    return np.floor(scale * np.stack(vectors.to_numpy()).astype(np.float64))


def _search(same: bool, k: int, scale: int, shares: tuple[int, int]):
    """Searches a block of candidates for a block of anchors; ``positives`` holds the scores that set the windows."""

    def search(candidates: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(anchors):
            tree = PackedTree(candidates["id"].to_numpy(), candidates["label"].to_numpy(), _matrix(candidates["vector"], scale))
            points = _matrix(anchors["vector"], scale)
            for anchor_id, label, anchor, positives in zip(anchors["id"], anchors["label"], points, anchors["positives"], strict=True):
                whole = [(-float("inf"), float("inf"))]
                windows = whole if same else [(-(-shares[0] * int(s) // 100), shares[1] * int(s) // 100) for s in positives]
                for place, best in enumerate(tree.search(anchor_id, anchor, label, same, windows, k)):
                    found += [(anchor_id, place, i, -s) for s, i in best]
        return pd.DataFrame(found, columns=["anchor_id", "place", "id", "score"], dtype="int64")

    return search


def _meet(candidates: DataFrame, anchors: DataFrame, n_candidates: int, n_anchors: int, search, k: int) -> DataFrame:
    """The best ``k`` rows of ``search`` over all pairs of blocks, ranked per anchor and place."""
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    left = candidates.withColumn("candidate_block", block(n_candidates)).withColumn("anchor_block", everywhere(n_anchors))
    right = anchors.withColumn("anchor_block", block(n_anchors)).withColumn("candidate_block", everywhere(n_candidates))
    unit = ["width", "candidate_block", "anchor_block"]
    found = left.groupBy(*unit).cogroup(right.groupBy(*unit)).applyInPandas(search, "anchor_id long, place long, id long, score long")
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    shares: tuple[int, int] = (30, 90),
    scale: int = SCALE,
    block: int = BLOCK,
) -> DataFrame:
    """Hard negatives among ``vectors`` (vec_id, label, embedding) for each of ``anchors``, a part of their rows.

    For each anchor and each of its first ``positives`` positives, the first ``negatives``
    vectors of other labels that score between ``shares`` percent of the positive's score.
    """
    clean = lambda df: df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), F.size("embedding").alias("width")
    )
    shared_root(vectors.sparkSession)
    vectors, anchors = clean(vectors), clean(anchors).dropDuplicates(["id"])
    blocks = [max(1, -(-df.count() // block)) for df in (vectors, anchors)]
    none_yet = anchors.withColumn("positives", F.array().cast("array<long>"))
    near = _meet(vectors, none_yet, *blocks, _search(True, positives, scale, shares), positives)
    # At most ``positives`` per anchor, in the order of their ranks.
    listed = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    known = anchors.join(listed, F.col("id") == F.col("anchor_id")).drop("anchor_id").withColumn("positives", F.col("near.score")).checkpoint()
    hard = _meet(vectors, known.drop("near"), *blocks, _search(False, negatives, scale, shares), negatives)
    positive = known.select(F.col("id").alias("known_id"), F.posexplode("near").alias("position", "positive"))
    return hard.join(positive, (F.col("anchor_id") == F.col("known_id")) & (F.col("place") == F.col("position"))).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
