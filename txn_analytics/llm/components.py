"""Connected components of a graph held in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txn_analytics.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each round ties every node's larger neighbours, then its smaller ones, to the
    smallest node around it (large star, small star) until each component is one
    star. Rounds grow with the logarithm of the size. Every round is written to the
    checkpoint folder, so no lineage builds up and a lost executor costs one round.
    """
    shared_root(edges.sparkSession)
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    digest = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    seen = digest(pairs)
    while True:
        both = pairs.union(pairs.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("hub"), F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "hub")
        smaller = larger.join(lowest, F.col("a") == F.col("hub")).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = smaller.union(lowest.select("hub", "low")).distinct().checkpoint()
        now = digest(pairs)
        if now == seen:
            roots = pairs.select("b").distinct()
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
        seen = now
