"""Exact quantiles with linear interpolation, without a whole group in one task.

Spark's ``percentile`` merges, per group, a map of every distinct value in
one final task. Here the distinct values of each group are counted by a
shuffle aggregation and cut into value buckets on a log scale (64 per
doubling, so a bucket spans about 1% of its values). A small table of bucket
totals gives each bucket's starting position, positions inside a bucket come
from a window over that bucket alone, and the order statistics at
``q * (n - 1)`` are picked out and interpolated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Buckets per doubling of the absolute value.
BUCKETS_PER_OCTAVE = 64

# Keeps bucket numbers positive: log2 of a double lies within +-1100.
_LOG_SHIFT = 1100 * BUCKETS_PER_OCTAVE
_ZERO = 2 * _LOG_SHIFT + 1


def value_bucket(v: Column) -> Column:
    """A bucket number that never decreases as ``v`` increases."""
    mag = F.floor(F.log2(F.abs(v)) * BUCKETS_PER_OCTAVE) + _LOG_SHIFT + 1
    return (
        F.when(v > 0, F.lit(_ZERO) + mag)
        .when(v < 0, F.lit(_ZERO) - mag)
        .otherwise(F.lit(_ZERO))
        .cast("long")
    )


def exact_quantiles(df: DataFrame, groups: list[str], value: Column, qs: list[float], names: list[str]) -> DataFrame:
    """Per group: ``n`` (non-null values) and one column per quantile, each the
    linear interpolation between the order statistics around ``q * (n - 1)``."""
    g = [F.col(c) for c in groups]
    counts = (
        df.select(*g, value.cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*groups, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_b", value_bucket(F.col("_v")))
    )
    by_bucket = Window.partitionBy(*groups).orderBy("_b")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy(*groups, "_b").agg(F.sum("_c").alias("_bc")).select(
        *groups,
        "_b",
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"),
        F.sum("_bc").over(Window.partitionBy(*groups)).alias("_n"),
    )
    # Joined on (group, bucket): the join's partitioning is the one the
    # per-bucket window below needs, so the window adds no shuffle.
    cond = [counts["_b"] == buckets["_b"]] + [counts[c].eqNullSafe(buckets[c]) for c in groups]
    within = Window.partitionBy(*[counts[c] for c in groups], counts["_b"]).orderBy(counts["_v"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    placed = counts.join(buckets, cond, "inner").select(
        *[counts[c] for c in groups],
        counts["_v"],
        counts["_c"],
        buckets["_n"],
        (buckets["_off"] + F.coalesce(F.sum(counts["_c"]).over(within), F.lit(0))).alias("_start"),
    )
    # For each quantile, the two order statistics around its position.
    wanted = []
    for i, q in enumerate(qs):
        pos = F.lit(q) * (F.col("_n") - 1)
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_start") <= idx) & (idx < F.col("_start") + F.col("_c"))
            wanted.append(F.when(hit, F.struct(F.lit(i).alias("q"), F.lit(side).alias("side"))))
    hits = placed.select(*groups, "_v", "_n", F.explode(F.filter(F.array(*wanted), lambda x: x.isNotNull())).alias("_h"))
    picked = hits.groupBy(*groups).agg(
        F.first("_n").alias("n"),
        *[
            F.max(F.when((F.col("_h.q") == i) & (F.col("_h.side") == side), F.col("_v"))).alias(f"_{side}{i}")
            for i in range(len(qs))
            for side in ("lo", "hi")
        ],
    )
    out = [*groups, "n"]
    for i, (q, name) in enumerate(zip(qs, names)):
        pos = F.lit(q) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append((lo + (hi - lo) * frac).alias(name))
    return picked.select(*out)
