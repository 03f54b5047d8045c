"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate, its target share of the output over its
share of the input. Every document draws a repetition count from the Poisson
distribution with that mean: a uniform number hashed from seed and document is
looked up in the distribution's cumulative table. Documents are repeated that
many times and put in a random global order. The draw depends on the document
alone, so a task that is run again repeats the same documents.

Without given weights a source's share is its document count to the power
``SMOOTHING``. Null sources form one source; sources without a weight are left
out; null and repeated rows are documents like any other; empty in, empty out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.llm.rows import broadcast_if_small
from txn_analytics.sources.tables import read_table

SMOOTHING = 0.7
MAX_BROADCAST_SOURCES = 100_000
# A Poisson mean above this is drawn as a sum of several smaller ones.
LARGEST_MEAN = 50.0
# Parts that a source's table is split into when sources are joined by shuffle.
SALTS = 64


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, smoothing: float = SMOOTHING) -> DataFrame:
    """Per source: its mean repetition rate ``rate``, the output being ``epochs`` times the input's size."""
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(smoothing)))
    else:
        table = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighted = counts.join(F.broadcast(table), F.col("source") == F.col("name")).drop("name")
    total = docs.agg(F.count("*").alias("docs"))
    sums = weighted.agg(F.sum("weight").alias("weights")).join(F.broadcast(total))  # one row each
    rate = F.lit(epochs) * F.col("weight") / F.col("weights") * F.col("docs") / F.col("n")
    return weighted.join(F.broadcast(sums)).select("source", rate.alias("rate"))


def _cumulative(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... until the rest is negligible."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")
    step = lambda acc, k: F.struct(
        (acc["p"] * mean / k).alias("p"),
        F.array_append(acc["sums"], F.element_at(acc["sums"], -1) + acc["p"] * mean / k).alias("sums"),
    )
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), last), start, step)["sums"]


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, smoothing: float = SMOOTHING, seed: int = 17
) -> DataFrame:
    """``docs`` repeated to the target weights and shuffled; its own columns only."""
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    rates = repetition_rates(docs, weights, epochs, smoothing).select(
        F.coalesce("source", F.lit("")).alias("mix_source"), F.col("source").isNull().alias("mix_null"), draws.alias("mix_draws"), _cumulative(F.col("rate") / draws).alias("mix_table")
    )
    rates = rates.withColumn("mix_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    document = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    salted = docs.withColumns({"mix_hash": document, "mix_part": F.pmod(document, F.lit(SALTS)).cast("int")})
    same = (
        (F.coalesce(salted["source"], F.lit("")) == F.col("mix_source"))
        & (salted["source"].isNull() == F.col("mix_null"))
        & (F.col("mix_part") == F.col("mix_salt"))
    )
    uniform = lambda i: (F.shiftrightunsigned(F.xxhash64("mix_hash", i), 11) + 0.5) / float(1 << 53)
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("mix_draws")),
        F.lit(0),
        lambda total, i: total + F.size(F.filter("mix_table", lambda below: below < uniform(i))),
    )
    repeated = (
        salted.join(broadcast_if_small(rates, MAX_BROADCAST_SOURCES), same)
        .withColumn("mix_count", count)
        .where("mix_count > 0")
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_count"))))
        .withColumn("mix_order", F.xxhash64("mix_hash", "mix_copy", F.lit("order")))
    )
    return repeated.repartition("mix_order").sortWithinPartitions(F.xxhash64("mix_order")).select(*[F.col(c) for c in docs.columns])


def run_source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` mixed to smoothed source weights, in random order."""
    return mix_sources(read_table(spark, root, "documents"))
