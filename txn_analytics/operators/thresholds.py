"""Alert thresholds chosen for a wanted share of caught frauds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.functions.sizing import small_side
from txn_analytics.operators.metrics import score_ladder
from txn_analytics.operators.preprocessing import TRAINING_CUTOFF
from txn_analytics.operators.scores import LATEST_SCORES_SQL, scored_set

TARGET_PERCENTS = (80, 90, 95)


def alert_threshold_choice(scored: DataFrame, cutoff: str = TRAINING_CUTOFF, targets: tuple[int, ...] = TARGET_PERCENTS) -> DataFrame:
    """Per model and target: the alert threshold, and what it catches, costs and misses on later transactions.

    Rows before ``cutoff`` choose the largest score at which the rows scoring that
    much or more hold at least the target percentage of their frauds; the later rows
    test it. Rows tied on score are alerted together. Models without frauds among
    the choosing rows do not appear; ratios without a denominator are 0.
    ``scored`` needs ``timestamp`` and ``amount`` beside scores and labels.
    """
    is_early = F.col("timestamp") < F.lit(cutoff).cast("timestamp_ntz")
    ladder = score_ladder(scored.where(is_early)).where("pos > 0")
    # One row per model and target.
    chosen = (
        ladder.withColumn("target_pct", F.explode(F.array(*map(F.lit, targets))))
        .where(F.col("tp_ge") * 100 >= F.col("target_pct") * F.col("pos"))
        .groupBy("model_version", "target_pct")
        .agg(F.max("score").alias("threshold"))
    )
    chosen = small_side(chosen)
    later = scored.where(~is_early).select("model_version", "score", "label", "amount")
    fraud, alerted = F.col("label") == 1, F.col("score") >= F.col("threshold")
    tested = later.join(chosen, "model_version").groupBy("model_version", "target_pct").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(fraud).alias("frauds"),
        F.count_if(alerted).alias("alerts"),
        F.count_if(fraud & alerted).alias("caught"),
        F.sum(F.when(fraud & ~alerted, F.col("amount"))).alias("missed"),
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))
    # Models without later rows keep their thresholds.
    return chosen.join(tested, ["model_version", "target_pct"], "left").select(
        "model_version", "target_pct", "threshold", *map(count, ["rows", "frauds", "alerts", "caught"]),
        ratio("caught", "alerts").alias("precision"), ratio("caught", "frauds").alias("recall"),
        F.coalesce("missed", F.lit(Decimal("0.00"))).cast("decimal(22,2)").alias("missed_amount"),
    )


def run_alert_threshold_choice(spark: SparkSession, root: str) -> DataFrame:
    return alert_threshold_choice(scored_set(spark, root, ["timestamp", "amount"]))


ALERT_THRESHOLD_CHOICE_SQL = """
WITH s AS (SELECT l.model_version, l.score, l.label, c.amount, c.timestamp < TIMESTAMP '2025-03-01' AS early
           FROM (""" + LATEST_SCORES_SQL + """) l JOIN card_txns c USING (transaction_id)),
steps AS (SELECT model_version, score, sum(sum(label)) OVER (PARTITION BY model_version ORDER BY score DESC) AS held,
                 sum(sum(label)) OVER (PARTITION BY model_version) AS frauds
          FROM s WHERE early GROUP BY 1, 2),
chosen AS (SELECT model_version, target_pct, max(score) AS threshold
           FROM steps, (SELECT unnest([80, 90, 95]) AS target_pct)
           WHERE frauds > 0 AND 100 * held >= target_pct * frauds GROUP BY 1, 2),
tested AS (SELECT c.model_version, c.target_pct, c.threshold, count(score) AS rows, count(*) FILTER (WHERE label = 1) AS frauds,
                  count(*) FILTER (WHERE score >= threshold) AS alerts,
                  count(*) FILTER (WHERE score >= threshold AND label = 1) AS caught,
                  CAST(coalesce(sum(amount) FILTER (WHERE score < threshold AND label = 1), 0) AS DECIMAL(22,2)) AS missed_amount
           FROM chosen c LEFT JOIN (SELECT * FROM s WHERE NOT early) s USING (model_version) GROUP BY 1, 2, 3)
SELECT model_version, target_pct, threshold, rows, frauds, alerts, caught,
       coalesce(CAST(caught AS DOUBLE) / nullif(alerts, 0), 0) AS precision,
       coalesce(CAST(caught AS DOUBLE) / nullif(frauds, 0), 0) AS recall, missed_amount
FROM tested
"""
