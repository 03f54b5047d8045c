"""How unusual each transaction is for its card so far.

A transaction is compared with everything its card did strictly earlier: with the
earlier rows of its day and with what the card's earlier days add up to, so a busy card
is spread over as many tasks as it has days. A country (or merchant) is new at the
moment of the card's first row with it; transactions are never joined with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txn_analytics.functions.naive_time import epoch_micros
from txn_analytics.operators.merchants import WHITE_SPACE, fold_name
from txn_analytics.operators.velocity import DAY_MICROS
from txn_analytics.sources.tables import transactions


def _first_days(placed: DataFrame, column: str) -> DataFrame:
    """Per card and day: the values of ``column`` that the card shows for the first time."""
    first = placed.where(F.col(column).isNotNull()).groupBy("card_id", column).agg(F.min("day").alias("day"))
    return first.groupBy("card_id", "day").agg(F.collect_set(column).alias(f"first_{column}"))


def _until_days(placed: DataFrame) -> DataFrame:
    """Per card and day: rows, their amounts and the latest moment of all earlier days."""
    days = placed.groupBy("card_id", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.count("amount").alias("amounts"), F.sum("amount").alias("total"), F.max("moment").alias("last")
    )
    earlier = Window.partitionBy("card_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("card_id", "day", *[F.sum(c).over(earlier).alias(f"{c}_until") for c in ("rows", "amounts", "total")], F.max("last").over(earlier).alias("last_until"))


def card_novelty_features(tx: DataFrame) -> DataFrame:
    """Per transaction: its card's earlier rows, new country or merchant, seconds since the last row, usual amount.

    Rows at the same moment do not see each other. Merchants match whatever their
    case and spacing. A row without a card or a timestamp has no history, and a
    missing country or merchant always counts as new.
    """
    keyed = tx.select(
        "transaction_id", "card_id", epoch_micros(F.col("timestamp")).alias("moment"), "amount", "country", fold_name(F.col("merchant")).alias("merchant")
    ).withColumn("day", F.floor(F.col("moment") / DAY_MICROS))
    has_place = F.col("card_id").isNotNull() & F.col("moment").isNotNull()
    placed, on = keyed.where(has_place), ["card_id", "day"]
    # Each transaction is shuffled once, to its card's day; all that follows keeps it there.
    of_day = Window.partitionBy(*on).orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    within = placed.select(
        "*", F.count(F.lit(1)).over(of_day).alias("rows"), F.count("amount").over(of_day).alias("amounts"), F.sum("amount").over(of_day).alias("total"),
        F.max("moment").over(of_day).alias("last"), *[F.min("moment").over(Window.partitionBy(*on, c)).alias(f"{c}_from") for c in ("country", "merchant")],
    )
    known = within.join(_until_days(placed), on).join(_first_days(placed, "country"), on, "left").join(_first_days(placed, "merchant"), on, "left")
    both = lambda c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_until", F.lit(0))
    last = F.coalesce("last", "last_until")
    found = known.select(
        "transaction_id",
        both("rows").cast("long").alias("history"),
        _is_new("country", last),
        _is_new("merchant", last),
        ((F.col("moment") - last) / F.lit(1e6)).alias("seconds_since_last"),
        F.try_divide(both("total").cast("double"), both("amounts").cast("double")).alias("usual_amount"),
    )
    nothing = F.lit(None).cast("double")
    return found.unionByName(
        keyed.where(~has_place).select(
            "transaction_id", F.lit(0).cast("long").alias("history"), F.lit(True).alias("new_country"), F.lit(True).alias("new_merchant"),
            nothing.alias("seconds_since_last"), nothing.alias("usual_amount"),
        )
    )


def _is_new(column: str, last: Column) -> Column:
    """Whether no earlier row of the card has this value of ``column``."""
    first_day = F.coalesce(F.array_contains(f"first_{column}", F.col(column)), F.lit(False))
    return (last.isNull() | F.col(column).isNull() | (first_day & (F.col("moment") == F.col(f"{column}_from")))).alias(f"new_{column}")


def run_card_novelty_features(spark: SparkSession, root: str) -> DataFrame:
    return card_novelty_features(transactions(spark, root))


CARD_NOVELTY_FEATURES_SQL = rf"""
WITH t AS (SELECT *, trim(regexp_replace(lower(merchant), '{WHITE_SPACE}', ' ', 'g')) AS folded FROM card_txns)
SELECT t.transaction_id, count(o.transaction_id) AS history,
       NOT coalesce(bool_or(o.country = t.country), false) AS new_country,
       NOT coalesce(bool_or(o.folded = t.folded), false) AS new_merchant,
       (epoch_us(any_value(t.timestamp)) - epoch_us(max(o.timestamp))) / CAST(1000000 AS DOUBLE) AS seconds_since_last,
       CAST(sum(o.amount) AS DOUBLE) / count(o.amount) AS usual_amount
FROM t LEFT JOIN t o ON o.card_id = t.card_id AND o.timestamp < t.timestamp
GROUP BY t.transaction_id
"""
