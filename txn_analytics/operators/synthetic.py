"""Labelled synthetic transactions of any size, generated on the cluster.

Rows come from ``spark.range``; every field is a seeded uniform draw hashed
from (seed, row number, field), so the same seed and size give the same rows
whatever the partitioning. Categories, merchants and amount ranges come from a
merchant catalog of any size: its merchants are numbered within their category on
the cluster, and each row is joined to the numbers it draws.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.functions.draws import uniform
from txn_analytics.functions.sizing import small_side
from txn_analytics.operators.sampling import class_rank
from txn_analytics.schema import TRANSACTION_COLUMNS

# Countries of legitimate rows: France five times in nine, then Belgium,
# Spain, Germany and Italy once each.
LEGIT_COUNTRIES = ["FR", "FR", "FR", "FR", "FR", "BE", "ES", "DE", "IT"]

# Countries of fraud rows, each equally likely.
FRAUD_COUNTRIES = ["RU", "NG", "CN", "BR", "RO"]

# Relative weight of each hour 0 to 23 for legitimate rows (sum 136).
HOUR_WEIGHTS = [1, 1, 1, 1, 1, 2, 4, 6, 8, 8, 8, 9, 10, 9, 8, 8, 9, 10, 9, 8, 6, 4, 3, 2]

# Fraud rows happen between 1 and 5 o'clock, each hour equally likely.
FRAUD_HOURS = (1, 5)

# Fraud amounts are drawn between these multiples of the category's maximum.
FRAUD_AMOUNT_FACTORS = (3, 10)

# Dates are drawn over this many days before the as-of date.
DAYS_BACK = 30

# City names are built from these syllables.
CITY_SYLLABLES = ["Bel", "Mont", "Ville", "Saint", "Roche", "Font", "Val", "Beau", "Lac", "Pont"]

# Rows generated per task.
ROWS_PER_PARTITION = 2_000_000

_FIELDS = {name: i for i, name in enumerate(
    ["fraud", "category", "merchant", "amount", "country", "hour", "day", "minute", "second", "card", "city1", "city2"]
)}


def _draw(seed: int, field: str) -> Column:
    return uniform(seed, F.col("id"), _FIELDS[field])


def _pick(values: Column, u: Column) -> Column:
    """An element of a non-empty array column chosen by a uniform draw."""
    return F.element_at(values, (F.floor(u * F.size(values)) + 1).cast("int"))


def number_catalog(catalog: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """The catalog's categories, numbered from 0, and its merchants, numbered from 0 within their category.

    Numbers depend on the seed and the names only, not on partitions or order.
    """
    groups = catalog.groupBy("category").agg(
        F.count(F.lit(1)).alias("merchants"),
        F.min("min_amount").cast("double").alias("low"),
        F.max("max_amount").cast("double").alias("high"),
    )
    categories = class_rank(groups.withColumn("all", F.lit(0)), "all", "category", seed).drop("all").withColumnRenamed("class_rank", "category_no")
    numbers = categories.select(F.col("category").alias("name"), "category_no")
    merchants = class_rank(catalog.select("merchant", "category"), "category", "merchant", seed)
    merchants = merchants.join(numbers, F.col("category").eqNullSafe(F.col("name")))
    return categories, merchants.select("category_no", F.col("class_rank").alias("merchant_no"), "merchant")


def synthesize_transactions(
    spark: SparkSession,
    catalog: DataFrame,
    n: int,
    cards: int = 500,
    fraud_rate: float = 0.015,
    seed: int = 42,
    as_of: dt.date = dt.date(2025, 3, 31),
    partitions: int | None = None,
) -> DataFrame:
    """``n`` labelled transactions numbered 1 to ``n``.

    Each row is fraud with probability ``fraud_rate``. The category is uniform
    over the catalog's categories and the merchant uniform within it. A
    legitimate amount is uniform over the category's range, a fraud amount
    between 3 and 10 times its maximum. Countries and hours follow the weights
    above; the date is uniform over the 30 days before ``as_of``; minute and
    second are uniform; the card is uniform over 1 to ``cards``.
    """
    categories, merchants = number_catalog(catalog, seed)
    n_categories = categories.count()

    def lit_array(values):
        return F.array(*[F.lit(v) for v in values])

    fraud = _draw(seed, "fraud") < F.lit(fraud_rate)
    lo, hi = F.col("low"), F.col("high")
    u_amount = _draw(seed, "amount")
    f_lo, f_hi = FRAUD_AMOUNT_FACTORS
    amount = F.when(fraud, hi * f_lo + u_amount * hi * (f_hi - f_lo)).otherwise(lo + u_amount * (hi - lo))
    cum = [sum(HOUR_WEIGHTS[: i + 1]) for i in range(len(HOUR_WEIGHTS))]
    target = _draw(seed, "hour") * F.lit(float(cum[-1]))
    legit_hour = F.size(F.filter(lit_array(cum), lambda c: c <= target))
    fraud_hour = F.floor(_draw(seed, "hour") * (FRAUD_HOURS[1] - FRAUD_HOURS[0] + 1)) + FRAUD_HOURS[0]
    hour = F.when(fraud, fraud_hour).otherwise(legit_hour).cast("int")
    day = F.date_sub(F.lit(as_of), (F.floor(_draw(seed, "day") * DAYS_BACK) + 1).cast("int"))
    ts = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), hour,
        F.floor(_draw(seed, "minute") * 60).cast("int"), F.floor(_draw(seed, "second") * 60).cast("int"),
    )
    city = F.concat(_pick(lit_array(CITY_SYLLABLES), _draw(seed, "city1")),
                    F.lower(_pick(lit_array(CITY_SYLLABLES), _draw(seed, "city2"))))
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION))
    rows = spark.range(1, n + 1, numPartitions=partitions)
    rows = rows.withColumn("category_no", F.floor(_draw(seed, "category") * n_categories)).join(small_side(categories), "category_no")
    rows = rows.withColumn("merchant_no", F.floor(_draw(seed, "merchant") * F.col("merchants")))
    out = rows.join(small_side(merchants), ["category_no", "merchant_no"]).select(
        F.format_string("TXN-%08d", F.col("id")).alias("transaction_id"),
        ts.alias("timestamp"),
        F.format_string("CARD-%06d", (F.floor(_draw(seed, "card") * cards) + 1).cast("int")).alias("card_id"),
        F.round(amount, 2).cast("decimal(12,2)").alias("amount"),
        F.lit("EUR").alias("currency"),
        "merchant",
        "category",
        F.when(fraud, _pick(lit_array(FRAUD_COUNTRIES), _draw(seed, "country")))
        .otherwise(_pick(lit_array(LEGIT_COUNTRIES), _draw(seed, "country")))
        .alias("country"),
        city.alias("city"),
        fraud.alias("is_fraud"),
    )
    return out.select(*TRANSACTION_COLUMNS)
