"""Merchant names as stored, matched to the catalog's canonical names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.sources.tables import read_table, transactions

# Runs of the characters that Unicode lists as white space.
WHITE_SPACE = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def fold_name(name: Column) -> Column:
    """``name`` in lower case, white space collapsed to single spaces and trimmed."""
    return F.trim(F.regexp_replace(F.lower(name), WHITE_SPACE, " "))


def canonical_names(catalog: DataFrame) -> DataFrame:
    """The catalog's spelling (``canonical``) of each folded name."""
    names = catalog.filter(F.col("merchant").isNotNull())
    return names.groupBy(fold_name(F.col("merchant")).alias("folded")).agg(F.min("merchant").alias("canonical"))


def merchant_name_variants(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Spellings and transactions per merchant, names that differ only in case and spacing taken as one.

    A merchant missing from the catalog goes by its folded name. Rows without a
    merchant form one group with a null name and no spellings. Transactions are
    counted per stored string before anything is folded or joined.
    """
    stored = tx.groupBy("merchant").agg(F.count(F.lit(1)).alias("rows"))
    variants = stored.groupBy(fold_name(F.col("merchant")).alias("folded")).agg(
        F.count("merchant").alias("spellings"), F.sum("rows").alias("transactions")
    )
    return variants.join(canonical_names(catalog), "folded", "left").select(
        F.coalesce("canonical", "folded").alias("merchant"),
        F.col("canonical").isNotNull().alias("in_catalog"),
        "spellings",
        "transactions",
    )


def run_merchant_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return merchant_name_variants(transactions(spark, root), read_table(spark, root, "merchant_catalog"))


def common_purchase_points(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per merchant: the cards that shopped there and how many of them suffered fraud anywhere afterwards.

    A high share points to a shop where cards are copied. A card's latest fraud
    decides whether any came after its first visit, so cards are joined once and
    transactions never with each other. Rows without a card are no visits; rows
    without a merchant form one group with a null name.
    """
    tx = tx.filter(F.col("card_id").isNotNull())
    visits = (
        tx.filter(~F.col("is_fraud"))
        .groupBy("card_id", fold_name(F.col("merchant")).alias("folded"))
        .agg(F.min("timestamp").alias("first_visit"))
    )
    frauds = tx.filter("is_fraud").groupBy("card_id").agg(F.max("timestamp").alias("last_fraud"))
    merchants = visits.join(frauds, "card_id", "left").groupBy("folded").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(F.col("last_fraud") > F.col("first_visit")).alias("later_fraud_cards")
    )
    return merchants.join(canonical_names(catalog), "folded", "left").select(
        F.coalesce("canonical", "folded").alias("merchant"),
        "cards",
        "later_fraud_cards",
        (F.lit(100.0) * F.col("later_fraud_cards") / F.col("cards")).alias("later_fraud_pct"),
    )


def run_common_purchase_points(spark: SparkSession, root: str) -> DataFrame:
    return common_purchase_points(transactions(spark, root), read_table(spark, root, "merchant_catalog"))


MERCHANT_NAME_VARIANTS_SQL = rf"""
WITH stored AS (
  SELECT merchant, trim(regexp_replace(lower(merchant), '{WHITE_SPACE}', ' ', 'g')) AS folded FROM card_txns
), catalog AS (
  SELECT trim(regexp_replace(lower(merchant), '{WHITE_SPACE}', ' ', 'g')) AS folded, min(merchant) AS canonical
  FROM merchant_catalog WHERE merchant IS NOT NULL GROUP BY 1
)
SELECT coalesce(canonical, folded) AS merchant, canonical IS NOT NULL AS in_catalog,
       count(DISTINCT stored.merchant) AS spellings, count(*) AS transactions
FROM stored LEFT JOIN catalog USING (folded)
GROUP BY folded, canonical
"""

COMMON_PURCHASE_POINTS_SQL = rf"""
WITH catalog AS (
  SELECT trim(regexp_replace(lower(merchant), '{WHITE_SPACE}', ' ', 'g')) AS folded, min(merchant) AS canonical
  FROM merchant_catalog WHERE merchant IS NOT NULL GROUP BY 1
), visits AS (
  SELECT card_id, trim(regexp_replace(lower(merchant), '{WHITE_SPACE}', ' ', 'g')) AS folded, min(timestamp) AS first_visit
  FROM card_txns WHERE NOT is_fraud AND card_id IS NOT NULL GROUP BY 1, 2
), hit AS (
  SELECT folded, card_id, EXISTS (SELECT 1 FROM card_txns f WHERE f.is_fraud AND f.card_id = v.card_id
                                  AND f.timestamp > v.first_visit) AS later
  FROM visits v
)
SELECT coalesce(canonical, folded) AS merchant, count(*) AS cards, count(*) FILTER (WHERE later) AS later_fraud_cards,
       CAST(100 * count(*) FILTER (WHERE later) AS DOUBLE) / count(*) AS later_fraud_pct
FROM hit LEFT JOIN catalog USING (folded)
GROUP BY folded, canonical
"""
