"""Feature preprocessing learned on training rows: indicator encoding of
country and category, and standardisation of the five numeric inputs.

Fitting needs only small statistics: the sorted distinct values of the two
categorical columns and one aggregation of means and population deviations.
They come back to the driver as the model's parameters; the transform is then
plain column expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txn_analytics.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, engineer_features
from txn_analytics.sources.tables import transactions

# Transactions before this date are the training rows of the encoding and
# scaling queries.
TRAINING_CUTOFF = "2025-03-01"


def sorted_values(values) -> list[str]:
    """Distinct non-null values in code-point order."""
    return sorted({v for v in values if v is not None})


@dataclass
class Preprocessor:
    """Learned vocabularies and scaling statistics."""

    vocab: dict[str, list[str]]
    means: dict[str, float]
    scales: dict[str, float]
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_FEATURES))

    @property
    def feature_names(self) -> list[str]:
        names = [f"{col}_{v}" for col in CATEGORICAL_FEATURES for v in self.vocab[col]]
        return names + self.numeric

    def indicator_columns(self) -> list[Column]:
        return [
            F.when(F.col(col) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
            for col in CATEGORICAL_FEATURES
            for v in self.vocab[col]
        ]

    def scaled_columns(self) -> list[Column]:
        return [
            ((F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.scales[c])).alias(f"z_{c}")
            for c in self.numeric
        ]

    def transform(self, feats: DataFrame, output: str = "features") -> DataFrame:
        """Adds the feature vector (indicators, then scaled numerics)."""
        arr = F.array(*self.indicator_columns(), *[c for c in self.scaled_columns()])
        return feats.withColumn(output, array_to_vector(arr))

    def layout(self, spark: SparkSession) -> DataFrame:
        """One row per output feature: position, name, mean and scale."""
        rows = []
        for i, name in enumerate(self.feature_names):
            if name in self.means:
                rows.append((i, name, float(self.means[name]), float(self.scales[name])))
            else:
                rows.append((i, name, 0.0, 1.0))
        return spark.createDataFrame(rows, "position int, feature string, mean double, scale double")

    @classmethod
    def from_layout(cls, layout: DataFrame) -> Preprocessor:
        """The preprocessor that :meth:`layout` describes."""
        rows = layout.orderBy("position").collect()
        numeric = [r for r in rows if not r["feature"].startswith(tuple(f"{col}_" for col in CATEGORICAL_FEATURES))]
        vocab = {
            col: [r["feature"].removeprefix(f"{col}_") for r in rows if r["feature"].startswith(f"{col}_")]
            for col in CATEGORICAL_FEATURES
        }
        means, scales = ({r["feature"]: r[part] for r in numeric} for part in ("mean", "scale"))
        return cls(vocab, means, scales, [r["feature"] for r in numeric])


def fit_preprocessor(train_feats: DataFrame, extra_numeric: list[str] | None = None) -> Preprocessor:
    """Learns vocabularies and population statistics from engineered training rows.

    ``extra_numeric`` names numeric inputs beyond the standard five.
    """
    numeric = NUMERIC_FEATURES + (extra_numeric or [])
    aggs = [F.collect_set(c).alias(c) for c in CATEGORICAL_FEATURES]
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"mean_{c}"), F.stddev_pop(x).alias(f"sd_{c}")]
    row = train_feats.agg(*aggs).first()
    vocab = {c: sorted_values(row[c]) for c in CATEGORICAL_FEATURES}
    means = {c: float(row[f"mean_{c}"] or 0.0) for c in numeric}
    scales = {c: float(row[f"sd_{c}"]) if row[f"sd_{c}"] else 1.0 for c in numeric}
    return Preprocessor(vocab, means, scales, numeric)


def one_hot_encode(feats: DataFrame, prep: Preprocessor) -> DataFrame:
    """transaction_id and the indicator array (countries, then categories)."""
    return feats.select("transaction_id", F.array(*prep.indicator_columns()).alias("indicators"))


def standardize_numeric(feats: DataFrame, prep: Preprocessor) -> DataFrame:
    return feats.select("transaction_id", *prep.scaled_columns())


def _cutoff_training(spark: SparkSession, root: str):
    tx = transactions(spark, root)
    train = engineer_features(tx.filter(F.col("timestamp") < F.lit(TRAINING_CUTOFF).cast("timestamp_ntz")))
    return engineer_features(tx), fit_preprocessor(train)


def run_one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    feats, prep = _cutoff_training(spark, root)
    return one_hot_encode(feats, prep)


def run_standardize_numeric(spark: SparkSession, root: str) -> DataFrame:
    feats, prep = _cutoff_training(spark, root)
    return standardize_numeric(feats, prep)


def run_fit_preprocessor(spark: SparkSession, root: str) -> DataFrame:
    _, prep = _cutoff_training(spark, root)
    return prep.layout(spark)


STANDARDIZE_NUMERIC_SQL = """
WITH f AS (SELECT transaction_id, CAST(amount AS DOUBLE) AS amount, ln(1 + CAST(amount AS DOUBLE)) AS log_amount,
                  CAST(hour(timestamp) AS DOUBLE) AS hour, CAST(isodow(timestamp) - 1 AS DOUBLE) AS day_of_week,
                  CASE WHEN hour(timestamp) BETWEEN 1 AND 5 THEN 1.0 ELSE 0.0 END::DOUBLE AS is_night,
                  timestamp < TIMESTAMP '2025-03-01' AS train
           FROM card_txns),
s AS (SELECT avg(amount) FILTER (WHERE train) AS m1, coalesce(nullif(stddev_pop(amount) FILTER (WHERE train), 0), 1) AS s1,
             avg(log_amount) FILTER (WHERE train) AS m2, coalesce(nullif(stddev_pop(log_amount) FILTER (WHERE train), 0), 1) AS s2,
             avg(hour) FILTER (WHERE train) AS m3, coalesce(nullif(stddev_pop(hour) FILTER (WHERE train), 0), 1) AS s3,
             avg(day_of_week) FILTER (WHERE train) AS m4, coalesce(nullif(stddev_pop(day_of_week) FILTER (WHERE train), 0), 1) AS s4,
             avg(is_night) FILTER (WHERE train) AS m5, coalesce(nullif(stddev_pop(is_night) FILTER (WHERE train), 0), 1) AS s5
      FROM f)
SELECT transaction_id, (amount - m1) / s1 AS z_amount, (log_amount - m2) / s2 AS z_log_amount,
       (hour - m3) / s3 AS z_hour, (day_of_week - m4) / s4 AS z_day_of_week, (is_night - m5) / s5 AS z_is_night
FROM f, s
"""

ONE_HOT_ENCODE_SQL = """
WITH train AS (SELECT * FROM card_txns WHERE timestamp < TIMESTAMP '2025-03-01'),
v AS (SELECT (SELECT list(DISTINCT country ORDER BY country) FROM train WHERE country IS NOT NULL) AS countries,
             (SELECT list(DISTINCT category ORDER BY category) FROM train WHERE category IS NOT NULL) AS categories)
SELECT transaction_id,
       list_concat(list_transform(v.countries, lambda x: CASE WHEN t.country = x THEN 1.0 ELSE 0.0 END),
                   list_transform(v.categories, lambda x: CASE WHEN t.category = x THEN 1.0 ELSE 0.0 END))::DOUBLE[]
         AS indicators
FROM card_txns t, v
"""

FIT_PREPROCESSOR_SQL = """
WITH train AS (SELECT * FROM card_txns WHERE timestamp < TIMESTAMP '2025-03-01'),
ind AS (SELECT 'country_' || country AS feature, 0 AS grp, country AS v FROM (SELECT DISTINCT country FROM train WHERE country IS NOT NULL)
        UNION ALL SELECT 'category_' || category, 1, category FROM (SELECT DISTINCT category FROM train WHERE category IS NOT NULL)),
f AS (SELECT CAST(amount AS DOUBLE) AS amount, ln(1 + CAST(amount AS DOUBLE)) AS log_amount,
             CAST(hour(timestamp) AS DOUBLE) AS hour, CAST(isodow(timestamp) - 1 AS DOUBLE) AS day_of_week,
             CASE WHEN hour(timestamp) BETWEEN 1 AND 5 THEN 1.0 ELSE 0.0 END::DOUBLE AS is_night FROM train),
num AS (SELECT 'amount' AS feature, 0 AS k, avg(amount) AS mean, coalesce(nullif(stddev_pop(amount), 0), 1) AS scale FROM f
        UNION ALL SELECT 'log_amount', 1, avg(log_amount), coalesce(nullif(stddev_pop(log_amount), 0), 1) FROM f
        UNION ALL SELECT 'hour', 2, avg(hour), coalesce(nullif(stddev_pop(hour), 0), 1) FROM f
        UNION ALL SELECT 'day_of_week', 3, avg(day_of_week), coalesce(nullif(stddev_pop(day_of_week), 0), 1) FROM f
        UNION ALL SELECT 'is_night', 4, avg(is_night), coalesce(nullif(stddev_pop(is_night), 0), 1) FROM f)
SELECT CAST(row_number() OVER (ORDER BY grp, v) - 1 AS INTEGER) AS position, feature,
       CAST(0 AS DOUBLE) AS mean, CAST(1 AS DOUBLE) AS scale FROM ind
UNION ALL
SELECT CAST((SELECT count(*) FROM ind) + k AS INTEGER), feature, mean, scale FROM num
"""
