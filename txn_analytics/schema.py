"""Schemas of the fact table, the alert stores and the data marts."""

from pyspark.sql import types as T

# Column order of the transaction fact table and of the CSV extract.
TRANSACTION_COLUMNS = [
    "transaction_id",
    "timestamp",
    "card_id",
    "amount",
    "currency",
    "merchant",
    "category",
    "country",
    "city",
    "is_fraud",
]

# Header line of a CSV extract.
CSV_HEADER = ",".join(TRANSACTION_COLUMNS)

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("is_fraud", T.BooleanType()),
    ]
)

# The raw extract: ten text columns in fact-table order.
RAW_TRANSACTIONS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TRANSACTION_COLUMNS]
)

# Columns of an alert as stored under the by-day key.
ALERT_COLUMNS = [
    "alert_date",
    "alert_timestamp",
    "transaction_id",
    "card_id",
    "amount",
    "currency",
    "merchant",
    "category",
    "country",
    "fraud_score",
]

# Primary key of the by-day alert table and of the by-card alert table.
ALERT_DAY_KEY = ["alert_date", "alert_timestamp", "transaction_id"]
ALERT_CARD_KEY = ["card_id", "alert_timestamp", "transaction_id"]

# Declared column types of the four data-mart tables.
MART_TYPES = {
    "mart_fraud_by_category": {
        "category": "string",
        "total_transactions": "bigint",
        "fraud_count": "bigint",
        "total_amount": "decimal(14,2)",
        "fraud_amount": "decimal(14,2)",
        "avg_amount": "decimal(10,2)",
        "fraud_rate_pct": "decimal(5,2)",
    },
    "mart_fraud_by_country": {
        "country": "string",
        "total_transactions": "bigint",
        "fraud_count": "bigint",
        "total_amount": "decimal(14,2)",
        "fraud_rate_pct": "decimal(5,2)",
    },
    "mart_fraud_by_hour": {
        "hour_of_day": "int",
        "total_transactions": "bigint",
        "fraud_count": "bigint",
        "fraud_rate_pct": "decimal(5,2)",
    },
    "mart_top_fraud_merchants": {
        "merchant": "string",
        "category": "string",
        "fraud_count": "bigint",
        "fraud_amount": "decimal(14,2)",
        "avg_fraud_amount": "decimal(10,2)",
    },
}

# Primary key of each mart.
MART_KEYS = {
    "mart_fraud_by_category": ["category"],
    "mart_fraud_by_country": ["country"],
    "mart_fraud_by_hour": ["hour_of_day"],
    "mart_top_fraud_merchants": ["merchant", "category"],
}

# Aggregate dataset that feeds each mart.
MART_SOURCES = {
    "mart_fraud_by_category": "fraud_by_category",
    "mart_fraud_by_country": "fraud_by_country",
    "mart_fraud_by_hour": "fraud_by_hour",
    "mart_top_fraud_merchants": "top_fraud_merchants",
}

# Column types of each aggregate dataset, the same as its mart's.
AGGREGATE_TYPES = {source: MART_TYPES[mart] for mart, source in MART_SOURCES.items()}
