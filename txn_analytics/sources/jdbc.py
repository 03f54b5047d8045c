"""Parallel scans of a transaction table in an external relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound,
    upper_bound,
    num_partitions: int,
    **options: str,
) -> DataFrame:
    """Scan ``table`` over JDBC in ``num_partitions`` parallel range queries on
    ``partition_column`` (numeric, date or timestamp), reading timestamps
    without a time zone. Filters and column selections on the result are
    pushed into the database's queries. Credentials and driver settings go in
    ``options`` (``user``, ``password``, ``driver``, ``fetchsize`` ...)."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("preferTimestampNTZ", "true")
        .options(**options)
        .load()
    )


def write_jdbc(df: DataFrame, url: str, table: str, column_types: str | None = None, batch_size: int = 10_000, **options: str) -> None:
    """Replace the rows of ``table`` (truncate, keep its definition) from the
    executors in batches; ``column_types`` declares columns when the table is created."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .options(**options)
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode("overwrite").save()
