"""Helpers shared by the document operators.

A document row is identified by its id together with a hash of its text, so
tables with null or repeated ids get their results back row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def text_rows(docs: DataFrame, *more: Column) -> DataFrame:
    """The id, text hash and text of each row, a null text as the empty string."""
    return docs.select(
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).alias("text"),
        *more,
    )


def join_rows(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join per-row results ``right`` (doc_id, text_hash, ...) to ``left`` on the row's identity."""
    right = right.withColumnsRenamed({"doc_id": "right_id", "text_hash": "right_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("right_id")) & (F.col("text_hash") == F.col("right_hash"))
    return left.join(right, same, how).drop("right_id", "right_hash")


def is_small(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counts no further than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else left to a shuffle join."""
    return F.broadcast(df) if is_small(df, max_rows) else df
