"""Size-checked broadcasts.

A side of a join is broadcast only after its rows have been counted and found
within a bound; above the bound the join stays a shuffle join. The side is
persisted first, so counting it does not compute it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows."""
    df = df.persist()
    return F.broadcast(df) if df.count() <= max_rows else df
