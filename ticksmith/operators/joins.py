"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.session import materialize

# Largest side, in rows, that is broadcast after an explicit size check.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame) -> DataFrame:
    """A summary of much larger rows, computed once and broadcast if small, so
    that joining it back doesn't gather a key's rows in one task."""
    return broadcast_if_small(materialize(df))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows``
    rows; beyond that it is left to a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
