"""Previous / next row of each series without putting a series in one task.

Rows are cut into time chunks; inside a (series, chunk) partition ``lag`` and
``lead`` find the neighbour, and a per-chunk summary (one row per series and
non-empty chunk) supplies the neighbour across a chunk boundary, however far
back or ahead it lies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Column,
    chunk_of: Column,
    name: str = "_prev",
) -> DataFrame:
    """Add column ``name``: ``carry`` evaluated on the previous row of the
    series in ``order`` (null for the first row).  ``chunk_of`` must be
    non-decreasing in ``order``."""
    keys = list(keys)
    ordering = F.struct(*[F.col(c) for c in order])
    df = df.withColumn("_chunk", chunk_of).withColumn("_carry", carry)
    lasts = df.groupBy(*keys, "_chunk").agg(F.max_by("_carry", ordering).alias("_chunk_last"))
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    lasts = lasts.select(*keys, "_chunk", F.lag("_chunk_last").over(w_chunks).alias("_before"))
    df = df.join(lasts, keys + ["_chunk"], "left")
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    return df.withColumn(name, F.coalesce(F.lag("_carry").over(w), F.col("_before"))).drop(
        "_chunk", "_carry", "_before"
    )
