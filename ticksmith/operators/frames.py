"""Time-chunked partitions for windows over long series.

A window partitioned by series alone puts a whole series in one task, which
fails when one series holds a large share of the rows.  Instead each series
is cut into chunks of ``chunk`` order units; each row is also copied, as
context, into the neighbouring chunk whose frames reach it.  Windows then
partition by (series, chunk), and only home rows are kept afterwards.  The
copied share is ``(before + after) / chunk``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def chunk_rows(df: DataFrame, order_col: str, before: int, after: int, chunk: int) -> DataFrame:
    """Add ``_part`` (chunk of the window partition) and ``_home`` (the row's
    own chunk).  Frames may reach ``before`` units back and ``after`` ahead."""
    if before >= chunk or after >= chunk:
        raise ValueError("chunk must be longer than the frame")
    k = F.col(order_col)
    home = F.floor(k / F.lit(chunk)).cast("long")
    off = k - home * F.lit(chunk)
    parts = F.array(home)
    if after > 0:
        parts = F.when(off < after, F.array_append(parts, home - 1)).otherwise(parts)
    if before > 0:
        parts = F.when(off >= chunk - before, F.array_append(parts, home + 1)).otherwise(parts)
    return (
        df.withColumn("_home_part", home)
        .withColumn("_part", F.explode(parts))
        .withColumn("_home", F.col("_part") == F.col("_home_part"))
        .drop("_home_part")
    )


def chunk_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return Window.partitionBy(*keys, "_part").orderBy(order_col)


def default_chunk(frame_units: int) -> int:
    """Chunk length for frames of ``frame_units``: long enough that copies
    stay a small share, short enough that one chunk fits a task."""
    return max(64 * frame_units, 1 << 14)


def home_only(df: DataFrame) -> DataFrame:
    return df.filter(F.col("_home")).drop("_home", "_part")


def trailing(
    df: DataFrame,
    keys: Sequence[str],
    step_ms: int,
    span_ms: int,
    aggregates: dict,
    chunk: int | None = None,
) -> DataFrame:
    """Add each ``aggregates[name](frame)`` column, evaluated over the row's
    trailing frame of buckets ``k-N+1 .. k`` (``k`` from ``window_start``),
    on time-chunked partitions."""
    from ticksmith.functions.timeutil import steps

    n = steps(span_ms, step_ms)
    chunk = chunk or default_chunk(n)
    keys = list(keys)
    base = df.columns
    x = df.withColumn("_k", F.floor(F.unix_millis("window_start") / F.lit(step_ms)).cast("long"))
    x = chunk_rows(x, "_k", before=n - 1, after=0, chunk=chunk)
    frame = chunk_window(keys, "_k").rangeBetween(-(n - 1), 0)
    x = x.select("*", *[fn(frame).alias(name) for name, fn in aggregates.items()])
    return home_only(x).select(*base, *aggregates)
