"""Bars: per series and epoch-aligned bucket, the eight bar metrics.

All aggregates are declarative (``min_by``/``max_by``/``min``/``max``/
``sum``/``count``/``bool_and``/``bool_or``), so Spark combines them map-side
before the shuffle; a hot series is split by bucket and never sits in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.names import BAR_COLUMNS, KEY
from ticksmith.functions.timeutil import bucket_end, bucket_of, bucket_start


def bars(
    points: DataFrame,
    step_ms: int,
    order: Sequence[str] = ("ts", "seq"),
    keys: Sequence[str] = KEY,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate points (``ts``, DOUBLE ``value``, ``is_gap_fill``) into bars.

    FIRST / LAST take the value of the least / greatest ``order`` tuple, so
    equal times are broken by the later ``order`` columns.  ``extra`` holds
    user-supplied aggregate columns added beside the built-in metrics.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    flagged = F.coalesce(F.col("is_gap_fill"), F.lit(False))
    grouped = points.withColumn("_k", bucket_of(F.col("ts"), step_ms)).groupBy(*keys, "_k")
    out = grouped.agg(
        F.min_by("value", ordering).alias("FIRST"),
        F.max_by("value", ordering).alias("LAST"),
        F.min("value").alias("MIN"),
        F.max("value").alias("MAX"),
        F.sum("value").alias("SUM"),
        F.count(F.lit(1)).alias("DATA_POINT_COUNT"),
        F.unix_millis(F.min("ts")).alias("FIRST_TIMESTAMP"),
        F.unix_millis(F.max("ts")).alias("LAST_TIMESTAMP"),
        F.bool_and(flagged).alias("is_all_gap_fill"),
        F.bool_or(flagged).alias("_any_fill"),
        *extra,
    )
    extra_names = [c for c in out.columns if c not in set(keys) | {
        "_k", "FIRST", "LAST", "MIN", "MAX", "SUM", "DATA_POINT_COUNT",
        "FIRST_TIMESTAMP", "LAST_TIMESTAMP", "is_all_gap_fill", "_any_fill"}]
    out = (
        out.withColumn("has_gap_fill", F.col("_any_fill") & (F.col("DATA_POINT_COUNT") == 1))
        .withColumn("window_start", bucket_start(F.col("_k"), step_ms))
        .withColumn("window_end", bucket_end(F.col("_k"), step_ms))
    )
    cols = list(keys) + [c for c in BAR_COLUMNS if c not in KEY]
    return out.select(*cols, *extra_names)


def latest_per_bucket(
    points: DataFrame, step_ms: int, order: Sequence[str] = ("ts", "seq")
) -> DataFrame:
    """The latest point (greatest ``order`` tuple) of each series and bucket."""
    ordering = F.struct(*[F.col(c) for c in order])
    latest = (
        points.withColumn("_k", bucket_of(F.col("ts"), step_ms))
        .groupBy(*KEY, "_k")
        .agg(F.max_by(F.struct("seq", "ts", "value"), ordering).alias("_p"))
    )
    return latest.select(
        *KEY,
        bucket_start(F.col("_k"), step_ms).alias("window_start"),
        bucket_end(F.col("_k"), step_ms).alias("window_end"),
        F.col("_p.seq").alias("seq"),
        F.col("_p.ts").alias("ts"),
        F.col("_p.value").alias("value"),
    )
