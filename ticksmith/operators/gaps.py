"""Gap filling: one flagged point in each empty bucket after real data.

A series' empty buckets after a real bucket ``k`` are filled up to the next
real bucket, bounded either by a TTL (``ceil(TTL/step)`` buckets after each
real one, including after the last) or by an absolute stop time (every
bucket ending at or before it).  Nothing is back-filled.  A fill is stamped
``bucket end - 1 ms`` and carries the last real value (hold) or zero, and the
metadata of the latest real point before it.

Scale: the next real bucket is found inside time chunks of each series, with
one small per-chunk summary giving the first bucket of the following chunk,
so a hot series is spread over many tasks.  Long stop-bounded runs are
generated in segments spread over the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.names import BAR_COLUMNS, KEY
from ticksmith.functions.timeutil import bucket_end, bucket_of, bucket_start, to_millis
from ticksmith.session import materialize

# Buckets per time chunk when looking for the next real bucket of a series.
CHUNK_BUCKETS = 1 << 16
# Longest run of fills generated by one row before it is split into segments.
SEGMENT_BUCKETS = 4096


def fill_limit(step_ms: int, ttl=None, stop=None) -> tuple[int | None, int | None]:
    """(max buckets filled after a real one, last fillable bucket).

    Exactly one of ``ttl`` and ``stop`` decides; a stop wins over a TTL.
    """
    if stop is not None:
        stop_ms = to_millis(stop)
        return None, stop_ms // step_ms - 1
    if ttl is None:
        raise ValueError("gap fill needs a TTL or a stop time")
    ttl_ms = to_millis(ttl)
    if ttl_ms < 0:
        raise ValueError("TTL must not be negative")
    return math.ceil(ttl_ms / step_ms), None


def exclusion_predicate(exclusions: Iterable[tuple[str, str]]) -> Column:
    """True for series that are zero-filled even under hold.

    An empty major key in the list matches every major key; keys otherwise
    compare exactly.
    """
    cond = F.lit(False)
    for major, minor in exclusions:
        major_ok = F.lit(True) if major == "" else (F.col("major_key") == F.lit(major))
        cond = cond | (major_ok & (F.col("minor_key") == F.lit(minor)))
    return cond


def with_next_bucket(present: DataFrame, keys: Sequence[str], chunk: int = CHUNK_BUCKETS) -> DataFrame:
    """Add ``_next_k``, the series' next present bucket after ``_k`` (or null).

    ``present`` holds one row per series and present bucket ``_k``.
    """
    keys = list(keys)
    df = present.withColumn("_c", F.floor(F.col("_k") / F.lit(chunk)).cast("long"))
    firsts = df.groupBy(*keys, "_c").agg(F.min("_k").alias("_c_first"))
    w_chunks = Window.partitionBy(*keys).orderBy("_c")
    firsts = firsts.select(*keys, "_c", F.lead("_c_first").over(w_chunks).alias("_after"))
    df = df.join(firsts, keys + ["_c"], "left")
    w = Window.partitionBy(*keys, "_c").orderBy("_k")
    return df.withColumn("_next_k", F.coalesce(F.lead("_k").over(w), F.col("_after"))).drop(
        "_c", "_after"
    )


def _fill_range(df: DataFrame, max_after: int | None, last_k: int | None) -> DataFrame:
    """Add ``_lo``/``_hi``: the bucket range filled after ``_k``."""
    lo = F.col("_k") + 1
    gap_end = F.col("_next_k") - 1
    if last_k is not None:
        hi = F.least(F.coalesce(gap_end, F.lit(last_k)), F.lit(last_k))
    else:
        hi = F.coalesce(F.least(gap_end, F.col("_k") + max_after), F.col("_k") + max_after)
    return df.withColumn("_lo", lo).withColumn("_hi", hi).filter(F.col("_hi") >= F.col("_lo"))


def _explode_runs(df: DataFrame, keys: Sequence[str], spread: bool) -> DataFrame:
    """One row per bucket ``_fk`` in ``[_lo, _hi]``."""
    seg = F.lit(SEGMENT_BUCKETS)
    n_seg = F.floor((F.col("_hi") - F.col("_lo")) / seg)
    segs = df.withColumn("_seg", F.explode(F.sequence(F.lit(0).cast("long"), n_seg.cast("long"))))
    if spread:
        segs = segs.repartition(*keys, "_k", "_seg")
    seg_lo = F.col("_lo") + F.col("_seg") * seg
    seg_hi = F.least(F.col("_hi"), seg_lo + seg - 1)
    return segs.withColumn("_fk", F.explode(F.sequence(seg_lo, seg_hi))).drop(
        "_seg", "_lo", "_hi", "_k", "_next_k"
    )


def _fill_rows(
    summary: DataFrame,
    keys: Sequence[str],
    step_ms: int,
    ttl,
    stop,
) -> DataFrame:
    max_after, last_k = fill_limit(step_ms, ttl, stop)
    if max_after == 0:
        return summary.limit(0).withColumn("_fk", F.lit(None).cast("long")).drop("_k")
    nxt = with_next_bucket(summary, keys)
    ranged = _fill_range(nxt, max_after, last_k)
    return _explode_runs(ranged, keys, spread=last_k is not None)


def fill_points(
    points: DataFrame,
    step_ms: int,
    ttl=None,
    stop=None,
    hold: bool = True,
    exclusions: Iterable[tuple[str, str]] = (),
    start=None,
    order: Sequence[str] = ("ts", "seq"),
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """Real points plus one fill per empty bucket.

    ``points``: ``seq, <keys>, ts, value, is_gap_fill, metadata``.  With
    ``start``, only points later than it are kept after filling; earlier
    points still seed fills.
    """
    keys = list(keys)
    ordering = F.struct(*[F.col(c) for c in order])
    summary = (
        points.withColumn("_k", bucket_of(F.col("ts"), step_ms))
        .groupBy(*keys, "_k")
        .agg(F.max_by(F.struct("value", "metadata"), ordering).alias("_latest"))
    )
    # the summary feeds both sides of the chunk lookup
    summary = materialize(summary)
    fills = _fill_rows(summary, keys, step_ms, ttl, stop)
    zero = exclusion_predicate(exclusions) if hold else F.lit(True)
    fill_value = F.when(zero, F.lit(0.0)).otherwise(F.col("_latest.value"))
    fill_pts = fills.select(
        F.lit(None).cast("long").alias("seq"),
        *keys,
        F.timestamp_millis((F.col("_fk") + 1) * F.lit(step_ms) - 1).alias("ts"),
        fill_value.cast("double").alias("value"),
        F.lit(True).alias("is_gap_fill"),
        F.col("_latest.metadata").alias("metadata"),
    )
    real = points.select("seq", *keys, "ts", "value", "is_gap_fill", "metadata")
    out = real.unionByName(fill_pts)
    if start is not None:
        out = out.filter(F.col("ts") > F.timestamp_millis(F.lit(to_millis(start))))
    return out


def fill_bars(
    bars_df: DataFrame,
    step_ms: int,
    ttl=None,
    stop=None,
    hold: bool = True,
    exclusions: Iterable[tuple[str, str]] = (),
    keys: Sequence[str] = KEY,
) -> DataFrame:
    """Bars plus the bar of every filled bucket.

    A filled bucket holds exactly one point, so its bar is known without a
    second pass over the points: count 1, every value the fill value, both
    times ``end - 1 ms``, and both gap flags set.  The hold value is the
    ``LAST`` of the preceding real bar.
    """
    keys = list(keys)
    summary = bars_df.select(
        *keys,
        F.floor(F.unix_millis("window_start") / F.lit(step_ms)).cast("long").alias("_k"),
        F.col("LAST").alias("_hold"),
    )
    fills = _fill_rows(summary, keys, step_ms, ttl, stop)
    zero = exclusion_predicate(exclusions) if hold else F.lit(True)
    v = F.when(zero, F.lit(0.0)).otherwise(F.col("_hold")).cast("double")
    t = (F.col("_fk") + 1) * F.lit(step_ms) - 1
    fill = fills.select(
        *keys,
        bucket_start(F.col("_fk"), step_ms).alias("window_start"),
        bucket_end(F.col("_fk"), step_ms).alias("window_end"),
        F.lit(True).alias("has_gap_fill"),
        F.lit(True).alias("is_all_gap_fill"),
        v.alias("FIRST"), v.alias("LAST"), v.alias("MIN"), v.alias("MAX"), v.alias("SUM"),
        F.lit(1).cast("long").alias("DATA_POINT_COUNT"),
        t.cast("long").alias("FIRST_TIMESTAMP"),
        t.cast("long").alias("LAST_TIMESTAMP"),
    )
    cols = keys + [c for c in BAR_COLUMNS if c not in KEY]
    return bars_df.select(*cols).unionByName(fill)
