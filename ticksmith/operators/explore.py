"""Exploration of stored tables: coverage, summary statistics, histograms of
metrics, tick spacing and returns.  Histogram bins are equal-width between
the group's min and max (``[min - 0.5, max + 0.5]`` when they are equal);
bin ``i`` covers ``[left, right)`` and the last bin also holds the max."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.operators.joins import small_side
from ticksmith.operators.neighbors import with_previous
from ticksmith.session import materialize

# Time chunk, in ms, used to find the previous tick of a series.
TICK_CHUNK_MS = 1 << 22


def coverage(prices: DataFrame, key: str = "symbol", ts: str = "timestamp") -> DataFrame:
    """Row count and time range per series."""
    return prices.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(ts).alias("first_timestamp"),
        F.max(ts).alias("last_timestamp"),
    )


def describe(df: DataFrame, columns: Sequence[str], key: str = "symbol",
             quantiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, sample deviation, min, quartiles (linear between order
    statistics at position q * (count - 1)) and max of each column per key.

    Columns are unpivoted first, so every (key, column) pair is its own
    group.  Quartiles are exact without gathering a group in one task:
    values are range-partitioned (a hot group spans several partitions),
    each partition's rows are ranked locally, and per-partition counts give
    each partition's offset within its group.
    """
    from pyspark.sql import Window

    long = df.select(key, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [key], list(columns), "metric", "value"
    )
    stats = long.groupBy(key, "metric").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    vals = long.filter(F.col("value").isNotNull())
    parts = vals.sparkSession.conf.get("spark.sql.shuffle.partitions")
    placed = materialize(
        vals.repartitionByRange(int(parts), key, "metric", "value").withColumn("_pid", F.spark_partition_id())
    )
    group = [key, "metric"]
    per = placed.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    local = Window.partitionBy("_pid", *group).orderBy("value")
    ranked = placed.join(per.select("_pid", *group, "_off"), ["_pid", *group]).withColumn(
        "_rank", F.row_number().over(local) - 1 + F.col("_off")
    )
    targets = stats.filter(F.col("count") > 0).select(
        *group, "count", F.explode(F.array(*[F.lit(q) for q in quantiles])).alias("_q")
    ).withColumn("_pos", F.col("_q") * (F.col("count") - 1))
    ends = targets.select(
        *group, "_q", "_pos", F.explode(F.array_distinct(F.array(F.floor("_pos"), F.ceil("_pos")))).alias("_rank")
    )
    picked = ends.join(ranked.select(*group, "_rank", "value"), [*group, "_rank"])
    lo_hi = picked.groupBy(*group, "_q", "_pos").agg(
        F.min_by("value", "_rank").alias("_lo"), F.max_by("value", "_rank").alias("_hi")
    )
    qv = lo_hi.select(
        *group, "_q",
        (F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo"))).alias("_v"),
    )
    names = {0.25: "p25", 0.5: "p50", 0.75: "p75"}
    wide = qv.groupBy(*group).agg(*[F.max(F.when(F.col("_q") == q, F.col("_v"))).alias(names[q]) for q in quantiles])
    out = stats.join(wide, group, "left")
    return out.select(key, "metric", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def _bin_edges(stats: DataFrame, n_bins: Column) -> DataFrame:
    """Add ``_lo``, ``_hi`` (the binned range) to per-group min/max stats."""
    same = F.col("_min") == F.col("_max")
    return stats.withColumn("_nb", n_bins).withColumn(
        "_lo", F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min"))
    ).withColumn("_hi", F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")))


def _left(i: Column) -> Column:
    """Edge i: lo + i * width, the last edge exactly hi."""
    width = (F.col("_hi") - F.col("_lo")) / F.col("_nb")
    return F.when(i >= F.col("_nb"), F.col("_hi")).otherwise(F.col("_lo") + i * width)


def _bin_index(x: Column) -> Column:
    """Bin of x, computed from the scaled offset and then corrected against
    the bin edges so values on an edge land in the bin that starts there."""
    raw = F.floor((x - F.col("_lo")) * F.col("_nb") / (F.col("_hi") - F.col("_lo"))).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), F.col("_nb") - 1)
    down = F.when(x < _left(raw), raw - 1).otherwise(raw)
    up = F.when((x >= _left(down + 1)) & (down < F.col("_nb") - 1), down + 1).otherwise(down)
    return F.least(F.greatest(up, F.lit(0)), F.col("_nb") - 1)


def histogram(
    values: DataFrame, key: str, value: str, n_bins: Column | int = 100, extra_stats: bool = False
) -> DataFrame:
    """Equal-width histogram of ``value`` per ``key``, every bin output.

    ``n_bins`` may be a column over the per-group stats ``_n`` (row count).
    Output: key, bin, left, right, count (+ ``_mean``, ``_std``, ``_n``).
    """
    v = values.select(key, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    stats = v.groupBy(key).agg(
        F.min("_x").alias("_min"), F.max("_x").alias("_max"), F.count("_x").alias("_n"),
        F.avg("_x").alias("_mean"), F.stddev_samp("_x").alias("_std"),
    )
    nb = F.lit(n_bins) if isinstance(n_bins, int) else n_bins
    stats = small_side(_bin_edges(stats, nb))
    edge_cols = [key, "_lo", "_hi", "_nb"]
    counts = (
        v.join(stats.select(*edge_cols), key)
        .withColumn("bin", _bin_index(F.col("_x")))
        .groupBy(key, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    spine = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("_nb").cast("int") - 1)))
    out = (
        spine.join(counts, [key, "bin"], "left")
        .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
        .withColumn("left", _left(F.col("bin")))
        .withColumn("right", _left(F.col("bin") + 1))
    )
    cols = [key, F.col("bin").cast("int").alias("bin"), "left", "right", "count"]
    if extra_stats:
        cols += ["_mean", "_std", "_n"]
    return out.select(*cols)


def metric_histogram(rows: DataFrame, metric: str, key: str = "symbol", z: float = 1.96) -> DataFrame:
    """100-bin histogram of a metric, flagging bins whose left edge lies
    outside mean +/- z sample deviations.  A single value has no deviation and
    no outliers."""
    h = histogram(rows, key, metric, 100, extra_stats=True)
    lo = F.col("_mean") - F.lit(z) * F.col("_std")
    hi = F.col("_mean") + F.lit(z) * F.col("_std")
    return h.select(key, "bin", "left", "right", "count",
                    F.coalesce((F.col("left") < lo) | (F.col("left") > hi), F.lit(False)).alias("outlier"))


def tick_intervals(prices: DataFrame, key: str = "symbol", ts: str = "timestamp") -> DataFrame:
    """100-bin histogram of milliseconds between consecutive ticks per key."""
    ms = F.unix_millis(F.col(ts))
    with_prev = with_previous(
        prices.select(key, ts), [key], [ts], ms, F.floor(ms / F.lit(TICK_CHUNK_MS))
    )
    gaps = with_prev.filter(F.col("_prev").isNotNull()).select(
        key, (ms - F.col("_prev")).alias("interval_ms")
    )
    return histogram(gaps, key, "interval_ms", 100)


def _returns_histogram(prices: DataFrame, key: str, ts: str, value: str, bins_per_row: float) -> DataFrame:
    p = prices.select(key, ts, value).filter(F.col(value).isNotNull())
    ms = F.unix_millis(F.col(ts))
    with_prev = with_previous(p, [key], [ts, value], F.col(value), F.floor(ms / F.lit(TICK_CHUNK_MS)))
    rets = with_prev.select(key, F.coalesce(F.col(value) - F.col("_prev"), F.lit(0.0)).alias("ret"))
    nb = F.greatest(F.floor(F.col("_n") / F.lit(bins_per_row)), F.lit(1))
    return histogram(rets, key, "ret", nb, extra_stats=True)


def returns_distribution(
    prices: DataFrame, key: str = "symbol", ts: str = "timestamp", value: str = "value",
    bins_per_row: float = 7.5,
) -> DataFrame:
    """Normalised histogram of differences between consecutive values, in
    ``floor(n / 7.5)`` bins (at least one); the first row's return is 0."""
    h = _returns_histogram(prices, key, ts, value, bins_per_row)
    return h.select(key, "bin", "left", "right", (F.col("count") / F.col("_n")).alias("share"))


def sampling_curve(
    prices: DataFrame, points: int = 10_000, key: str = "symbol", ts: str = "timestamp", value: str = "value",
    bins_per_row: float = 7.5,
) -> DataFrame:
    """A smooth frequency curve of price changes, to draw realistic prices from.

    Rare changes are boosted: an empty bin counts 1 and a single return 2.  A
    bin's share of all counts stands at its left edge, and the curve has
    ``points`` evenly spaced changes from the first to the last edge, with
    shares in between interpolated.  Each point looks up its two bins by their
    number, so no task holds all bins of a symbol.  Symbols with one bin have
    no curve."""
    bins = materialize(_returns_histogram(prices, key, ts, value, bins_per_row).select(
        key, F.col("bin").cast("long").alias("bin"), "left",
        F.when(F.col("count") <= 1, F.col("count") + 1).otherwise(F.col("count")).alias("boosted"),
    ))
    whole = bins.groupBy(key).agg(
        F.sum("boosted").alias("all"), F.max("bin").alias("last"), F.min("left").alias("from"), F.max("left").alias("to")
    )
    place = F.col("point") * F.col("last")  # in parts of a bin
    spots = whole.where("last > 0").withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).select(
        "*", F.floor(place / (points - 1)).alias("bin"), ((place % (points - 1)) / (points - 1)).alias("beyond")
    )
    after = bins.select(key, (F.col("bin") - 1).alias("bin"), F.col("boosted").alias("next"))
    found = spots.join(bins.select(key, "bin", "boosted"), [key, "bin"]).join(after, [key, "bin"], "left")
    rise = F.coalesce(F.col("next") - F.col("boosted"), F.lit(0)) * F.col("beyond")
    return found.select(
        key,
        F.col("point").cast("int").alias("point"),
        (F.col("from") + (F.col("to") - F.col("from")) * F.col("point") / (points - 1)).alias("price_change"),
        ((F.col("boosted") + rise) / F.col("all")).alias("frequency"),
    )
