"""Dashboard and retraining selections over the stored metrics, prices and
reconstruction errors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.timeutil import to_millis
from ticksmith.operators.joins import small_side

RSI = "RELATIVE_STRENGTH_INDICATOR"


def ts_lit(value) -> Column:
    return F.timestamp_millis(F.lit(to_millis(value)))


def rsi_extreme(lower: float = 30.0, upper: float = 70.0, rsi: str = RSI) -> Column:
    """RSI strictly below ``lower`` or strictly above ``upper`` (null is not)."""
    return F.coalesce((F.col(rsi) < lower) | (F.col(rsi) > upper), F.lit(False))


def rsi_extremes(metrics: DataFrame, lower: float = 30.0, upper: float = 70.0) -> DataFrame:
    return metrics.filter(rsi_extreme(lower, upper))


def signals(metrics: DataFrame, lower: float = 30.0, upper: float = 70.0, rsi: str = RSI) -> DataFrame:
    """OVERVALUED / UNDERVALUED 0-1 flags; null RSI gives 0 for both."""
    return metrics.withColumn(
        "OVERVALUED", F.when(F.col(rsi) > upper, 1).otherwise(0)
    ).withColumn("UNDERVALUED", F.when(F.col(rsi) < lower, 1).otherwise(0))


def unreliable(errors: DataFrame, threshold: float = 72.0, col: str = "reconstruction_error") -> DataFrame:
    """UNRELIABLE_RSI = 1 when the error exceeds the threshold."""
    return errors.withColumn("UNRELIABLE_RSI", F.when(F.col(col) > threshold, 1).otherwise(0))


def split_column(as_of, train_hours: float = 24, eval_hours: float = 2, ts: str = "timestamp") -> Column:
    """'eval' for [as_of - eval, as_of], 'train' for [as_of - eval - train,
    as_of - eval), else null.  A row on the boundary goes to eval only."""
    end = to_millis(as_of)
    eval_start = end - int(eval_hours * 3600_000)
    train_start = eval_start - int(train_hours * 3600_000)
    t = F.unix_millis(F.col(ts))
    return (
        F.when((t >= eval_start) & (t <= end), F.lit("eval"))
        .when((t >= train_start) & (t < eval_start), F.lit("train"))
    )


def split_range(as_of, train_hours: float = 24, eval_hours: float = 2, ts: str = "timestamp") -> Column:
    """Plain range predicate covering both splits, for scan pushdown."""
    end = to_millis(as_of)
    start = end - int((train_hours + eval_hours) * 3600_000)
    return (F.col(ts) >= ts_lit(start / 1000)) & (F.col(ts) <= ts_lit(end / 1000))


def train_eval_split(metrics: DataFrame, as_of, **kw) -> DataFrame:
    return (
        metrics.filter(split_range(as_of, **kw))
        .withColumn("split", split_column(as_of, **kw))
        .filter(F.col("split").isNotNull())
    )


def enough_rows(
    metrics: DataFrame, as_of, min_train: int = 500, min_eval: int = 100, lower=30.0, upper=70.0
) -> DataFrame:
    """Retraining gate per symbol over its RSI-extreme rows in each split."""
    s = split_column(as_of)
    ext = rsi_extreme(lower, upper)
    per = metrics.groupBy("symbol").agg(
        F.count_if(ext & (s == "train")).alias("n_train"),
        F.count_if(ext & (s == "eval")).alias("n_eval"),
    )
    return per.withColumn(
        "allowed", (F.col("n_train") >= min_train) & (F.col("n_eval") >= min_eval)
    )


def series_range(metrics: DataFrame, symbol: str, start, end, columns=("SIMPLE_MOVING_AVERAGE",)) -> DataFrame:
    """Chosen metrics of one symbol with ``start <= timestamp <= end``, in time order."""
    return (
        metrics.filter(
            (F.col("symbol") == symbol)
            & (F.col("timestamp") >= ts_lit(start))
            & (F.col("timestamp") <= ts_lit(end))
        )
        .select("timestamp", *columns)
        .orderBy("timestamp")
    )


def recent(metrics: DataFrame, n: int = 10, columns=("symbol", "timestamp", "LAST", RSI)) -> DataFrame:
    """The n newest rows, newest first (a top-n per partition, then merged)."""
    return metrics.select(*columns).orderBy(F.col("timestamp").desc()).limit(n)


def latest_rows(prices: DataFrame, key: str = "symbol", ts: str = "timestamp") -> DataFrame:
    """Every row at its key's greatest time, ties all kept."""
    newest = prices.groupBy(key).agg(F.max(ts).alias("_newest"))
    return prices.join(newest, (prices[key] == newest[key]) & (prices[ts] == newest["_newest"]), "left_semi")


def first_hours(prices: DataFrame, hours: float = 1, key: str = "symbol", ts: str = "timestamp") -> DataFrame:
    """Rows before each key's first time plus ``hours``."""
    first = prices.groupBy(key).agg(F.min(ts).alias("_first"))
    cutoff = F.timestamp_millis(F.unix_millis(F.col("_first")) + F.lit(int(hours * 3600_000)))
    return prices.join(small_side(first.select(key, cutoff.alias("_cut"))), key).filter(
        F.col(ts) < F.col("_cut")
    ).drop("_cut")


def calibrate_threshold(
    errors: DataFrame, target_pct: float = 10.0, grid_step: int = 2, grid_max: int = 498,
    key: str = "symbol", col: str = "reconstruction_error",
) -> DataFrame:
    """Smallest grid threshold t whose share of errors >= t, in percent rounded
    half-even to one decimal, is below the target; else the grid maximum.

    Errors are counted per grid cell, then a reverse running sum over the
    fixed grid gives the count at or above every t.  Rounding is exact in
    integers.
    """
    e = errors.select(key, F.col(col).alias("_e")).filter(F.col("_e").isNotNull())
    n_grid = grid_max // grid_step + 1
    cell = F.least(F.floor(F.col("_e") / grid_step), F.lit(n_grid)).cast("int")
    cells = e.groupBy(key, cell.alias("_cell")).agg(F.count(F.lit(1)).alias("_c"))
    totals = cells.groupBy(key).agg(F.sum("_c").alias("_total"))
    spine = totals.withColumn("_cell", F.explode(F.sequence(F.lit(0), F.lit(n_grid))))
    from pyspark.sql import Window

    grid = spine.join(cells, [key, "_cell"], "left").fillna(0, ["_c"])
    w = Window.partitionBy(key).orderBy(F.col("_cell").desc()).rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("_at_or_above", F.sum("_c").over(w)).filter(F.col("_cell") < n_grid)
    num = F.col("_at_or_above") * 1000
    q = F.floor(num / F.col("_total")).cast("long")
    r = num - q * F.col("_total")
    tenths = (
        F.when(r * 2 > F.col("_total"), q + 1)
        .when((r * 2 == F.col("_total")) & (q % 2 == 1), q + 1)
        .otherwise(q)
    )
    grid = grid.withColumn("_tenths", tenths).withColumn("_t", F.col("_cell") * grid_step)
    target_tenths = int(round(target_pct * 10))
    best = grid.groupBy(key).agg(
        F.min(F.when(F.col("_tenths") < target_tenths, F.col("_t"))).alias("_best"),
        F.max_by("_tenths", "_t").alias("_last_tenths"),
        F.max("_t").alias("_tmax"),
    )
    picked = grid.join(best, key).filter(
        F.col("_t") == F.coalesce(F.col("_best"), F.lit(grid_max))
    )
    return picked.select(
        key, F.col("_t").cast("int").alias("threshold"), (F.col("_tenths") / 10.0).alias("rate")
    )


def label_anomalies(errors: DataFrame, thresholds: DataFrame, key: str = "symbol",
                    col: str = "reconstruction_error") -> DataFrame:
    """Mark each error as an anomaly when it is at or above its threshold."""
    return errors.join(small_side(thresholds.select(key, "threshold")), key, "left").withColumn(
        "is_anomaly", F.coalesce(F.col(col) >= F.col("threshold"), F.lit(False))
    )


def price_before(keys: DataFrame, prices: DataFrame, window_ms: int = 1000) -> DataFrame:
    """For each (symbol, timestamp t) of ``keys``: the value of the latest
    price with time in ``[t - window, t)`` (ties by greatest value).

    An equi-join on (symbol, second) followed by an exact range filter, so a
    hot symbol spreads over many join keys.
    """
    t = F.unix_millis(F.col("timestamp"))
    sec_lo = F.floor((t - window_ms) / 1000)
    sec_hi = F.floor((t - 1) / 1000)
    k = keys.select("symbol", "timestamp").withColumn(
        "_sec", F.explode(F.sequence(sec_lo, sec_hi).cast("array<long>"))
    )
    p = prices.select(
        F.col("symbol"), F.col("timestamp").alias("_pts"), F.col("value").alias("_pv"),
        F.floor(F.unix_millis("timestamp") / 1000).cast("long").alias("_sec"),
    )
    j = k.join(p, ["symbol", "_sec"]).filter(
        (F.unix_millis("_pts") >= t - window_ms) & (F.unix_millis("_pts") < t)
    )
    return j.groupBy("symbol", "timestamp").agg(
        F.max_by("_pv", F.struct("_pts", "_pv")).alias("price")
    )


def signal_timeline(metrics: DataFrame, prices: DataFrame, errors: DataFrame, threshold: float = 72.0) -> DataFrame:
    """Price, SMA, RSI and the three dashboard flags on one per-second axis."""
    rows = metrics.dropDuplicates()
    keys = rows.select("symbol", "timestamp").distinct()
    price = price_before(keys, prices)
    err = errors.groupBy("symbol", "timestamp").agg(F.max("reconstruction_error").alias("reconstruction_error"))
    out = signals(rows.select("symbol", "timestamp", "SIMPLE_MOVING_AVERAGE", RSI))
    out = out.join(price, ["symbol", "timestamp"], "left").join(err, ["symbol", "timestamp"], "left")
    out = unreliable(out, threshold)
    return out.select(
        "symbol", "timestamp", "price", "SIMPLE_MOVING_AVERAGE", RSI, "OVERVALUED",
        "UNDERVALUED", "reconstruction_error", "UNRELIABLE_RSI",
    )


def local_day(metrics: DataFrame, day: str, offset_hours: float, ts: str = "timestamp") -> DataFrame:
    """Rows whose local time (UTC time plus a fixed offset) falls on ``day``,
    with ``local_time`` as a time without zone.  The day filter is a plain
    range on the stored column, so it reaches the scan."""
    d = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    off = dt.timedelta(hours=offset_hours)
    lo, hi = d - off, d + dt.timedelta(days=1) - off
    shifted = F.timestamp_millis(F.unix_millis(F.col(ts)) + F.lit(int(offset_hours * 3600_000)))
    return metrics.filter((F.col(ts) >= ts_lit(lo)) & (F.col(ts) < ts_lit(hi))).withColumn(
        "local_time", shifted.cast("timestamp_ntz")
    )
