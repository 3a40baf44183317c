"""Trailing-frame indicators of bars.

The frame of the bar in bucket ``k`` is the same series' bars in buckets
``k-N+1 .. k`` with ``N = span / step``: a time range, so partial frames and
frames with holes count.  ``x1..xn`` are the frame's closes (``LAST``),
oldest first.

* SIMPLE_MOVING_AVERAGE = sum(SUM) / sum(DATA_POINT_COUNT), tick-weighted.
* EXPONENTIAL_MOVING_AVERAGE = sum((1-a)^(n-i) x_i) / sum((1-a)^(n-i)),
  restarted in every frame, weights by position among present bars.
* STANDARD_DEVIATION = population deviation of the closes.
* Bollinger bands = middle +/- factor * STANDARD_DEVIATION around SMA or EMA.
* SUM_UP_MOVEMENT / SUM_DOWN_MOVEMENT = sums of positive / negative
  differences of consecutive closes inside the frame; SUM_MOVEMENT_COUNT = n.
* RSI family from gain = up / n and loss = |down| / n without smoothing:
  (RS, RSI) = (0, 0) when both are zero, (100, 0) with only losses,
  (0, 100) with only gains, else (gain/loss, 100 - 100/(1+RS)).
* LOG_RTN = ln|x_n / x_(n-1)| with the ratio rounded toward +inf at 9
  decimals; 0 for one bar, a zero close or a non-finite result.

All indicators of one frame come from a single window operator over
(series, time chunk) partitions; see :mod:`ticksmith.operators.frames`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ticksmith.functions.names import INDICATORS, KEY
from ticksmith.functions.numeric import ceil_ratio_9
from ticksmith.functions.timeutil import steps
from ticksmith.operators.frames import chunk_rows, chunk_window, default_chunk, home_only

CustomIndicator = Callable[[WindowSpec], Column]

try:
    from pyspark import cloudpickle as _cloudpickle

    from ticksmith.functions import frame_kernel as _frame_kernel

    # ship the kernel with the tasks, so executors need no installed copy
    _cloudpickle.register_pickle_by_value(_frame_kernel)
except (ImportError, AttributeError):
    pass


def rsi_columns(up: Column, down: Column, n: Column) -> dict[str, Column]:
    gain = up / n
    loss = F.abs(down) / n
    flat = (gain == 0) & (loss == 0)
    rs = (
        F.when(flat, F.lit(0.0))
        .when(gain == 0, F.lit(100.0))
        .when(loss == 0, F.lit(0.0))
        .otherwise(gain / loss)
    )
    rsi = (
        F.when(flat, F.lit(0.0))
        .when(gain == 0, F.lit(0.0))
        .when(loss == 0, F.lit(100.0))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
    )
    return {
        "ABS_MOVING_AVERAGE_GAIN": gain,
        "ABS_MOVING_AVERAGE_LOSS": loss,
        "RELATIVE_STRENGTH": rs,
        "RELATIVE_STRENGTH_INDICATOR": rsi,
    }


def ema_of(closes: Column, alpha: float) -> Column:
    """Position-weighted EMA of an ordered array of closes (Horner form)."""
    keep = 1.0 - alpha
    init = F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den"))
    return F.aggregate(
        closes,
        init,
        lambda acc, x: F.struct(
            (acc["num"] * F.lit(keep) + x).alias("num"),
            (acc["den"] * F.lit(keep) + F.lit(1.0)).alias("den"),
        ),
        lambda acc: acc["num"] / acc["den"],
    )


def log_return(last: Column, prev_last: Column, gap_ok: Column) -> Column:
    ok = gap_ok & (last != 0) & (prev_last != 0)
    lr = F.log(F.abs(ceil_ratio_9(last, prev_last)))
    lr = F.when(ok, lr)
    return F.when(lr.isNull() | F.isnan(lr) | (F.abs(lr) == float("inf")), F.lit(0.0)).otherwise(lr)


def trailing_indicators(
    bars_df: DataFrame,
    step_ms: int,
    span_ms: int,
    alpha: float = 0.5,
    factor: float = 2.0,
    keys: Sequence[str] = KEY,
    custom: Mapping[str, CustomIndicator] | None = None,
    frame_bars: bool = False,
    chunk: int | None = None,
) -> DataFrame:
    """Bars with every default indicator over their own trailing frame.

    The default indicators come from one vectorized kernel applied to batches
    of ordered (series, time chunk) groups (:mod:`ticksmith.functions.frame_kernel`):
    Spark's sliding frames re-aggregate the whole frame for every row, which
    costs N times more.  ``custom`` maps extra metric names to functions of
    the frame's window spec (rows ordered by bucket ``_k``); with
    ``frame_bars`` the frame's bars are also returned as ``_frame``.  Those
    two use Spark window frames.
    """
    if custom or frame_bars:
        return trailing_indicators_windowed(
            bars_df, step_ms, span_ms, alpha, factor, keys, custom, frame_bars, chunk
        )
    return _kernel_indicators(bars_df, step_ms, span_ms, alpha, factor, keys, chunk)


def _kernel_indicators(bars_df, step_ms, span_ms, alpha, factor, keys, chunk) -> DataFrame:
    import pandas as pd
    from pyspark.sql import types as T

    from ticksmith.functions import frame_kernel

    keys = list(keys)
    n_steps = steps(span_ms, step_ms)
    chunk = chunk or default_chunk(n_steps)
    df = bars_df.withColumn(
        "_k", F.floor(F.unix_millis("window_start") / F.lit(step_ms)).cast("long")
    )
    df = chunk_rows(df, "_k", before=n_steps - 1, after=0, chunk=chunk)
    # times travel as epoch microseconds: pandas cannot hold every timestamp
    times = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    for c in times:
        df = df.withColumn(c, F.unix_micros(c))
    base_fields = [f for f in df.schema.fields]
    out_schema = T.StructType(base_fields + [
        T.StructField(n, T.LongType() if n == "SUM_MOVEMENT_COUNT" else T.DoubleType()) for n in INDICATORS
    ])

    group = [*keys, "_part"]

    def over_frames(pdfs):
        # Rows come in order, many groups in a batch; the last frame is kept for the next one.
        before = None
        for pdf in pdfs:
            past = 0 if before is None else len(before)
            pdf = pdf if before is None else pd.concat([before, pdf], ignore_index=True)
            k = frame_kernel.joined_buckets(pdf["_k"].to_numpy(), frame_kernel.group_numbers(pdf[group]), n_steps)
            res = frame_kernel.frame_indicators(
                k, pdf["LAST"].to_numpy(dtype="float64"), pdf["SUM"].to_numpy(dtype="float64"),
                pdf["DATA_POINT_COUNT"].to_numpy(dtype="int64"), n_steps, alpha, factor,
            )
            before = pdf[k > k[-1] - n_steps] if len(k) else None
            out = pd.concat([pdf, pd.DataFrame(res)[INDICATORS]], axis=1)[past:]
            yield out[out["_home"]]

    ordered = df.repartition(*group).sortWithinPartitions(*group, "_k")
    out = ordered.mapInPandas(over_frames, out_schema)
    for c in times:
        out = out.withColumn(c, F.timestamp_micros(c))
    return out.select(*bars_df.columns, *INDICATORS)


def trailing_indicators_windowed(
    bars_df: DataFrame,
    step_ms: int,
    span_ms: int,
    alpha: float = 0.5,
    factor: float = 2.0,
    keys: Sequence[str] = KEY,
    custom: Mapping[str, CustomIndicator] | None = None,
    frame_bars: bool = False,
    chunk: int | None = None,
) -> DataFrame:
    """Bars with every default indicator over their own trailing frame.

    ``custom`` maps extra metric names to functions of the frame's window
    spec (rows ordered by bucket ``_k``).  With ``frame_bars`` the frame's
    bars are also returned as ``_frame``, an ordered array of structs.
    """
    keys = list(keys)
    n_steps = steps(span_ms, step_ms)
    chunk = chunk or default_chunk(n_steps)
    df = bars_df.withColumn(
        "_k", F.floor(F.unix_millis("window_start") / F.lit(step_ms)).cast("long")
    )
    df = chunk_rows(df, "_k", before=n_steps - 1, after=0, chunk=chunk)
    w = chunk_window(keys, "_k")
    frame = w.rangeBetween(-(n_steps - 1), 0)
    inner = w.rangeBetween(-(n_steps - 1), -1) if n_steps > 1 else None

    df = (
        df.withColumn("_d", F.lead("LAST").over(w) - F.col("LAST"))
        .withColumn("_prev_last", F.lag("LAST").over(w))
        .withColumn("_prev_k", F.lag("_k").over(w))
    )
    n = F.count("LAST").over(frame)
    sma = F.try_divide(F.sum("SUM").over(frame), F.sum("DATA_POINT_COUNT").over(frame))
    sd = F.stddev_pop("LAST").over(frame)
    ema = ema_of(F.collect_list("LAST").over(frame), alpha)
    if inner is not None:
        up = F.coalesce(F.sum(F.when(F.col("_d") > 0, F.col("_d"))).over(inner), F.lit(0.0))
        down = F.coalesce(F.sum(F.when(F.col("_d") < 0, F.col("_d"))).over(inner), F.lit(0.0))
    else:
        up = F.lit(0.0)
        down = F.lit(0.0)
    cols = {
        "SUM_MOVEMENT_COUNT": n.cast("long"),
        "SIMPLE_MOVING_AVERAGE": sma,
        "EXPONENTIAL_MOVING_AVERAGE": ema,
        "STANDARD_DEVIATION": sd,
        "SUM_UP_MOVEMENT": up,
        "SUM_DOWN_MOVEMENT": down,
    }
    extra = {name: fn(frame) for name, fn in (custom or {}).items()}
    frame_cols = {}
    if frame_bars:
        frame_cols["_frame"] = F.collect_list(
            F.struct(*[c for c in bars_df.columns if c not in keys])
        ).over(frame)
    df = df.select("*", *[c.alias(k) for k, c in {**cols, **extra, **frame_cols}.items()])
    sma_c, ema_c, sd_c = (F.col(c) for c in ("SIMPLE_MOVING_AVERAGE", "EXPONENTIAL_MOVING_AVERAGE", "STANDARD_DEVIATION"))
    rsi = rsi_columns(F.col("SUM_UP_MOVEMENT"), F.col("SUM_DOWN_MOVEMENT"), F.col("SUM_MOVEMENT_COUNT"))
    derived = {
        "BB_UPPER_BAND_SMA": sma_c + F.lit(factor) * sd_c,
        "BB_MIDDLE_BAND_SMA": sma_c,
        "BB_BOTTOM_BAND_SMA": sma_c - F.lit(factor) * sd_c,
        "BB_UPPER_BAND_EMA": ema_c + F.lit(factor) * sd_c,
        "BB_MIDDLE_BAND_EMA": ema_c,
        "BB_BOTTOM_BAND_EMA": ema_c - F.lit(factor) * sd_c,
        **rsi,
        "LOG_RTN": log_return(
            F.col("LAST"),
            F.col("_prev_last"),
            F.col("_prev_k").isNotNull() & (F.col("_k") - F.col("_prev_k") <= n_steps - 1),
        ),
    }
    for name, c in derived.items():
        df = df.withColumn(name, c)
    df = home_only(df)
    base = [c for c in bars_df.columns]
    tail = list(extra) + list(frame_cols)
    return df.select(*base, *INDICATORS, *tail)

