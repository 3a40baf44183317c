"""Jobs over the ``points`` table: validation, typing, bars, gap fill and
trailing indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.names import KEY
from ticksmith.functions.timeutil import to_millis
from ticksmith.operators import bars as bar_ops
from ticksmith.operators import gaps
from ticksmith.operators.indicators import trailing_indicators
from ticksmith.operators.metrics import compute_metrics as compute_metrics_op
from ticksmith.session import use_utc
from ticksmith.sources import point_messages
from ticksmith.sources import points as pts
from ticksmith.sources.tables import load

BOUNDS = ["window_start", "window_end"]

# DuckDB SQL stating the 1 s bars of the valid, numerically typed points.
BARS_SQL = r"""
WITH typed AS (
  SELECT seq, major_key, minor_key, ts, is_gap_fill,
         coalesce(data.double_val, CAST(data.float_val AS DOUBLE), CAST(data.int_val AS DOUBLE),
                  CAST(data.long_val AS DOUBLE),
                  CASE WHEN regexp_matches(data.num_as_string, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                       THEN TRY_CAST(data.num_as_string AS DOUBLE) END) AS value,
         (data.double_val IS NOT NULL)::INT + (data.float_val IS NOT NULL)::INT + (data.int_val IS NOT NULL)::INT
         + (data.long_val IS NOT NULL)::INT + (data.categorical_val IS NOT NULL)::INT
         + (data.num_as_string IS NOT NULL)::INT AS n_set
  FROM points
), valid AS (
  SELECT *, floor(epoch_ms(ts) / 1000)::BIGINT AS k FROM typed
  WHERE n_set = 1 AND major_key IS NOT NULL AND minor_key IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
)
SELECT major_key, minor_key, make_timestamp(k * 1000000) AS window_start,
       make_timestamp((k + 1) * 1000000) AS window_end,
       bool_or(is_gap_fill) AND count(*) = 1 AS has_gap_fill, bool_and(is_gap_fill) AS is_all_gap_fill,
       arg_min(value, (ts, seq)) AS "FIRST", arg_max(value, (ts, seq)) AS "LAST",
       min(value) AS "MIN", max(value) AS "MAX", sum(value) AS "SUM", count(*) AS DATA_POINT_COUNT,
       epoch_ms(min(ts)) AS FIRST_TIMESTAMP, epoch_ms(max(ts)) AS LAST_TIMESTAMP
FROM valid GROUP BY major_key, minor_key, k
"""

# DuckDB SQL stating the TTL hold-fill (1 s buckets, 60 s) of the valid points.
FILL_GAPS_TTL_SQL = r"""
WITH typed AS (
  SELECT seq, major_key, minor_key, ts, is_gap_fill, metadata,
         coalesce(data.double_val, CAST(data.float_val AS DOUBLE), CAST(data.int_val AS DOUBLE),
                  CAST(data.long_val AS DOUBLE),
                  CASE WHEN regexp_matches(data.num_as_string, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                       THEN TRY_CAST(data.num_as_string AS DOUBLE) END) AS value,
         (data.double_val IS NOT NULL)::INT + (data.float_val IS NOT NULL)::INT + (data.int_val IS NOT NULL)::INT
         + (data.long_val IS NOT NULL)::INT + (data.categorical_val IS NOT NULL)::INT
         + (data.num_as_string IS NOT NULL)::INT AS n_set
  FROM points
), valid AS (
  SELECT *, floor(epoch_ms(ts) / 1000)::BIGINT AS k FROM typed
  WHERE n_set = 1 AND major_key IS NOT NULL AND minor_key IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
), buckets AS (
  SELECT major_key, minor_key, k, arg_max(value, (ts, seq)) AS v, arg_max(metadata, (ts, seq)) AS meta
  FROM valid GROUP BY major_key, minor_key, k
), ranged AS (
  SELECT *, least(coalesce(lead(k) OVER (PARTITION BY major_key, minor_key ORDER BY k) - 1, k + 60), k + 60) AS hi
  FROM buckets
), fills AS (
  SELECT major_key, minor_key, unnest(generate_series(k + 1, hi)) AS fk, v, meta FROM ranged WHERE hi >= k + 1
)
SELECT seq, major_key, minor_key, ts, value, is_gap_fill, metadata FROM valid
UNION ALL
SELECT NULL, major_key, minor_key, make_timestamp(((fk + 1) * 1000 - 1) * 1000), v, true, meta FROM fills
"""

# DuckDB SQL stating the result of series selection over the points table.
SELECT_SERIES_SQL = """
SELECT seq, major_key, minor_key, ts FROM points
WHERE (major_key, minor_key) IN (('EURUSD', 'BID'), ('EURUSD', 'ASK'), ('USDJPY', 'BID'))
"""


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load(spark, data_dir, "points")


def _in_range(df: DataFrame, lo, hi) -> DataFrame:
    return df.filter(
        (F.col("ts") >= F.timestamp_millis(F.lit(to_millis(lo))))
        & (F.col("ts") < F.timestamp_millis(F.lit(to_millis(hi))))
    )


def validate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each point with ``valid`` and the first failing check as ``reason``."""
    return pts.validate_points(_points(spark, data_dir)).select("seq", "valid", "reason")


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points tagged INT, LONG or DOUBLE with the value in its slot."""
    good, _ = pts.split_valid(_points(spark, data_dir))
    return pts.route_by_type(good).select(
        "seq", "major_key", "minor_key", "ts", "value_type", "lng_value", "dbl_value"
    )


def select_series(
    spark: SparkSession,
    data_dir: str,
    keys=(("EURUSD", "BID"), ("EURUSD", "ASK"), ("USDJPY", "BID")),
) -> DataFrame:
    """Points of the listed series keys only."""
    return pts.select_series(_points(spark, data_dir), keys).select(
        "seq", "major_key", "minor_key", "ts"
    )


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points as flat rows with epoch-millisecond times."""
    return pts.export_records(_points(spark, data_dir))


def bars(spark: SparkSession, data_dir: str, step=1) -> DataFrame:
    """1 s bars of every series."""
    return bar_ops.bars(pts.numeric_points(_points(spark, data_dir)), to_millis(step))


def bar_gap_flags(spark: SparkSession, data_dir: str, step=1) -> DataFrame:
    """Gap flags and point count of every 1 s bar."""
    return bars(spark, data_dir, step).select(
        *KEY, *BOUNDS, "DATA_POINT_COUNT", "has_gap_fill", "is_all_gap_fill"
    )


def latest_per_bucket(spark: SparkSession, data_dir: str, step=1) -> DataFrame:
    """Latest point of each series in each 1 s bucket."""
    return bar_ops.latest_per_bucket(pts.numeric_points(_points(spark, data_dir)), to_millis(step))


def _fill(spark, data_dir, step, read_range=None, **options) -> DataFrame:
    p = pts.numeric_points(_points(spark, data_dir))
    if read_range is not None:
        p = _in_range(p, *read_range)
    return gaps.fill_points(p, to_millis(step), **options)


def fill_gaps_ttl(spark: SparkSession, data_dir: str, step=1, ttl=60) -> DataFrame:
    """Hold-fill up to a TTL after each real bucket."""
    return _fill(spark, data_dir, step, ttl=ttl, hold=True)


def fill_gaps_until(
    spark: SparkSession,
    data_dir: str,
    step=60,
    stop="2026-11-05T00:00:00Z",
    read_range=("2026-11-01T00:00:00Z", "2026-11-06T00:00:00Z"),
) -> DataFrame:
    """Hold-fill every empty bucket up to an absolute stop time."""
    return _fill(spark, data_dir, step, read_range=read_range, stop=stop, hold=True)


def fill_hold_or_zero(spark: SparkSession, data_dir: str, step=1, ttl=5) -> DataFrame:
    """Zero-fill (hold off) up to a TTL after each real bucket."""
    return _fill(spark, data_dir, step, ttl=ttl, hold=False)


def fill_exclusions(
    spark: SparkSession,
    data_dir: str,
    step=1,
    ttl=60,
    exclusions=(("", "ASK_VOLUME"), ("", "BID_VOLUME"), ("USDJPY", "BID")),
) -> DataFrame:
    """Hold-fill, but zero-fill the listed series (empty major = any)."""
    return _fill(spark, data_dir, step, ttl=ttl, hold=True, exclusions=exclusions)


def suppress_warmup(
    spark: SparkSession,
    data_dir: str,
    step=60,
    stop="2026-11-05T00:00:00Z",
    start="2026-11-03T00:00:00Z",
    read_range=("2026-11-01T00:00:00Z", "2026-11-06T00:00:00Z"),
) -> DataFrame:
    """Stop-bounded hold-fill, keeping only points later than ``start``."""
    return _fill(spark, data_dir, step, read_range=read_range, stop=stop, hold=True, start=start)


def _indicators(spark, data_dir, step=1, span=300, alpha=0.5, factor=2.0) -> DataFrame:
    p = pts.numeric_points(_points(spark, data_dir))
    b = bar_ops.bars(p, to_millis(step))
    return trailing_indicators(b, to_millis(step), to_millis(span), alpha=alpha, factor=factor)


def sma(spark: SparkSession, data_dir: str, step=1, span=300) -> DataFrame:
    """Tick-weighted simple moving average over each bar's frame."""
    return _indicators(spark, data_dir, step, span).select(
        *KEY, *BOUNDS, "SIMPLE_MOVING_AVERAGE", "SUM_MOVEMENT_COUNT"
    )


def ema(spark: SparkSession, data_dir: str, step=1, span=300, alpha=0.5) -> DataFrame:
    """Position-weighted exponential moving average of the frame's closes."""
    return _indicators(spark, data_dir, step, span, alpha=alpha).select(
        *KEY, *BOUNDS, "EXPONENTIAL_MOVING_AVERAGE", "SUM_MOVEMENT_COUNT"
    )


def stddev(spark: SparkSession, data_dir: str, step=1, span=300) -> DataFrame:
    """Population deviation of the frame's closes."""
    return _indicators(spark, data_dir, step, span).select(
        *KEY, *BOUNDS, "STANDARD_DEVIATION", "SUM_MOVEMENT_COUNT"
    )


def bollinger_sma(spark: SparkSession, data_dir: str, step=1, span=300, factor=2.0) -> DataFrame:
    """Bollinger bands around the tick-weighted moving average."""
    return _indicators(spark, data_dir, step, span, factor=factor).select(
        *KEY, *BOUNDS, "BB_UPPER_BAND_SMA", "BB_MIDDLE_BAND_SMA", "BB_BOTTOM_BAND_SMA"
    )


def bollinger_ema(spark: SparkSession, data_dir: str, step=1, span=300, alpha=0.5, factor=2.0) -> DataFrame:
    """Bollinger bands around the exponential moving average."""
    return _indicators(spark, data_dir, step, span, alpha=alpha, factor=factor).select(
        *KEY, *BOUNDS, "BB_UPPER_BAND_EMA", "BB_MIDDLE_BAND_EMA", "BB_BOTTOM_BAND_EMA"
    )


def movements(spark: SparkSession, data_dir: str, step=1, span=300) -> DataFrame:
    """Sums of up and down moves between consecutive closes in the frame."""
    return _indicators(spark, data_dir, step, span).select(
        *KEY, *BOUNDS, "SUM_UP_MOVEMENT", "SUM_DOWN_MOVEMENT", "SUM_MOVEMENT_COUNT"
    )


def rsi(spark: SparkSession, data_dir: str, step=1, span=300) -> DataFrame:
    """Average gain and loss, relative strength and RSI of each frame."""
    return _indicators(spark, data_dir, step, span).select(
        *KEY, *BOUNDS, "ABS_MOVING_AVERAGE_GAIN", "ABS_MOVING_AVERAGE_LOSS",
        "RELATIVE_STRENGTH", "RELATIVE_STRENGTH_INDICATOR",
    )


def log_return(spark: SparkSession, data_dir: str, step=1, span=300) -> DataFrame:
    """Log return between the frame's last two closes."""
    return _indicators(spark, data_dir, step, span).select(*KEY, *BOUNDS, "LOG_RTN")


def compute_metrics(
    spark: SparkSession, data_dir: str, step=1, span=300, ttl=60, alpha=0.5, factor=2.0
) -> DataFrame:
    """Validated, hold-filled 1 s bars with every default indicator."""
    metrics, _ = compute_metrics_op(
        _points(spark, data_dir), step=step, span=span, fill=True, ttl=ttl, hold=True,
        alpha=alpha, factor=factor,
    )
    return metrics


def quarantined_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points that fail validation, with their reason."""
    _, bad = pts.split_valid(_points(spark, data_dir))
    return bad


def decode_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored point messages as points; bytes that don't decode are skipped."""
    messages = load(use_utc(spark), data_dir, "point_messages")
    points, _ = point_messages.decode_points(messages, payload="message", id_col="message_no")
    return points


def export_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points in the nested export shape, with each point as JSON."""
    return pts.nested_records(_points(spark, data_dir))


def bar_records_json(spark: SparkSession, data_dir: str, step=5, span=60) -> DataFrame:
    """Metric rows of 5 s bars (60 s frames, no fill) as nested JSON records."""
    from ticksmith.operators.records import bars_json

    metrics, _ = compute_metrics_op(_points(spark, data_dir), step=step, span=span, fill=False)
    return bars_json(metrics)
