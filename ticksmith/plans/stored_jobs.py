"""Jobs over the stored metrics, prices and reconstruction-error tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.names import STORED_METRICS
from ticksmith.operators import explore
from ticksmith.operators import signals as sig
from ticksmith.operators.episodes import signal_episodes
from ticksmith.session import new_work_dir, use_utc
from ticksmith.sources.messages import to_messages
from ticksmith.sources.sinks import publish
from ticksmith.sources.tables import load

AS_OF = "2026-11-05T00:00:00Z"

# DuckDB SQL stating the hourly overbought/oversold report: hourly bars of the
# distinct non-null prices, hold-filled for 3 h, 6 h trailing SMA and RSI.
OVERBOUGHT_OVERSOLD_HOURS_SQL = r"""
WITH p AS (SELECT DISTINCT symbol, timestamp, value FROM price_history WHERE value IS NOT NULL),
real AS (
  SELECT symbol, floor(epoch_ms(timestamp) / 3600000)::BIGINT AS k,
         arg_max(value, (timestamp, value)) AS last, sum(value) AS s, count(*) AS c
  FROM p GROUP BY symbol, k
), ranged AS (
  SELECT *, least(coalesce(lead(k) OVER (PARTITION BY symbol ORDER BY k) - 1, k + 3), k + 3) AS hi FROM real
), fills AS (
  SELECT symbol, unnest(generate_series(k + 1, hi)) AS k, last, last AS s, 1 AS c, true AS filled
  FROM ranged WHERE hi >= k + 1
), b AS (
  SELECT symbol, k, last, s, c, false AS filled FROM real UNION ALL SELECT * FROM fills
), d AS (
  -- each move is kept at the earlier of its two bars
  SELECT *, lead(last) OVER (PARTITION BY symbol ORDER BY k) - last AS mv FROM b
), fr AS (
  SELECT symbol, k, filled,
    sum(s) OVER w / sum(c) OVER w AS sma,
    count(*) OVER w AS n,
    count(CASE WHEN mv > 0 THEN 1 END) OVER inner_w AS n_up,
    count(CASE WHEN mv < 0 THEN 1 END) OVER inner_w AS n_down,
    sum(CASE WHEN mv > 0 THEN mv END) OVER inner_w AS up,
    sum(CASE WHEN mv < 0 THEN mv END) OVER inner_w AS down
  FROM d
  WINDOW w AS (PARTITION BY symbol ORDER BY k RANGE BETWEEN 5 PRECEDING AND CURRENT ROW),
         inner_w AS (PARTITION BY symbol ORDER BY k RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, make_timestamp(k * 3600000000) AS window_start, filled AS is_gap_fill, sma AS SIMPLE_MOVING_AVERAGE,
       rsi AS RELATIVE_STRENGTH_INDICATOR,
       CASE WHEN rsi > 70 THEN 1 ELSE 0 END AS OVERVALUED, CASE WHEN rsi < 30 THEN 1 ELSE 0 END AS UNDERVALUED
FROM (
  SELECT *, CASE WHEN coalesce(n_up, 0) = 0 THEN 0.0 WHEN coalesce(n_down, 0) = 0 THEN 100.0
                 ELSE 100 - 100 / (1 + (up / n) / (abs(down) / n)) END AS rsi
  FROM fr
)
"""

# DuckDB SQL stating the results of the plain relational queries below, over
# the stored tables registered as views under their own names.
LIST_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM metric_history"
COVERAGE_SQL = """
SELECT symbol, count(*) AS n_rows, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM price_history GROUP BY symbol
"""
RSI_EXTREMES_SQL = """
SELECT symbol, timestamp, RELATIVE_STRENGTH_INDICATOR FROM metric_history
WHERE RELATIVE_STRENGTH_INDICATOR < 30 OR RELATIVE_STRENGTH_INDICATOR > 70
"""
SIGNALS_SQL = """
SELECT symbol, timestamp,
       CASE WHEN RELATIVE_STRENGTH_INDICATOR > 70 THEN 1 ELSE 0 END AS OVERVALUED,
       CASE WHEN RELATIVE_STRENGTH_INDICATOR < 30 THEN 1 ELSE 0 END AS UNDERVALUED
FROM metric_history
"""
UNRELIABLE_RSI_SQL = """
SELECT symbol, timestamp, CASE WHEN reconstruction_error > 72 THEN 1 ELSE 0 END AS UNRELIABLE_RSI
FROM recon_history
"""
TRAIN_EVAL_SPLIT_SQL = """
SELECT symbol, timestamp,
       CASE WHEN timestamp >= TIMESTAMPTZ '2026-11-04 22:00:00+00' THEN 'eval' ELSE 'train' END AS split
FROM metric_history
WHERE timestamp >= TIMESTAMPTZ '2026-11-03 22:00:00+00' AND timestamp <= TIMESTAMPTZ '2026-11-05 00:00:00+00'
"""
ENOUGH_ROWS_SQL = """
SELECT symbol, n_train, n_eval, n_train >= 500 AND n_eval >= 100 AS allowed FROM (
  SELECT symbol,
    count(*) FILTER (WHERE ext AND timestamp >= TIMESTAMPTZ '2026-11-03 22:00:00+00'
                     AND timestamp < TIMESTAMPTZ '2026-11-04 22:00:00+00') AS n_train,
    count(*) FILTER (WHERE ext AND timestamp >= TIMESTAMPTZ '2026-11-04 22:00:00+00'
                     AND timestamp <= TIMESTAMPTZ '2026-11-05 00:00:00+00') AS n_eval
  FROM (SELECT symbol, timestamp, coalesce(RELATIVE_STRENGTH_INDICATOR < 30 OR RELATIVE_STRENGTH_INDICATOR > 70, false) AS ext
        FROM metric_history)
  GROUP BY symbol)
"""
LATEST_PRICE_SQL = """
SELECT p.timestamp, p.symbol, p.value FROM price_history p
JOIN (SELECT symbol, max(timestamp) AS t FROM price_history GROUP BY symbol) m
  ON p.symbol = m.symbol AND p.timestamp = m.t
"""
FIRST_HOURS_SQL = """
SELECT p.symbol, p.timestamp, p.value FROM price_history p
JOIN (SELECT symbol, min(timestamp) AS t FROM price_history GROUP BY symbol) m ON p.symbol = m.symbol
WHERE p.timestamp < m.t + INTERVAL 1 HOUR
"""
SERIES_RANGE_SQL = """
SELECT timestamp, SIMPLE_MOVING_AVERAGE FROM metric_history
WHERE symbol = 'EURUSD' AND timestamp BETWEEN TIMESTAMPTZ '2026-11-03 00:00:00+00' AND TIMESTAMPTZ '2026-11-03 06:00:00+00'
ORDER BY timestamp
"""


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return load(spark, data_dir, name)


def list_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct symbols of the stored metrics, compared exactly."""
    return _t(spark, data_dir, "metric_history").select("symbol").distinct()


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and time range of the stored prices per symbol."""
    return explore.coverage(_t(spark, data_dir, "price_history"))


def describe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every stored metric column per symbol."""
    return explore.describe(_t(spark, data_dir, "metric_history"), STORED_METRICS)


def metric_histogram(spark: SparkSession, data_dir: str, metric: str = "LOG_RTN") -> DataFrame:
    """100-bin histogram of a metric over RSI-extreme rows, with outlier bins."""
    rows = sig.rsi_extremes(_t(spark, data_dir, "metric_history"))
    return explore.metric_histogram(rows, metric)


def tick_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-bin histogram of milliseconds between consecutive stored prices."""
    return explore.tick_intervals(_t(spark, data_dir, "price_history"))


def returns_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised histogram of consecutive price differences per symbol."""
    return explore.returns_distribution(_t(spark, data_dir, "price_history"))


def enough_rows(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Retraining gate per symbol: 500 train and 100 eval RSI-extreme rows."""
    return sig.enough_rows(_t(spark, data_dir, "metric_history"), as_of)


def series_range(
    spark: SparkSession, data_dir: str, symbol: str = "EURUSD",
    start: str = "2026-11-03T00:00:00Z", end: str = "2026-11-03T06:00:00Z",
) -> DataFrame:
    """SMA of one symbol in a closed time range, in time order."""
    return sig.series_range(_t(spark, data_dir, "metric_history"), symbol, start, end)


def recent_metrics(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest n stored metric rows, newest first."""
    return sig.recent(_t(spark, data_dir, "metric_history"), n)


def first_hours(spark: SparkSession, data_dir: str, hours: float = 1) -> DataFrame:
    """Stored prices within the first hour of each symbol's data."""
    return sig.first_hours(_t(spark, data_dir, "price_history"), hours).select("symbol", "timestamp", "value")


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored price rows per symbol, ties kept."""
    return sig.latest_rows(_t(spark, data_dir, "price_history")).select("timestamp", "symbol", "value")


def rsi_extremes(spark: SparkSession, data_dir: str, lower: float = 30.0, upper: float = 70.0) -> DataFrame:
    """Stored metric rows with RSI strictly outside [lower, upper]."""
    return sig.rsi_extremes(_t(spark, data_dir, "metric_history"), lower, upper).select(
        "symbol", "timestamp", "RELATIVE_STRENGTH_INDICATOR"
    )


def train_eval_split(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stored metric rows in the 24 h train and 2 h eval spans before as_of."""
    return sig.train_eval_split(_t(spark, data_dir, "metric_history"), as_of).select(
        "symbol", "timestamp", "split"
    )


def signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """OVERVALUED / UNDERVALUED flags of every stored metric row."""
    return sig.signals(_t(spark, data_dir, "metric_history")).select(
        "symbol", "timestamp", "OVERVALUED", "UNDERVALUED"
    )


def unreliable_rsi(spark: SparkSession, data_dir: str, threshold: float = 72.0) -> DataFrame:
    """UNRELIABLE_RSI flag of every stored reconstruction error."""
    return sig.unreliable(_t(spark, data_dir, "recon_history"), threshold).select(
        "symbol", "timestamp", "UNRELIABLE_RSI"
    )


def calibrate_threshold(spark: SparkSession, data_dir: str, target_pct: float = 10.0) -> DataFrame:
    """Anomaly threshold per symbol from the stored reconstruction errors."""
    errors = _t(spark, data_dir, "recon_history").dropDuplicates()
    return sig.calibrate_threshold(errors, target_pct)


def labelled_errors(spark: SparkSession, data_dir: str, target_pct: float = 10.0) -> DataFrame:
    """Stored reconstruction errors labelled against the calibrated threshold."""
    errors = _t(spark, data_dir, "recon_history").dropDuplicates()
    return sig.label_anomalies(errors, sig.calibrate_threshold(errors, target_pct))


def signal_timeline(spark: SparkSession, data_dir: str, threshold: float = 72.0) -> DataFrame:
    """Price, SMA, RSI and dashboard flags per symbol and second."""
    return sig.signal_timeline(
        _t(spark, data_dir, "metric_history"),
        _t(spark, data_dir, "price_history"),
        _t(spark, data_dir, "recon_history"),
        threshold,
    )


def read_table(spark: SparkSession, data_dir: str, day: str = "2026-11-03", offset_hours: float = 10) -> DataFrame:
    """One local day of the stored metrics with the shifted local time."""
    return sig.local_day(_t(spark, data_dir, "metric_history"), day, offset_hours)


def write_json_events(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Stored metric rows published as JSON messages with the time as an
    attribute, in ``output_path`` (by default a new folder).  Returns what has
    been published."""
    messages = to_messages(_t(spark, data_dir, "metric_history"), "timestamp")
    published = publish(messages, output_path or new_work_dir(spark, "messages"))
    return published.select("payload", F.col("attributes.timestamp").cast("long").alias("timestamp_ms"))


def rsi_signal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each symbol was overbought or oversold, for how long, and how much
    of that time the anomaly model called the RSI unreliable."""
    return signal_episodes(_t(spark, data_dir, "metric_history"), _t(spark, data_dir, "recon_history"))


def returns_sampling_curve(spark: SparkSession, data_dir: str, points: int = 10_000) -> DataFrame:
    """A frequency curve of each symbol's price changes with boosted tails."""
    return explore.sampling_curve(_t(spark, data_dir, "price_history"), points)


def price_points(prices: DataFrame) -> DataFrame:
    """Stored prices as points of series (symbol, 'Spot'); identical repeated
    rows count once and rows without a value are left out."""
    return (
        prices.dropDuplicates()
        .filter(F.col("value").isNotNull())
        .select(
            F.col("symbol").alias("major_key"),
            F.lit("Spot").alias("minor_key"),
            F.col("timestamp").alias("ts"),
            "value",
            F.lit(False).alias("is_gap_fill"),
        )
    )


def overbought_oversold_hours(
    spark: SparkSession, data_dir: str, step=3600, ttl=3 * 3600, span=6 * 3600,
    lower: float = 30.0, upper: float = 70.0,
) -> DataFrame:
    """In which hours was each symbol overbought or oversold?

    Hourly bars of the stored prices, hold-filled for 3 h, with the 6 h
    trailing SMA and RSI and the two RSI flags.
    """
    from ticksmith.operators.metrics import metrics_from_numeric

    pts = price_points(_t(spark, data_dir, "price_history"))
    m = metrics_from_numeric(pts, step=step, span=span, fill=True, ttl=ttl, hold=True, order=("ts", "value"))
    flagged = sig.signals(m, lower, upper)
    return flagged.select(
        F.col("major_key").alias("symbol"),
        "window_start",
        F.col("is_all_gap_fill").alias("is_gap_fill"),
        "SIMPLE_MOVING_AVERAGE",
        "RELATIVE_STRENGTH_INDICATOR",
        "OVERVALUED",
        "UNDERVALUED",
    )
