"""Streams keep late messages and write every message that they reject."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from ticksmith.functions import frame_kernel
from ticksmith.operators import gaps

SCHEMA = "message_id string, publish_time timestamp, attributes struct<symbol string, timestamp string>, payload string"
NOON = dt.datetime(2026, 11, 2, 12, tzinfo=dt.timezone.utc)


def message(number, hours_late, payload='{"symbol": "EURUSD", "value": 1.5}', time="1793620800000"):
    return (f"m{number}", NOON - dt.timedelta(hours=hours_late), (None, time), payload)


def test_returns_of_any_size():
    for last, prev, want in [(1e12, 1e-8, 46.0517), (1e300, 1e-300, 0.0), (float("inf"), 1.0, 0.0)]:
        assert abs(frame_kernel.log_returns(np.array([last]), np.array([prev]), np.array([True]))[0] - want) < 1e-4
    assert frame_kernel._exact_ceil_ratio(1e12, 1e-8) == 1e20


def test_short_gaps_of_one_series_are_spread(spark):
    rows = spark.range(2000).select(F.lit("s").alias("key"), (F.col("id") * 5).alias("_k"))
    ranged = rows.select("*", (F.col("_k") + 1).alias("_lo"), (F.col("_k") + 4).alias("_hi"), F.lit(0).alias("_next_k"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        filled = gaps._explode_runs(ranged, ["key"], spread=True)
        assert filled.count() == 8000
        assert filled.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
