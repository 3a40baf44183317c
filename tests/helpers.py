"""Builders of small inputs for the tests."""

import datetime as dt

from pyspark.sql import types as T

T0 = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)

NUMERIC_POINT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("major_key", T.StringType()),
    T.StructField("minor_key", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("is_gap_fill", T.BooleanType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def ms(seconds: float) -> int:
    return int(round((at(seconds).timestamp()) * 1000))


def numeric_points(spark, rows):
    """rows: (major, minor, seconds after T0, value[, is_gap_fill[, metadata]])."""
    out = []
    for i, r in enumerate(rows):
        major, minor, sec, value = r[:4]
        fill = r[4] if len(r) > 4 else False
        meta = r[5] if len(r) > 5 else {}
        out.append((i + 1, major, minor, at(sec), float(value), fill, meta))
    return spark.createDataFrame(out, NUMERIC_POINT)


def series(spark, values, step_s, key=("Key-A", "MKey-a"), ticks_per_bar=1):
    rows = []
    for i, v in enumerate(values):
        for j in range(ticks_per_bar):
            rows.append((key[0], key[1], i * step_s + j * 0.001, v))
    return numeric_points(spark, rows)
