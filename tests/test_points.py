import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.functions.numeric import ceil_ratio_9
from ticksmith.sources import points as pts

DATA = T.StructType([
    T.StructField("double_val", T.DoubleType()), T.StructField("float_val", T.FloatType()),
    T.StructField("int_val", T.IntegerType()), T.StructField("long_val", T.LongType()),
    T.StructField("categorical_val", T.StringType()), T.StructField("num_as_string", T.StringType()),
])
RAW = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("major_key", T.StringType()),
    T.StructField("minor_key", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("data", DATA), T.StructField("is_gap_fill", T.BooleanType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])
TS = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def d(**kw):
    base = dict(double_val=None, float_val=None, int_val=None, long_val=None, categorical_val=None, num_as_string=None)
    base.update(kw)
    return tuple(base.values())


def test_validation_reasons_in_order(spark):
    rows = [
        (1, "A", "a", TS, d(double_val=1.0), False, {}),
        (2, "A", "a", TS, d(), False, {}),
        (3, "A", "a", TS, d(categorical_val="x", double_val=1.0), False, {}),
        (4, "A", "a", TS, d(double_val=1.0, long_val=2), False, {}),
        (5, None, "a", None, d(double_val=1.0), False, {}),
        (6, "A", "a", None, d(double_val=1.0), False, {}),
        (7, "", "", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), d(int_val=1), False, {}),
        (8, "A", "a", dt.datetime(3000, 1, 1, tzinfo=dt.timezone.utc), d(num_as_string="1.5"), False, {}),
    ]
    got = {r["seq"]: r["reason"] for r in pts.validate_points(raw(spark, rows)).collect()}
    assert got == {1: None, 2: "no_value", 3: "categorical", 4: "multiple_values", 5: "no_key", 6: "no_time", 7: None, 8: None}


def test_route_by_type(spark):
    rows = [
        (1, "A", "a", TS, d(int_val=3), False, {}),
        (2, "A", "a", TS, d(long_val=4), False, {}),
        (3, "A", "a", TS, d(float_val=0.5), False, {}),
        (4, "A", "a", TS, d(num_as_string="-1.25"), False, {}),
        (5, "A", "a", TS, d(num_as_string="abc"), False, {}),
        (6, "A", "a", TS, d(double_val=2.0), False, {}),
    ]
    got = {r["seq"]: (r["value_type"], r["lng_value"], r["dbl_value"]) for r in pts.route_by_type(raw(spark, rows)).collect()}
    assert got == {1: ("INT", 3, None), 2: ("LONG", 4, None), 3: ("DOUBLE", None, 0.5), 4: ("DOUBLE", None, -1.25), 6: ("DOUBLE", None, 2.0)}


def test_select_series_exact(spark):
    rows = [(1, "EURUSD", "BID", TS, d(double_val=1.0), False, {}), (2, "eurusd", "BID", TS, d(double_val=1.0), False, {}),
            (3, None, "BID", TS, d(double_val=1.0), False, {})]
    got = [r["seq"] for r in pts.select_series(raw(spark, rows), [("EURUSD", "BID")]).collect()]
    assert got == [1]


def test_export_records_default_zero(spark):
    rows = [(1, "A", "a", TS, d(int_val=3), False, {}), (2, "A", "a", TS, d(double_val=2.5), False, {})]
    got = {r["seq"]: (r["value"], r["ts_ms"]) for r in pts.export_records(raw(spark, rows)).collect()}
    assert got == {1: (0.0, int(TS.timestamp() * 1000)), 2: (2.5, int(TS.timestamp() * 1000))}


@pytest.mark.parametrize(
    "num, den, expect",
    [(3.0, 1.0, 3.0), (8.0, 3.0, 2.666666667), (12.0, 16.0, 0.75), (1.1, 1.0, 1.1), (-1.0, 3.0, -0.333333333),
     (1.08412, 1.08405, 1.000064573), (5.0, 5.0, 1.0),
     (0.800000011920929, 0.4000000059604645, 2.0), (0.30000001192092896, 1.2000000476837158, 0.25),
     (2.215444e9, 1.107722e9, 2.0), (1.2e-5, 4e-6, 3.0), (7.0, -2.0, -3.5), (1e-3, 3.0, 0.000333334)],
)
def test_ceil_ratio_9(spark, num, den, expect):
    from decimal import ROUND_CEILING, Decimal

    exact = float((Decimal(repr(num)) / Decimal(repr(den))).quantize(Decimal("1e-9"), rounding=ROUND_CEILING))
    got = spark.range(1).select(ceil_ratio_9(F.lit(num), F.lit(den)).alias("r")).collect()[0]["r"]
    assert got == exact
    assert got == pytest.approx(expect, abs=2e-9)


def test_point_messages_round_trip(spark):
    from ticksmith.sources.point_messages import decode_points, encode_points

    rows = [
        (1, "A", "a", TS, d(double_val=1.5), False, {"feed": "x"}),
        (2, "A", "a", dt.datetime(3000, 1, 1, tzinfo=dt.timezone.utc), d(int_val=-3), True, {}),
        (3, None, "a", TS, d(num_as_string="1.25"), False, {}),
        (4, "B", "b", None, d(), False, {}),
    ]
    src = raw(spark, rows)
    msgs = encode_points(src)
    # made-up corrupt bytes that must be skipped
    bad = spark.createDataFrame([(99, bytearray(b"\x0a\x05ab"))], "seq long, payload binary")
    points, rejects = decode_points(msgs.unionByName(bad))
    got = {r["seq"]: r for r in points.collect()}
    assert sorted(got) == [1, 2, 3, 4] and [r["seq"] for r in rejects.collect()] == [99]
    assert got[1]["data"]["double_val"] == 1.5 and got[1]["metadata"] == {"feed": "x"}
    assert got[2]["data"]["int_val"] == -3 and got[2]["is_gap_fill"] and got[2]["ts"].year == 3000
    assert got[3]["major_key"] == "" and got[3]["data"]["num_as_string"] == "1.25"
    assert got[4]["ts"] is None and all(v is None for v in got[4]["data"].asDict().values())
