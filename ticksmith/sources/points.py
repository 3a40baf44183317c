"""Points: validation, value typing, series selection and flat export.

A point is ``seq, major_key, minor_key, ts, data, is_gap_fill, metadata``
where ``data`` is a struct with one typed value slot set.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.numeric import parse_plain_decimal

VALUE_SLOTS = [
    "double_val", "float_val", "int_val", "long_val", "categorical_val", "num_as_string",
]


def _slots_set(data: Column) -> Column:
    return sum(
        (F.when(data[s].isNotNull(), 1).otherwise(0) for s in VALUE_SLOTS), F.lit(0)
    )


def check_reason(df: DataFrame) -> Column:
    """First failing check of a point, or null when it passes.

    Order: no value, categorical value, several values, missing key, missing
    time.  Extreme but real times (1970, year 3000) pass.
    """
    data = F.col("data")
    n = _slots_set(data)
    return (
        F.when(data.isNull() | (n == 0), F.lit("no_value"))
        .when(data["categorical_val"].isNotNull(), F.lit("categorical"))
        .when(n > 1, F.lit("multiple_values"))
        .when(F.col("major_key").isNull() | F.col("minor_key").isNull(), F.lit("no_key"))
        .when(F.col("ts").isNull(), F.lit("no_time"))
    )


def validate_points(points: DataFrame) -> DataFrame:
    """Every point with ``valid`` and the first failing ``reason``."""
    reason = check_reason(points)
    return points.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def split_valid(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid points, quarantined points with their reason)."""
    checked = validate_points(points)
    good = checked.filter("valid").drop("valid", "reason")
    bad = checked.filter(~F.col("valid"))
    return good, bad


def typed_columns() -> tuple[Column, Column, Column]:
    """(value_type, lng_value, dbl_value) of a point's ``data`` struct;
    value_type is null for text that is not a number."""
    d = F.col("data")
    text_num = parse_plain_decimal(d["num_as_string"])
    vtype = (
        F.when(d["int_val"].isNotNull(), F.lit("INT"))
        .when(d["long_val"].isNotNull(), F.lit("LONG"))
        .when(d["double_val"].isNotNull() | d["float_val"].isNotNull(), F.lit("DOUBLE"))
        .when(text_num.isNotNull(), F.lit("DOUBLE"))
    )
    lng = F.coalesce(d["int_val"].cast("long"), d["long_val"])
    dbl = F.coalesce(d["double_val"], d["float_val"].cast("double"), text_num)
    return vtype, F.when(vtype != "DOUBLE", lng).cast("long"), F.when(vtype == "DOUBLE", dbl)


def route_by_type(points: DataFrame) -> DataFrame:
    """Tag valid points with their value type.

    INT and LONG values go to ``lng_value``; DOUBLE, FLOAT (widened exactly)
    and number-as-text that reads as a plain decimal go to ``dbl_value``.
    Text that is not a number is dropped.
    """
    vtype, lng, dbl = typed_columns()
    return (
        points.withColumn("value_type", vtype)
        .withColumn("lng_value", lng)
        .withColumn("dbl_value", dbl)
        .filter(F.col("value_type").isNotNull())
    )


def numeric_points(points: DataFrame) -> DataFrame:
    """Valid, typed points with one DOUBLE ``value`` column.

    Output: ``seq, major_key, minor_key, ts, value, value_type, is_gap_fill,
    metadata``.
    """
    good, _ = split_valid(points)
    typed = route_by_type(good)
    return typed.select(
        "seq", "major_key", "minor_key", "ts",
        F.coalesce(F.col("dbl_value"), F.col("lng_value").cast("double")).alias("value"),
        "value_type", "is_gap_fill", "metadata",
    )


def select_series(df: DataFrame, keys: Iterable[tuple[str, str]]) -> DataFrame:
    """Rows whose (major_key, minor_key) is exactly one of ``keys``.

    The key list is a literal predicate; rows with a null key never match.
    """
    keys = list(keys)
    if not keys:
        return df.limit(0)
    cond = None
    for major, minor in keys:
        c = (F.col("major_key") == F.lit(major)) & (F.col("minor_key") == F.lit(minor))
        cond = c if cond is None else (cond | c)
    return df.filter(cond)


def export_records(points: DataFrame) -> DataFrame:
    """Valid points as flat rows with the double slot and epoch-ms time.

    A point holding another value type exports 0.0, the protobuf default.
    """
    good, _ = split_valid(points)
    return good.select(
        "seq", "major_key", "minor_key",
        F.coalesce(F.col("data.double_val"), F.lit(0.0)).alias("value"),
        F.unix_millis("ts").alias("ts_ms"),
    )


def nested_records(points: DataFrame) -> DataFrame:
    """Valid points in the nested export shape: key struct, value struct,
    time and flags, plus the same point rendered as JSON."""
    good, _ = split_valid(points)
    nested = good.select(
        "seq",
        F.struct("major_key", "minor_key").alias("key"),
        F.col("data").alias("data"),
        F.unix_millis("ts").alias("timestamp"),
        "is_gap_fill",
        "metadata",
    )
    return nested.withColumn(
        "json", F.to_json(F.struct("key", "data", "timestamp", "is_gap_fill", "metadata"))
    )
