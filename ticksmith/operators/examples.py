"""Feature examples of snapshots.

An example is kept exploded: one row per (window, feature) with three value
lists, of which only the one matching the feature's kind is filled.  A
whole example is the set of rows of one window, so no single row or task
ever holds every series of a window.

Feature names: ``[<major>-]<minor>-<METRIC>`` with the metric's values in
time order (DOUBLE metrics as FLOAT, BIGINT as INT64), plus
``METADATA_SPAN_START_TS`` / ``METADATA_SPAN_END_TS`` (epoch ms),
``__CONFIG_TIMESTEPS-<n>`` = [1] and, when names omit the major key,
``METADATA_MAJOR_KEY`` as bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.names import ALL_METRICS
from ticksmith.operators.sequences import metric_kinds

SPAN_START = "METADATA_SPAN_START_TS"
SPAN_END = "METADATA_SPAN_END_TS"
MAJOR_KEY = "METADATA_MAJOR_KEY"


def steps_feature(n: int) -> str:
    return f"__CONFIG_TIMESTEPS-{n}"


def _empty(kind: str) -> Column:
    return F.array().cast({"FLOAT": "array<float>", "INT64": "array<bigint>", "BYTES": "array<binary>"}[kind])


def _row(feature: Column, kind: str, values: Column) -> Column:
    lists = {"FLOAT": _empty("FLOAT"), "INT64": _empty("INT64"), "BYTES": _empty("BYTES")}
    lists[kind] = values
    return F.struct(
        feature.alias("feature"),
        F.lit(kind).alias("kind"),
        lists["FLOAT"].alias("float_values"),
        lists["INT64"].alias("int_values"),
        lists["BYTES"].alias("bytes_values"),
    )


def _caster(metric: str, cast: str):
    return lambda b: b[metric].cast(cast)


def sequence_features(seq_bars: DataFrame, n_steps: int, with_major: bool = True,
                      names: Sequence[str] = ALL_METRICS) -> DataFrame:
    """Feature rows of each complete sequence (``bars`` from
    :func:`ticksmith.operators.sequences.sequence_bars`)."""
    kinds = metric_kinds(names)
    prefix = F.concat_ws("-", "major_key", "minor_key") if with_major else F.col("minor_key")
    rows = []
    for m in names:
        vals = F.transform("bars", _caster(m, "float" if kinds[m] == "FLOAT" else "bigint"))
        rows.append(_row(F.concat(prefix, F.lit(f"-{m}")), kinds[m], vals))
    per_seq = seq_bars.select("window_start", "window_end", "major_key", F.explode(F.array(*rows)).alias("_f"))
    return per_seq.select("window_start", "window_end", "major_key", "_f.*")


def span_features(windows: DataFrame, n_steps: int, with_major: bool) -> DataFrame:
    """Span metadata rows, once per example (window, and major key when
    names omit it)."""
    rows = [
        _row(F.lit(SPAN_START), "INT64", F.array(F.unix_millis("window_start"))),
        _row(F.lit(SPAN_END), "INT64", F.array(F.unix_millis("window_end"))),
        _row(F.lit(steps_feature(n_steps)), "INT64", F.array(F.lit(1).cast("bigint"))),
    ]
    if not with_major:
        rows.append(_row(F.lit(MAJOR_KEY), "BYTES", F.array(F.encode("major_key", "UTF-8"))))
    return windows.select("window_start", "window_end", "major_key", F.explode(F.array(*rows)).alias("_f")).select(
        "window_start", "window_end", "major_key", "_f.*"
    )


def snapshot_examples(seq_bars: DataFrame, n_steps: int, with_major: bool = True) -> DataFrame:
    """Examples of the snapshots: one per window (``with_major``) or one per
    window and major key.  Columns: window_start, window_end, major_key
    (null for whole-window examples), feature, kind and the three lists."""
    feats = sequence_features(seq_bars, n_steps, with_major)
    if with_major:
        feats = feats.withColumn("major_key", F.lit(None).cast("string"))
        windows = seq_bars.select("window_start", "window_end").distinct().withColumn(
            "major_key", F.lit(None).cast("string")
        )
    else:
        windows = seq_bars.select("window_start", "window_end", "major_key").distinct()
    return feats.unionByName(span_features(windows, n_steps, with_major))


def merge_span_examples(per_major: DataFrame) -> DataFrame:
    """Merge the per-major-key examples of each window into one, prefixing
    feature names with the major key; span metadata is kept once and
    ``METADATA_MAJOR_KEY`` is dropped."""
    meta_names = [SPAN_START, SPAN_END]
    is_meta = F.col("feature").isin(meta_names) | F.col("feature").startswith("__CONFIG_TIMESTEPS-")
    feats = per_major.filter(~is_meta & (F.col("feature") != MAJOR_KEY)).withColumn(
        "feature", F.concat_ws("-", "major_key", "feature")
    )
    meta = per_major.filter(is_meta).drop("major_key").dropDuplicates(["window_start", "feature"])
    meta = meta.withColumn("major_key", F.lit(None).cast("string"))
    return feats.withColumn("major_key", F.lit(None).cast("string")).unionByName(meta)


def feature_catalog(examples: DataFrame) -> DataFrame:
    """Each distinct feature name once, with its list type."""
    return examples.select(F.col("feature").alias("NAME"), F.col("kind").alias("TYPE")).distinct()


def examples_to_json(examples: DataFrame) -> DataFrame:
    """One compact JSON message per example: its span and a map of feature
    name to its filled list."""
    value = F.when(F.col("kind") == "FLOAT", F.to_json("float_values")).when(
        F.col("kind") == "INT64", F.to_json("int_values")
    ).otherwise(F.to_json(F.transform("bytes_values", lambda b: F.decode(b, "UTF-8"))))
    grouped = examples.groupBy("window_start", "window_end", "major_key").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", value))).alias("_features")
    )
    msg = F.to_json(F.struct(
        F.unix_millis("window_start").alias("span_start_ms"),
        F.unix_millis("window_end").alias("span_end_ms"),
        F.col("major_key"),
        F.col("_features").alias("features"),
    ))
    return grouped.select("window_start", "major_key", msg.alias("json"))


def write_examples(examples: DataFrame, path: str, shards: int = 5, per_span: bool = False) -> str:
    """Write examples as Parquet record files: ``shards`` files by default,
    every example whole in one file; with ``per_span``, one file set per
    span (window start)."""
    data = examples.repartition(shards, "window_start", "major_key")
    writer = data.write.mode("errorifexists")
    if per_span:
        writer = writer.partitionBy("window_start")
    writer.parquet(path)
    return path


def write_hourly_examples(examples: DataFrame, path: str, shards: int = 5) -> str:
    """Write one set of ``shards`` record files for each UTC hour, in folders
    ``hour_start=<hour>/shard=<n>``.

    An example belongs to the hour of its span's last millisecond and is whole
    in one file.  An hour's examples are dealt over its files in turn."""
    hour = F.date_trunc("hour", F.timestamp_millis(F.unix_millis("window_end") - 1))
    spans = examples.select("window_start", "window_end", "major_key").distinct().withColumn("hour_start", hour)
    turn = F.row_number().over(Window.partitionBy("hour_start").orderBy("window_start", "major_key"))
    spans = spans.select("window_start", F.col("major_key").alias("_major"), "hour_start", ((turn - 1) % shards).alias("shard"))
    same = (F.col("e.window_start") == F.col("s.window_start")) & F.col("major_key").eqNullSafe(F.col("_major"))
    dealt = examples.alias("e").join(spans.alias("s"), same).select("e.*", "hour_start", "shard")
    dealt.repartition("hour_start", "shard").write.mode("errorifexists").partitionBy("hour_start", "shard").parquet(path)
    return path


def read_examples(spark, path: str) -> DataFrame:
    """Read written examples back, keeping the last step of each list."""
    ex = spark.read.parquet(path)
    return ex.select(
        "window_start", "major_key", "feature", "kind",
        F.try_element_at(F.col("float_values"), F.lit(-1)).alias("last_float"),
        F.try_element_at(F.col("int_values"), F.lit(-1)).alias("last_int"),
        F.try_element_at(F.col("bytes_values"), F.lit(-1)).alias("last_bytes"),
    )
