"""Jobs over sequences of bars: sliding sequences, snapshots, export shapes of
metric rows and feature examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.functions.timeutil import steps, to_millis
from ticksmith.operators import bars as bar_ops
from ticksmith.operators import examples as ex
from ticksmith.operators import records
from ticksmith.operators import sequences as sq
from ticksmith.operators.metrics import compute_metrics
from ticksmith.session import new_work_dir, use_utc
from ticksmith.sources import points as pts
from ticksmith.sources import sinks
from ticksmith.sources.tables import load

STEP = 5
LENGTH = 60


def _points(spark, data_dir):
    use_utc(spark)
    return load(spark, data_dir, "points")


def _bars(spark, data_dir, step=STEP):
    return bar_ops.bars(pts.numeric_points(_points(spark, data_dir)), to_millis(step))


def _metrics(spark, data_dir, step=STEP, length=LENGTH):
    m, _ = compute_metrics(_points(spark, data_dir), step=step, span=length, fill=False)
    return m


def sequences(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH) -> DataFrame:
    """Ordered 5 s bars of every series in every 60 s window sliding by 5 s."""
    return sq.sequences(_bars(spark, data_dir, step), to_millis(step), to_millis(length))


def snapshot_all(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH) -> DataFrame:
    """Every series with a sequence in each window, gathered per window."""
    pairs = sq.series_windows(_bars(spark, data_dir, step), to_millis(step), to_millis(length))
    return sq.snapshot_all(pairs).select("window_start", "window_end", "n_sequences", "series")


def snapshot_by_entity(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH) -> DataFrame:
    """Minor keys with a sequence in each window, per major key."""
    pairs = sq.series_windows(_bars(spark, data_dir, step), to_millis(step), to_millis(length))
    return sq.snapshot_by_entity(pairs).select("window_start", "window_end", "major_key", "minor_keys", "n_sequences")


def metric_snapshots(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH) -> DataFrame:
    """Windows with the series of their complete metric sequences."""
    steps(to_millis(length), to_millis(step))
    return sq.metric_snapshots(_metrics(spark, data_dir, step, length), to_millis(step), to_millis(length))


def flatten_sequences(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH) -> DataFrame:
    """Flat record of each complete sequence with its newest bar's metrics."""
    return sq.flatten_sequences(_metrics(spark, data_dir, step, length), to_millis(step), to_millis(length))


def metrics_long(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH) -> DataFrame:
    """Metric rows as long rows of typed metric entries."""
    return records.metrics_long(_metrics(spark, data_dir, step, length))


def unnest_metrics(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH) -> DataFrame:
    """Chosen entries of the long rows, one per bar and metric, as text."""
    return records.unnest_metrics(metrics_long(spark, data_dir, step, length))


def write_metrics(
    spark: SparkSession, data_dir: str, step=STEP, length=LENGTH,
    prefix: str = "metrics", source: str = "points", runtime: str | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Append the long metric rows to a date-partitioned table named
    ``<prefix>_<source>_<runtime>`` and return the table."""
    base = base_path or new_work_dir(spark, "tables")
    path = sinks.append_long_metrics(
        metrics_long(spark, data_dir, step, length), base, sinks.table_name(prefix, source, runtime)
    )
    return sinks.read_table(spark, path)


def _seq_bars(spark, data_dir, step, length):
    return sq.sequence_bars(_metrics(spark, data_dir, step, length), to_millis(step), to_millis(length))


def _examples(spark, data_dir, step=STEP, length=LENGTH, with_major=True):
    n = steps(to_millis(length), to_millis(step))
    return ex.snapshot_examples(_seq_bars(spark, data_dir, step, length), n, with_major)


EXAMPLE_COLUMNS = ["window_start", "feature", "float_values", "int_values", "bytes_values"]


def snapshot_features(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH) -> DataFrame:
    """One feature example per snapshot window, one row per feature."""
    return _examples(spark, data_dir, step, length, True).select(*EXAMPLE_COLUMNS)


def merge_span_examples(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH) -> DataFrame:
    """Per-major-key examples of each window merged into one example."""
    per_major = _examples(spark, data_dir, step, length, with_major=False)
    return ex.merge_span_examples(per_major).select(*EXAMPLE_COLUMNS)


def feature_catalog(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH) -> DataFrame:
    """Distinct feature names of the exported examples with their types."""
    return ex.feature_catalog(_examples(spark, data_dir, step, length, True))


def snapshot_example_export(
    spark: SparkSession, data_dir: str, step=STEP, length=LENGTH, shards: int = 5,
    per_span: bool = False, out_path: str | None = None,
) -> DataFrame:
    """Batch export: metrics, complete-sequence snapshots, one example per
    snapshot written as record files; returns one summary row per window."""
    path = out_path or new_work_dir(spark, "examples")
    ex.write_examples(_examples(spark, data_dir, step, length, True), path, shards, per_span)
    written = spark.read.parquet(path)
    n = steps(to_millis(length), to_millis(step))
    meta = written.filter(F.col("feature") == ex.steps_feature(n)).select("window_start", "window_end")
    feats = written.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.count_if(F.col("feature").endswith("-SUM_MOVEMENT_COUNT")).alias("n_sequences"),
    )
    return meta.join(feats, "window_start").select("window_start", "window_end", "n_sequences", "n_features")


def write_examples(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH, shards: int = 5,
                   per_span: bool = False, out_path: str | None = None) -> DataFrame:
    """Examples written as one file set per hour, or per span when asked;
    returns the files' rows."""
    path = out_path or new_work_dir(spark, "examples")
    examples = _examples(spark, data_dir, step, length, True)
    if per_span:
        ex.write_examples(examples, path, shards, per_span)
    else:
        ex.write_hourly_examples(examples, path, shards)
    return spark.read.schema(examples.schema).parquet(path)


def hourly_example_files(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH, shards: int = 5,
                         out_path: str | None = None) -> DataFrame:
    """Examples of all history written as one file set per hour; returns, from
    the files, each hour's number of examples and of different features."""
    path = out_path or new_work_dir(spark, "hourly-examples")
    examples = _examples(spark, data_dir, step, length, True)
    ex.write_hourly_examples(examples, path, shards)
    hours = T.StructType([*examples.schema.fields, T.StructField("hour_start", T.TimestampType()), T.StructField("shard", T.IntegerType())])
    # Every example has its span's start as a feature, once.
    return spark.read.schema(hours).parquet(path).groupBy("hour_start").agg(
        F.count_if(F.col("feature") == ex.SPAN_START).alias("n_examples"), F.count_distinct("feature").alias("n_features")
    )


def read_examples(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH) -> DataFrame:
    """Written examples read back, keeping each list's last step."""
    path = new_work_dir(spark, "examples")
    ex.write_examples(_examples(spark, data_dir, step, length, True), path)
    return ex.read_examples(spark, path)


def examples_to_json(spark: SparkSession, data_dir: str, step=STEP, length=LENGTH) -> DataFrame:
    """Per-major-key examples as compact JSON messages."""
    return ex.examples_to_json(_examples(spark, data_dir, step, length, with_major=False))
