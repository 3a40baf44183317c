"""Retraining of every symbol's model at regular times, as one job.

History is cut into intervals as long as the time between two runs.  A run at the
start of interval ``r`` learns from the intervals before the last one, counts the
last one's rows as its evaluation span, and its newest version scores interval
``r``.  Each window is summed up once, within its interval: count, mean and
co-moments of the windows that lie inside it, and of those that reach into the
next.  A run adds up the sums of its training span, from which the scaler and the
principal directions follow exactly.  A symbol has one row a second at most in a
window, so no group grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.functions.moments import Moments, merged, moments
from ticksmith.functions.names import MODEL_FEATURES
from ticksmith.operators.model import NO_VARIANCE, flatten, model_windows
from ticksmith.operators.signals import rsi_extremes
from ticksmith.session import materialize

RUNS_AT_ONCE = 12  # that share the sums they add up
NO_DEVIATION = 1e-13  # of a feature's mean; below, it is rounding
SUMS = "symbol string, interval long, reaches_next boolean, n long, mean array<double>, moments array<double>"
MODELS = (
    "symbol string, run long, n_windows long, scaler_mean array<double>, scaler_std array<double>, "
    "mean array<double>, components array<double>"
)
ERRORS = "symbol string, run long, version long, timestamp timestamp, reconstruction_error double"


@dataclass(frozen=True)
class Cycle:
    """When models are retrained, from what, and what they look like.

    ``first`` and ``last`` run in epoch seconds, ``every`` so many seconds; the
    training span holds ``train_intervals`` of these.  A run saves no model below
    ``min_train`` or ``min_eval`` rows with an extreme RSI.
    """

    first: int
    last: int
    every: int = 7200
    train_intervals: int = 12
    length: int = 30
    rank: int = 16
    min_train: int = 500
    min_eval: int = 100

    def interval(self, seconds) -> F.Column:
        return F.floor(seconds / self.every).cast("long")

    @property
    def runs(self) -> tuple[int, int]:
        return self.first // self.every, self.last // self.every


def fitted(sums: Moments, features: int, rank: int) -> dict[str, np.ndarray]:
    """Scaler per feature, and mean and leading directions of scaled windows.

    A feature without deviation is only shifted; a direction without variance
    is never used.
    """
    n, mean, products = sums
    variance = products.diagonal().reshape(features, -1) / n
    steps = mean.reshape(features, -1)
    centre = steps.mean(axis=1)
    spread = np.sqrt((variance + (steps - centre[:, None]) ** 2).mean(axis=1))
    spread[spread <= NO_DEVIATION * np.abs(centre)] = 0
    scale = np.repeat(np.where(spread == 0, 1, spread), steps.shape[1])
    values, vectors = np.linalg.eigh(products / n / np.outer(scale, scale))
    kept = np.flatnonzero(values > NO_VARIANCE * max(values[-1], NO_VARIANCE))[::-1][:rank]
    scaled = (mean - np.repeat(centre, steps.shape[1])) / scale
    return {"scaler_mean": centre, "scaler_std": spread, "mean": scaled, "components": vectors[:, kept].T}


def errors(vectors: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Squared distance of each window from what the model rebuilds of it."""
    steps = vectors.shape[1] // len(model["scaler_mean"])
    spread = np.where(model["scaler_std"] == 0, 1, model["scaler_std"])
    off = (vectors - np.repeat(model["scaler_mean"], steps)) / np.repeat(spread, steps) - model["mean"]
    directions = model["components"].reshape(-1, vectors.shape[1])
    return ((off - off @ directions.T @ directions) ** 2).sum(axis=1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), -1)


def _table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(),
             "timestamp": pa.timestamp("us", "UTC"), "array<double>": pa.list_(pa.float64())}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns, strict=True)})


def _interval_sums(windows: pa.Table) -> pa.Table:
    vectors, reaches = _matrix(windows.column("vector")), windows.column("reaches_next").to_numpy()
    symbol, interval = (windows.column(c)[0].as_py() for c in ("symbol", "interval"))
    parts = [(flag, moments(vectors[reaches == flag])) for flag in (False, True) if (reaches == flag).any()]
    return _table(SUMS, [(symbol, interval, flag, n, mean, products.ravel()) for flag, (n, mean, products) in parts])


def _fit_runs(cycle: Cycle):
    def fit(sums: pa.Table, runs: pa.Table) -> pa.Table:
        parts = []
        for row in sums.to_batches():
            size = row.column("mean").value_lengths()
            for i in range(row.num_rows):
                mean, products = (row.column(c)[i].values.to_numpy() for c in ("mean", "moments"))
                last = row.column("interval")[i].as_py() + row.column("reaches_next")[i].as_py()
                parts.append((row.column("interval")[i].as_py(), last, (row.column("n")[i].as_py(), mean, products.reshape(size[i].as_py(), -1))))
        rows = []
        for symbol, run in zip(runs.column("symbol").to_pylist(), runs.column("run").to_pylist(), strict=True):
            own = [part for first, last, part in parts if run - 1 - cycle.train_intervals <= first and last <= run - 2]
            if own:
                whole = merged(own)
                model = fitted(whole, len(MODEL_FEATURES), cycle.rank)
                rows.append((symbol, run, whole[0], *(model[c].ravel() for c in ("scaler_mean", "scaler_std", "mean", "components"))))
        return _table(MODELS, rows)

    return fit


def _score(windows: pa.Table, models: pa.Table) -> pa.Table:
    if not models.num_rows or not windows.num_rows:
        return _table(ERRORS, [])
    model = {c: _matrix(models.column(c))[0] for c in ("scaler_mean", "scaler_std", "mean", "components")}
    found = errors(_matrix(windows.column("vector")), model)
    symbol, run, version = (models.column(c)[0].as_py() for c in ("symbol", "run", "version"))
    return _table(ERRORS, [(symbol, run, version, at, e) for at, e in zip(windows.column("timestamp").to_pylist(), found, strict=True)])


def gates(metrics: DataFrame, cycle: Cycle) -> DataFrame:
    """Rows with an extreme RSI in both spans of every symbol and run.

    A row at the very time of the run belongs to its evaluation span.
    """
    first, last = cycle.runs
    millis = F.unix_millis("timestamp")
    counts = rsi_extremes(metrics).groupBy("symbol", cycle.interval(millis / 1000).alias("run")).agg(
        F.count("*").alias("n"), F.count_if(millis % (1000 * cycle.every) == 0).alias("at_start")
    )
    runs = F.sequence(F.lit(first - 1 - cycle.train_intervals).cast("long"), F.lit(last).cast("long"))
    grid = metrics.select("symbol").where("symbol IS NOT NULL").distinct().withColumn("run", F.explode(runs))
    in_order = Window.partitionBy("symbol").orderBy("run")
    return (
        grid.join(counts, ["symbol", "run"], "left")
        .fillna(0)
        .select(
            F.col("symbol").alias("symbol"),  # a column of its own, so that cogroups can tell both sides apart
            "run",
            F.sum("n").over(in_order.rowsBetween(-1 - cycle.train_intervals, -2)).alias("n_train_rows"),
            (F.lag("n").over(in_order) + F.col("at_start")).alias("n_eval_rows"),
        )
        .where(F.col("run") >= first)
    )


def replay(metrics: DataFrame, cycle: Cycle, path: str) -> DataFrame:
    """Retrain every symbol at every run and score what follows.

    Saves each version with its scaler in ``<path>/models``, numbered from 1 for
    each symbol, and the error of each scored window in ``<path>/errors``.
    Returns for each symbol and run the rows of both spans, whether a version was
    saved, the newest version then, and the number and mean error of the windows
    scored until the next run.  Rows without a symbol take no part.
    """
    spark = metrics.sparkSession
    # Intervals are cut at whole seconds, so a window's rows are all in a span
    # or its last one isn't.
    end = F.unix_seconds("window_start") + cycle.length - 1
    windows = materialize(
        model_windows(rsi_extremes(metrics.where("symbol IS NOT NULL")), cycle.length).select(
            F.col("symbol").alias("symbol"),
            cycle.interval(F.unix_seconds("window_start")).alias("interval"),
            cycle.interval(end).alias("run"),
            F.timestamp_millis(1000 * end + 999).alias("timestamp"),
            flatten().alias("vector"),
        )
    )
    gate = materialize(gates(metrics, cycle))
    sums = windows.withColumn("reaches_next", F.col("run") > F.col("interval")).groupBy("symbol", "interval")
    sums = sums.applyInArrow(_interval_sums, SUMS)
    batch = F.sequence(
        F.floor((F.col("interval") + 2) / RUNS_AT_ONCE), F.floor((F.col("interval") + 1 + cycle.train_intervals) / RUNS_AT_ONCE)
    )
    enough = (F.col("n_train_rows") >= cycle.min_train) & (F.col("n_eval_rows") >= cycle.min_eval)
    due = gate.where(enough).select("symbol", "run", F.floor(F.col("run") / RUNS_AT_ONCE).alias("batch"))
    models = (
        sums.withColumn("batch", F.explode(batch))
        .groupBy("symbol", "batch")
        .cogroup(due.groupBy("symbol", "batch"))
        .applyInArrow(_fit_runs(cycle), MODELS)
        .withColumn("version", F.row_number().over(Window.partitionBy("symbol").orderBy("run")).cast("long"))
        .withColumn("as_of", F.timestamp_seconds(F.col("run") * cycle.every))
    )
    models.write.mode("append").parquet(f"{path}/models")

    saved = spark.read.parquet(f"{path}/models")
    until_now = Window.partitionBy("symbol").orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    runs = gate.join(saved.select("symbol", "run", "version"), ["symbol", "run"], "left").withColumn(
        "trained", F.col("version").isNotNull()
    )
    runs = materialize(runs.withColumn("version", F.max("version").over(until_now)))
    newest = runs.select("symbol", "run", "version").join(saved.drop("run"), ["symbol", "version"])
    scored = windows.groupBy("symbol", "run").cogroup(newest.groupBy("symbol", "run")).applyInArrow(_score, ERRORS)
    scored.write.mode("append").parquet(f"{path}/errors")

    means = spark.read.schema(ERRORS).parquet(f"{path}/errors").groupBy("symbol", "run").agg(
        F.count("*").alias("n_scored"), F.avg("reconstruction_error").alias("error_mean")
    )
    as_of = F.timestamp_seconds(F.col("run") * cycle.every).alias("as_of")
    return runs.join(means, ["symbol", "run"], "left").select(
        "symbol", as_of, "n_train_rows", "n_eval_rows", "trained", "version", F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "error_mean"
    )
