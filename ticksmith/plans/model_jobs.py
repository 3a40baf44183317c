"""Jobs of the anomaly model: windows, statistics, scaling, fitting, scoring,
evaluation and retraining."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.functions.names import MODEL_FEATURES
from ticksmith.functions.timeutil import to_millis
from ticksmith.operators import model as mdl
from ticksmith.operators.drift import feature_drift as drift_of_features
from ticksmith.operators.model_cycle import Cycle, replay
from ticksmith.operators import signals as sig
from ticksmith.session import materialize, new_work_dir, use_utc
from ticksmith.sources.tables import load

AS_OF = "2026-11-05T00:00:00Z"
SYMBOL = "EURUSD"
L = 30
RANK = 16
STAT_FEATURES = mdl.OUTPUT_FEATURES + [mdl.TIME_FEATURE]


def model_root(spark: SparkSession, data_dir: str) -> str:
    """The folder of saved models, scalers and reports of one data folder,
    where no other is named.  It lies in the warehouse, so later sessions find
    it again."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/anomaly_models/{source}"


def _append(df: DataFrame, symbol: str, path: str) -> None:
    """Append one run's rows for a symbol to a table that keeps all runs."""
    run = (F.lit(symbol).alias("symbol"), F.current_timestamp().alias("created_at"))
    df.select(*run, "*").write.mode("append").parquet(path)


def _metrics(spark, data_dir):
    use_utc(spark)
    return load(spark, data_dir, "metric_history")


def model_windows(spark: SparkSession, data_dir: str, length: int = L) -> DataFrame:
    """Windows of L consecutive RSI-extreme seconds of every symbol."""
    rows = sig.rsi_extremes(_metrics(spark, data_dir))
    return mdl.model_windows(rows, length, keys=("symbol",))


def split_windows(metrics: DataFrame, symbol: str, as_of, length: int) -> DataFrame:
    """Windows of one symbol formed inside each split only."""
    rows = sig.train_eval_split(metrics.filter(F.col("symbol") == symbol), as_of)
    rows = sig.rsi_extremes(rows).drop("symbol")
    return mdl.model_windows(rows, length, keys=("split",))


def window_examples(spark: SparkSession, data_dir: str, symbol=SYMBOL, as_of=AS_OF, length: int = L,
                    output_path: str | None = None) -> DataFrame:
    """Training examples per split for one symbol, written to a folder for
    each split in ``output_path`` (by default a new folder)."""
    windows = split_windows(_metrics(spark, data_dir), symbol, as_of, length)
    path = output_path or new_work_dir(spark, "examples")
    windows.write.partitionBy("split").parquet(path)
    return spark.read.schema(windows.schema).parquet(path).select(*windows.columns)


def sequence_examples(spark: SparkSession, data_dir: str, symbol=SYMBOL, as_of=AS_OF, length: int = L,
                      output_path: str | None = None) -> DataFrame:
    """Training examples for sequence models: each feature is a series of
    steps, each a list of one value.  Written to a folder for each split in
    ``output_path`` (by default a new folder) and read back."""
    windows = split_windows(_metrics(spark, data_dir), symbol, as_of, length)
    series = windows.select("split", "window_start", *[F.transform(f, lambda step: F.array(step)).alias(f) for f in [mdl.TIME_FEATURE, *mdl.OUTPUT_FEATURES]])
    path = output_path or new_work_dir(spark, "sequence-examples")
    series.write.partitionBy("split").parquet(path)
    return spark.read.schema(series.schema).parquet(path).select(*series.columns)


def feature_stats(spark: SparkSession, data_dir: str, symbol=SYMBOL, as_of=AS_OF, length: int = L) -> DataFrame:
    """Statistics per split and feature of the training examples."""
    return mdl.feature_stats(window_examples(spark, data_dir, symbol, as_of, length), STAT_FEATURES).drop("quantiles")


def _schema(windows: DataFrame) -> DataFrame:
    stats = mdl.feature_stats(windows, STAT_FEATURES)
    return mdl.infer_schema(stats.filter(F.col("split") == "train"), mdl.feature_kinds(windows, STAT_FEATURES))


def infer_feature_schema(spark: SparkSession, data_dir: str, symbol=SYMBOL, as_of=AS_OF, length: int = L) -> DataFrame:
    """Type, presence and shape of each feature from train statistics."""
    return _schema(window_examples(spark, data_dir, symbol, as_of, length))


def validate_features(spark: SparkSession, data_dir: str, symbol=SYMBOL, as_of=AS_OF, length: int = L,
                      model_path: str | None = None) -> DataFrame:
    """Feature problems of each split against the inferred schema, appended to
    the ``validation`` table beside the models."""
    w = window_examples(spark, data_dir, symbol, as_of, length)
    stats = mdl.feature_stats(w, STAT_FEATURES)
    schema = mdl.infer_schema(stats.filter(F.col("split") == "train"), mdl.feature_kinds(w, STAT_FEATURES))
    report = materialize(mdl.validate_features(stats, schema, mdl.feature_kinds(w, STAT_FEATURES)))
    _append(report, symbol, f"{model_path or model_root(spark, data_dir)}/validation")
    return report


def _scaled(metrics, symbol, as_of, length):
    # Scaling, fitting and scoring all read the windows.
    w = materialize(split_windows(metrics, symbol, as_of, length))
    scaler_df = materialize(mdl.fit_scaler(w.filter(F.col("split") == "train")))
    scaler = mdl.scaler_values(scaler_df)
    if any(f not in scaler for f in MODEL_FEATURES):
        # no train windows: nothing to scale with
        return w, scaler_df, scaler, w.limit(0)
    return w, scaler_df, scaler, mdl.apply_scaler(w, scaler)


def zscore(spark: SparkSession, data_dir: str, symbol=SYMBOL, as_of=AS_OF, length: int = L,
           output_path: str | None = None) -> DataFrame:
    """Windows of both splits scaled by the train scaler, which is saved per
    feature in ``output_path`` (by default a new folder)."""
    _, scaler_df, _, scaled = _scaled(_metrics(spark, data_dir), symbol, as_of, length)
    _append(scaler_df, symbol, output_path or new_work_dir(spark, "scaler"))
    return scaled.select("split", "window_start", *mdl.OUTPUT_FEATURES)


def scaler_table(spark: SparkSession, data_dir: str, symbol=SYMBOL, as_of=AS_OF, length: int = L) -> DataFrame:
    """The fitted scaler: mean and deviation per feature."""
    _, scaler_df, _, _ = _scaled(_metrics(spark, data_dir), symbol, as_of, length)
    return scaler_df


def _fit(metrics, symbol, as_of, length, rank):
    w, scaler_df, scaler, scaled = _scaled(metrics, symbol, as_of, length)
    if any(f not in scaler for f in MODEL_FEATURES):
        return w, scaler_df, scaled, None
    model = mdl.fit_reconstructor(scaled.filter(F.col("split") == "train"), length, rank)
    return w, scaler_df, scaled, model


def fit_reconstructor(spark: SparkSession, data_dir: str, symbol=SYMBOL, as_of=AS_OF, length: int = L,
                      rank: int = RANK, model_path: str | None = None) -> DataFrame:
    """Fit the linear reconstructor on one symbol's train windows, save its
    weights with a version and report its size and variance.

    These fits pass no gate, so they are kept apart from retrained models."""
    _, scaler_df, _, model = _fit(_metrics(spark, data_dir), symbol, as_of, length, rank)
    schema = "symbol string, n_windows long, rank int, total_variance double, retained_variance double"
    if model is None:
        return spark.createDataFrame([], schema)
    path = model_path or f"{model_root(spark, data_dir)}/fits"
    version = mdl.save_model(spark, model, symbol, f"{path}/models")
    mdl.save_scaler(scaler_df, symbol, version, f"{path}/scalers")
    return spark.createDataFrame(
        [(symbol, model["n_windows"], rank, model["total_variance"], model["retained_variance"])], schema
    )


def _scored(spark, data_dir, symbol, as_of, length, rank):
    _, _, scaled, model = _fit(_metrics(spark, data_dir), symbol, as_of, length, rank)
    if model is None:
        return None
    return mdl.score_windows(scaled, model, keys=["split"])


def score_windows(spark: SparkSession, data_dir: str, symbol=SYMBOL, as_of=AS_OF, length: int = L,
                  rank: int = RANK) -> DataFrame:
    """Scaled and rebuilt vectors of every window of both splits."""
    s = _scored(spark, data_dir, symbol, as_of, length, rank)
    if s is None:
        return spark.createDataFrame(
            [], "split string, window_start timestamp, ts timestamp, scaled array<float>, rebuilt array<float>"
        )
    return s


def reconstruction_error(spark: SparkSession, data_dir: str, symbol=SYMBOL, as_of=AS_OF, length: int = L,
                         rank: int = RANK) -> DataFrame:
    """Reconstruction error of every window of both splits."""
    s = score_windows(spark, data_dir, symbol, as_of, length, rank)
    return mdl.reconstruction_error(s).select("split", "window_start", "reconstruction_error")


def evaluate_model(spark: SparkSession, data_dir: str, symbol=SYMBOL, as_of=AS_OF,
                   lengths=(5, 10, 30, 60), rank: int = RANK) -> DataFrame:
    """Mean reconstruction error per split for each window length."""
    schema = "L int, split string, n_windows long, mean_error double"
    out = spark.createDataFrame([], schema)
    metrics = _metrics(spark, data_dir)
    for length in lengths:
        _, _, scaled, model = _fit(metrics, symbol, as_of, length, rank)
        if model is None:
            continue
        err = mdl.reconstruction_error(mdl.score_windows(scaled, model, keys=["split"]))
        per = err.groupBy("split").agg(
            F.count(F.lit(1)).alias("n_windows"), F.avg("reconstruction_error").alias("mean_error")
        )
        out = out.unionByName(per.select(F.lit(length).alias("L"), "split", "n_windows", "mean_error"))
    return out


def retrain(spark: SparkSession, data_dir: str, symbol=SYMBOL, as_of=AS_OF, length: int = L, rank: int = RANK,
            min_train: int = 500, min_eval: int = 100, model_path: str | None = None) -> DataFrame:
    """Retraining job for one symbol: gate on row counts, build windows,
    profile and validate features, fit scaler and model, save both as a new
    version and report errors per split."""
    metrics = _metrics(spark, data_dir)
    gate = sig.enough_rows(metrics.filter(F.col("symbol") == symbol), as_of, min_train, min_eval).collect()
    n_train_rows = gate[0]["n_train"] if gate else 0
    n_eval_rows = gate[0]["n_eval"] if gate else 0
    allowed = bool(gate and gate[0]["allowed"])
    schema = (
        "symbol string, trained boolean, n_train_rows long, n_eval_rows long, n_train_windows long, "
        "n_eval_windows long, train_error_mean double, eval_error_mean double"
    )
    if not allowed:
        return spark.createDataFrame([(symbol, False, n_train_rows, n_eval_rows, None, None, None, None)], schema)
    path = model_path or model_root(spark, data_dir)
    w, scaler_df, scaled, model = _fit(metrics, symbol, as_of, length, rank)
    stats = mdl.feature_stats(w, STAT_FEATURES)
    _append(stats, symbol, f"{path}/feature_stats")
    kinds = mdl.feature_kinds(w, STAT_FEATURES)
    schema_df = mdl.infer_schema(stats.filter(F.col("split") == "train"), kinds)
    _append(schema_df, symbol, f"{path}/feature_schema")
    _append(mdl.validate_features(stats, schema_df, kinds), symbol, f"{path}/validation")
    if model is None:
        return spark.createDataFrame([(symbol, False, n_train_rows, n_eval_rows, 0, None, None, None)], schema)
    version = mdl.save_model(spark, model, symbol, f"{path}/models")
    mdl.save_scaler(scaler_df, symbol, version, f"{path}/scalers")
    err = mdl.reconstruction_error(mdl.score_windows(scaled, model, keys=["split"]))
    per = {r["split"]: r for r in err.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg("reconstruction_error").alias("m")).collect()}
    tr, ev = per.get("train"), per.get("eval")
    return spark.createDataFrame([(
        symbol, True, n_train_rows, n_eval_rows,
        tr["n"] if tr else 0, ev["n"] if ev else 0,
        tr["m"] if tr else None, ev["m"] if ev else None,
    )], schema)


def model_cycle(spark: SparkSession, data_dir: str, first="2026-11-02T02:00:00Z", last="2026-11-04T22:00:00Z",
                output_path: str | None = None) -> DataFrame:
    """Retrain every symbol's model every two hours and score the next two
    hours with its newest version.  Models and errors are saved in
    ``output_path`` (by default a new folder)."""
    cycle = Cycle(to_millis(first) // 1000, to_millis(last) // 1000, length=L, rank=RANK)
    return replay(_metrics(spark, data_dir), cycle, output_path or new_work_dir(spark, "model-cycle"))


def feature_drift(spark: SparkSession, data_dir: str, first="2026-11-02T02:00:00Z", last="2026-11-04T22:00:00Z") -> DataFrame:
    """How far every symbol's market has moved from what its model learned, at
    each retraining: the model's features in the training span against the two
    hours scored next, over the rows with an extreme RSI that models see."""
    rows = sig.rsi_extremes(_metrics(spark, data_dir)).dropDuplicates()
    return drift_of_features(rows, Cycle(to_millis(first) // 1000, to_millis(last) // 1000))
