"""Anomaly model: fixed-length windows of RSI-extreme metric rows, z-score
scaling, a linear reconstructor and reconstruction errors.

Windows are ``[s, s + L)`` for every whole second ``s`` of a series; a kept
window holds exactly L rows in L distinct consecutive seconds and no null
feature.  They are found with one forward range frame over (series, time
chunk) partitions, so a hot symbol is spread over many tasks.

The reconstructor is the best rank-r affine approximation of the scaled,
flattened train windows: their mean plus the projection onto the r leading
principal directions (covariance with divisor n).  The covariance is summed
per partition with numpy and added up in groups of partitions; only a few
4L x 4L sums reach the driver, where the whole is decomposed.  Scoring broadcasts the fitted
weights (4L x r values) to the executors.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.functions.moments import Moments, merged, moments
from ticksmith.functions.names import MODEL_FEATURES
from ticksmith.operators.frames import chunk_rows, home_only

# Seconds per time chunk when forming windows.
WINDOW_CHUNK_S = 1 << 15
TIME_FEATURE = "timestamp"
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
SKETCH_SIZE = 10_000
# Variances below this part of the largest are rounding.
NO_VARIANCE = 1e-12
OUTPUT_FEATURES = ["LOG_RTN", "SIMPLE_MOVING_AVERAGE", "EXPONENTIAL_MOVING_AVERAGE", "STANDARD_DEVIATION"]


def model_windows(
    rows: DataFrame,
    length: int,
    keys: Sequence[str] = ("symbol",),
    features: Sequence[str] = OUTPUT_FEATURES,
    chunk: int = WINDOW_CHUNK_S,
) -> DataFrame:
    """Windows of ``length`` consecutive seconds holding exactly one row per
    second and no null feature.  Identical repeated rows count once.

    Output: keys, window_start, timestamp (epoch seconds) and one FLOAT list
    per feature, all in time order.
    """
    keys = list(keys)
    r = rows.dropDuplicates().withColumn("_sec", F.floor(F.unix_millis("timestamp") / 1000).cast("long"))
    per_sec = Window.partitionBy(*keys, "_sec")
    r = r.withColumn("_dup", F.when(F.count(F.lit(1)).over(per_sec) > 1, 1).otherwise(0))
    null_any = F.lit(False)
    for f in features:
        null_any = null_any | F.col(f).isNull()
    r = r.withColumn("_null", F.when(null_any, 1).otherwise(0))
    r = chunk_rows(r, "_sec", before=0, after=length - 1, chunk=chunk)
    w = Window.partitionBy(*keys, "_part").orderBy("_sec").rangeBetween(0, length - 1)
    item = F.struct("_sec", *[F.col(f).cast("float").alias(f) for f in features])
    r = r.select(
        *keys, "_sec", "_home", "_part",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.sum("_dup").over(w).alias("_dups"),
        F.sum("_null").over(w).alias("_nulls"),
        F.collect_list(item).over(w).alias("_items"),
    )
    r = home_only(r).filter((F.col("_n") == length) & (F.col("_dups") == 0) & (F.col("_nulls") == 0))
    return r.select(
        *keys,
        F.timestamp_seconds("_sec").alias("window_start"),
        F.transform("_items", lambda x: x["_sec"]).alias(TIME_FEATURE),
        *[F.transform("_items", _getter(f)).alias(f) for f in features],
    )


def _getter(name: str):
    return lambda x: x[name]


def feature_kinds(windows: DataFrame, features: Sequence[str]) -> dict[str, str]:
    """'FLOAT' or 'INT' per list feature, from the window schema."""
    kinds = {}
    for f in features:
        et = windows.schema[f].dataType.elementType
        kinds[f] = "INT" if isinstance(et, (T.LongType, T.IntegerType)) else "FLOAT"
    return kinds


def feature_stats(windows: DataFrame, features: Sequence[str], split: str = "split") -> DataFrame:
    """Per split and feature over all list elements: n_examples, n_missing,
    mean, population std, min, max, the range of list lengths, and the
    ``QUANTILES`` by a sketch: each has a rank that is off by at most one in
    ``SKETCH_SIZE`` values."""
    entries = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("array<double>").alias("values")) for f in features
    ]))
    per = windows.select(split, entries.alias("_e")).select(split, "_e.feature", "_e.values")
    lengths = per.groupBy(split, "feature").agg(
        F.count("values").alias("n_examples"),
        F.count_if(F.col("values").isNull()).alias("n_missing"),
        F.min(F.size("values")).cast("long").alias("min_len"),
        F.max(F.size("values")).cast("long").alias("max_len"),
    )
    elems = per.select(split, "feature", F.explode("values").alias("x")).groupBy(split, "feature").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.percentile_approx("x", QUANTILES, SKETCH_SIZE).alias("quantiles"),
    )
    out = lengths.join(elems, [split, "feature"], "left")
    return out.select(split, "feature", "n_examples", "n_missing", "mean", "std", "min", "max", "min_len", "max_len", "quantiles")


def infer_schema(train_stats: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Type, presence and fixed shape of each feature from train statistics."""
    kind = F.lit(None).cast("string")
    for f, k in kinds.items():
        kind = F.when(F.col("feature") == f, F.lit(k)).otherwise(kind)
    return train_stats.select(
        "feature",
        kind.alias("type"),
        (F.col("n_missing") == 0).alias("required"),
        F.when(F.col("min_len") == F.col("max_len"), F.array(F.col("min_len"))).alias("shape"),
    )


def validate_features(stats: DataFrame, schema: DataFrame, kinds: dict[str, str],
                      splits: Sequence[str] = ("train", "eval")) -> DataFrame:
    """Problems per split and feature: missing, extra, type or shape.  Only
    splits that have examples are checked."""
    kind = F.lit(None).cast("string")
    for f, k in kinds.items():
        kind = F.when(F.col("feature") == f, F.lit(k)).otherwise(kind)
    have = stats.select("split", "feature", kind.alias("_type"), "n_missing", "n_examples", "min_len", "max_len")
    want = schema.withColumn("split", F.explode(F.array(*[F.lit(x) for x in splits])))
    want = want.join(stats.select("split").distinct(), "split", "left_semi")
    j = want.join(have, ["split", "feature"], "full_outer")
    problems = F.array(
        F.when(F.col("required") & (F.col("n_examples").isNull() | (F.col("n_missing") > 0)), F.lit("missing")),
        F.when(F.col("type").isNull() & F.col("_type").isNotNull(), F.lit("extra")),
        F.when(F.col("type").isNotNull() & F.col("_type").isNotNull() & (F.col("type") != F.col("_type")), F.lit("type")),
        F.when(
            F.col("shape").isNotNull() & F.col("min_len").isNotNull()
            & ((F.col("min_len") != F.col("shape")[0]) | (F.col("max_len") != F.col("shape")[0])),
            F.lit("shape"),
        ),
    )
    return j.select("split", "feature", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))


def fit_scaler(train_windows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Mean and population deviation of every element of every train window
    (a row inside several windows counts once per window)."""
    entries = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("array<double>").alias("v")) for f in features
    ]))
    e = train_windows.select(entries.alias("_e")).select("_e.feature", F.explode("_e.v").alias("x"))
    return e.groupBy("feature").agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"))


def scaler_values(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    """The fitted scaler, one row per feature, as a small driver-side dict."""
    return {r["feature"]: (r["mean"], r["std"]) for r in scaler.collect()}


def apply_scaler(windows: DataFrame, scaler: dict[str, tuple[float, float]],
                 features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """(x - mean) / std per element, or x - mean where std is 0; a window
    lacking a feature fails the job."""
    out = windows
    for f in features:
        if f not in scaler:
            raise ValueError(f"scaler has no feature {f}")
        mean, std = scaler[f]
        mean = float(mean or 0.0)
        std = float(std or 0.0)

        scaled = F.transform(F.col(f), _scale_fn(mean, std))
        out = out.withColumn(f, F.when(F.col(f).isNull(), F.raise_error(F.lit(f"window lacks feature {f}"))).otherwise(scaled))
    return out


def _scale_fn(mean: float, std: float):
    def scale(x):
        d = x.cast("double") - F.lit(mean)
        return (d / F.lit(std) if std != 0 else d).cast("float")

    return scale


def flatten(features: Sequence[str] = MODEL_FEATURES):
    """Feature-major vector: features in name order, then time."""
    return F.concat(*[F.col(f) for f in sorted(features)])


MOMENTS = "n long, mean array<double>, products array<double>"


def _moments_row(sums: Moments) -> pa.RecordBatch:
    n, mean, products = sums
    return pa.RecordBatch.from_pydict({"n": [n], "mean": [mean], "products": [products.ravel()]})


def _sum_vectors(batches):
    """The moments of a partition's vectors, if it has any."""
    total = None
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            own = moments(vectors)
            total = merged([total, own]) if total else own
    if total:
        yield _moments_row(total)


def _sum_moments(batches):
    total = None
    for batch in batches:
        for n, mean, products in zip(*batch.columns, strict=True):
            mean, products = mean.values.to_numpy(), products.values.to_numpy()
            own = n.as_py(), mean, products.reshape(len(mean), -1)
            total = merged([total, own]) if total else own
    if total:
        yield _moments_row(total)


def vector_moments(vectors: DataFrame) -> Moments | None:
    """Count, mean and co-moments of the vectors ``v``, in one job.

    They are summed within each partition, and then in about as many groups as
    each holds partitions, so the driver adds up few of them.
    """
    groups = max(1, math.isqrt(vectors.sparkSession.sparkContext.defaultParallelism))
    parts = vectors.select("v").mapInArrow(_sum_vectors, MOMENTS).repartition(groups).mapInArrow(_sum_moments, MOMENTS).collect()
    own = [(r["n"], np.array(r["mean"]), np.array(r["products"]).reshape(len(r["mean"]), -1)) for r in parts]
    return merged(own) if own else None


def fit_reconstructor(scaled_train: DataFrame, length: int, rank: int = 16,
                      features: Sequence[str] = MODEL_FEATURES) -> dict | None:
    """Fit the rank-r affine reconstructor; None when there are no windows.

    Returns mean (dim), components (dim x rank), eigenvalues, n_windows,
    total_variance and retained_variance.
    """
    dim = len(features) * length
    if rank >= dim:
        raise ValueError(f"rank {rank} must be below the window size {dim}")
    vecs = scaled_train.select(flatten(features).cast("array<double>").alias("v"))
    sums = vector_moments(vecs)
    if sums is None:
        return None
    n, mean, products = sums
    cov = products / n
    vals, vecs_ = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs_ = vals[order], vecs_[:, order]
    return {
        "mean": mean,
        # Directions without variance are arbitrary, so none is used.
        "components": vecs_[:, :rank][:, vals[:rank] > NO_VARIANCE * max(vals[0], NO_VARIANCE)],
        "eigenvalues": vals,
        "n_windows": n,
        "rank": rank,
        "length": length,
        "total_variance": float(np.trace(cov)),
        "retained_variance": float(vals[:rank].sum()),
    }


def score_windows(scaled: DataFrame, model: dict, keys: Sequence[str],
                  features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Scaled and rebuilt vectors of each window (both of length 4L, checked),
    stamped at the window end - 1 ms."""
    dim = len(features) * model["length"]
    mean = np.asarray(model["mean"], dtype=np.float64)
    comp = np.asarray(model["components"], dtype=np.float64)
    proj = comp @ comp.T
    keys = list(keys)
    base = scaled.select(*keys, "window_start", F.col(TIME_FEATURE), flatten(features).alias("scaled"))
    base = base.withColumn(
        "scaled",
        F.when(F.size("scaled") != dim, F.raise_error(F.lit(f"scaled window is not of length {dim}"))).otherwise(F.col("scaled")),
    )
    in_schema = base.schema
    out_schema = T.StructType(
        [f for f in in_schema.fields if f.name != TIME_FEATURE] + [T.StructField("rebuilt", T.ArrayType(T.FloatType()))]
    )

    def rebuild(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["scaled"].to_numpy()).astype(np.float64)
            y = mean + (x - mean) @ proj
            out = pdf.drop(columns=[TIME_FEATURE])
            out["rebuilt"] = list(y.astype(np.float32))
            yield out

    scored = base.mapInPandas(rebuild, out_schema)
    scored = scored.withColumn(
        "rebuilt",
        F.when(F.size("rebuilt") != dim, F.raise_error(F.lit(f"rebuilt window is not of length {dim}"))).otherwise(F.col("rebuilt")),
    )
    last_sec = F.unix_millis("window_start") + F.lit((model["length"] - 1) * 1000 + 999)
    return scored.withColumn("ts", F.timestamp_millis(last_sec)).select(*keys, "window_start", "ts", "scaled", "rebuilt")


def reconstruction_error(scored: DataFrame) -> DataFrame:
    """Sum over all positions of (scaled - rebuilt)^2."""
    sq = F.zip_with("scaled", "rebuilt", lambda a, b: F.pow(a.cast("double") - b.cast("double"), 2))
    return scored.withColumn("reconstruction_error", F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def model_table(spark: SparkSession, model: dict, symbol: str, version: int) -> DataFrame:
    """One-row table of fitted weights with their version."""
    row = {
        "symbol": symbol,
        "version": version,
        "created_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
        "length": model["length"],
        "rank": model["rank"],
        "n_windows": model["n_windows"],
        "total_variance": model["total_variance"],
        "retained_variance": model["retained_variance"],
        "mean": [float(x) for x in model["mean"]],
        "components": [[float(x) for x in r] for r in np.asarray(model["components"])],
    }
    schema = (
        "symbol string, version int, created_at timestamp_ntz, length int, rank int, n_windows long, "
        "total_variance double, retained_variance double, mean array<double>, components array<array<double>>"
    )
    return spark.createDataFrame([row], schema)


def next_version(spark: SparkSession, path: str, symbol: str) -> int:
    try:
        existing = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 1
    v = existing.filter(F.col("symbol") == symbol).agg(F.max("version")).collect()[0][0]
    return int(v or 0) + 1


def save_model(spark: SparkSession, model: dict, symbol: str, path: str) -> int:
    """Append the model as a new version for the symbol; returns the version."""
    version = next_version(spark, path, symbol)
    model_table(spark, model, symbol, version).write.mode("append").parquet(path)
    return version


def save_scaler(scaler: DataFrame, symbol: str, version: int, path: str) -> None:
    scaler.select(F.lit(symbol).alias("symbol"), F.lit(version).alias("version"), "feature", "mean", "std").write.mode(
        "append"
    ).parquet(path)


def load_latest(spark: SparkSession, model_path: str, scaler_path: str, symbol: str) -> tuple[dict, dict]:
    """Newest saved model and its scaler for the symbol."""
    models = spark.read.parquet(model_path).filter(F.col("symbol") == symbol)
    row = models.orderBy(F.col("version").desc()).limit(1).collect()
    if not row:
        raise ValueError(f"no saved model for {symbol}")
    r = row[0]
    model = {
        "mean": np.asarray(r["mean"]), "components": np.asarray(r["components"]),
        "length": r["length"], "rank": r["rank"], "n_windows": r["n_windows"],
        "total_variance": r["total_variance"], "retained_variance": r["retained_variance"],
    }
    sc = spark.read.parquet(scaler_path).filter((F.col("symbol") == symbol) & (F.col("version") == r["version"]))
    return model, scaler_values(sc)
