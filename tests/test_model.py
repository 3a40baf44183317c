import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticksmith.operators import model as mdl

T = dt.datetime(2026, 11, 4, tzinfo=dt.timezone.utc)
FEATS = ["LOG_RTN", "SIMPLE_MOVING_AVERAGE", "EXPONENTIAL_MOVING_AVERAGE", "STANDARD_DEVIATION"]


def _rows(spark, seconds, rnd, dup_at=None, null_at=None):
    rows = []
    for s in seconds:
        vals = [rnd.gauss(0, 1) for _ in FEATS]
        if s == null_at:
            vals[0] = None
        rows.append(("S", T + dt.timedelta(seconds=s), *vals))
    if dup_at is not None:
        rows.append(("S", T + dt.timedelta(seconds=dup_at), *[9.0] * 4))
    rows.append(rows[0])  # an identical repeat counts once
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp, " + ", ".join(f"{f} double" for f in FEATS))


def _brute(seconds, length, bad):
    present = set(seconds)
    return sorted(s for s in present if all((s + i) in present and (s + i) not in bad for i in range(length)))


@pytest.mark.parametrize("chunk", [mdl.WINDOW_CHUNK_S, 7])
def test_model_windows_brute_force(spark, chunk):
    rnd = random.Random(1)
    seconds = list(range(0, 20)) + list(range(25, 31)) + list(range(40, 52))
    df = _rows(spark, seconds, rnd, dup_at=45, null_at=10)
    got = sorted(int(r["window_start"].timestamp() - T.timestamp())
                 for r in mdl.model_windows(df, 5, chunk=chunk).collect())
    assert got == _brute(seconds, 5, {45, 10})
    one = mdl.model_windows(df, 5, chunk=chunk).orderBy("window_start").first()
    assert len(one["timestamp"]) == 5 and one["timestamp"] == sorted(one["timestamp"])


def test_reconstructor_matches_numpy_and_flags_spike(spark):
    rnd = np.random.default_rng(0)
    length, rank = 3, 4
    base = rnd.normal(size=(200, 2))
    mix = rnd.normal(size=(2, 4 * length))
    x = base @ mix + 0.01 * rnd.normal(size=(200, 4 * length))
    rows = []
    for i, v in enumerate(x):
        per = {f: [float(a) for a in v[j * length:(j + 1) * length]] for j, f in enumerate(sorted(FEATS))}
        rows.append((i, *[per[f] for f in FEATS]))
    spike = [float(a) for a in (x[0] * 0 + 25.0)]
    per = {f: spike[j * length:(j + 1) * length] for j, f in enumerate(sorted(FEATS))}
    rows.append((999, *[per[f] for f in FEATS]))
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{f} array<double>" for f in FEATS))
    df = df.withColumn("window_start", F.timestamp_seconds("id")).withColumn("timestamp", F.array(F.col("id")))
    train = df.filter("id < 999")
    model = mdl.fit_reconstructor(train, length, rank)
    cov = np.cov(x.T, bias=True)
    vals = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert model["total_variance"] == pytest.approx(np.trace(cov), rel=1e-9)
    assert model["retained_variance"] == pytest.approx(vals[:rank].sum(), rel=1e-9)
    scored = mdl.reconstruction_error(mdl.score_windows(df, model, keys=["id"]))
    errs = {r["id"]: r["reconstruction_error"] for r in scored.collect()}
    assert max(errs, key=errs.get) == 999
    with pytest.raises(ValueError):
        mdl.fit_reconstructor(train, length, 4 * length)


def test_scaler_and_scaling(spark):
    df = spark.createDataFrame([([1.0, 3.0], [2.0, 2.0], [0.0, 4.0], [5.0, 5.0])],
                               ", ".join(f"{f} array<double>" for f in FEATS))
    scaler = mdl.scaler_values(mdl.fit_scaler(df))
    assert scaler["LOG_RTN"] == pytest.approx((2.0, 1.0))
    assert scaler["SIMPLE_MOVING_AVERAGE"][1] == 0
    out = mdl.apply_scaler(df, scaler).collect()[0]
    assert list(out["LOG_RTN"]) == pytest.approx([-1.0, 1.0])
    assert list(out["SIMPLE_MOVING_AVERAGE"]) == pytest.approx([0.0, 0.0])
