"""Retraining at regular times against a loop over symbols and runs."""

import datetime as dt
import random

import numpy as np
import pytest
from ticksmith.operators import model_cycle as mc

START = 1_793_577_600  # 2026-11-02
FEATURES = ["EXPONENTIAL_MOVING_AVERAGE", "LOG_RTN", "SIMPLE_MOVING_AVERAGE", "STANDARD_DEVIATION"]
CYCLE = mc.Cycle(first=START + 60, last=START + 600, every=60, train_intervals=3, length=5, rank=3, min_train=40, min_eval=10)
SCHEMA = "symbol string, timestamp timestamp, RELATIVE_STRENGTH_INDICATOR double, " + ", ".join(f"{f} double" for f in FEATURES)


def metric_rows():
    rng = random.Random(8)
    rows = []
    for symbol, seconds in (("EURUSD", range(-200, 640)), ("USDJPY", range(150, 420)), ("NZDUSD", range(300, 330)), ("CHFJPY", range(0, 400))):
        price = 100.0
        for s in seconds:
            if symbol == "USDJPY" and s % 50 == 7:
                continue
            price += rng.gauss(0, 0.1)
            rsi = rng.choice((20.0, 80.0, 90.0)) if rng.random() < 0.97 else rng.choice((None, 50.0, 30.0))
            values = [price, rng.gauss(0, 1e-4), price - 1, abs(rng.gauss(0, 0.01))]
            if symbol == "CHFJPY":
                values = [1.1, 0.0, 1.1, 0.0]
            rows.append((symbol, s, rsi, *values))
    rows += [rows[5], rows[300], ("EURUSD", 211, 75.0, 1.0, 1.0, 1.0, 1.0), ("EURUSD", 333, 10.0, None, 1.0, 1.0, 1.0), (None, 3, 80.0, 1.0, 1.0, 1.0, 1.0)]
    return rows


def windows(rows, first, last):
    """Each window of five extreme seconds in [first, last): last second, values."""
    at = {}
    for row in set(rows):
        if first <= row[1] < last:
            at.setdefault(row[1], []).append(row[3:])
    runs = ([at.get(s + i, []) for i in range(5)] for s in range(first, last))
    good = [(s + 4, run) for s, run in zip(range(first, last), runs) if all(len(x) == 1 and None not in x[0] for x in run)]
    return [(s, np.float32([x[0] for x in run]).astype(float)) for s, run in good]


def plain_cycle(rows):
    out = {}
    for symbol in {r[0] for r in rows} - {None}:
        extreme = [r for r in rows if r[0] == symbol and r[2] is not None and (r[2] > 70 or r[2] < 30)]
        version, model = None, None
        for t in range(60, 601, 60):
            n_train = sum(t - 240 <= r[1] < t - 60 for r in extreme)
            n_eval = sum(t - 60 <= r[1] <= t for r in extreme)
            train = [w for _, w in windows(extreme, t - 240, t - 60)]
            trained = n_train >= 40 and n_eval >= 10 and bool(train)
            if trained:
                x = np.stack(train)
                mean, std = x.mean(axis=(0, 1)), x.reshape(-1, 4).std(axis=0)
                std = np.where(std < 1e-12, 1, std)
                flat = ((x - mean) / std).reshape(len(x), -1)
                _, size, directions = np.linalg.svd(flat - flat.mean(axis=0), full_matrices=False)
                model = mean, std, flat.mean(axis=0), directions[:3][size[:3] > 1e-6 * max(size[0], 1e-6)]
                version = (version or 0) + 1
            errors = []
            for last, w in windows(extreme, t - 100, t + 60):
                if model and last >= t:
                    off = ((w - model[0]) / model[1]).ravel() - model[2]
                    errors.append(((off - off @ model[3].T @ model[3]) ** 2).sum())
            mean_error = sum(errors) / len(errors) if errors else None
            out[symbol, START + t] = (n_train, n_eval, trained, version, len(errors), mean_error)
    return out


def test_runs_equal_those_of_a_loop(spark, tmp_path):
    rows = metric_rows()
    wanted = plain_cycle(rows)
    stored = [(r[0], dt.datetime.fromtimestamp(START + r[1], dt.timezone.utc), *r[2:]) for r in rows]
    metrics = spark.createDataFrame(stored, SCHEMA).repartition(4)
    found = {(r[0], int(r[1].timestamp())): tuple(r[2:]) for r in mc.replay(metrics, CYCLE, str(tmp_path)).collect()}
    assert {k: v[:5] for k, v in found.items()} == {k: v[:5] for k, v in wanted.items()}
    for key, value in wanted.items():
        assert found[key][5] == (None if value[5] is None else pytest.approx(value[5], rel=1e-6, abs=1e-6))
    assert {v[3] for v in wanted.values()} > {None, 1, 5}
    saved = spark.read.parquet(f"{tmp_path}/models")
    assert saved.count() == sum(v[2] for v in wanted.values())
    assert spark.read.parquet(f"{tmp_path}/errors").count() == sum(v[4] for v in wanted.values())


def test_no_metrics_give_no_runs(spark, tmp_path):
    assert mc.replay(spark.createDataFrame([], SCHEMA), CYCLE, str(tmp_path)).count() == 0
