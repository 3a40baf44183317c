"""Drift of features against sorted lists."""

import datetime as dt
import random

import numpy as np
import pytest

from ticksmith.operators.drift import feature_drift
from ticksmith.operators.model_cycle import Cycle

START = 1_793_577_600  # 2026-11-02
CYCLE = Cycle(first=START + 60, last=START + 360, every=60, train_intervals=3)
FEATURES = ["a", "b"]


def check(spark, rows, tolerance):
    """rows: (symbol, seconds after START, a, b)."""
    timed = [(s, None if t is None else dt.datetime.fromtimestamp(START + t, dt.timezone.utc), a, b) for s, t, a, b in rows]
    table = spark.createDataFrame(timed, "symbol string, timestamp timestamp, a double, b double").repartition(4)
    found = {(r.symbol, int(r.as_of.timestamp()) - START, r.feature): r for r in feature_drift(table, CYCLE, FEATURES).collect()}
    expected = 0
    for symbol in {r[0] for r in rows} - {None}:
        for run in range(60, 361, 60):
            for k, feature in enumerate(FEATURES, 2):
                own = [(r[1], r[k]) for r in rows if r[0] == symbol and None not in (r[1], r[k]) and r[k] == r[k]]
                train = np.sort([v for t, v in own if run - 240 <= t < run - 60])
                live = np.sort([v for t, v in own if run <= t < run + 60])
                if not len(train) and not len(live):
                    continue
                expected += 1
                row = found[symbol, run, feature]
                assert (row.n_train, row.n_live) == (len(train), len(live))
                for values, quantiles in ((train, row.train_quantiles), (live, row.live_quantiles)):
                    if not len(values):
                        assert quantiles is None
                        continue
                    for i, q in enumerate(quantiles):
                        least, most = (np.searchsorted(values, q, side) / len(values) for side in ("left", "right"))
                        assert q in values and least - tolerance <= i / 10 <= most + tolerance
                    assert quantiles[0] == values[0] and quantiles[-1] == values[-1]
                if len(train) and len(live):
                    limits = np.r_[train, live]
                    shares = [np.searchsorted(v, limits, "right") / len(v) for v in (train, live)]
                    assert row.drift == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=0.005 + 2 * tolerance)
                else:
                    assert row.drift is None
    assert expected == len(found)


def test_small_spans_are_exact(spark):
    rng = random.Random(3)
    rows = [("EURUSD", t, rng.gauss(t / 100, 1), rng.choice((0.0, 0.0, 1.0, None))) for t in range(-200, 420) if t % 7]
    rows += [("USDJPY", 130.5, 1.0, float("nan")), ("USDJPY", 400, 2.0, None), (None, 70, 1.0, 1.0), ("CHFJPY", None, 1.0, 1.0)]
    check(spark, rows, 1e-9)


def test_long_spans_are_close(spark):
    rng = random.Random(4)
    check(spark, [("EURUSD", rng.randrange(0, 300), rng.gauss(0, 1), float(rng.randrange(3))) for _ in range(60_000)], 0.005)


def test_no_rows_have_no_drift(spark):
    check(spark, [(None, 1, 1.0, 1.0)], 0)
