import datetime as dt
import random

import numpy as np
import pytest

from ticksmith.operators import explore
from ticksmith.operators import signals as sig

T = dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)


def test_calibrate_threshold_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for sym, scale in [("A", 30), ("B", 300), ("C", 5)]:
        for i in range(400):
            rows.append((sym, T + dt.timedelta(seconds=i), rnd.expovariate(1 / scale)))
    rows.append(("A", T, None))
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, reconstruction_error double")
    got = {r["symbol"]: (r["threshold"], r["rate"]) for r in sig.calibrate_threshold(df).collect()}
    for sym in "ABC":
        errs = [e for s, _, e in rows if s == sym and e is not None]
        expect = None
        for t in range(0, 500, 2):
            pct = round(100 * sum(e >= t for e in errs) / len(errs), 1)
            if pct < 10:
                expect = (t, pct)
                break
        if expect is None:
            expect = (498, round(100 * sum(e >= 498 for e in errs) / len(errs), 1))
        assert got[sym] == (expect[0], pytest.approx(expect[1]))


def test_histogram_matches_numpy(spark):
    rnd = random.Random(5)
    vals = [round(rnd.gauss(0, 1), 3) for _ in range(500)] + [0.0, 0.0]
    df = spark.createDataFrame([("S", v) for v in vals], "symbol string, x double")
    h = explore.histogram(df, "symbol", "x", 100).orderBy("bin").collect()
    counts, edges = np.histogram(vals, bins=100)
    assert [r["count"] for r in h] == list(counts)
    assert [r["left"] for r in h] == pytest.approx(list(edges[:-1]))


def test_histogram_single_value_range(spark):
    df = spark.createDataFrame([("S", 2.0), ("S", 2.0)], "symbol string, x double")
    h = explore.histogram(df, "symbol", "x", 100).orderBy("bin").collect()
    assert len(h) == 100 and h[0]["left"] == pytest.approx(1.5) and h[-1]["right"] == pytest.approx(2.5)
    assert sum(r["count"] for r in h) == 2


def test_describe_matches_numpy(spark):
    rnd = random.Random(9)
    rows = [("S", rnd.uniform(0, 10), None) for _ in range(101)] + [("S", None, 1.0)]
    df = spark.createDataFrame(rows, "symbol string, a double, b double")
    out = {r["metric"]: r for r in explore.describe(df, ["a", "b"]).collect()}
    a = np.array([r[1] for r in rows if r[1] is not None])
    ra = out["a"]
    assert ra["count"] == 101 and ra["std"] == pytest.approx(a.std(ddof=1))
    assert [ra["p25"], ra["p50"], ra["p75"]] == pytest.approx(list(np.percentile(a, [25, 50, 75])))
    assert out["b"]["count"] == 1 and out["b"]["std"] is None


def test_tick_intervals_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(explore, "TICK_CHUNK_MS", 1000)
    secs = [0, 0.4, 0.4, 2.5, 7.0, 7.25]
    df = spark.createDataFrame([("S", T + dt.timedelta(seconds=s), 1.0) for s in secs],
                               "symbol string, timestamp timestamp, value double")
    h = explore.tick_intervals(df).collect()
    assert sum(r["count"] for r in h) == 5
    counts, _ = np.histogram([400, 0, 2100, 4500, 250], bins=100)
    assert [r["count"] for r in sorted(h, key=lambda r: r["bin"])] == list(counts)


def test_returns_distribution_shares(spark):
    vals = [1.0, 1.5, 1.25, 2.0, 2.0, 1.0, 3.0, 2.5, 2.75, 2.0, 1.0, 1.0, 1.5, 2.0, 1.0, 0.5]
    df = spark.createDataFrame([("S", T + dt.timedelta(seconds=i), v) for i, v in enumerate(vals)],
                               "symbol string, timestamp timestamp, value double")
    h = explore.returns_distribution(df).orderBy("bin").collect()
    rets = [0.0] + list(np.diff(vals))
    counts, _ = np.histogram(rets, bins=int(len(vals) / 7.5))
    assert [r["share"] for r in h] == pytest.approx(list(counts / len(vals)))
    assert sum(r["share"] for r in h) == pytest.approx(1.0)


def test_signal_timeline_price_window(spark):
    metrics = spark.createDataFrame(
        [("S", T + dt.timedelta(seconds=10), 1.0, 75.0), ("S", T + dt.timedelta(seconds=10), 1.0, 75.0)],
        "symbol string, timestamp timestamp, SIMPLE_MOVING_AVERAGE double, RELATIVE_STRENGTH_INDICATOR double",
    )
    prices = spark.createDataFrame(
        [("S", T + dt.timedelta(seconds=9.2), 5.0), ("S", T + dt.timedelta(seconds=9.9), 6.0),
         ("S", T + dt.timedelta(seconds=9.9), 7.0), ("S", T + dt.timedelta(seconds=10), 9.0)],
        "symbol string, timestamp timestamp, value double",
    )
    errors = spark.createDataFrame([("S", T + dt.timedelta(seconds=10), 80.0)],
                                   "symbol string, timestamp timestamp, reconstruction_error double")
    r = sig.signal_timeline(metrics, prices, errors).collect()
    assert len(r) == 1
    assert (r[0]["price"], r[0]["OVERVALUED"], r[0]["UNRELIABLE_RSI"]) == (7.0, 1, 1)
