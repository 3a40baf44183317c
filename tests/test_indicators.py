import math
import random

import numpy as np
import pandas as pd
import pytest

from ticksmith.functions import frame_kernel
from ticksmith.operators.bars import bars
from ticksmith.operators.indicators import trailing_indicators
from tests.helpers import numeric_points, series

STEP, SPAN = 5000, 15000


def _third(spark, values, ticks=1):
    b = bars(series(spark, values, 5, ticks_per_bar=ticks), STEP)
    out = trailing_indicators(b, STEP, SPAN, alpha=0.5, factor=2.0).orderBy("window_start").collect()
    return out


@pytest.mark.parametrize(
    "values, sma, ema, sd, upper, bottom",
    [
        ([1, 3, 8], 4, 5.571, 2.9439202888, 9.8878405776, -1.8878405776),
        ([16, 12, 8], 12, 10.286, 3.2659863237, 18.5319726474, 5.4680273526),
        ([12, 12, 12], 12, 12, 0, 12, 12),
    ],
)
def test_moving_averages_and_bands(spark, values, sma, ema, sd, upper, bottom):
    ticks = 2 if values == [1, 3, 8] else 1
    r = _third(spark, values, ticks)[2]
    assert r["SIMPLE_MOVING_AVERAGE"] == pytest.approx(sma, abs=1e-9)
    assert round(r["EXPONENTIAL_MOVING_AVERAGE"], 3) == pytest.approx(ema, abs=1e-9)
    assert r["STANDARD_DEVIATION"] == pytest.approx(sd, abs=1e-9)
    assert r["BB_UPPER_BAND_SMA"] == pytest.approx(upper, abs=1e-9)
    assert r["BB_BOTTOM_BAND_SMA"] == pytest.approx(bottom, abs=1e-9)
    assert r["SUM_MOVEMENT_COUNT"] == 3


@pytest.mark.parametrize(
    "values, expect",
    [([1, 3, 8], [0, 1.0987, 0.9809]), ([16, 12, 8], [0, -0.2876, -0.4054]), ([12, 12, 12], [0, 0, 0]), ([12, 0, 12], [0, 0, 0])],
)
def test_log_return(spark, values, expect):
    got = [math.ceil(r["LOG_RTN"] * 1e4) / 1e4 for r in _third(spark, values)]
    assert got == pytest.approx(expect, abs=1e-12)


@pytest.mark.parametrize("values, rs, rsi", [([1, 4, 7], 0, 100), ([0, 12, 6], 2, 66.66666666666667), ([7, 4, 1], 100, 0)])
def test_rsi(spark, values, rs, rsi):
    r = _third(spark, values)[2]
    assert r["RELATIVE_STRENGTH"] == pytest.approx(rs)
    assert r["RELATIVE_STRENGTH_INDICATOR"] == pytest.approx(rsi)


def test_flat_single_bar_rsi_is_zero(spark):
    r = _third(spark, [5])[0]
    assert (r["RELATIVE_STRENGTH"], r["RELATIVE_STRENGTH_INDICATOR"], r["STANDARD_DEVIATION"], r["LOG_RTN"]) == (0, 0, 0, 0)


def naive(bars_rows, n_steps, alpha, factor):
    """Direct evaluation of every indicator from the bar list of one series."""
    out = {}
    ks = sorted(bars_rows)
    for k in ks:
        frame = [bars_rows[j] for j in ks if k - n_steps + 1 <= j <= k]
        xs = [b["LAST"] for b in frame]
        n = len(xs)
        sma = sum(b["SUM"] for b in frame) / sum(b["DATA_POINT_COUNT"] for b in frame)
        w = 1 - alpha
        ema = sum(w ** (n - 1 - i) * x for i, x in enumerate(xs)) / sum(w ** (n - 1 - i) for i in range(n))
        mean = sum(xs) / n
        sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / n)
        d = [xs[i + 1] - xs[i] for i in range(n - 1)]
        up = sum(v for v in d if v > 0)
        down = sum(v for v in d if v < 0)
        gain, loss = up / n, abs(down) / n
        if gain == 0 and loss == 0:
            rs, rsi = 0.0, 0.0
        elif gain == 0:
            rs, rsi = 100.0, 0.0
        elif loss == 0:
            rs, rsi = 0.0, 100.0
        else:
            rs = gain / loss
            rsi = 100 - 100 / (1 + rs)
        if n > 1 and xs[-1] != 0 and xs[-2] != 0:
            from decimal import ROUND_CEILING, Decimal

            r = (Decimal(repr(xs[-1])) / Decimal(repr(xs[-2]))).quantize(Decimal("1e-9"), rounding=ROUND_CEILING)
            lr = math.log(abs(float(r))) if r != 0 else 0.0
        else:
            lr = 0.0
        out[k] = dict(SIMPLE_MOVING_AVERAGE=sma, EXPONENTIAL_MOVING_AVERAGE=ema, STANDARD_DEVIATION=sd,
                      SUM_UP_MOVEMENT=up, SUM_DOWN_MOVEMENT=down, RELATIVE_STRENGTH=rs,
                      RELATIVE_STRENGTH_INDICATOR=rsi, LOG_RTN=lr, SUM_MOVEMENT_COUNT=n,
                      BB_UPPER_BAND_SMA=sma + factor * sd, BB_BOTTOM_BAND_EMA=ema - factor * sd)
    return out


@pytest.mark.parametrize("chunk", [None, 11])
def test_random_series_against_naive_loop(spark, chunk):
    rnd = random.Random(7)
    rows = []
    for key in ["A", "B"]:
        sec = 0
        for _ in range(120):
            sec += rnd.choice([1, 1, 1, 2, 3, 7])
            for _ in range(rnd.choice([1, 1, 2, 3])):
                rows.append((key, "x", sec + rnd.random() * 0.9, round(rnd.uniform(-2, 5), 2)))
        rows.append((key, "x", sec + 1, 0.0))
    b = bars(numeric_points(spark, rows), 1000)
    n_steps = 6
    got = trailing_indicators(b, 1000, n_steps * 1000, alpha=0.3, factor=2.0, chunk=chunk).collect()
    bars_by_key = {}
    for r in b.collect():
        k = int(r["window_start"].timestamp())
        bars_by_key.setdefault(r["major_key"], {})[k] = r.asDict()
    expect = {key: naive(bb, n_steps, 0.3, 2.0) for key, bb in bars_by_key.items()}
    assert len(got) == sum(len(v) for v in bars_by_key.values())
    for r in got:
        e = expect[r["major_key"]][int(r["window_start"].timestamp())]
        for name, v in e.items():
            assert r[name] == pytest.approx(v, rel=1e-9, abs=1e-12), name


def test_span_must_be_whole_steps(spark):
    b = bars(series(spark, [1, 2], 5), 5000)
    with pytest.raises(ValueError):
        trailing_indicators(b, 6000, 10000)


def test_series_in_one_batch_do_not_mix():
    rng = np.random.default_rng(4)
    parts = [np.cumsum(rng.integers(1, 9, rows)) for rows in (40, 1, 25)]
    closes = [rng.normal(9, 1, len(k)) for k in parts]
    alone = [frame_kernel.frame_indicators(k, x, x, np.ones(len(k)), 20, 0.5, 2.0) for k, x in zip(parts, closes)]
    keys = pd.DataFrame({"key": np.repeat(["a", None, "b"], [40, 1, 25])})
    k = frame_kernel.joined_buckets(np.concatenate(parts), frame_kernel.group_numbers(keys), 20)
    x = np.concatenate(closes)
    together = frame_kernel.frame_indicators(k, x, x, np.ones(len(k)), 20, 0.5, 2.0)
    for name, values in together.items():
        assert values == pytest.approx(np.concatenate([found[name] for found in alone]), rel=1e-12), name


def test_frames_reach_over_batches(spark):
    bars_df = bars(series(spark, [1.0 + i % 7 for i in range(90)], 1), 1000)
    whole = trailing_indicators(bars_df, 1000, 30_000).orderBy("window_start").collect()
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 7)
    try:
        cut = trailing_indicators(bars_df, 1000, 30_000).orderBy("window_start").collect()
    finally:
        spark.conf.set(setting, before)
    assert len(cut) == 90 and [r.SUM_MOVEMENT_COUNT for r in cut] == [min(i + 1, 30) for i in range(90)]
    for a, b in zip(whole, cut):
        assert a[10:] == pytest.approx(b[10:], rel=1e-12)
