"""Reports over stored tables and feeds, against plain loops.

All prices, metrics and messages are made up for the tests.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticksmith.operators import examples, explore, feeds
from ticksmith.operators.episodes import signal_episodes
from ticksmith.plans import model_jobs, sequence_jobs

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def plain_episodes(metrics, errors):
    signals = defaultdict(dict)
    for symbol, second, rsi in metrics:
        for name, is_on, worst in (("OVERVALUED", rsi is not None and rsi > 70, max), ("UNDERVALUED", rsi is not None and rsi < 30, min)):
            if is_on:
                own = signals[symbol, name]
                own[second] = worst(own.get(second, rsi), rsi)
    out = set()
    for (symbol, name), own in signals.items():
        for first in (s for s in own if s - 1 not in own):
            last = first
            while last + 1 in own:
                last += 1
            run = range(first, last + 1)
            error = {s: max((e for x, t, e in errors if x == symbol and t == s and e is not None), default=None) for s in run}
            scored = [e for e in error.values() if e is not None]
            worst = (max if name == "OVERVALUED" else min)(own[s] for s in run)
            out.add((symbol, name, at(first), at(last), len(run), worst, len(scored), sum(e > 72 for e in scored)))
    return out


@pytest.mark.parametrize("chunk", [5, 1 << 15])
def test_signal_episodes(spark, chunk):
    rng = random.Random(1)
    metrics = [(s, t, rng.choice((None, 10.0, 20.0, 30.0, 70.0, 80.0, 90.0, 90.0))) for s in ("EURUSD", "eurusd") for t in range(120) for _ in range(rng.choice((0, 1, 1, 2)))]
    metrics += [("long", t, 75.0) for t in range(3, 44)]
    errors = [(s, t, rng.choice((None, 72.0, 72.5, 400.0))) for s in ("EURUSD", "long") for t in range(0, 120, 3) for _ in range(2)]
    tables = [
        spark.createDataFrame([(s, at(t), v) for s, t, v in rows + rows[:20]], f"symbol string, timestamp timestamp, {name} double").repartition(3)
        for rows, name in ((metrics, "RELATIVE_STRENGTH_INDICATOR"), (errors, "reconstruction_error"))
    ]
    found = [tuple(r) for r in signal_episodes(*tables, chunk=chunk).collect()]
    found = [(*r[:2], *(t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t for t in r[2:4]), *r[4:]) for r in found]
    assert len(found) == len(set(found)) and set(found) == plain_episodes(metrics, errors)


def test_sampling_curve_is_numpys_interpolation(spark):
    rng = random.Random(2)
    prices = {"A": [rng.gauss(100, 1) for _ in range(400)], "B": [5.0] * 40, "C": [1.0, 2.0, None]}
    rows = [(s, at(i), v) for s, values in prices.items() for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "symbol string, timestamp timestamp, value double").repartition(3)
    found = explore.sampling_curve(table, 1000).toPandas().sort_values(["symbol", "point"])
    assert set(found["symbol"]) == {"A", "B"}
    for symbol in "AB":
        returns = np.diff(prices[symbol], prepend=prices[symbol][0])
        counts, edges = np.histogram(returns, int(len(returns) / 7.5))
        boosted = np.where(counts <= 1, counts + 1, counts)
        x = np.linspace(edges[0], edges[-2], 1000)
        own = found[found["symbol"] == symbol]
        assert own["point"].tolist() == list(range(1000))
        assert np.allclose(own["price_change"], x, rtol=1e-12)
        assert np.allclose(own["frequency"], np.interp(x, edges[:-1], boosted / boosted.sum()), rtol=1e-9)


def test_a_single_value_is_no_outlier(spark):
    rows = spark.createDataFrame([("A", 1.0)], "symbol string, LOG_RTN double")
    assert {r.outlier for r in explore.metric_histogram(rows, "LOG_RTN").collect()} == {False}


def test_feed_delays(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        second = rng.choice((rng.randrange(300), rng.randrange(1000, 1040), 5000))
        event = second + rng.random()
        rows += [(f"m{i}", rng.choice("AB"), at(event), at(event + rng.gauss(0.05, 0.1)))] * rng.choice((1, 1, 1, 3))
    rows.append(("m600", "C", at(1), at(0.5)))
    found = {r.symbol: tuple(r)[1:] for r in feeds.feed_delays(spark.createDataFrame(rows, "message_id string, major_key string, ts timestamp, publish_time timestamp"), chunk=64).collect()}
    ms = lambda t: (t - START) // dt.timedelta(milliseconds=1)
    for symbol in "ABC":
        own = [r for r in rows if r[1] == symbol]
        once = {r[0]: ms(r[3]) - ms(r[2]) for r in own}
        delays = sorted(once.values())
        seconds = sorted({ms(r[2]) // 1000 for r in own})
        empty = [b - a - 1 for a, b in zip(seconds, seconds[1:])]
        p99 = delays[-(-99 * len(delays) // 100) - 1]
        assert found[symbol] == (len(once), len(own) - len(once), p99, delays[-1], sum(empty), sum(max(0, e - 60) for e in empty))


def test_hourly_files_hold_every_example_once(spark, tmp_path):
    spans = [3300 + 5 * i for i in range(70)] + [9000]  # ends up to an hour after the first hour began
    rows = [(at(s), at(s + 60), None, f, "INT64", [], [s], []) for s in spans for f in (examples.SPAN_START, f"x{s % 3}")]
    schema = "window_start timestamp, window_end timestamp, major_key string, feature string, kind string, float_values array<float>, int_values array<long>, bytes_values array<binary>"
    path = examples.write_hourly_examples(spark.createDataFrame(rows, schema).repartition(4), f"{tmp_path}/out")
    files = Counter(p.parent.parent.name for p in (tmp_path / "out").rglob("*.parquet"))
    assert sorted(files.values()) == [1, 5, 5]
    read = spark.read.parquet(path)
    assert read.count() == len(rows)
    hours = {r.hour_start: r.n for r in read.groupBy("hour_start").agg(F.count_distinct("window_start").alias("n")).collect()}
    assert sorted(hours.values()) == [1, 21, 49]  # the span that ends on the hour is in the hour before


def test_jobs_over_stored_tables(spark, data_root, tmp_path):
    small = f"{data_root}/sf0.001"
    hours = sequence_jobs.hourly_example_files(spark, small).collect()
    summary = sequence_jobs.snapshot_example_export(spark, small)
    assert sum(r.n_examples for r in hours) == summary.count()
    flat = {(r.split, r.window_start): r for r in model_jobs.window_examples(spark, f"{data_root}/sf0.1").collect()}
    series = model_jobs.sequence_examples(spark, f"{data_root}/sf0.1").collect()
    assert len(series) == len(flat) > 0
    for row in series:
        assert all([x for (x,) in row[f]] == flat[row.split, row.window_start][f] for f in ("timestamp", "LOG_RTN", "STANDARD_DEVIATION"))
