"""Jobs over a few made-up rows, with results written by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ticksmith.operators import model as mdl
from ticksmith.plans import sequence_jobs, stored_jobs

DAY = dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)
DATA = "struct<double_val double, float_val float, int_val int, long_val bigint, categorical_val string, num_as_string string>"


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def utc(time):
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    prices = [("BID", 0, 1.0), ("BID", 0.5, 3.0), ("BID", 1, 3.0), ("BID", 2, 2.0), ("ASK", 0, 4.0), ("ASK", 2, 6.0)]
    points = [(i, "EURUSD", minor, at(s), (v, *[None] * 5), False, {}) for i, (minor, s, v) in enumerate(prices)]
    write("points", points, f"seq long, major_key string, minor_key string, ts timestamp, data {DATA}, is_gap_fill boolean, metadata map<string,string>")
    metrics = [("EURUSD", at(0), 80.0, 1.5), ("EURUSD", at(50_400), 20.0, 2.5), ("EURUSD", at(60), 50.0, 3.5), ("USDJPY", at(-36_000), 71.0, 4.5)]
    write("metric_history", metrics, "symbol string, timestamp timestamp, RELATIVE_STRENGTH_INDICATOR double, LAST double")
    ticks = [("EURUSD", at(0), 1.0), ("EURUSD", at(3599), 2.0), ("EURUSD", at(3600), 3.0), ("EURUSD", at(3600), 4.0), ("USDJPY", at(7200), None)]
    write("price_history", ticks, "symbol string, timestamp timestamp, value double")
    write("tick_lines", [("a.csv", 1, "EURUSD,2026-11-03 00:00:01.500000,2.0,1.0,5,6")], "source_file string, line_number long, line string")
    message = ("m1", at(9), ("EURUSD", str(int(at(8).timestamp() * 1000))), '{"symbol": "EURUSD", "value": "1.25"}')
    write("tick_messages", [message, message], "message_id string, publish_time timestamp, attributes struct<symbol string, timestamp string>, payload string")
    return str(folder)


def test_local_day_of_the_metrics_table(spark, tables):
    found = stored_jobs.read_table(spark, tables, "2026-11-03", 10).collect()
    # Ten hours ahead, the day begins at 14:00 UTC of the day before and ends at 14:00.
    assert sorted((r.symbol, r.local_time) for r in found) == [
        ("EURUSD", dt.datetime(2026, 11, 3, 10)), ("EURUSD", dt.datetime(2026, 11, 3, 10, 1)), ("USDJPY", dt.datetime(2026, 11, 3)),
    ]


def test_newest_rows_come_first(spark, tables):
    assert [r.LAST for r in stored_jobs.recent_metrics(spark, tables).collect()] == [2.5, 3.5, 1.5, 4.5]


def test_symbols_prices_and_first_hours(spark, tables):
    assert {r.symbol for r in stored_jobs.list_symbols(spark, tables).collect()} == {"EURUSD", "USDJPY"}
    newest = [r.value for r in stored_jobs.latest_price(spark, tables).collect() if r.symbol == "EURUSD"]
    assert sorted(newest) == [3.0, 4.0]
    assert sorted(r.value for r in stored_jobs.first_hours(spark, tables).collect() if r.symbol == "EURUSD") == [1.0, 2.0]


def test_flat_records_and_examples_of_complete_sequences(spark, tables):
    flat = sequence_jobs.flatten_sequences(spark, tables, step=1, length=3).collect()
    assert [(r.symbol, r.endTimestamp, r.LAST) for r in flat] == [("EURUSD", int(at(3).timestamp()), 2.0)]
    last = {r.feature: r for r in sequence_jobs.read_examples(spark, tables, step=1, length=3).collect()}
    assert last["EURUSD-BID-LAST"].last_float == 2.0
    assert last["EURUSD-BID-DATA_POINT_COUNT"].last_int == 1
    (row,) = sequence_jobs.examples_to_json(spark, tables, step=1, length=3).collect()
    message = json.loads(row.json)
    assert message["span_end_ms"] - message["span_start_ms"] == 3000
    assert json.loads(message["features"]["BID-LAST"]) == [3.0, 3.0, 2.0]


def test_entries_of_long_rows_as_text(spark, tables):
    found = {(r.timeseries_minor_key, utc(r.lower_window_boundary), r.metric): r.value_text for r in sequence_jobs.unnest_metrics(spark, tables, step=1, length=3).collect()}
    assert found["BID", at(0), "FIRST"] == "1.0"
    assert found["BID", at(0), "LAST_TIMESTAMP"] == "2026-11-03 00:00:00.500+00"


def test_feature_statistics_schema_and_problems(spark):
    rows = [("train", [1.0, 2.0], [1, 2]), ("train", [3.0, 4.0], [3, 4]), ("eval", [9.0], [5, 6]), ("eval", None, [7, 8])]
    windows = spark.createDataFrame(rows, "split string, a array<float>, b array<long>")
    stats = mdl.feature_stats(windows, ["a", "b"])
    train = stats.where("split = 'train' AND feature = 'a'").first()
    assert (train.n_examples, train.n_missing, train.mean, train["min"], train["max"], train.min_len, train.max_len) == (2, 0, 2.5, 1.0, 4.0, 2, 2)
    assert train.std == pytest.approx(1.25**0.5) and train.quantiles == [1.0, 1.0, 2.0, 3.0, 4.0]
    kinds = mdl.feature_kinds(windows, ["a", "b"])
    schema = mdl.infer_schema(stats.where("split = 'train'"), kinds)
    assert {tuple(r[:3]) + (tuple(r.shape),) for r in schema.collect()} == {("a", "FLOAT", True, (2,)), ("b", "INT", True, (2,))}
    problems = {tuple(r) for r in mdl.validate_features(stats, schema, kinds).collect()}
    assert problems == {("eval", "a", "missing"), ("eval", "a", "shape")}


def test_quantiles_are_within_the_stated_error(spark):
    windows = spark.range(200_000).select(F.lit("train").alias("split"), F.array(F.xxhash64("id").cast("double")).alias("x"))
    exact = windows.select(F.percentile(F.col("x")[0], F.array(*map(F.lit, mdl.QUANTILES)))).first()[0]
    values = sorted(r[0] for r in windows.select(F.col("x")[0]).collect())
    found = mdl.feature_stats(windows, ["x"]).first().quantiles
    assert len(exact) == len(found)
    for part, value in zip(mdl.QUANTILES, found):
        assert abs(values.index(value) - part * len(values)) <= len(values) / mdl.SKETCH_SIZE + 1
