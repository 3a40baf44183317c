import pytest
from pyspark.sql import functions as F

from ticksmith.operators.gaps import fill_bars, fill_points
from ticksmith.operators.bars import bars
from tests.helpers import T0, ms, numeric_points

KEY = ("Key-A", "MKey-a")


def _pts(spark, seconds, value=5):
    return numeric_points(spark, [(KEY[0], KEY[1], s, value, False, {"feed": "a"}) for s in seconds])


def _fills(df):
    rows = df.filter("is_gap_fill").orderBy("ts").collect()
    return [int(r["ts"].timestamp() * 1000) - ms(0) for r in rows], [r["value"] for r in rows]


@pytest.mark.parametrize(
    "seconds, options, expect_ms, value",
    [
        ([0, 1, 2, 3], dict(ttl=0), [], None),
        ([0, 1, 3, 4], dict(ttl=1), [2999, 5999], 5.0),
        ([0, 1, 4, 6], dict(ttl=1), [2999, 5999, 7999], 5.0),
        ([0, 1, 4, 6], dict(stop=T0.timestamp() + 8), [2999, 3999, 5999, 7999], 5.0),
        ([0], dict(ttl=2, hold=False), [1999, 2999], 0.0),
        ([0], dict(ttl=1), [1999], 5.0),
        ([0], dict(stop=T0.timestamp() + 3), [1999, 2999], 5.0),
    ],
)
def test_fill_goldens(spark, seconds, options, expect_ms, value):
    out = fill_points(_pts(spark, seconds), 1000, **options)
    got, values = _fills(out)
    assert got == expect_ms
    assert all(v == value for v in values)
    assert out.filter(~F.col("is_gap_fill")).count() == len(seconds)


@pytest.mark.parametrize("exclusion", [KEY, ("", KEY[1])])
def test_exclusions_zero_fill(spark, exclusion):
    out = fill_points(_pts(spark, [0, 1, 3, 4]), 1000, ttl=1, exclusions=[exclusion])
    got, values = _fills(out)
    assert 2999 in got
    assert set(values) == {0.0}


def test_suppress_warmup(spark):
    out = fill_points(_pts(spark, [0, 1, 4, 6]), 1000, stop=T0.timestamp() + 8, start=T0.timestamp() + 5)
    rows = out.orderBy("ts").collect()
    assert [(int(r["ts"].timestamp() * 1000) - ms(0), r["is_gap_fill"]) for r in rows] == [
        (5999, True), (6000, False), (7999, True)
    ]


def test_fill_metadata_and_hold_tie_break(spark):
    # equal times in bucket 0: the greater seq wins the hold value
    pts = numeric_points(spark, [(KEY[0], KEY[1], 0.5, 1.0, False, {"n": "1"}), (KEY[0], KEY[1], 0.5, 2.0, False, {"n": "2"})])
    out = fill_points(pts, 1000, ttl=1)
    fill = out.filter("is_gap_fill").collect()
    assert len(fill) == 1 and fill[0]["value"] == 2.0 and fill[0]["metadata"] == {"n": "2"}


def test_fill_bars_matches_point_fill(spark):
    pts = _pts(spark, [0, 1, 4, 9, 30, 31, 100])
    via_points = bars(fill_points(pts, 1000, ttl=3), 1000)
    via_bars = fill_bars(bars(pts, 1000), 1000, ttl=3)
    cols = via_points.columns
    assert sorted(via_points.collect()) == sorted(via_bars.select(*cols).collect())


def test_long_stop_fill_crosses_chunks(spark, monkeypatch):
    import ticksmith.operators.gaps as gaps

    monkeypatch.setattr(gaps, "CHUNK_BUCKETS", 7)
    monkeypatch.setattr(gaps, "SEGMENT_BUCKETS", 5)
    pts = _pts(spark, [0, 3, 40, 41])
    out = gaps.fill_points(pts, 1000, stop=T0.timestamp() + 60)
    got, _ = _fills(out)
    expect = [k * 1000 + 999 for k in list(range(1, 3)) + list(range(4, 40)) + list(range(42, 60))]
    assert got == expect
