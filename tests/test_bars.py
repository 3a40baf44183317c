from ticksmith.operators.bars import bars, latest_per_bucket
from tests.helpers import ms, numeric_points


def test_bar_metrics(spark):
    pts = numeric_points(spark, [("Key-A", "MKey-a", 0, 1), ("Key-A", "MKey-a", 5, 2), ("Key-A", "MKey-a", 10, 3)])
    b = bars(pts, 30_000).collect()
    assert len(b) == 1
    r = b[0]
    assert (r["FIRST"], r["LAST"], r["MIN"], r["MAX"], r["SUM"], r["DATA_POINT_COUNT"]) == (1, 3, 1, 3, 6, 3)
    assert r["FIRST_TIMESTAMP"] == ms(0) and r["LAST_TIMESTAMP"] == ms(10)


def test_gap_flags(spark):
    one = numeric_points(spark, [("A", "a", 0, 1, True)])
    r = bars(one, 1000).collect()[0]
    assert r["has_gap_fill"] and r["is_all_gap_fill"]
    two = numeric_points(spark, [("A", "a", 0, 1, True), ("A", "a", 0.5, 2, True)])
    r = bars(two, 1000).collect()[0]
    assert r["SUM"] == 3 and r["is_all_gap_fill"] and not r["has_gap_fill"]


def test_ties_break_by_seq(spark):
    pts = numeric_points(spark, [("A", "a", 0.2, 7), ("A", "a", 0.2, 3), ("A", "a", 0.9, 4), ("A", "a", 0.9, 9)])
    r = bars(pts, 1000).collect()[0]
    assert r["FIRST"] == 7 and r["LAST"] == 9
    latest = latest_per_bucket(pts, 1000).collect()[0]
    assert latest["value"] == 9 and latest["seq"] == 4
