"""Queries compared with their DuckDB SQL over the sf0.01 tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from ticksmith.plans import oracles, point_jobs, stored_jobs

JOBS = {
    "overbought_oversold_hours": stored_jobs.overbought_oversold_hours,
    "list_symbols": stored_jobs.list_symbols, "coverage": stored_jobs.coverage,
    "rsi_extremes": stored_jobs.rsi_extremes, "signals": stored_jobs.signals,
    "unreliable_rsi": stored_jobs.unreliable_rsi, "train_eval_split": stored_jobs.train_eval_split,
    "enough_rows": stored_jobs.enough_rows, "latest_price": stored_jobs.latest_price,
    "first_hours": stored_jobs.first_hours, "series_range": stored_jobs.series_range,
    "select_series": point_jobs.select_series, "bars": point_jobs.bars,
    "fill_gaps_ttl": point_jobs.fill_gaps_ttl,
}


def _norm(v):
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v.get("key"), list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted(v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1000)
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.12g}")
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_query_matches_sql(spark, data_root, name):
    d = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["metric_history", "price_history", "recon_history", "points"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = _rows(con.execute(oracles.ORACLES[name]).fetchall())
    got = _rows([tuple(r) for r in JOBS[name](spark, d).collect()])
    assert got == want
