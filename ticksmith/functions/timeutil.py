"""Epoch-aligned buckets.  All arithmetic is on epoch milliseconds, so it does
not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_millis(value) -> int:
    """Duration or instant given as seconds (int/float), ``timedelta`` or
    ``datetime``/ISO text, as integer milliseconds."""
    if isinstance(value, _dt.timedelta):
        return int(round(value.total_seconds() * 1000))
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(round(value.timestamp() * 1000))
    if isinstance(value, str):
        text = value.replace("Z", "+00:00")
        return to_millis(_dt.datetime.fromisoformat(text))
    return int(round(float(value) * 1000))


def bucket_of(ts: Column, step_ms: int) -> Column:
    """Bucket index k = floor(epoch ms / step)."""
    return F.floor(F.unix_millis(ts) / F.lit(step_ms)).cast("long")


def bucket_start(k: Column, step_ms: int) -> Column:
    return F.timestamp_millis(k * F.lit(step_ms))


def bucket_end(k: Column, step_ms: int) -> Column:
    return F.timestamp_millis((k + 1) * F.lit(step_ms))


def steps(span_ms: int, step_ms: int) -> int:
    """Number of buckets in a span; the span must be a whole multiple."""
    if step_ms <= 0 or span_ms <= 0 or span_ms % step_ms != 0:
        raise ValueError(
            f"span of {span_ms} ms is not a whole number of {step_ms} ms steps"
        )
    return span_ms // step_ms
