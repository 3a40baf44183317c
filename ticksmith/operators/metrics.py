"""The main metrics entry: validate, optionally fill, build bars, compute every
default indicator and merge them into one row per series and bar."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from ticksmith.functions.names import KEY, METRIC_COLUMNS
from ticksmith.functions.timeutil import steps, to_millis
from ticksmith.operators.bars import bars
from ticksmith.operators.gaps import fill_bars
from ticksmith.operators.indicators import CustomIndicator, trailing_indicators
from ticksmith.session import materialize
from ticksmith.sources.points import numeric_points, split_valid


def metrics_from_numeric(
    points: DataFrame,
    step=1,
    span=300,
    fill: bool = True,
    ttl=60,
    stop=None,
    hold: bool = True,
    exclusions: Iterable[tuple[str, str]] = (),
    alpha: float = 0.5,
    factor: float = 2.0,
    order: Sequence[str] = ("ts", "seq"),
    bar_extra: Sequence[Column] = (),
    custom: Mapping[str, CustomIndicator] | None = None,
) -> DataFrame:
    """Metric rows from points with a DOUBLE ``value`` column.

    Filling happens on bars: a filled bucket holds one point, so its bar is
    known directly.  ``step``, ``span`` and ``ttl`` are seconds or
    ``timedelta``; ``stop`` is an instant and wins over ``ttl``.
    """
    step_ms, span_ms = to_millis(step), to_millis(span)
    steps(span_ms, step_ms)
    b = bars(points, step_ms, order=order, extra=bar_extra)
    extra_names = [c for c in b.columns if c not in METRIC_COLUMNS]
    if fill:
        # the bars feed the fill summary, its chunk lookup and the union
        b = materialize(b)
        filled = fill_bars(b.drop(*extra_names), step_ms, ttl=ttl, stop=stop, hold=hold, exclusions=exclusions)
        if extra_names:
            filled = filled.join(b.select(*KEY, "window_start", *extra_names), KEY + ["window_start"], "left")
        b = filled
    out = trailing_indicators(b, step_ms, span_ms, alpha=alpha, factor=factor, custom=custom)
    return out.select(*METRIC_COLUMNS, *[c for c in out.columns if c not in METRIC_COLUMNS])


def compute_metrics(points: DataFrame, **options) -> tuple[DataFrame, DataFrame]:
    """(metric rows, quarantined points) from raw points.

    Invalid points are quarantined with a reason instead of failing the job.
    """
    _, quarantined = split_valid(points)
    return metrics_from_numeric(numeric_points(points), **options), quarantined
