"""How far the values a model meets have moved from those it learned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.functions.names import MODEL_FEATURES
from ticksmith.operators.model_cycle import Cycle

SKETCH_SIZE = 2048  # a rank is off by some 0.2 percentage points; smaller spans are exact
STEPS = 400  # quantiles of each span at which both are compared


def _quantiles(sketch: Column, steps: int) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit(i / steps) for i in range(steps + 1)]))


def _greatest_gap(one: Column, other: Column) -> Column:
    """The greatest difference between the shares of two sketches' values up to any limit.

    A span has passed ``i`` steps at its ``i``-th quantile, so both are walked
    through in order of value; equal values count together.
    """

    def steps(sketch: Column, by: int) -> Column:
        return F.transform(_quantiles(sketch, STEPS), lambda v, i: F.struct(v.alias("value"), F.when(i > 0, by).otherwise(0).alias("by")))

    def step(state: Column, at: Column) -> Column:
        passed = at["value"] > state["last"]
        return F.struct(
            (state["ahead"] + at["by"]).alias("ahead"),
            F.when(passed, F.greatest(state["most"], F.abs(state["ahead"]))).otherwise(state["most"]).alias("most"),
            at["value"].alias("last"),
        )

    start = F.struct(F.lit(0).alias("ahead"), F.lit(0).alias("most"), F.lit(float("-inf")).alias("last"))
    return F.aggregate(F.array_sort(F.concat(steps(one, 1), steps(other, -1))), start, step, lambda state: state["most"] / STEPS)


def feature_drift(metrics: DataFrame, cycle: Cycle, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Each feature's values in the training span of a run and in the time it scores.

    Returns a row for each symbol, run (``as_of``) and feature with values in
    either span: ``n_train`` and ``n_live``, how many; ``train_quantiles`` and
    ``live_quantiles``, from the least value to the greatest by tenths; and
    ``drift``, the greatest difference between the shares of both spans' values
    up to any limit.  What needs an empty span is null.  Nulls and NaN are no
    values, and rows without a symbol or time take no part.

    Values are summed up in a sketch for each interval between two runs, before
    they are shuffled, and the spans merge these sketches.
    """
    first, last = cycle.runs
    interval = cycle.interval(F.unix_millis("timestamp") / 1000).alias("interval")
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    per_interval = (
        metrics.where("symbol IS NOT NULL AND timestamp IS NOT NULL")
        .select("symbol", interval, values)
        .where("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("symbol", "interval", "feature")
        .agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
    )
    # An interval is scored by its own run, and learned from by those that start
    # one interval or more after its end.
    learning = F.sequence(F.col("interval") + 2, F.col("interval") + 1 + cycle.train_intervals)
    runs = F.explode(F.concat(F.array("interval"), learning)).alias("run")
    live = F.col("run") == F.col("interval")

    def merged(span: Column, name: str) -> list[Column]:
        n = F.coalesce(F.sum(F.when(span, F.col("n"))), F.lit(0)).alias(f"n_{name}")
        return [n, F.kll_merge_agg_double(F.when(span, F.col("sketch"))).alias(name)]

    spans = (
        per_interval.select("*", runs)
        .where(F.col("run").between(first, last))
        .groupBy("symbol", "run", "feature")
        .agg(*merged(~live, "train"), *merged(live, "live"))
    )
    return spans.select(
        "symbol",
        F.timestamp_seconds(F.col("run") * cycle.every).alias("as_of"),
        "feature",
        "n_train",
        "n_live",
        *[F.when(F.col(f"n_{s}") > 0, _quantiles(F.col(s), 10)).alias(f"{s}_quantiles") for s in ("train", "live")],
        F.when((F.col("n_train") > 0) & (F.col("n_live") > 0), _greatest_gap(F.col("train"), F.col("live"))).alias("drift"),
    )
