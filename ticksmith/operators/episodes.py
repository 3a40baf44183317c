"""How long signals last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.operators.signals import RSI

CHUNK_S = 1 << 15


def signal_episodes(metrics: DataFrame, errors: DataFrame, lower: float = 30.0, upper: float = 70.0,
                    threshold: float = 72.0, chunk: int = CHUNK_S) -> DataFrame:
    """Runs of consecutive seconds in which a symbol was overbought or oversold.

    A second is OVERVALUED if any of its rows has an RSI above ``upper``, and
    UNDERVALUED if any is below ``lower``; it can be both.  Returns symbol,
    signal, start_time and end_time (the first and last second), seconds,
    extreme_rsi, scored_seconds (those with an error of the anomaly model) and
    unreliable_seconds (those with an error above ``threshold``).

    Runs are found in chunks of time, so one symbol's rows spread over many
    tasks; only runs that touch the border of a chunk are joined afterwards.
    """
    second = F.floor(F.unix_millis("timestamp") / 1000).cast("long").alias("sec")
    rsi = F.col(RSI)
    high, low = F.max(F.when(rsi > upper, rsi)), F.min(F.when(rsi < lower, rsi))
    per_second = metrics.where(~F.isnan(rsi)).groupBy("symbol", second).agg(high.alias("OVERVALUED"), low.alias("UNDERVALUED"))
    scored = errors.where("reconstruction_error IS NOT NULL").groupBy("symbol", second).agg(F.max("reconstruction_error").alias("error"))
    signals = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("rsi")) for s in ("OVERVALUED", "UNDERVALUED")])
    seconds = (
        per_second.join(scored, ["symbol", "sec"], "left")
        .select("symbol", "sec", "error", F.inline(signals))
        .where("rsi IS NOT NULL")
        .withColumn("part", F.floor(F.col("sec") / chunk))
    )
    # Seconds less their rank are equal within a run.
    rank = F.row_number().over(Window.partitionBy("symbol", "signal", "part").orderBy("sec"))
    runs = seconds.withColumn("run", F.col("sec") - rank).groupBy("symbol", "signal", "part", "run").agg(
        F.min("sec").alias("first"),
        F.max("sec").alias("last"),
        F.min("rsi").alias("lowest"),
        F.max("rsi").alias("highest"),
        F.count("error").alias("scored_seconds"),
        F.count_if(F.col("error") > threshold).alias("unreliable_seconds"),
    )
    at_border = (F.col("first") % chunk == 0) | ((F.col("last") + 1) % chunk == 0)
    in_order = Window.partitionBy("symbol", "signal").orderBy("first")
    starts = F.when(F.col("first") == F.lag("last").over(in_order) + 1, 0).otherwise(1)
    joined = (
        runs.where(at_border)
        .withColumn("starts", starts)
        .withColumn("run", F.sum("starts").over(in_order))
        .groupBy("symbol", "signal", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.sum("scored_seconds").alias("scored_seconds"),
            F.sum("unreliable_seconds").alias("unreliable_seconds"),
        )
    )
    return runs.where(~at_border).drop("part").unionByName(joined).select(
        "symbol",
        "signal",
        F.timestamp_seconds("first").alias("start_time"),
        F.timestamp_seconds("last").alias("end_time"),
        (F.col("last") - F.col("first") + 1).alias("seconds"),
        F.when(F.col("signal") == "OVERVALUED", F.col("highest")).otherwise(F.col("lowest")).alias("extreme_rsi"),
        "scored_seconds",
        "unreliable_seconds",
    )
