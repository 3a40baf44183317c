"""How late and how patchy live feeds are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticksmith.operators.neighbors import with_previous
from ticksmith.session import materialize

CHUNK_S = 1 << 15


def feed_delays(deliveries: DataFrame, ttl: int = 60, percent: int = 99, chunk: int = CHUNK_S) -> DataFrame:
    """Delays and silences of every symbol's price messages.

    ``deliveries`` has message_id, major_key, ts and publish_time, one row for
    each delivery.  Returns symbol, n_messages, n_redeliveries, delay_p99_ms
    (the least delay that ``percent`` % of the messages don't exceed),
    delay_max_ms, empty_seconds (whole seconds without an event between the
    first and the last) and unfilled_seconds (those that a gap fill of ``ttl``
    seconds leaves empty).  The percentile is exact: it comes from the number
    of messages at each delay.
    """
    delay = (F.unix_millis("publish_time") - F.unix_millis("ts")).alias("delay")
    grouped = deliveries.groupBy("message_id").agg(
        F.first("major_key").alias("symbol"), F.first("ts").alias("ts"), F.min("publish_time").alias("publish_time"), F.count("*").alias("n")
    ).select("symbol", "n", delay, F.floor(F.unix_millis("ts") / 1000).alias("sec"))
    messages = materialize(grouped)  # delays and silences both come from it, so messages are decoded once

    counts = messages.groupBy("symbol", "delay").agg(F.count("*").alias("messages"), F.sum("n").alias("deliveries"))
    every = Window.partitionBy("symbol")
    up_to = every.orderBy("delay")
    enough = 100 * F.sum("messages").over(up_to) >= percent * F.sum("messages").over(every)
    delays = counts.withColumn("enough", enough).groupBy("symbol").agg(
        F.sum("messages").alias("n_messages"),
        (F.sum("deliveries") - F.sum("messages")).alias("n_redeliveries"),
        F.min(F.when(F.col("enough"), F.col("delay"))).alias("delay_p99_ms"),
        F.max("delay").alias("delay_max_ms"),
    )
    seconds = messages.select("symbol", "sec").distinct()
    seconds = with_previous(seconds, ["symbol"], ["sec"], F.col("sec"), F.floor(F.col("sec") / chunk))
    empty = F.col("sec") - F.col("_prev") - 1
    silences = seconds.groupBy("symbol").agg(
        F.coalesce(F.sum(empty), F.lit(0)).alias("empty_seconds"),
        F.coalesce(F.sum(F.greatest(empty - ttl, F.lit(0))), F.lit(0)).alias("unfilled_seconds"),
    )
    return delays.join(silences, "symbol")
