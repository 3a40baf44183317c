"""Archive several message streams, each to its own Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ticksmith.streaming.clock import landing_stream


@dataclass(frozen=True)
class ArchiveMapping:
    """``label``: name of the stream; ``landing``: folder it arrives in;
    ``table``: Parquet table it is appended to; ``shape``: turns raw
    messages into table rows."""

    label: str
    landing: str
    table: str
    shape: Callable[[DataFrame], DataFrame]


def archive_streams(spark: SparkSession, mappings: Sequence[ArchiveMapping], schema, checkpoint_root: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> list:
    """Start one checkpointed append query per mapping; each table holds
    every message once, across restarts (the sink commits per batch)."""
    queries = []
    for m in mappings:
        rows = m.shape(landing_stream(spark, m.landing, schema, max_files_per_trigger))
        w = (
            rows.writeStream.format("parquet")
            .option("path", m.table)
            .option("checkpointLocation", f"{checkpoint_root}/{m.label}")
            .outputMode("append")
            .queryName(f"archive_{m.label}")
        )
        w = w.trigger(availableNow=True) if available_now else w
        queries.append(w.start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries
