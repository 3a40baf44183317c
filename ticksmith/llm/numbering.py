"""Gapless numbers within groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 20_000


def numbered(df: DataFrame, group: str, spread: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    A group can hold most of the rows, so it is cut into chunks by a hash of
    the ``spread`` columns.  Rows are numbered inside their chunk and shifted
    by the sizes of the chunks before it.  ``df`` is evaluated twice and has
    to give the same rows each time.

    Group and chunk are one key, so the rows are shuffled once: they meet
    their shifts where they were numbered.  Null is a group like any other.
    """
    chunks = df.count() // ROWS_PER_CHUNK + 1
    chunk = F.pmod(F.xxhash64(*spread), F.lit(chunks))
    cut = df.withColumn("_part", F.struct(F.col(group).alias("group"), chunk.alias("chunk")))
    sizes = cut.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_part.group").orderBy("_part.chunk").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        F.col("_part").alias("_of"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"),
    )
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (
        cut.withColumn("_inside", inside)
        .join(shifts, F.col("_part") == F.col("_of"))
        .withColumn(name, (F.col("_inside") + F.col("_shift")).cast("long"))
        .drop("_part", "_of", "_shift", "_inside")
    )
