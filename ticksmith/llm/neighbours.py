"""Nearest vectors by cosine with a forest of hash prefixes.

Every tree gives each vector a long string of bits, the sides of random planes
it lies on, and keeps the strings as a sorted array.  A query goes down to the
longest prefix it shares with any vector and then up, a bit at a time in all
trees together, until the vectors below hold enough candidates.  These are
compared exactly.

Spark cuts the vectors into blocks of a fixed size.  Each block has a forest of
its own and sees every query, so no group of equal vectors gathers in one task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksmith.sources.tables import load

TREES = 64
BITS = 24
BLOCK_ROWS = 8192
QUERY_ROWS = 8192
# Candidates to gather before the ascent stops, as a share of the block.
# Vectors without any clusters need this many for 19 of 20 true neighbours.
SHARE = 0.4
NEAREST = 5
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table.column("vector").combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


class Forest:
    """Sorted arrays of hash strings over the rows of a matrix."""

    def __init__(self, unit: np.ndarray, trees: int = TREES):
        planes = np.random.default_rng(0).standard_normal((unit.shape[1], trees * BITS)).astype(np.float32)
        self.planes, self.trees, self.rows = planes, trees, len(unit)
        strings = self.strings(unit)
        self.order = np.argsort(strings, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(strings.T, self.order, axis=1)

    def strings(self, unit: np.ndarray) -> np.ndarray:
        """The hash string of every row in every tree, as whole numbers."""
        sides = (unit.astype(np.float32) @ self.planes > 0).reshape(len(unit), self.trees, BITS)
        return sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, unit: np.ndarray, least: float):
        """For each query, the rows that share its prefixes."""
        strings = self.strings(unit)
        low = np.zeros((self.trees, len(unit)), np.int64)
        high = low.copy()
        open_ = np.arange(len(unit))
        for up in range(BITS + 1):
            prefix = strings[open_] >> up
            for t in range(self.trees):
                low[t, open_] = np.searchsorted(self.sorted[t], prefix[:, t] << up)
                high[t, open_] = np.searchsorted(self.sorted[t], (prefix[:, t] + 1) << up)
            open_ = open_[(high - low)[:, open_].sum(axis=0) < least]
            if not len(open_):
                break
        for q in range(len(unit)):
            seen = np.zeros(self.rows, bool)
            for t in range(self.trees):
                seen[self.order[t, low[t, q] : high[t, q]]] = True
            yield np.flatnonzero(seen)


def nearest_in_block(rows: pa.Table, queries: pa.Table, nearest: int = NEAREST) -> pa.Table:
    """The best candidates that one block has for each query."""
    if not rows.num_rows or not queries.num_rows:
        return FOUND.empty_table()
    vectors, asked = _matrix(rows), _matrix(queries)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit, sought = vectors / norms[:, None], asked / np.sqrt((asked * asked).sum(axis=1))[:, None]
    ids, query_ids = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    least = max(SHARE * len(ids), 20 * nearest)
    for q, near in enumerate(Forest(unit).candidates(sought, min(least, len(ids)))):
        near = near[ids[near] != query_ids[q]]
        if len(near) < nearest:  # the trees agree on too few
            near = np.flatnonzero(ids != query_ids[q])
        rough = unit[near] @ sought[q]
        if len(near) > nearest:
            near = near[rough >= np.partition(rough, -nearest)[-nearest] - 1e-9]
        # Summed row by row, equal vectors get equal scores.
        exact = (vectors[near] * asked[q]).sum(axis=1) / (norms[near] * np.sqrt((asked[q] * asked[q]).sum()))
        best = np.lexsort((ids[near], -exact))[:nearest]
        out.append((np.full(len(best), query_ids[q]), ids[near][best], exact[best]))
    return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], schema=FOUND)


def search(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` vectors of every query: query_id, rank, vec_id, score.

    Both tables need ``vec_id`` (a whole number) and ``vector``; other columns
    are ignored.  Vectors that are null, zero, or hold a null, NaN or infinity
    take no part, and only vectors of one length are compared.  Repeated rows
    count once, and a query's own identifier is no neighbour.  Equal scores go
    to the smaller identifier.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
            .distinct()
            .withColumn("_length", F.size("vector"))
        )

    vectors, queries = usable(vectors), usable(queries)
    blocks = vectors.count() // BLOCK_ROWS + 1
    query_blocks = queries.count() // QUERY_ROWS + 1

    def everywhere(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one_of(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    rows = vectors.withColumn("_block", one_of(blocks)).withColumn("_queries", everywhere(query_blocks))
    asked = queries.withColumn("_queries", one_of(query_blocks)).withColumn("_block", everywhere(blocks))
    keys = ["_length", "_block", "_queries"]
    found = (
        rows.groupBy(*keys)
        .cogroup(asked.groupBy(*keys))
        .applyInArrow(partial(nearest_in_block, nearest=nearest), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    table = load(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return search(table, table.where(F.col("vec_id") % 50 == 0))
