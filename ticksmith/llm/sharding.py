"""Placing rows into shards by descending a weighted hash tree.

The tree has regions, racks and shards.  At every level each child draws an
exponential arrival time from a hash of the row's key and the child's name,
divided by the child's weight, and the earliest child wins.  A draw depends on
nothing but the key and the child, so changing one weight moves rows only into
or out of that child's subtree.  The descent is a chain of built-in SQL
functions and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.numbering import numbered
from ticksmith.sources.tables import load

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2


class Shard(NamedTuple):
    """One leaf of the tree; ``weight`` is its share of the rows."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """Shards 0 to ``shards`` - 1 of equal weight, filled rack by rack."""
    per_region = SHARDS_PER_RACK * RACKS_PER_REGION
    return [Shard(s // per_region, s // SHARDS_PER_RACK, s) for s in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, which stands in a region of its own.

    No weight of an older region changes, so the new shard takes its rows from
    all others and no row moves between two older shards.
    """
    last = [max(s[level] for s in tree) for level in range(3)]
    return [*tree, Shard(last[0] + 1, last[1] + 1, last[2] + 1, weight)]


def _earliest(key: Column, level: str, children: Iterable[tuple[int, float]]) -> Column:
    """The child whose weighted exponential draw for ``key`` comes first."""
    draws = []
    for child, weight in children:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11) + 1) / F.lit(float(2**53))
        draws.append(F.struct((-F.log(unit) / weight).alias("at"), F.lit(child).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def shard_of(docs: DataFrame, key: str, tree: list[Shard], name: str = "shard") -> DataFrame:
    """Add the shard that ``tree`` gives each row's ``key``.

    Equal keys share a shard; null is a key like any other.  A column called
    ``name`` is replaced.
    """
    regions: dict[int, dict[int, list[Shard]]] = {}
    for leaf in tree:
        regions.setdefault(leaf.region, {}).setdefault(leaf.rack, []).append(leaf)
    weigh = lambda leaves: sum(x.weight for x in leaves)
    column = F.col(key)
    region = _earliest(column, "region", [(r, weigh(sum(racks.values(), []))) for r, racks in regions.items()])
    rack = _chosen("_region", {r: _earliest(column, "rack", [(k, weigh(m)) for k, m in racks.items()]) for r, racks in regions.items()})
    shard = _chosen(
        "_rack",
        {k: _earliest(column, "shard", [(x.shard, x.weight) for x in m]) for racks in regions.values() for k, m in racks.items()},
    )
    return (
        docs.withColumn("_region", region).withColumn("_rack", rack).withColumn(name, shard).drop("_region", "_rack")
    )


def _chosen(parent: str, below: dict[int, Column]) -> Column:
    """The column that ``below`` has for the value of ``parent``."""
    (first, out), *rest = below.items()
    out = F.when(F.col(parent) == first, out)
    for value, column in rest:
        out = out.when(F.col(parent) == value, column)
    return out


def place_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard]) -> DataFrame:
    """Shard and slot of every document, and its shard in the ``grown`` tree.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``size`` is the text's UTF-8 bytes plus 16 for the row itself, 16 for a
    null text, whose ``text_crc32`` is null.  Slots of a shard run from 0
    without gaps, in no order that callers can rely on.  Repeated rows are
    placed one by one; an empty table gives an empty result.
    """
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    placed = shard_of(shard_of(sized, "doc_id", tree), "doc_id", grown, "grown_shard")
    return numbered(placed, "shard", ["doc_id"], ["doc_id", "size", "text_crc32"], "slot")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Where each document goes among 40 shards, and where with one more.

    The identifier and the number of shards decide alone, so a document can be
    found again without a directory.
    """
    tree = even_tree(shards)
    placed = place_documents(load(spark, data_dir, "documents"), tree, with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
