"""Groups of documents whose 64-bit fingerprints (SimHash) differ in few bits.

A bit of a document's fingerprint is 1 if it is set in more than half of the
hashes of its three-word shingles, so similar texts differ in few bits.

Close fingerprints are found by covering masks.  Each of the bits to compare has
a number from 1 to 15, a vector of four bits.  There is a mask for each such
vector, of the bits whose number has an odd product with it.  Up to three
differing bits span at most three of the four dimensions, so some vector has an
even product with all of them.  Under its mask both fingerprints are equal and
meet in one bucket.  No pair within the radius is missed, whatever the data.

Where many fingerprints meet, the bits that the mask left out are covered by
further masks in the same way.  Every turn leaves fewer bits open, and so fewer
different fingerprints in a bucket.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ticksmith.llm.batches import text_slices
from ticksmith.llm.components import components
from ticksmith.session import materialize
from ticksmith.sources.tables import load

SHINGLE = 3
SEED = 42
RADIUS = 3
# Fingerprints that are compared with each other in one go.  Masks can leave up
# to seven bits open, so at least 2**7.
BUCKET = 2048
FREQUENT = 1000
BYTES_AT_ONCE = 1_000_000
SPACE = re.compile(rb"[ \t-\r]")
ALL_BITS = 2**64 - 1

shingle_hash = partial(xxh64_intdigest, seed=SEED)


def _runs(text: bytes) -> Iterator[list[bytes]]:
    """The shingles of a text, those of some 100,000 words at a time."""
    words, start = [], 0
    while start < len(text):
        space = SPACE.search(text, start + BYTES_AT_ONCE)
        end = space.start() if space else len(text)
        # Of bytes, lower() changes A-Z only and split() cuts at ASCII space.
        words = words[1 - SHINGLE :] + text[start:end].lower().split()
        start = end
        if len(words) >= SHINGLE:
            yield list(map(b" ".join, zip(*(words[k:] for k in range(SHINGLE)), strict=False)))
    if 0 < len(words) < SHINGLE:
        yield [b" ".join(words)]


def fingerprint(text: bytes) -> int:
    """The fingerprint of a text; 0 if it has no words."""
    ones, total = np.zeros(64, np.int64), 0
    for runs in _runs(text):
        hashes = np.fromiter(map(shingle_hash, runs), "<u8", len(runs))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(runs)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        texts = batch.column("text").fill_null("").cast(pa.binary())
        prints = np.array([fingerprint(text.as_py()) for text in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def covering_masks(bits: int, radius: int = RADIUS) -> list[int]:
    """Masks within ``bits`` of which one keeps none of any ``radius`` bits."""
    vectors = range(1, 2 ** (radius + 1))
    places = [place for place in range(64) if bits >> place & 1]
    number = {place: 1 + i % len(vectors) for i, place in enumerate(places)}
    return [sum(1 << p for p in places if (number[p] & v).bit_count() % 2) for v in vectors]


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >> 63 else bits


def _joining_links(prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Pairs of places, enough to join all close fingerprints of each bucket.

    Equal values of ``bucket`` are adjacent.  All pairs of a bucket are
    compared, but a pair that others already join isn't returned.
    """
    group, links = np.arange(len(prints)), []
    for step in range(1, len(prints)):
        same = np.flatnonzero(bucket[step:] == bucket[:-step])
        if not len(same):
            break
        close = same[np.bitwise_count(prints[same] ^ prints[same + step]) <= RADIUS]
        for i in close[group[close] != group[close + step]]:
            a, b = int(i), int(i) + step
            while group[a] != a:
                a = group[a]
            while group[b] != b:
                b = group[b]
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while (group != group[group]).any():
            group = group[group]
    return np.array(links, np.int64).reshape(-1, 2)


def _links_in_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("prints")
        prints = members.flatten().to_numpy().view(np.uint64)
        sizes = np.diff(members.offsets.to_numpy())
        links = _joining_links(prints, np.repeat(np.arange(len(sizes)), sizes))
        a, b = prints[links].view(np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def close_pairs(prints: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that join all fingerprints within the radius.

    ``prints`` has one column ``print`` of different values.  Two of them that
    differ in at most three bits are linked, directly or through others that
    differ as little from the next one.
    """
    spark = prints.sparkSession
    found, open_rows, parents = [], prints.withColumn("mask", F.lit(0).cast("long")), [0]
    while parents:
        masks = [(_signed(p), _signed(p | m)) for p in parents for m in covering_masks(ALL_BITS & ~p)]
        # At most 15 masks for each mask of the turn before: 15, 225, 3,375.
        finer = F.broadcast(spark.createDataFrame(masks, "mask long, finer long").distinct())
        member = open_rows.join(finer, "mask").select("print", F.col("finer").alias("mask"))
        member = member.withColumn("kept", F.col("print").bitwiseAND(F.col("mask")))
        sizes = member.groupBy("mask", "kept").agg(F.count("*").alias("n")).where("n > 1")
        member = materialize(member.join(sizes, ["mask", "kept"]))
        lists = member.where(F.col("n") <= bucket).groupBy("mask", "kept").agg(F.collect_list("print").alias("prints"))
        found.append(lists.select("prints").mapInArrow(_links_in_buckets, "a long, b long"))
        open_rows = member.where(F.col("n") > bucket).select("print", "mask")
        parents = [row.mask & ALL_BITS for row in open_rows.select("mask").distinct().collect()]
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def linked_fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprint of every document and the group that it belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    for each row doc_id, ``fingerprint`` in 16 hexadecimal digits and
    ``component_id``, the smallest ``doc_id`` among all documents that can be
    reached over fingerprints with at most three differing bits.  Null, empty
    and blank texts have fingerprint zero and are linked like any other.
    ``doc_id`` may repeat; a null one is never the smallest if there is another.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    prints = materialize(docs.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {kind}, print long"))
    # All copies of a text are one row from here on.
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    joined = components(close_pairs(first.select("print"))).withColumnRenamed("node", "print")
    groups = first.join(joined, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = materialize(groups.join(smallest, "component").select("print", "component_id", "n"))
    # A fingerprint can be that of a third of all rows.  Fewer than FREQUENT of
    # them have more than one in FREQUENT rows; these are joined by broadcast.
    total = first.agg(F.sum("n")).first()[0] or 0
    often = F.broadcast(by_print.where(F.col("n") * FREQUENT > total).drop("n"))
    seldom = by_print.where(F.col("n") * FREQUENT <= total).drop("n")
    found = prints.join(often, "print").unionByName(prints.join(often, "print", "left_anti").join(seldom, "print"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's 64-bit fingerprint and the group of those close to it."""
    return linked_fingerprints(load(spark, data_dir, "documents"))
