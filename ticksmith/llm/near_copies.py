"""Groups of near-duplicate documents by ProbMinHash.

A document is a set of five-word shingles, each weighted by how often it
occurs.  Every shingle sends arrivals of a Poisson process at the rate of its
weight to the places of a signature, and the first arrival at a place wins it.
Two signatures agree at a place with a chance equal to the probability Jaccard
similarity.  A shingle stops as soon as it is later than the last place won.

Documents that agree on all places of a band share a bucket.  In each bucket,
all are compared with the earliest document by their exact similarity, and
documents linked through others form one group.  Where a bucket still holds
several groups, a second pass compares every two of its documents that are in
different ones, block by block.  Equal texts are one document throughout,
however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.batches import text_slices
from ticksmith.llm.components import components
from ticksmith.llm.repeats import FACTOR, mix, run_hashes, word_hashes
from ticksmith.session import materialize
from ticksmith.sources.tables import load

SHINGLE = 5
BANDS = 16
PLACES = 4  # in each band
SIMILAR = 0.8
# A block of texts that are compared at once, by the size of their shingles and
# what each text takes besides.
BLOCK_BYTES = 4_000_000
TEXT_BYTES = 8_000
COLUMNS = 2048  # shingles that are multiplied at once


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of every text and the text that each belongs to.  A text
    of fewer words is one shingle."""
    words, counts = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    runs = run_hashes(words, SHINGLE)
    inside = text[: len(runs)] == text[len(text) - len(runs) :]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    starts = np.cumsum(counts) - counts
    whole = [run_hashes(words[starts[i] : starts[i] + counts[i]], int(counts[i]))[0] for i in short]
    return np.r_[runs[inside], np.array(whole, np.uint64)], np.r_[text[: len(runs)][inside], short]


def signatures(shingle: np.ndarray, text: np.ndarray, texts: int, places: int = BANDS * PLACES) -> np.ndarray:
    """A row of winning shingles for each text; zeros if it has none."""
    _, at, weight = np.unique(mix(shingle ^ mix(text.astype(np.uint64) + FACTOR)), return_index=True, return_counts=True)
    shingle, text = shingle[at], text[at]
    first = np.full(texts * places, np.inf)
    winner = np.zeros(texts * places, np.uint64)
    time, step = np.zeros(len(at)), FACTOR[None]
    while len(shingle):
        draw = mix(shingle + step)
        time = time - np.log(((draw >> np.uint64(11)) + np.uint64(1)) / 2.0**53) / weight
        place = text * places + (mix(draw) % np.uint64(places)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = time == first[place]
        winner[place[won]] = shingle[won]
        early = time < first.reshape(texts, places).max(axis=1)[text]
        shingle, text, weight, time, step = shingle[early], text[early], weight[early], time[early], step + FACTOR
    return winner.reshape(texts, places)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two texts by their shingles, repeated as they occur."""
    both, where = np.unique(np.r_[a, b], return_inverse=True)
    x = np.bincount(where[: len(a)], minlength=len(both)).astype(float)
    y = np.bincount(where[len(a) :], minlength=len(both)).astype(float)
    shared = (x > 0) & (y > 0)
    ratio = x[shared] / y[shared]
    return float(sum(x[shared][ratio == r].sum() / np.maximum(x, r * y).sum() for r in np.unique(ratio)))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        found, text = shingles(batch.column("text").fill_null("").cast(pa.binary()).to_pylist())
        won = signatures(found, text, batch.num_rows).reshape(batch.num_rows, BANDS, PLACES)
        keys = np.zeros((batch.num_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for place in range(PLACES):
            keys = mix(keys * FACTOR + won[:, :, place])
        worded = np.bincount(text, minlength=batch.num_rows) > 0
        rows = pa.ListArray.from_arrays(
            pa.array(np.r_[0, np.cumsum(worded * BANDS)], pa.int32()), pa.array(keys[worded].view(np.int64).ravel())
        )
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), rows], ["doc_id", "content", "bands"])


def _packed_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        found, text = shingles(batch.column("text").fill_null("").cast(pa.binary()).to_pylist())
        found = (found >> np.uint64(32)).astype(np.uint32)[np.argsort(text, kind="stable")]
        ends = np.cumsum(np.bincount(text, minlength=batch.num_rows))
        raw = [part.tobytes() for part in np.split(found, ends[:-1])]
        yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(raw, pa.binary())], ["content", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("a_shingles"), batch.column("b_shingles"), strict=True)
        close = [probability_jaccard(*(np.frombuffer(s.as_buffer(), np.uint32) for s in p)) >= SIMILAR for p in pairs]
        yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))


def _packed(texts: DataFrame, sought: DataFrame) -> DataFrame:
    """The shingles of the contents in ``sought``."""
    packed = texts.join(sought, "content", "left_semi").mapInArrow(_packed_shingles, "content long, shingles binary")
    return materialize(packed.dropDuplicates(["content"]))


def _similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of contents that are similar enough."""
    pairs = materialize(pairs.distinct())
    packed = _packed(texts, pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct())
    a, b = (packed.select(F.col("content").alias(x), F.col("shingles").alias(f"{x}_shingles")) for x in "ab")
    return materialize(pairs.join(a, "a").join(b, "b").mapInArrow(_similar, "a long, b long"))


def similarity_bounds(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """The most that each text of ``a`` can be similar to each of ``b``.

    If the shingles that two texts share make up the parts p and q of them,
    their similarity is at most pq / (p + q - pq), and just that if no shingle
    occurs twice in a text.
    """
    text = np.repeat(np.arange(len(a) + len(b), dtype=np.uint64), [len(t) for t in a + b])
    keys, weight = np.unique(np.concatenate(a + b).astype(np.uint64) << np.uint64(32) | text, return_counts=True)
    text, shingle = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), keys >> np.uint64(32)
    part = (weight / np.bincount(text, weight)[text]).astype(np.float32)
    column = np.cumsum(np.diff(shingle, prepend=shingle[:1]) != 0)
    in_a = text < len(a)
    shared = (np.bincount(column, in_a) > 0) & (np.bincount(column, ~in_a) > 0)
    kept = shared[column]
    text, part, column = text[kept], part[kept], (np.cumsum(shared) - 1)[column[kept]]
    p, q = np.zeros((2, len(a), len(b)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        here = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        parts = np.zeros((len(a) + len(b), COLUMNS), np.float32)
        parts[text[here], column[here] - start] = part[here]
        has = (parts > 0).astype(np.float32)
        p += parts[: len(a)] @ has[len(a) :].T
        q += has[: len(a)] @ parts[len(a) :].T
    return p * q / np.maximum(p + q - p * q, np.float32(1e-9))


def _links_of_blocks(table: pa.Table) -> pa.Table:
    """Links between the groups in two blocks of a bucket, or within one."""
    table = table.sort_by("block")
    block = table.column("block").to_numpy()
    content, group = (table.column(c).to_numpy().copy() for c in ("content", "group"))
    texts = [np.frombuffer(s.as_buffer(), np.uint32) for s in table.column("shingles")]
    low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
    ends, starts = np.searchsorted(block, low, side="right"), np.searchsorted(block, high)
    links = []
    if ends and starts < len(texts) and group.min() != group.max():
        close = similarity_bounds(texts[:ends], texts[starts:]) >= SIMILAR - 1e-4
        for i, j in np.argwhere(close & (group[:ends, None] != group[None, starts:])):
            j += starts
            if group[i] != group[j] and probability_jaccard(texts[i], texts[j]) >= SIMILAR:
                links.append((content[i], content[j]))
                group[group == group[j]] = group[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def _links_between_groups(member: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that join all groups with similar texts in a bucket.

    ``member`` has content, group and band.  Texts of a bucket's main group are
    only compared with the others, so one large group costs little.
    """
    sizes = member.groupBy("band", "group").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups"))
    member = materialize(member.join(main.where("groups > 1").drop("groups"), "band"))
    packed = _packed(texts, member.select("content").distinct())
    member = member.join(packed.select("content", (F.octet_length("shingles") + TEXT_BYTES).alias("size")), "content")
    in_main = F.col("group") == F.col("main")
    member = materialize(member.withColumn("main_size", F.when(in_main, F.col("size")).otherwise(0)))
    blocks = member.groupBy("band").agg(F.sum("size").alias("size"), F.sum("main_size").alias("main_size"))
    # A bucket that fits in one block is not parted into main group and others.
    whole = F.col("size") <= BLOCK_BYTES
    blocks = blocks.select(
        "band",
        F.when(whole, 1).otherwise(F.ceil((F.col("size") - F.col("main_size")) / BLOCK_BYTES)).cast("long").alias("others"),
        F.when(whole, 0).otherwise(F.ceil(F.col("main_size") / BLOCK_BYTES)).cast("long").alias("mains"),
    )
    spread = F.xxhash64("content", "band")
    block = F.when(in_main & (F.col("mains") > 0), F.col("others") + F.pmod(spread, "mains")).otherwise(F.pmod(spread, "others"))
    last = F.when(F.col("block") < F.col("others"), F.col("others") + F.col("mains")).otherwise(F.col("others")) - 1
    placed = (
        member.select("content", "group", "main", "band")
        .join(blocks, "band")
        .withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .select("content", "group", "band", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    )
    return materialize(placed.join(packed, "content").groupBy("band", "low", "high").applyInArrow(_links_of_blocks, "a long, b long"))


def content() -> Column:
    """A number for the text of a row.  Texts without words don't share one
    unless the ``doc_id`` is the same."""
    worded = F.coalesce(F.col("text").rlike("[^ \\t-\\r]"), F.lit(False))
    return F.when(worded, F.xxhash64("text")).otherwise(F.xxhash64("text", "doc_id"))


def near_copies(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    for each row doc_id, ``content`` (equal for equal texts), ``class_id``, the
    smallest ``doc_id`` of the group, and ``is_first``, true for the text of
    that document.  Equal texts are always in one group.  A text without words
    (null, empty or blank) is alone in its group, as is a text without near
    copies.  ``doc_id`` may be null or repeat; nulls come last.
    """
    docs = docs.select("doc_id", content().alias("content"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    banded = docs.mapInArrow(_bands, f"doc_id {kind}, content long, bands array<long>")
    order = F.struct(F.isnull("doc_id"), "doc_id")
    banded = banded.groupBy("content").agg(F.min_by("doc_id", order).alias("doc_id"), F.first("bands").alias("bands"))
    banded = materialize(banded)
    # Of equal texts, the first document's stands for all.
    first = banded.select("content", F.col("doc_id").alias("_first"))
    texts = docs.join(first, "content").where(F.col("doc_id").eqNullSafe(F.col("_first"))).select("content", "text")

    member = banded.select("content", "doc_id", F.explode("bands").alias("band"))
    earliest = member.groupBy("band").agg(
        F.min_by("content", F.struct(F.isnull("doc_id"), "doc_id", "content")).alias("b"), F.count("*").alias("n")
    )
    pairs = member.join(earliest.where("n > 1"), "band").where("content != b").select(F.col("content").alias("a"), "b")
    links = _similar_pairs(pairs, texts)

    # A text can be unlike the earliest of its bucket and like another there.
    member = materialize(_grouped(banded, links).select("content", "group", F.explode("bands").alias("band")))
    links = links.unionByName(_links_between_groups(member, texts))

    grouped = materialize(_grouped(banded, links).select("content", "doc_id", "group"))
    leaders = grouped.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "content")).alias("leader"))
    classes = grouped.join(leaders, "group").select(
        "content", F.col("leader.doc_id").alias("class_id"), F.col("leader.content").alias("_leader")
    )
    is_first = (F.col("content") == F.col("_leader")) & F.col("doc_id").eqNullSafe(F.col("class_id"))
    return docs.select("doc_id", "content").join(classes, "content").select("doc_id", "content", "class_id", is_first.alias("is_first"))


def _grouped(banded: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``group``, which linked contents share."""
    found = components(links).select(F.col("node").alias("content"), F.col("component"))
    return banded.join(found, "content", "left").withColumn("group", F.coalesce("component", "content"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that come first in their groups, one of each."""
    first = near_copies(docs).where("is_first").select(F.col("doc_id").alias("_id"), F.col("content").alias("_content"))
    keyed = docs.withColumn("_content", content())
    kept = keyed.join(first.distinct(), (keyed["_content"] == first["_content"]) & keyed["doc_id"].eqNullSafe(first["_id"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_content"]).drop("_content")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the first document of its group of near copies."""
    return near_copies(load(spark, data_dir, "documents")).select("doc_id", "class_id", "is_first")
