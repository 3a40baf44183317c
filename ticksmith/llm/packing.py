"""Packing tokenized documents into training sequences of a fixed length.

Best fit in bulk: the longest pieces go first, and each goes to the sequence
with the smallest gap that still holds it.  Lengths are whole numbers up to the
capacity, so pieces and gaps, sorted by size, are runs of equal sizes.  One
sweep places all pieces of a length at once: their successors among the gaps
are whole runs, rank within the length says which piece gets which sequence,
and the gaps that remain are sorted in again for the next sweep.  Spark counts
and ranks the pieces and carries each to its place; a sweep touches only runs,
whose number depends on the capacity and not on the number of pieces.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.batches import text_slices
from ticksmith.llm.numbering import numbered
from ticksmith.session import materialize
from ticksmith.sources.tables import load

CAPACITY = 1024
END_OF_DOCUMENT = 2
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache
def _encoder(folder: str):
    """A function from a text to its token ids.

    The rank file and the tokenizer file hold the same vocabulary.  The first
    is several times faster; its splitter gives up on runs of a million spaces
    or so, and those texts take the second.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
            return whole.encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, tokenizers: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each
    document ends in ``end_id``; a null or empty text is that token alone.
    Only the first piece of a cut document can be shorter than ``capacity``.
    Returns doc_id, piece, start (tokens of the document before the piece),
    length and ``ids``, little-endian unsigned 32-bit.
    """

    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizers)
        for batch in text_slices(batches, "text"):
            rows, numbers, starts, lengths, ids = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                tokens = array("I", encode(text or ""))
                tokens.append(end_id)
                raw, total = tokens.tobytes(), len(tokens)
                start, end, number = 0, total % capacity or capacity, 0
                while start < total:
                    rows.append(row)
                    numbers.append(number)
                    starts.append(start)
                    lengths.append(end - start)
                    ids.append(raw[4 * start : 4 * end])
                    start, end, number = end, end + capacity, number + 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(numbers, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, longest first.

    Each row is one run: length, rank of its first piece, pieces per sequence,
    first sequence, offset of the run's first piece in its sequence.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of (first sequence, sequences)
    opened, runs = 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = next((g for g in range(length, capacity) if gaps.get(g)), capacity)
            each = min(gap // length, left)
            if gap == capacity:
                first, there = opened, left // each
                opened += there
            else:
                first, there = gaps[gap].pop()
            used = min(there, left // each)
            if used < there:
                gaps[gap].append((first + used, there - used))
            runs.append((length, rank, each, first, capacity - gap))
            gaps.setdefault(gap - each * length, []).append((first, used))
            rank += used * each
            left -= used * each
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, in as few sequences as
    best fit by decreasing length finds.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``)
    and has to be stored, since it is read more than once.  Other columns are
    kept.  The pieces of a sequence fill it from offset 0 without gaps; pieces
    of equal length are interchangeable.  Without pieces there are no sequences.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs: dict[int, list[tuple[int, ...]]] = {}
    for length, *run in best_fit_runs(counts, capacity).tolist():
        runs.setdefault(length, []).append(tuple(run))
    run_type = "array<struct<rank:long, each:long, first:long, offset:long>>"
    # A row for each length, so ``capacity`` at most.
    table = pieces.sparkSession.createDataFrame(list(runs.items()), f"_length long, _runs {run_type}")
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    ranked = numbered(pieces, "length", ["doc_id", "piece"], ["doc_id", "piece"], "_rank")
    placed = ranked.join(F.broadcast(table), F.col("length") == F.col("_length")).withColumn(
        "_run", F.array_max(F.filter("_runs", lambda run: run["rank"] <= F.col("_rank")))
    )
    inside = F.col("_rank") - F.col("_run.rank")
    return placed.select(
        *kept,
        (F.col("_run.first") + F.floor(inside / F.col("_run.each"))).alias("sequence_id"),
        (F.col("_run.offset") + inside % F.col("_run.each") * F.col("length")).alias("offset"),
    )


def pack_texts(docs: DataFrame, tokenizers: str, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack documents: each piece's doc_id, piece, start, length,
    ids_crc32, sequence_id and offset.

    ``with_ids`` adds ``ids``, the piece's tokens as little-endian unsigned
    32-bit numbers; a sequence is those of its pieces, by offset."""
    own = ["ids"] if with_ids else []
    pieces = token_pieces(docs, tokenizers).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *own)
    return pack(materialize(pieces))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in training sequences of at most 1,024 tokens, with a
    checksum of each piece's ids."""
    return pack_texts(load(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
