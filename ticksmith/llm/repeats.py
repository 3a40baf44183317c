"""Removing passages that a corpus already has, with compressed full-text indexes.

A passage repeats if 13 words in a row also stand in an earlier document.  Two
equal windows of 13 words share their smallest word triple, so that triple says
which shard a window belongs to, and equal windows always meet.  Windows in a
row with one triple travel as one stretch of words.

A passage that many documents share makes as many equal stretches.  Of those,
only the earliest document's can tell another document anything, so each task
settles the later ones itself and sends on just the earliest.

Each shard keeps the stretches that may repeat in an FM-index: the
Burrows-Wheeler transform of one byte per word, in a wavelet tree of bits with
counts.  The documents' windows are then searched backwards, word by word.  A
search ends as soon as only the window itself is left; those that reach 13
words report an interval.  A hash of the window's whole words settles whether
two windows of one interval are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.batches import text_slices
from ticksmith.sources.tables import load

WINDOW = 13
ANCHOR = 3
SLICE_BYTES = 2_000_000
SHARD_BYTES = 8_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# One stretch: its document, first word, number of windows, and the triple's place.
STRETCH = np.dtype([("doc", "<i8"), ("tag", "<i4"), ("start", "<i4"), ("windows", "u1"), ("anchor", "u1")])
# A run of repeated words.
RUN = np.dtype([("doc", "<i8"), ("tag", "<i4"), ("start", "<i4"), ("words", "<i4")])
FOUND = pa.schema([("_id", pa.int64()), ("_tag", pa.int32()), ("start", pa.int32()), ("words", pa.int32())])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread what distinguishes 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, and the number of words of each."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    letter = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    power = np.full(len(data) + 1, FACTOR, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    table = mix(np.arange(1, 257, dtype=np.uint64) * FACTOR)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * power[:-1], out=sums[1:])
    # Divided by the power of its first byte, a word has one sum everywhere.
    inverse = np.uint64(pow(int(power[len(data)]), -1, 2**64))
    hashes = mix((sums[ends] - sums[starts]) * power[len(data) - starts] * inverse)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` words in a row."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        out = out * FACTOR + words[k : len(words) - length + 1 + k]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


class Earliest:
    """The earliest document of every stretch that a task has seen in several."""

    def __init__(self):
        self.keys, self.docs = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def later(self, key: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Whether an earlier document is known to have the same stretch."""
        order = np.lexsort((doc, key))
        heads = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
        keys, least, most = key[order[heads]], doc[order[heads]], np.maximum.reduceat(doc[order], heads)
        at = np.searchsorted(self.keys, keys)
        known = np.r_[self.keys, np.uint64(0)][at] == keys
        known &= at < len(self.keys)
        least[known] = np.minimum(least[known], self.docs[at[known]])
        self.docs[at[known]] = least[known]
        new = ~known & (most > least)
        self.keys = np.insert(self.keys, at[new], keys[new])
        self.docs = np.insert(self.docs, at[new], least[new])
        later = np.zeros(len(key), bool)
        later[order] = doc[order] > np.repeat(least, np.diff(heads, append=len(key)))
        return later


def stretches(
    texts: list[bytes], ids: np.ndarray, tags: np.ndarray, shards: int, earliest: Earliest
) -> Iterator[tuple[int, bytes | None, bytes | None]]:
    """The texts' windows for each shard: its number and the packed stretches.

    Stretches that an earlier document is known to have come as packed runs of
    repeated words instead, with any shard's number.
    """
    words, counts = word_hashes(texts)
    if len(words) < WINDOW:
        return
    ends = np.cumsum(counts)
    doc = np.repeat(np.arange(len(texts)), counts)
    place = np.uint64((1 << 32) - 1)
    triples = run_hashes(words, ANCHOR)
    ranked = (triples & ~place) | np.arange(len(triples), dtype=np.uint64)
    anchor = (sliding_min(ranked, WINDOW - ANCHOR + 1) & place).astype(np.int64)
    whole = np.flatnonzero(doc[: len(anchor)] == doc[WINDOW - 1 :])
    if not len(whole):
        return
    new = np.diff(anchor[whole], prepend=-1) != 0
    new[1:] |= doc[whole[1:]] != doc[whole[:-1]]
    heads = np.flatnonzero(new)
    first, number = whole[heads], np.diff(heads, append=len(whole))
    row = np.empty(len(first), STRETCH)
    row["doc"], row["tag"] = ids[doc[first]], tags[doc[first]]
    row["start"] = first - (ends - counts)[doc[first]]
    row["windows"], row["anchor"] = number, anchor[first] - first
    windows = run_hashes(words, WINDOW)
    # The first and the last window of a stretch cover all of its words.
    later = earliest.later(mix(windows[first] * FACTOR + windows[first + number - 1]) + number.astype(np.uint64), row["doc"])
    if later.any():
        found = np.empty(later.sum(), RUN)
        for name in ("doc", "tag", "start"):
            found[name] = row[name][later]
        found["words"] = number[later] + WINDOW - 1
        yield int(mix(windows[:1])[0] % np.uint64(shards)), None, found.tobytes()
    row, first, number = row[~later], first[~later], number[~later]
    shard = (mix(triples[anchor[first]]) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    letters = (words % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    checks = (windows >> np.uint64(40)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    shard, row, first, number = shard[order], row[order], first[order], number[order]
    cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:], strict=False):
        parts = (
            np.int64(b - a).tobytes(),
            row[a:b].tobytes(),
            letters[ranges(first[a:b], number[a:b] + WINDOW - 1)].tobytes(),
            checks[ranges(first[a:b], number[a:b])].tobytes(),
        )
        yield int(shard[a]), b"".join(parts), None


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class FMIndex:
    """Counts where a pattern of up to ``depth`` bytes occurs in a text.

    The text has to end in a zero, and patterns hold none.
    """

    def __init__(self, text: np.ndarray, depth: int):
        padded = np.r_[text, np.zeros(depth + 8, np.uint8)]
        keys = []
        for at in range(0, depth, 8):
            key = np.zeros(len(text), np.uint64)
            for k in range(at, at + 8):
                key = (key << np.uint64(8)) | (padded[k : k + len(text)] if k < depth else np.uint8(0))
            keys.append(key)
        # Suffixes need order only as deep as patterns go.
        transformed = np.roll(text, 1)[np.lexsort(keys[::-1])]
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=256))]
        self.bits, self.ranks, self.zeros = [], [], []
        for level in range(7, -1, -1):
            bit = (transformed >> level) & 1
            packed = np.packbits(np.r_[bit, np.zeros(64 - len(bit) % 64, np.uint8)], bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.ranks.append(np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.zeros.append(len(bit) - int(bit.sum()))
            transformed = np.r_[transformed[bit == 0], transformed[bit == 1]]
        # Where each byte's run begins at the bottom of the tree.
        self.bottom = self._descend(np.arange(256, dtype=np.uint8), np.zeros(256, np.int64))

    def _descend(self, byte: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, (bits, ranks, zeros) in enumerate(zip(self.bits, self.ranks, self.zeros, strict=True)):
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = ranks[block] + np.bitwise_count(bits[block] & below)
            at = np.where((byte >> (7 - level)) & 1, zeros + ones, at - ones)
        return at

    def extend(self, byte: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of patterns with one more byte in front."""
        ends = self._descend(np.r_[byte, byte], np.r_[low, high]) - np.r_[self.bottom[byte], self.bottom[byte]]
        low, high = np.split(ends, 2)
        return self.before[byte] + low, self.before[byte] + high


def repeated_in_shard(shard: pa.Table) -> pa.Table:
    """The runs of one shard that an earlier document has as well."""
    settled = np.frombuffer(b"".join(shard.column("settled").drop_null().to_pylist()), RUN)
    settled = [pa.array(settled[name].copy()) for name in RUN.names]
    searched = repeated_windows(shard.column("stretches").drop_null())
    return pa.concat_tables([searched, pa.Table.from_arrays(settled, schema=FOUND)])


def repeated_windows(stretches: pa.ChunkedArray) -> pa.Table:
    """Search the windows of a shard's packed stretches in its index."""
    if not len(stretches):
        return FOUND.empty_table()
    rows, letters, checks = [], [], []
    for packed in stretches:
        raw = packed.as_buffer()
        count = int(np.frombuffer(raw, np.int64, 1)[0])
        row = np.frombuffer(raw, STRETCH, count, 8)
        at, windows = 8 + count * STRETCH.itemsize, int(row["windows"].sum(dtype=np.int64))
        size = windows + count * (WINDOW - 1)
        rows.append(row)
        letters.append(np.frombuffer(raw, np.uint8, size, at))
        checks.append(np.frombuffer(raw, np.uint8, 3 * windows, at + size))
    row, text = np.concatenate(rows), np.concatenate(letters)
    check = np.concatenate(checks).reshape(-1, 3).astype(np.int64) @ np.array([1, 1 << 8, 1 << 16])
    number = row["windows"].astype(np.int64)
    starts, check_starts = np.cumsum(number + WINDOW - 1) - (number + WINDOW - 1), np.cumsum(number) - number

    # A window reaches five words or more beyond its triple on one side.  Where
    # neither side of a stretch occurs again, no window of it does.
    side = (WINDOW - ANCHOR + 1) // 2
    eight = np.zeros(len(text) + 8, np.uint64)
    for k in range(ANCHOR + side):
        eight[: len(text) - k] |= text[k:].astype(np.uint64) << np.uint64(8 * k)
    again = np.zeros(len(row), bool)
    for shift in (0, side):
        at = row["anchor"].astype(np.int64) - shift
        inside = np.flatnonzero((at >= 0) & (at + ANCHOR + side <= number + WINDOW - 1))
        _, group, size = np.unique(eight[starts[inside] + at[inside]], return_inverse=True, return_counts=True)
        again[inside] |= size[group] > 1
    row, number, starts, check_starts = row[again], number[again], starts[again], check_starts[again]
    if not len(row):
        return FOUND.empty_table()

    # Stretches stand one after the other with a zero between them.
    lengths = number + WINDOW
    joined = np.zeros(lengths.sum(), np.uint8)
    places = np.cumsum(lengths) - lengths
    joined[ranges(places, lengths - 1)] = text[ranges(starts, lengths - 1)]
    index = FMIndex(joined, WINDOW)
    window, owner = ranges(places, number), np.repeat(np.arange(len(row)), number)
    last = joined[window + WINDOW - 1]
    low, high = index.before[last], index.before[last.astype(np.int64) + 1]
    left = np.arange(len(window))
    for back in range(WINDOW - 2, -1, -1):
        low, high = index.extend(joined[window[left] + back], low, high)
        more = high - low > 1
        left, low, high = left[more], low[more], high[more]

    check, doc = check[ranges(check_starts, number)][left], row["doc"][owner[left]]
    order = np.lexsort((doc, check, low))
    low, check, doc, left = low[order], check[order], doc[order], left[order]
    new = np.r_[True, (np.diff(low) != 0) | (np.diff(check) != 0)][: len(low)]
    earliest = doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(low) else doc
    repeats = np.sort(left[doc > earliest])
    if not len(repeats):
        return FOUND.empty_table()
    offset = ranges(np.zeros(len(number), np.int64), number)
    new = np.r_[True, (np.diff(repeats) != 1) | (np.diff(owner[repeats]) != 0)]
    heads = np.flatnonzero(new)
    of = row[owner[repeats[heads]]]
    covered = np.diff(heads, append=len(repeats)) + WINDOW - 1
    columns = (of["doc"], of["tag"], of["start"] + offset[repeats[heads]], covered)
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, FOUND.types, strict=True)], schema=FOUND)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Runs of words that an earlier document has: _id, _tag, start, words.

    ``docs`` needs ``_id``, ``_tag`` and ``text``.  Runs can overlap.
    """
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shards = total // SHARD_BYTES + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = Earliest()
        for batch in text_slices(batches, "text", SLICE_BYTES):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            ids, tags = batch.column("_id").to_numpy(), batch.column("_tag").to_numpy()
            packed = list(stretches(texts, ids, tags, shards, earliest))
            if packed:
                numbers, raw, settled = zip(*packed, strict=True)
                columns = [pa.array(numbers, pa.int64()), pa.array(raw, pa.binary()), pa.array(settled, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "stretches", "settled"])

    worded = docs.where(F.col("_id").isNotNull() & F.col("text").isNotNull())
    packed = worded.mapInArrow(split, "shard long, stretches binary, settled binary")
    return packed.groupBy("shard").applyInArrow(repeated_in_shard, "_id long, _tag int, start int, words int")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Take the repeated words out of every document.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``.  A word goes if a
    window of 13 words around it also starts in a document with a smaller
    ``doc_id``; the windows are those of the input.  Returns all columns, with
    ``text`` replaced by the kept words joined by single spaces where words
    went, and ``n_words`` and ``n_removed``.  A null text has no words and
    stays null.  Rows without ``doc_id`` stay as they are.  Rows that share a
    ``doc_id`` don't count as earlier than each other.
    """
    keyed = docs.withColumn("_id", F.col("doc_id").cast("long")).withColumn("_tag", F.hash("text"))
    spans = (
        repeated_spans(keyed.select("_id", "_tag", "text"))
        .groupBy("_id", "_tag")
        .agg(F.collect_list(F.struct("start", "words")).alias("_spans"))
    )
    joined = keyed.join(spans, ["_id", "_tag"], "left").drop("_id", "_tag", "n_words", "n_removed")
    fields = [f for f in joined.schema.fields if f.name != "_spans"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, n_words, n_removed = [], [], []
            spans = batch.column("_spans")
            for text, runs in zip(batch.column("text").to_pylist(), spans, strict=True):
                words = text.encode().split() if text else []  # splits at the six ASCII white spaces only
                gone = 0
                if runs.is_valid:
                    kept = np.ones(len(words), bool)
                    for start, length in zip(*(c.to_numpy() for c in runs.values.flatten()), strict=True):
                        kept[start : start + length] = False
                    text = b" ".join([words[i] for i in np.flatnonzero(kept)]).decode()
                    gone = len(words) - int(kept.sum())
                texts.append(text)
                n_words.append(len(words))
                n_removed.append(gone)
            changed = {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays(
                [
                    *(changed.get(f.name, batch.column(f.name)) for f in fields),
                    pa.array(n_words, pa.int64()),
                    pa.array(n_removed, pa.int64()),
                ],
                [*(f.name for f in fields), "n_words", "n_removed"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return joined.mapInArrow(cut, f"{schema}, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier ones, and a checksum of
    the words that stay."""
    cleaned = without_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
    white = F.lit("[ \\t-\\r]+")
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), white, F.lit(" "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(kept).cast("binary"), 256).alias("kept_sha256"))
