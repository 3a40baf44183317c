"""Byte-pair encoding and decoding with a vocabulary that marks word ends.

A word is a doubly linked list of symbols.  A priority queue holds the rank of
every neighbouring pair that can merge; the lowest rank merges first, the
leftmost among equals.  A merge leaves old entries behind, which are skipped
when they come up and no longer describe two neighbours.  Words repeat, so each
Python worker keeps the ids of the words it has met, up to a fixed number.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticksmith.llm.batches import text_slices
from ticksmith.sources.tables import load

WORDS_KEPT = 500_000
# Beyond these characters the Unicode tables of Python and of the tokenizers
# library differ, so the library's own tables decide there.
BEYOND = regex.compile(r"[^\x00-\u0557]")
# Python's split() takes these four for white space; the vocabulary doesn't.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
WHITE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files:
    itself if printable, else the next free letter from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a string without white space to its ids, as bytes."""

    def __init__(self, path: str):
        super().__init__()
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, ids = spec["model"], spec["model"]["vocab"]
        self.end = model["end_of_word_suffix"]
        self.ids = ids
        self.merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(map(tuple, model["merges"]))
        }
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.letters = byte_letters()
        self.strings = {i: s for s, i in [*ids.items(), *self.special.items()]}

    def split(self, word: str) -> list[list[str]]:
        """The pieces of a word that merge on their own, as byte letters."""
        if BEYOND.search(word):
            return [list(piece) for piece, _ in self.splitter.pre_tokenize_str(word)]
        return [[self.letters[b] for b in p.encode("utf-8")] for p in self.pieces.findall(word)]

    def merge(self, letters: list[str]) -> list[int]:
        """The ids of one piece."""
        letters[-1] += self.end
        symbols = [self.ids[x] for x in letters]
        last = len(symbols) - 1
        after, before = [*range(1, last + 1), -1], [*range(-1, last)]
        merges, queue = self.merges, []
        for at in range(last):
            if found := merges.get((symbols[at], symbols[at + 1])):
                queue.append((found[0], at, found[1], symbols[at], symbols[at + 1]))
        heapq.heapify(queue)
        while queue:
            _, at, merged, left, right = heapq.heappop(queue)
            then = after[at]
            if symbols[at] != left or then < 0 or symbols[then] != right:
                continue  # one of the two has merged with another neighbour
            symbols[at], symbols[then] = merged, -1
            after[at] = follower = after[then]
            if follower >= 0:
                before[follower] = at
                if found := merges.get((merged, symbols[follower])):
                    heapq.heappush(queue, (found[0], at, found[1], merged, symbols[follower]))
            if (leader := before[at]) >= 0 and (found := merges.get((symbols[leader], merged))):
                heapq.heappush(queue, (found[0], leader, found[1], symbols[leader], merged))
        return [s for s in symbols if s >= 0]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        out = self[word] = array("I", [i for p in self.split(word) for i in self.merge(p)]).tobytes()
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a text, little-endian unsigned 32-bit."""
        if any(s in text for s in self.special):
            parts = self.special_split.split(text)
            return b"".join(
                array("I", [self.special[p]]).tobytes() if p in self.special else self._ordinary(p) for p in parts
            )
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        if BEYOND.search(text):
            text = self.normalizer.normalize_str(text)
        elif text.isascii():
            text = text.lower()
        else:
            # Letters change case one by one, without a form for word ends.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = [w for w in WHITE.split(text) if w] if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The vocabulary's strings for ``ids``, one space between them."""
        return " ".join(map(self.strings.__getitem__, array("I", ids)))


@lru_cache
def _words(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every document: doc_id, ids (little-endian unsigned 32-bit).

    ``vocabulary`` is the path of a tokenizer file that every executor can
    read.  ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    A null or empty text has no ids.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(vocabulary)
        for batch in text_slices(batches, "text"):
            ids = [words.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add the decoded ``text`` to rows of doc_id and ``ids``."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(vocabulary)
        for batch in text_slices(batches, "ids"):
            texts = [words.decode(i or b"") for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, text string")


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and checksums of every document's ids and of the text they decode
    to, to compare a stored encoding with its source."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode(encode(load(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
