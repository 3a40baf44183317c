"""Ranked search by words, with sketches that bound every document's score.

A document's score for an item adds up, over the item's terms, the term's weight
times the impact that the term has in the document.  The impacts of a document's
terms are folded into a sketch of fixed width: a hash deals each term to a place,
and a place keeps the largest impact it gets.  Looked up there, an item's terms
give a score that is never below the true one.  Documents are then scored
exactly in the order of these bounds, until no bound reaches the last of the
best found so far.

Items are a stated set of queries.  They are handled in blocks, each small
enough to go to every task; the documents are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksmith.llm.batches import text_slices
from ticksmith.llm.repeats import mix, word_hashes
from ticksmith.sources.tables import load

BEST = 10
NO_ID = 2**63 - 1  # stands for null, so that these go last
PLACES = 1024  # of a sketch
DOCUMENTS = 2000  # sketched at once
SLICE_BYTES = 2_000_000
BLOCK_BYTES = 500_000  # of text in a block of items
ITEM_BYTES = 1000  # the least that an item counts
SCALE, LENGTH_PART = 1_000_000_000, 75  # LENGTH_PART percent of the length count
# ASCII letters, in lower case, digits and all bytes of other characters; the
# rest parts terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of the texts, and how many each text has."""
    return word_hashes([text.as_py().translate(TERM_BYTES) for text in texts.fill_null("").cast(pa.binary())])


@dataclass
class Corpus:
    """Counts over all documents: those with terms, and all of their terms."""

    documents: int
    terms: int

    def weight(self, holders: int) -> int:
        return floor(1000 * log((2 * self.documents + 2) / (2 * holders + 1)))

    def impacts(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term that occurs so many times adds in texts of a length."""
        share = LENGTH_PART * length * self.documents // max(self.terms, 1)
        return SCALE * times // (1000 * times + 8 * (100 - LENGTH_PART + share))


@dataclass
class Items:
    """A block of items: their different terms, and each item's places there."""

    vocabulary: np.ndarray
    places: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> Items:
        """The items with these texts."""
        found, counts = terms(pa.array(texts, pa.string()))
        vocabulary, place = np.unique(found, return_inverse=True)
        own = [np.unique(part, return_counts=True) for part in np.split(place, np.cumsum(counts)[:-1])]
        return cls(vocabulary, [o[0] for o in own], [o[1] for o in own])


def _term_counts(found: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and number of times of every different term."""
    document = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((found, document))
    document, found = document[order], found[order]
    heads = np.flatnonzero(np.r_[True, (np.diff(document) != 0) | (np.diff(found) != 0)][: len(found)])
    return document[heads], found[heads], np.diff(heads, append=len(found))


def _known(vocabulary: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which terms are in a sorted vocabulary, and their places there."""
    place = np.searchsorted(vocabulary, term)
    there = np.flatnonzero(place < len(vocabulary))
    there = there[vocabulary[place[there]] == term[there]]
    return there, place[there]


def _corpus_counts(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The documents of a task that hold each term.  Place -1 counts those with
    any term, place -2 all terms."""
    holders, documents, total = np.zeros(len(vocabulary), np.int64), 0, 0
    for batch in text_slices(batches, "text", SLICE_BYTES):
        found, counts = terms(batch.column("text"))
        place = _known(vocabulary, _term_counts(found, counts)[1])[1]
        holders += np.bincount(place, minlength=len(vocabulary))
        documents += int((counts > 0).sum())
        total += len(found)
    held = np.flatnonzero(holders)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, held]), pa.array(np.r_[total, documents, holders[held]])], ["place", "n"])


class Ranking:
    """The best documents of each item among those that a task has seen."""

    def __init__(self, items: Items, weights: np.ndarray, corpus: Corpus, best: int):
        self.items, self.corpus, self.best = items, corpus, best
        self.weights = [weights[place] * times for place, times in zip(items.places, items.repeats, strict=True)]
        self.lookup = np.zeros((PLACES, len(items.places)))
        self.sketch_place = (mix(items.vocabulary) % np.uint64(PLACES)).astype(np.int64)
        for item, place in enumerate(items.places):
            np.add.at(self.lookup[:, item], self.sketch_place[place], self.weights[item])
        none = np.zeros(0, np.int64)
        self.scores, self.documents = [none] * len(items.places), [none] * len(items.places)

    def add(self, texts: pa.Array, order: np.ndarray) -> None:
        """Rank more documents.  ``order`` tells which goes first of equals."""
        found, counts = terms(texts)
        document, term, times = _term_counts(found, counts)
        impact = self.corpus.impacts(times, counts[document])
        sketch = np.zeros((len(texts), PLACES))
        np.maximum.at(sketch.ravel(), document * PLACES + (mix(term) % np.uint64(PLACES)).astype(np.int64), impact)
        bounds = sketch @ self.lookup  # whole numbers below 2**53, so exact
        there, place = _known(self.items.vocabulary, term)
        keys, impact = document[there] * len(self.items.vocabulary) + place, impact[there]
        for item in range(len(self.items.places)):
            self._rescore(item, bounds[:, item], keys, impact, order)

    def _rescore(self, item: int, bounds: np.ndarray, keys: np.ndarray, impact: np.ndarray, order: np.ndarray) -> None:
        least = self.scores[item][-1] if len(self.scores[item]) == self.best else 1
        hopeful = np.flatnonzero(bounds >= least)
        hopeful = hopeful[np.argsort(-bounds[hopeful], kind="stable")]
        start, size = 0, 4 * self.best
        while start < len(hopeful) and bounds[hopeful[start]] >= least:
            tried = hopeful[start : start + size]
            wanted = tried[:, None] * len(self.items.vocabulary) + self.items.places[item]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            exact = (np.where(keys[at] == wanted, impact[at], 0) * self.weights[item]).sum(axis=1)
            scores, documents = np.r_[self.scores[item], exact], np.r_[self.documents[item], order[tried]]
            first = np.lexsort((documents, -scores))[: self.best]
            first = first[scores[first] > 0]
            self.scores[item], self.documents[item] = scores[first], documents[first]
            least = scores[first[-1]] if len(first) == self.best else 1
            start, size = start + size, 2 * size


def _ranked(batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, corpus: Corpus, best: int) -> Iterator[pa.RecordBatch]:
    ranking = Ranking(items, weights, corpus, best)
    for batch in text_slices(batches, "text", SLICE_BYTES):
        for start in range(0, batch.num_rows, DOCUMENTS):
            part = batch.slice(start, DOCUMENTS)
            ranking.add(part.column("text"), part.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy())
    item = np.repeat(np.arange(len(items.places)), [len(scores) for scores in ranking.scores])
    columns = [item, np.concatenate(ranking.documents), np.concatenate(ranking.scores).astype(np.int64)]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])


def _blocks(items: DataFrame) -> Iterator[list]:
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        block.append(row)
        size += max(ITEM_BYTES, len(row.text or ""))
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, block: list, id_type: str, best: int) -> DataFrame:
    spark = docs.sparkSession
    items = Items.of([row.text for row in block])
    counts = docs.select("text").mapInArrow(partial(_corpus_counts, vocabulary=items.vocabulary), "place long, n long")
    # One row for each term of the block at most.
    holders = dict(counts.groupBy("place").agg(F.sum("n")).collect())
    corpus = Corpus(holders.get(-1, 0), holders.get(-2, 0))
    weights = np.array([corpus.weight(holders.get(place, 0)) for place in range(len(items.vocabulary))], np.int64)
    rank = partial(_ranked, items=items, weights=weights, corpus=corpus, best=best)
    found = docs.select("doc_id", "text").mapInArrow(rank, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)], f"item long, item_id {id_type}")
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    return found.join(F.broadcast(ids), "item").select("item_id", "rank", doc_id, "score")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The documents with the highest scores for every item.

    ``docs`` needs a whole number ``doc_id`` and ``text``, ``items`` item_id and
    ``text``; other columns are ignored.  Returns item_id, rank (from 1), doc_id
    and score, for scores above 0 only.  Equal scores go by ``doc_id``, nulls
    last.  Repeated rows of either table count as often as they occur.  A null
    text, or one without a letter or digit, has no terms: such a document is
    never found, and such an item finds none.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for block in _blocks(items):
        found = found.unionByName(_search_block(docs, block, id_type, best))
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
