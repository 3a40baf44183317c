"""Scoring documents by masked pseudo-likelihood.

A small network sees the two words on either side of a place and predicts the
word there.  A document's score is the sum of the log-probabilities of all its
words, each given its neighbours.

The hash of a word gives it two digits.  The network predicts the first digit,
and then the second given the first; among the words that have both digits in
common, a word's share is that of its count in the whole corpus.  So a word's
probability is its frequency, times what the neighbours make of its digits.
The counts are a table with a row for each different word, which grows with the
corpus.  Texts are cut into slices of bounded size, each with its own
vocabulary; a slice gets the counts of these words alone.

Copies of the network each learn from a fixed number of words and are averaged,
so the result hardly depends on how the corpus is partitioned.  What a copy has
learned of a neighbouring word weighs as much as the places where it met it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticksmith.llm.batches import text_slices
from ticksmith.llm.repeats import word_hashes
from ticksmith.session import materialize
from ticksmith.sources.tables import load

DIGITS = 32  # values of each of a word's two digits
NEIGHBOURS = (-2, -1, 1, 2)
CONTEXTS = 4096  # what the network tells apart at each neighbouring place
WIDTH = 16
ROUNDS = 2  # each predicts its share of the words, all of them together every word
COPY_WORDS = 2_000_000  # that a copy of the network learns from
BATCH = 1024
RATE = 0.3
SCORED_AT_ONCE = 2048
FAN_IN = 16
EDGE = 0  # stands for what is beyond the ends of a text
UNSEEN = 0.5  # the count of a new word


class Network(NamedTuple):
    inner: np.ndarray  # a row for each neighbouring place and context
    outer: np.ndarray  # WIDTH x both digits
    first: np.ndarray  # log-frequency of each first digit in the corpus
    second: np.ndarray  # that of each second digit, given the first
    words: float  # in the corpus

    def hidden(self, around: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.inner[around[:, k]] for k in range(len(NEIGHBOURS))))

    def chances(self, hidden: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probabilities of both digits of each place, the second given ``first``."""
        odds = (hidden @ self.outer).reshape(-1, 2, DIGITS)
        odds[:, 0] += self.first
        odds[:, 1] += self.second[first]
        np.exp(np.clip(odds, -40, 40, out=odds), out=odds)
        odds /= odds.sum(axis=2, keepdims=True)
        return odds


def packed(values: np.ndarray) -> bytes:
    """Compressed, with the first bytes of all numbers together, then the second ones."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: pa.Buffer, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Slice(NamedTuple):
    """Some texts, as places in their sorted vocabulary of hashes."""

    lengths: np.ndarray
    vocabulary: np.ndarray
    places: np.ndarray

    @staticmethod
    def all_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Slice]]:
        kinds = (np.int64, np.uint64, np.uint32)
        for batch in batches:
            for i in range(batch.num_rows):
                parts = (batch.column(c)[i].as_buffer() for c in Slice._fields)
                yield batch.column("slice")[i].as_py(), Slice(*map(unpacked, parts, kinds))

    def around(self) -> np.ndarray:
        """For every word the rows of ``Network.inner`` that its neighbours have."""
        context = (1 + (self.vocabulary // np.uint64(DIGITS**2)) % np.uint64(CONTEXTS - 1)).astype(np.int64)[self.places]
        text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        out = np.empty((len(context), len(NEIGHBOURS)), np.int64)
        for k, shift in enumerate(NEIGHBOURS):
            inside = np.roll(text, -shift) == text
            inside[-shift if shift > 0 else 0 : None if shift > 0 else -shift] = False
            out[:, k] = k * CONTEXTS + np.where(inside, np.roll(context, -shift), EDGE)
        return out

    def digits(self) -> tuple[np.ndarray, np.ndarray]:
        """Both digits of every word of the vocabulary."""
        return np.divmod((self.vocabulary % np.uint64(DIGITS**2)).astype(np.int64), DIGITS)


def sliced(docs: DataFrame) -> DataFrame:
    """Slices of whole texts, stored, so that each keeps its number."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, "text"):
            hashes, lengths = word_hashes([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()])
            vocabulary, places = np.unique(hashes, return_inverse=True)
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id"))
            parts = lengths.astype(np.int64), vocabulary, places.astype(np.uint32)
            columns = [pa.array([number], pa.int64()), ids, *(pa.array([packed(part)], pa.binary()) for part in parts)]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "doc_id", *Slice._fields])
            number += 1

    schema = f"slice long, doc_id array<{kind}>, lengths binary, vocabulary binary, places binary"
    return materialize(docs.select("doc_id", "text").mapInArrow(run, schema))


def vocabularies(slices: DataFrame) -> DataFrame:
    """Every word of each slice and how often it is there: slice, word, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in Slice.all_of(batches):
            n = np.bincount(part.places, minlength=len(part.vocabulary))
            columns = np.full(len(n), number), part.vocabulary.view(np.int64), n
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["slice", "word", "n"])

    return slices.drop("doc_id").mapInArrow(run, "slice long, word long, n long")


def train(network: Network, around: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """One pass over the places by gradient descent, in place."""
    for at in range(0, len(first), BATCH):
        near, a, b = (part[at : at + BATCH] for part in (around, first, second))
        hidden, each = network.hidden(near), np.arange(len(a))
        slope = network.chances(hidden, a)
        slope[each, 0, a] -= 1
        slope[each, 1, b] -= 1
        slope = slope.reshape(len(a), -1)
        back = (slope @ network.outer.T) * (1 - hidden * hidden)
        network.outer[:] -= RATE / 16 * (hidden.T @ slope) / np.sqrt(BATCH)
        rows = near.ravel()
        order = np.argsort(rows)
        heads = np.flatnonzero(np.diff(rows[order], prepend=-1))
        sums = np.add.reduceat(back[order // len(NEIGHBOURS)], heads, axis=0)
        network.inner[rows[order][heads]] -= RATE * sums / np.sqrt(np.diff(heads, append=len(rows)))[:, None]


def summed(slices: DataFrame, of_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of one vector from every partition of ``slices``.

    Vectors are added in groups of ``FAN_IN``, level by level, so that no task
    and not the driver receives more than a few.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = of_partition(batches).astype(np.float32)
        at = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([vector.tobytes()])], ["at", "vector"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_buffer(), np.float32).astype(np.float64) for v in group.column("vector")).astype(np.float32)
        return pa.table({"at": group.column("at").slice(0, 1), "vector": pa.array([total.tobytes()], pa.binary())})

    vectors = slices.drop("doc_id").mapInArrow(run, "at long, vector binary")
    partitions = slices.rdd.getNumPartitions()
    while partitions > FAN_IN:
        group = F.floor(F.col("at") / FAN_IN)
        vectors = vectors.withColumn("at", group).groupBy("at").applyInArrow(add, "at long, vector binary")
        partitions = -(-partitions // FAN_IN)
    return sum(np.frombuffer(r["vector"], np.float32).astype(np.float64) for r in vectors.collect())  # at most FAN_IN rows


def untrained(words: DataFrame) -> Network:
    """A network that knows the frequencies of digits and nothing of neighbours."""
    cells = np.full(DIGITS**2, UNSEEN)
    cell = F.col("word").bitwiseAND(DIGITS**2 - 1)
    for row in words.groupBy(cell.alias("cell")).agg(F.sum("n").alias("n")).collect():  # DIGITS**2 at most
        cells[row["cell"]] += row["n"]
    cells = cells.reshape(DIGITS, DIGITS)
    first = cells.sum(axis=1)
    random = np.random.default_rng(0)
    return Network(
        random.normal(0, 0.1, (len(NEIGHBOURS) * CONTEXTS, WIDTH)).astype(np.float32),
        random.normal(0, 0.1, (WIDTH, 2 * DIGITS)).astype(np.float32),
        np.log(first / first.sum()).astype(np.float32),
        np.log(cells / first[:, None]).astype(np.float32),
        float(first.sum()),
    )


def trained(slices: DataFrame, network: Network, turn: int) -> Network:
    """The average of copies of ``network``, each taught its share of the words."""
    shared = slices.sparkSession.sparkContext.broadcast(network)  # of fixed size

    def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        start = shared.value
        contexts = len(start.inner)

        def fresh() -> tuple[Network, np.ndarray]:
            return start._replace(inner=start.inner.copy(), outer=start.outer.copy()), np.zeros(contexts)

        def weighted(copy: Network, met: np.ndarray) -> np.ndarray:
            return np.r_[(copy.inner * met[:, None]).ravel(), copy.outer.ravel() * met.sum(), met]

        total, (copy, met) = 0, fresh()
        for _, part in Slice.all_of(batches):
            masked = np.arange(turn, len(part.places), ROUNDS)
            masked = np.random.default_rng(len(part.places)).permutation(masked)
            around, (first, second) = part.around()[masked], part.digits()
            train(copy, around, first[part.places[masked]], second[part.places[masked]])
            met += np.bincount(around.ravel(), minlength=contexts)
            if met.sum() * ROUNDS >= COPY_WORDS * len(NEIGHBOURS):
                total = total + weighted(copy, met)
                copy, met = fresh()
        return total + weighted(copy, met)

    total = summed(slices, learn) + np.zeros(network.inner.size + network.outer.size + len(network.inner))
    inner, outer, met = np.split(total, np.cumsum([network.inner.size, network.outer.size]))
    if not met.any():
        return network
    rows = np.where(met[:, None] > 0, inner.reshape(-1, WIDTH) / np.maximum(met, 1)[:, None], network.inner)
    return network._replace(inner=rows.astype(np.float32), outer=(outer / met.sum()).reshape(WIDTH, -1).astype(np.float32))


def fit_slices(slices: DataFrame) -> Network:
    network = untrained(vocabularies(slices))
    copies = int(-(-network.words // COPY_WORDS))
    for turn in range(ROUNDS):
        network = trained(slices.coalesce(copies), network, turn)
    return network


def counts_elsewhere(words: DataFrame) -> DataFrame:
    """The count in all slices of each word that a slice shares with others.

    A word has one row for each slice at most, however frequent it is.
    """
    total = F.sum("n").over(Window.partitionBy("word"))
    return words.withColumn("total", total).where("total > n").select("slice", "word", F.col("total").alias("n"))


def score_slices(slices: DataFrame, counts: DataFrame, network: Network) -> DataFrame:
    """Scores of all texts, given the corpus' counts of each slice's words.

    A word without a row in ``counts`` is only in its slice.
    """
    kind = slices.schema["doc_id"].dataType.elementType.simpleString()
    shared = slices.sparkSession.sparkContext.broadcast(network)  # of fixed size

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        network = shared.value
        ((_, part),) = Slice.all_of(texts.combine_chunks().to_batches())
        n = np.bincount(part.places, minlength=len(part.vocabulary))
        n[np.searchsorted(part.vocabulary, known.column("word").to_numpy().view(np.uint64))] = known.column("n").to_numpy()
        first, second = part.digits()
        share = np.log(np.maximum(n, UNSEEN) / network.words) - network.first[first] - network.second[first, second]
        around, each = part.around(), share[part.places]
        for at in range(0, len(each), SCORED_AT_ONCE):
            here = part.places[at : at + SCORED_AT_ONCE]
            chances = network.chances(network.hidden(around[at : at + SCORED_AT_ONCE]), first[here])
            rows = np.arange(len(here))
            each[at : at + SCORED_AT_ONCE] += np.log(chances[rows, 0, first[here]]) + np.log(chances[rows, 1, second[here]])
        total = np.bincount(np.repeat(np.arange(len(part.lengths)), part.lengths), each, len(part.lengths))
        ids = texts.column("doc_id").combine_chunks().flatten()
        return pa.table({"doc_id": ids, "n_words": pa.array(part.lengths), "log_likelihood": pa.array(total, pa.float64())})

    scored = (
        slices.groupBy("slice")
        .cogroup(counts.select(F.col("slice").alias("slice"), "word", "n").groupBy("slice"))
        .applyInArrow(run, f"doc_id {kind}, n_words long, log_likelihood double")
    )
    return scored.withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def fit(docs: DataFrame) -> tuple[DataFrame, Network]:
    """Learn from every text of ``docs``, which needs ``doc_id`` and ``text``.

    Returns the count of every word (``word`` is its hash) and the network.
    """
    slices = sliced(docs)
    counts = vocabularies(slices).groupBy("word").agg(F.sum("n").alias("n"))
    return materialize(counts), fit_slices(slices)


def score(docs: DataFrame, counts: DataFrame, network: Network) -> DataFrame:
    """Log-likelihood of every text: doc_id, n_words, log_likelihood, per_word.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and
    repeated rows are scored each.  A text without words (null, empty or blank)
    has a log-likelihood of 0 and no value per word.
    """
    slices = sliced(docs)
    known = vocabularies(slices).select("slice", "word").join(counts, "word", "left").fillna(0, ["n"])
    return score_slices(slices, known, network)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a network trained on all of them."""
    slices = sliced(load(spark, data_dir, "documents"))
    return score_slices(slices, counts_elsewhere(vocabularies(slices)), fit_slices(slices))
