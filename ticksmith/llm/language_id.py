"""Language identification with error-correcting output codes.

Every language has a codeword of several bits.  One binary classifier for each
bit looks at the text's byte n-grams and says which value the bit has; the
language whose codeword loses least against all of them wins.  A few wrong bits
don't change the outcome, and a text that lies between two codewords is flagged
as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.batches import text_slices
from ticksmith.sources.tables import load

# Texts that the classifiers are fitted on, over all languages.
SAMPLE_ROWS = 2_000
FEATURES = 4096
ROWS_AT_ONCE = 64
STEPS = 150
# Below this share of the decoded probability the best language is ambiguous.
SURE = 0.5
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # features x bits
    bias: np.ndarray
    trust: np.ndarray  # of each bit's classifier, adding up to the number of bits


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language, rows far apart.

    Up to seven languages take every way to split them in two; more take the
    best of some random codes.
    """
    if languages <= 7:
        splits = [(1, *s) for s in itertools.product((1, -1), repeat=max(0, languages - 1)) if -1 in s]
        return np.array(splits, dtype=np.float32).reshape(len(splits), languages).T
    bits = 10 * int(np.ceil(np.log2(languages)))
    random = np.random.default_rng(0)
    tries = (random.choice(np.float32([-1, 1]), (languages, bits)) for _ in range(100))
    return min(tries, key=lambda code: np.max(code @ code.T - np.diag(np.full(languages, 2.0 * bits))))


def features(texts: pa.Array) -> np.ndarray:
    """Root frequencies of hashed byte pairs and triples, a unit row per text.

    Case counts only outside ASCII.  N-grams don't span two texts.
    """
    texts = pc.cast(pc.fill_null(texts, ""), pa.large_binary())
    ends = np.cumsum(np.r_[0, pc.binary_length(texts).to_numpy(zero_copy_only=False)], dtype=np.int64)
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8).astype(np.uint32)
    data += 32 * ((data >= 65) & (data <= 90)).astype(np.uint32)
    text_of = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(ends)) * FEATURES
    counts = np.zeros(len(texts) * FEATURES)
    for n in (2, 3):
        if len(data) < n:
            continue
        gram = data[: len(data) - n + 1] * np.uint32(n)
        for k in range(1, n):
            gram = gram * np.uint32(0x9E3779B1) + data[k : len(data) - n + 1 + k]
        gram = (gram * np.uint32(0x85EBCA6B)) >> np.uint32(20)
        inside = text_of[: len(gram)] == text_of[n - 1 :]
        counts += np.bincount((text_of[: len(gram)] + gram)[inside], minlength=len(counts))
    rows = np.sqrt(counts).reshape(len(texts), FEATURES).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def sample(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` labelled texts, as many of each language as there are.

    A hash of ``doc_id`` decides, so the sample is the same in every run.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row a language
    if not counts:
        return labelled.select("lang", "text").limit(0)
    each = rows / len(counts)
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))))
    unit = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    return labelled.where(unit < share[F.col("lang")]).select("lang", "text").limit(2 * rows)


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Fit one logistic classifier for each bit.

    ``labelled`` needs ``doc_id``, ``text`` and ``lang``.  Rows without a text
    or language teach nothing; without any row, the model knows no language.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                raw = [row.astype(np.float16).tobytes() for row in features(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(raw, pa.binary())], ["lang", "row"])

    taught = sample(labelled, rows).mapInArrow(vectors, "lang string, row binary").toArrow()
    languages = sorted(set(taught["lang"].to_pylist()))
    codes = codewords(len(languages))
    x = np.frombuffer(b"".join(taught["row"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    y = codes[[languages.index(lang) for lang in taught["lang"].to_pylist()]] if languages else codes[:0]
    weights, bias = np.zeros((FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    speed, rate = np.zeros_like(weights), 20.0
    for _ in range(STEPS if len(x) else 0):
        slope = -y / (1 + np.exp(y * (x @ weights + bias))) / len(x)
        speed = 0.9 * speed - rate * (x.T @ slope + 1e-5 * weights)
        weights += speed
        bias -= rate / 10 * slope.sum(axis=0)
    right = np.mean((x @ weights + bias) * y > 0, axis=0) - 0.5 if len(x) else np.ones(codes.shape[1])
    trust = np.maximum(right, 0.01)
    return Model(languages, codes, weights, bias, (trust / max(trust.sum(), 1e-9) * len(trust)).astype(np.float32))


def decode(margins: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each row, and its share of the probability."""
    loss = np.stack([(np.logaddexp(0, -margins * code) * model.trust).sum(axis=1) for code in model.codes], axis=1)
    likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
    best = loss.argmin(axis=1)
    return best, likely[np.arange(len(best)), best] / likely.sum(axis=1)


def predict(docs: DataFrame, model: Model, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Language of every text: the columns to ``keep``, lang_pred, score, ambiguous.

    ``docs`` needs ``text`` and those columns; others are ignored.  A text
    that is null or has no letter is ``und`` with score 0, as is every text if
    the model knows no language.
    """
    kept = [docs.schema[c] for c in keep if c not in ("lang_pred", "score", "ambiguous")]
    names = [f.name for f in kept]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size for each bit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches, "text"):
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = part.column("text")
                worded = np.array([bool(t and LETTER.search(t)) for t in texts.to_pylist()])
                if known.languages:
                    best, share = decode(features(texts) @ known.weights + known.bias, known)
                    langs = np.where(worded, np.array(known.languages, dtype=object)[best], UNDETERMINED)
                    scores = np.where(worded, share, 0.0)
                else:
                    langs, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(n) for n in names),
                        pa.array(langs.tolist(), pa.string()),
                        pa.array(scores, pa.float64()),
                        pa.array((scores < SURE) & (langs != UNDETERMINED)),
                    ],
                    [*names, "lang_pred", "score", "ambiguous"],
                )

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.select("text", *[n for n in names if n != "text"]).mapInArrow(
        run, f"{schema}lang_pred string, score double, ambiguous boolean"
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, to measure accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = load(spark, data_dir, "documents")
    predicted = predict(docs, fit(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
