"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
stored as Parquet before the next one starts, so a lost executor costs at most
one stage.  ``run`` applies all of them to the ``documents`` table of a folder.

A stage needs ``doc_id`` and ``text``, and the first one ``lang`` to learn from.
It keeps all other columns as they are, whatever their names; only ``n_chars``
follows the text.  Null, empty and blank texts go in the first stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticksmith.llm.language_id import UNDETERMINED, fit, predict
from ticksmith.llm.near_copies import first_of_each_group
from ticksmith.llm.packing import pack_texts
from ticksmith.llm.repeats import without_repeats
from ticksmith.session import new_work_dir, remove_work_dir
from ticksmith.sources.tables import load

USED = {"doc_id", "text", "lang", "n_chars"}
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """Keep the stage's own columns apart from those of the documents."""

    @wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        names = [name if name in USED else f"column_{i}" for i, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), data_dir).select(*names).toDF(*docs.columns)

    return kept


@keeping_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognizable language.

    These are null texts, texts without a letter, and those that lie between
    two languages.  The languages are learned from the documents' own labels.
    """
    predicted = predict(docs, fit(docs), keep=docs.columns)
    return predicted.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous"))


@keeping_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return first_of_each_group(docs)


@keeping_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages out of documents that an earlier one has as well.

    A document of which nothing is left goes.
    """
    cleaned = without_repeats(docs).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_texts(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of ``data_dir``."""
    work = new_work_dir(spark, "corpus")
    docs = load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
        if number:  # its input is no longer needed
            remove_work_dir(spark, f"{work}/{number - 1}")
    return docs
