"""Every operator over rows with nulls, repeats, clashing names and no rows."""

import os

import pytest
from pyspark.sql import functions as F

from ticksmith.llm import bpe, html_text, language_id, likelihood, near_copies, neighbours, packing, repeats, sharding

SCHEMA = (
    "doc_id long, text string, lang string, start string, length string, group string, n_words string, band string, shard string"
)
LONG = " ".join(f"w{i % 977}x{i}" for i in range(60_000))
TEXTS = [None, "", " \t\n", "one", "one", "...", LONG, LONG, "Straße 漢字 \U0001f600 é", "a\x00b\x0bc\xa0d"]
ROWS = [(i, t, "en" if i % 2 else None, *"pqrstu") for i, t in enumerate(TEXTS)]
ROWS += [ROWS[3], ROWS[6], (3, "another text of the same number", "de", *"pqrstu"), (None, "no number", None, *"pqrstu")]
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def scored(docs):
    return likelihood.score(docs, *likelihood.fit(docs))


def identified(docs):
    return language_id.predict(docs, language_id.fit(docs))


OPERATORS = {
    "sharding": lambda d: sharding.place_documents(d, sharding.even_tree(5), sharding.with_new_region(sharding.even_tree(5))),
    "encoding": lambda d: bpe.decode(bpe.encode(d, f"{TOKENIZERS}/word_bpe_49k.json"), f"{TOKENIZERS}/word_bpe_49k.json"),
    "repeats": repeats.without_repeats,
    "near copies": near_copies.near_copies,
    "languages": identified,
    "likelihood": scored,
    "pages": lambda d: html_text.extract(d.select("lang", F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    assert OPERATORS[name](docs).count() == len(ROWS)
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_packing_holds_every_document(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    packed = packing.pack_texts(docs, TOKENIZERS)
    assert packed.where("piece = 0").count() == len(ROWS)
    assert packing.pack_texts(docs.where("false"), TOKENIZERS).count() == 0


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 0.0], [1.0, 0.0], [0.0, 2.0], [3.0]]
    table = spark.createDataFrame(list(enumerate(vectors)) + [(7, [0.0, 2.0])], "vec_id long, vector array<double>")
    found = neighbours.search(table, table).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(5, 6, 1.0), (5, 7, 0.0), (6, 5, 1.0), (6, 7, 0.0), (7, 5, 0.0), (7, 6, 0.0)]
    assert neighbours.search(table.where("false"), table.where("false")).count() == 0


def test_wordless_texts_have_no_likelihood_per_word(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    none = scored(docs).where("n_words = 0").collect()
    assert {r.doc_id for r in none} == {0, 1, 2}
    assert all(r.log_likelihood == 0 and r.per_word is None for r in none)
