"""Encoding, packing, sharding, search, extraction, languages, fingerprints."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticksmith.llm import bpe, fingerprints, html_text, language_id, likelihood, neighbours, packing, sharding

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TEXTS = ["Hello, WORLD! it's 12 o'clock", "Ünïcode ΑΣ ﬁ \U0001f600 漢字", "a<|endoftext|>b", "", "x" * 3000, "tab\tand\nline  ", "İstanbul ǅ"]


def test_encoding_and_decoding_equal_the_tokenizers_library(spark):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        ids = library.encode(TEXTS[row.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_sequences_are_full_and_without_gaps(spark):
    rng = random.Random(0)
    rows = [(i, " ".join("word" for _ in range(int(rng.expovariate(1 / 400))))) for i in range(400)]
    packed = packing.pack_texts(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZERS).toPandas()
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert pieces.length.sum() <= 1024
    least = -(-packed.length.sum() // 1024)
    assert packed.sequence_id.nunique() <= 1.02 * least + 1
    for _, pieces in packed.sort_values("piece").groupby("doc_id"):
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]


def test_one_more_shard_only_takes_rows(spark):
    tree = sharding.even_tree(40)
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    placed = sharding.place_documents(docs, tree, sharding.with_new_region(tree)).toPandas()
    moved = placed[placed.grown_shard != placed["shard"]]
    assert set(moved.grown_shard) == {40}
    sizes = placed.groupby("shard").size()
    assert len(sizes) == 40 and sizes.max() < 1.3 * sizes.min() + 50
    assert all(sorted(p.slot) == list(range(len(p))) for _, p in placed.groupby("shard"))


def test_neighbours_are_mostly_those_of_a_full_search(spark):
    vectors = np.random.default_rng(0).normal(size=(1500, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    found = neighbours.search(table, table.where("vec_id % 50 = 0")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for q, rows in found.groupby("query_id"):
        cosine = unit @ unit[q]
        cosine[q] = -2
        right += len(set(rows.vec_id) & set(np.argsort(-cosine)[:5]))
    assert right >= 0.9 * len(found) and len(found) == 150


def test_an_article_without_its_surroundings():
    # An invented page.
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div id="main"><h1>Title &amp; more</h1>
    <p>First   paragraph, with a <b>bold</b> word, and commas.</p><script>var x = "<p>no</p>";</script>
    <p>Second paragraph &#233; of the text, long enough.</p></div><div class="comments"><p>A reader says, hello, hello.</p></div>
    <footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page).split("\n") == [
        "Title & more",
        "First paragraph, with a bold word, and commas.",
        "Second paragraph é of the text, long enough.",
    ]
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


def test_languages_of_texts_that_were_held_out(spark):
    # Invented words from the letters of three made-up languages.
    rng = random.Random(5)
    letters = {"aa": "abcdefg", "bb": "efghijk", "cc": "ijklmnoé"}

    def text(lang):
        return " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40))

    rows = [(i, text(lang), lang) for i in range(600) for lang in [rng.choice("abc") * 2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where(~language_id.held_out()))
    found = language_id.predict(docs.where(language_id.held_out()), model, keep=["doc_id", "lang"])
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count() > 0


def test_peeling_recovers_the_digests_that_differ(spark):
    lines = [f"line {i}" for i in range(900)]
    cases = [(lines, lines), (lines, lines[3:]), (lines[:5], lines[5:9]), (lines, lines[400:] + ["new"]), ([], lines[:1])]
    rows = [("\n".join(a), "\n".join(b), len(set(a) ^ set(b))) for a, b in cases]
    table = spark.createDataFrame(rows, "a string, b string, n int")
    a, b = fingerprints.digests(F.col("a")), fingerprints.digests(F.col("b"))
    found = table.select(a.alias("a"), b.alias("b"), "n").select("n", F.size(fingerprints.differing(F.col("a"), F.col("b"))).alias("found"))
    assert all(r.n == r.found for r in found.collect())


def test_usual_order_is_likelier_than_shuffled_words(spark):
    rng = random.Random(2)
    cycle = [f"word{i}" for i in range(30)]
    rows = [(i, " ".join((cycle * 10)[rng.randrange(30) :][:200])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    vocabulary, network = likelihood.fit(docs)
    mixed = cycle * 6
    rng.shuffle(mixed)
    probe = spark.createDataFrame([(0, " ".join(cycle * 6)), (1, " ".join(mixed))], "doc_id long, text string")
    usual, shuffled = (r.per_word for r in likelihood.score(probe, vocabulary, network).orderBy("doc_id").collect())
    assert usual > shuffled + 0.5
