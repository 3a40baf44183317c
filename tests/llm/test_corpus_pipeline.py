"""The corpus pipeline on a small corpus with odd rows.  All texts are made up."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = {
    "en": "the house of that river is with many people and their work for this day".split(),
    "de": "das haus und der fluss ist mit vielen menschen auch ihre arbeit nicht wenn".split(),
}
SCHEMA = "doc_id long, text string, lang string, score double, n_chars int, n_words string, `odd name` string, content string"


def text(rng, lang, words):
    return " ".join(f"{rng.choice(WORDS[lang])}{rng.choice(('', '', 'en', 'ing'))}" for _ in range(words))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(9)
    texts = [(text(rng, lang, rng.choice((30, 80, 400))), lang) for lang in ("en", "de") * 40]
    passage = text(rng, "en", 60)
    texts += [(texts[0][0], "en"), (texts[1][0] + " neu", "de")]  # an exact and a near copy
    texts += [(f"{text(rng, 'en', 100)} {passage} {text(rng, 'en', 100)}", "en") for _ in range(2)]
    texts += [(None, None), ("", "en"), (" \n", None), ("123 456", "en")]
    return [(i, t, lang, -7.0, len(t or ""), "w", "o", "c") for i, (t, lang) in enumerate(texts)]


def test_stages_keep_clean_documents_and_all_columns(spark, docs):
    table = spark.createDataFrame(docs, SCHEMA).repartition(3)
    known = corpus_pipeline.keep_known_languages(spark, table, "")
    assert known.schema == table.schema
    found = {r.doc_id: r for r in known.collect()}
    assert set(found) == set(range(84))
    assert all(tuple(row) == docs[i] for i, row in found.items())
    single = corpus_pipeline.keep_one_of_near_copies(spark, known, "")
    assert single.columns == table.columns
    assert {r.doc_id for r in single.collect()} == set(range(84)) - {80, 81}
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, single, "").collect()}
    assert tuple(cut[82]) == docs[82]
    assert len(cut[83].text.split()) == 200 and cut[83].n_chars == len(cut[83].text)
    assert cut[83].score == -7.0 and cut[83].n_words == "w"


def test_sequences_hold_the_tokens_of_what_is_kept(spark, docs, tmp_path):
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(pieces, key=lambda p: p.piece) if p.doc_id == i]) for i in (0, 5, 82)}
    for i, found in ids.items():
        assert found[-1] == 2 and tokenizer.decode(found[:-1].tolist()) == docs[i][1]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for piece in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == at and len(piece.ids) == 4 * piece.length
            at += piece.length
        assert at <= 1024


def test_an_empty_corpus(spark, docs, tmp_path):
    spark.createDataFrame(docs[:0], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
