"""Ranked search against scores that are computed for every document."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ticksmith.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def plain_terms(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(TERM.findall(text or ""))).split(" ") if TERM.search(text or "") else []


def plain_search(docs, items, best=10):
    counts = [(i, collections.Counter(plain_terms(t))) for i, t in docs]
    n_docs = sum(1 for _, c in counts if c)
    total = sum(c.total() for _, c in counts)
    holders = collections.Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scored = []
        for number, (doc, c) in enumerate(counts):
            score = 0
            for term in plain_terms(text):
                if c[term]:
                    m = 100 - 75 + 75 * c.total() * n_docs // total
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    score += weight * (1000000000 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0:
                scored.append((-score, doc is None, doc, number))
        out += [(item, rank, s[2], -s[0]) for rank, s in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0, s[3]))[:best], 1)]
    return out


@pytest.mark.parametrize("documents", [2000, 7])
def test_results_equal_those_of_scoring_every_document(spark, monkeypatch, documents):
    monkeypatch.setattr(lexical_search, "DOCUMENTS", documents)
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("re", "To", "é", "漢", "x9") for b in range(60)]
    pick = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), 299)] for _ in range(n))
    docs = [(i, pick(rng.choice((1, 5, 40, 300)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "-- _ \x7f"), (403, docs[3][1]), (404, docs[3][1]), (3, docs[3][1]), (None, docs[3][1])]
    docs += [(405, "re1-RE1_Re2 é x"), (406, pick(5000))]
    items = [(i, pick(rng.choice((1, 3, 30)))) for i in range(30)]
    items += [(30, None), (31, "..."), (32, "never seen"), (33, docs[3][1]), (None, "re1 re1 RE2"), (33, docs[9][1])]
    found = lexical_search.search(
        spark.createDataFrame([(*d, "s", 1) for d in docs], "doc_id long, text string, score string, item long").repartition(3),
        spark.createDataFrame([(*i, "r") for i in items], "item_id long, text string, rank string"),
    )
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_search(docs, items), key=key)


def test_items_in_several_blocks(spark, monkeypatch):
    docs = [(i, f"w{i % 7} w{i % 5} w{i % 3}") for i in range(60)]
    items = [(i, f"w{i % 7} w1") for i in range(9)]
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 2 * lexical_search.ITEM_BYTES)
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, items))


def test_documents_below_the_bound_are_not_scored(monkeypatch):
    texts = [" ".join(["apple"] * n + ["filler"] * (40 - n)) for n in range(40, 0, -1)] + ["pear plum"] * 1000
    items = lexical_search.Items.of(["apple"])
    ranking = lexical_search.Ranking(items, np.array([700]), lexical_search.Corpus(1040, 3600), 10)
    tried = []
    whole = np.lexsort
    monkeypatch.setattr(lexical_search.np, "lexsort", lambda keys: tried.append(len(keys[0])) or whole(keys))
    ranking.add(pa.array(texts), np.arange(len(texts)))
    assert ranking.documents[0].tolist() == list(range(10))
    assert max(tried[1:]) <= 50


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(docs.where("false"), items).count() == 0
    assert lexical_search.search(docs, items.where("false")).count() == 0
    assert lexical_search.search(docs, items).count() == 1
