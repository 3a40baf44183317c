"""Near-duplicate groups against all pairs."""

import itertools
import random

import numpy as np
import pytest

from ticksmith.llm import near_copies


def edited(words, rng, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"e{rng.random()}"
    return words


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for g in range(12):
        base = [f"g{g}w{rng.randrange(400)}" for _ in range(200)]
        texts += [" ".join(edited(base, rng, k)) for k in (0, 0, 1, 2, 3, 5, 30)]
    rng.shuffle(texts)
    parts = [near_copies.shingles([t.encode()])[0] for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if near_copies.probability_jaccard(parts[a], parts[b]) >= near_copies.SIMILAR:
            low, high = sorted((group[a], group[b]))
            group = [low if x == high else x for x in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = near_copies.near_copies(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(group))
    assert sorted(r.doc_id for r in found if r.is_first) == sorted(set(group))
    assert {r.doc_id for r in near_copies.first_of_each_group(docs.union(docs)).collect()} == set(group)
    assert near_copies.first_of_each_group(docs.union(docs)).count() == len(set(group))


def test_near_copies_are_found_among_many_texts_of_one_template(spark):
    template = [f"t{i}" for i in range(200)]
    texts = []
    for pair in range(150):  # 0.77 alike, and the two of a pair 0.81
        for copy in range(2):
            words = list(template)
            words[20] = f"p{pair}"
            for at in (50, 90, 130, 170):
                words[at] = f"p{pair}c{copy}w{at}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.class_id for r in near_copies.near_copies(docs).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_the_bound_of_a_block_is_never_below_the_similarity():
    rng = np.random.default_rng(5)
    texts = [rng.zipf(1.5, rng.integers(1, 60)).clip(max=40).astype(np.uint32) for _ in range(40)]
    most = near_copies.similarity_bounds(texts[:15], texts[15:])
    for (i, a), (j, b) in itertools.product(enumerate(texts[:15]), enumerate(texts[15:])):
        assert near_copies.probability_jaccard(a, b) <= most[i, j] + 1e-5


def test_large_buckets_are_settled_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_BYTES", 10 * near_copies.TEXT_BYTES)
    test_near_copies_are_found_among_many_texts_of_one_template(spark)


def test_signatures_agree_as_often_as_texts_are_similar():
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base).encode(), " ".join(base[60:] + base[60:100]).encode()]
    shingle, text = near_copies.shingles(texts)
    similar = near_copies.probability_jaccard(shingle[text == 0], shingle[text == 1])
    won = near_copies.signatures(shingle, text, 2, places=4096)
    assert np.mean(won[0] == won[1]) == pytest.approx(similar, abs=0.03)


def test_weights_count():
    a, b = np.array([1, 1, 2]), np.array([1, 2])
    # 1: 2 / (2 + 2), 2: 1 / (2 + 1)
    assert near_copies.probability_jaccard(a, b) == pytest.approx(1 / 2 + 1 / 3)
