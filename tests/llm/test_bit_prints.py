"""Fingerprints of 64 bits and the groups of close ones, against all pairs."""

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ticksmith.llm import bit_prints


def plain_fingerprint(text):
    words = [w for w in text.encode().lower().replace(b"\x0b", b" ").split() if w]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of_all_pairs(prints):
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= bit_prints.RADIUS and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if x == high else x for x in group]
    return group


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n\x0b", "one", "One", "two words", "TWO\x0bWORDS", "ÄB c d", "äB c d", "a\xa0b c"]
    for g in range(15):
        base = [f"g{g}w{rng.randrange(300)}" for _ in range(400)]
        for changes in (0, 0, 1, 1, 3):
            words = list(base)
            for _ in range(changes):
                words[rng.randrange(len(words))] = f"e{rng.random()}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    prints = [plain_fingerprint(t or "") for t in texts]
    group = groups_of_all_pairs(prints)
    assert len(set(group)) < len(set(prints))
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, component string").repartition(4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in bit_prints.linked_fingerprints(docs).collect()}
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}


def test_some_mask_keeps_none_of_any_three_bits():
    for bits in (bit_prints.ALL_BITS, 0xF0F0_1234_0000_FFFF, 0b1011):
        masks = bit_prints.covering_masks(bits)
        assert all(m & ~bits == 0 for m in masks)
        places = [1 << p for p in range(64) if bits >> p & 1]
        assert all(any(not m & (a | b | c) for m in masks) for a, b, c in itertools.combinations(places, 3))


@pytest.mark.parametrize("bucket", [128, 2048])
def test_crowded_buckets_are_split_without_losing_links(spark, bucket):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    prints = {centre}
    while len(prints) < 900:  # chains and clumps around one fingerprint
        near = rng.choice([centre, rng.choice(tuple(prints))])
        for _ in range(rng.choice((1, 3, 5))):
            near ^= 1 << rng.randrange(64)
        prints.add(near)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = bit_prints.close_pairs(spark.createDataFrame([(p,) for p in signed], "print long"), bucket).collect()
    at = {p: i for i, p in enumerate(signed)}
    group = list(range(len(prints)))
    for a, b in links:
        assert (prints[at[a]] ^ prints[at[b]]).bit_count() <= bit_prints.RADIUS
        low, high = sorted((group[at[a]], group[at[b]]))
        group = [low if x == high else x for x in group]
    assert group == groups_of_all_pairs(prints)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(f"w{i % 997}" for i in range(3000))
    whole = plain_fingerprint(text)
    for size in (1, 7, 100):
        monkeypatch.setattr(bit_prints, "BYTES_AT_ONCE", size)
        assert bit_prints.fingerprint(text.encode()) == whole


def test_rows_without_number_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None), (3, None), (3, None)], "doc_id long, text string")
    found = sorted((r.fingerprint[:2], r.doc_id or -1, r.component_id or -1) for r in bit_prints.linked_fingerprints(docs).collect())
    assert [x[1:] for x in found if x[0] == "00"] == [(-1, 3), (3, 3), (3, 3)]
    assert len(found) == 4
    assert bit_prints.linked_fingerprints(docs.where("false")).count() == 0
