"""Repeated passages against a direct search of all windows."""

import random

import numpy as np

from ticksmith.llm import repeats


def without(texts):
    """The words of each text that stay, by looking every window up."""
    first, kept = {}, {}
    for doc_id, text in sorted(texts.items()):
        words = text.split()
        gone = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), doc_id) < doc_id:
                gone.update(range(i, i + 13))
        kept[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return kept


def test_equals_a_search_of_all_windows(spark):
    rng = random.Random(1)
    # Three words only, so that nearly equal windows are common.
    texts = {i: " ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for i in range(300)}
    passage = " ".join(f"w{i}" for i in range(50))
    texts |= {300 + i: f"x{i} y{i} {passage} z{i}" for i in range(40)}
    texts |= {400: passage.replace("w20", "other"), 401: " ".join([passage] * 3), 402: "a " * 40}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    want = without(texts)
    for row in repeats.without_repeats(docs).collect():
        assert row.text.split() == want[row.doc_id], row.doc_id
        assert (row.n_words, row.n_removed) == (len(texts[row.doc_id].split()), row.n_words - len(want[row.doc_id]))


def test_index_counts_every_pattern():
    text = np.r_[np.random.default_rng(0).integers(1, 4, 500), 0].astype(np.uint8)
    index = repeats.FMIndex(text, 13)
    for length in (1, 2, 5, 13):
        pattern = text[40 : 40 + length]
        low, high = np.array([0]), np.array([len(text)])
        for letter in pattern[::-1]:
            low, high = index.extend(np.array([letter]), low, high)
        assert high[0] - low[0] == sum(bytes(text[i : i + length]) == bytes(pattern) for i in range(500))


def test_later_stretches_are_settled_and_the_earliest_travels():
    rng = np.random.default_rng(5)
    earliest, kept, settled = repeats.Earliest(), {}, {}
    for _ in range(30):
        key, doc = rng.integers(0, 40, 25).astype(np.uint64), rng.integers(0, 1000, 25)
        later = earliest.later(key, doc)
        for k, d, gone in zip(key.tolist(), doc.tolist(), later.tolist(), strict=True):
            (settled if gone else kept).setdefault(k, []).append(d)
    assert all(min(docs) > min(kept[k]) for k, docs in settled.items())
    assert sum(map(len, kept.values())) < 300  # of 750


def test_a_passage_of_many_documents_travels_once():
    passage = " ".join(f"w{i}" for i in range(50)).encode()
    texts = [b"x%d " % i + passage for i in range(200)]
    ids = np.arange(200)[::-1]
    sent = list(repeats.stretches(texts, ids, np.zeros(200, np.int32), 1, repeats.Earliest()))
    rows = [np.frombuffer(raw, repeats.STRETCH, int(np.frombuffer(raw, np.int64, 1)[0]), 8) for _, raw, _ in sent if raw]
    # Only the stretches around a document's own first word are all different.
    assert sum((r["start"] > 0).sum() for r in rows) < 30
