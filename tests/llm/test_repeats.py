"""Repeated strings and phrases against brute force over small and odd documents."""

import random
import tracemalloc

import numpy as np
import pytest

from pixlake.llm import phrase_dedup, suffix_dedup
from pixlake.llm.recurring import Shard
from pixlake.llm.suffixes import permuted_common_prefixes, suffix_array


def covered(units, window, seen):
    """Which units are covered by a window in ``seen``; also gives this document's windows."""
    own = [tuple(units[i : i + window]) for i in range(len(units) - window + 1)]
    gone = [False] * len(units)
    for i, w in enumerate(own):
        if w in seen:
            gone[i : i + window] = [True] * window
    return gone, own


def made_up_documents():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(8, 60))] for _ in range(12)]
    texts = [None, "", "   ", "short", "x" * 500, "x" * 700, "ab " * 200, "ab " * 200 + "!"]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [rng.choice(vocabulary) for _ in range(15)] for _ in range(6)]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    texts += texts[10:20] * 3
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", range(40))
def test_suffix_array_and_common_prefixes(seed):
    rng = random.Random(seed)
    raw = bytes(rng.randrange(rng.choice([1, 2, 4, 256])) for _ in range(rng.randint(0, 120)))
    text = np.frombuffer(raw, np.uint8)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    common = permuted_common_prefixes(text, order) if raw else []
    for before, at in zip(order, order[1:], strict=False):
        n = common[at]
        assert raw[before : before + n] == raw[at : at + n]
        assert raw[before + n : before + n + 1] != raw[at + n : at + n + 1]


def test_strings_match_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in suffix_dedup.with_repeats(docs).mapInArrow(suffix_dedup._digests, suffix_dedup._DIGEST).collect()}
    seen = set()
    for doc, text in rows:
        gone, own = covered((text or "").encode(), 50, seen)
        seen.update(own)
        assert got[doc].n_removed == sum(gone), doc


def test_phrases_match_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in phrase_dedup.remove_repeated_phrases(docs).collect()}
    seen = set()
    for doc, text in rows:
        gone, own = covered((text or "").split(), 13, seen)
        seen.update(own)
        want = " ".join(w for w, g in zip((text or "").split(), gone, strict=True) if not g) if any(gone) else text
        assert got[doc] == want, doc


@pytest.mark.parametrize("remove", [suffix_dedup.remove_repeated_strings, phrase_dedup.remove_repeated_phrases])
def test_odd_rows_pass(spark, remove):
    long_text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, long_text, "a", 7), (2, long_text, "b", 7), (None, long_text, "c", 7), (3, None, None, None), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy string, n_chars long")
    kept = remove(docs)
    assert kept.columns == docs.columns
    by_copy = {r["copy"]: r.text for r in kept.collect()}
    assert by_copy["a"] == by_copy["c"] == long_text
    assert not by_copy.get("b") and by_copy[None] is None
    assert remove(docs.limit(0)).count() == 0


def test_settling_a_full_shard_takes_little_memory():
    size = np.full(suffix_dedup.SHARD_BYTES // 80, 80)
    text = np.random.default_rng(8).integers(97, 123, size.sum(), np.uint8)
    tracemalloc.start()
    suffix_dedup.repeated_runs(Shard(text, size, np.arange(len(size))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 << 20
