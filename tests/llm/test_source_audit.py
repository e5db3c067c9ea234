"""The audit of sources equals a plain count over all texts."""

import re
from collections import Counter, defaultdict

import pytest

from pixlake.llm import source_audit
from pixlake.sources.tables import read_table


def plain(rows, min_documents):
    """The same figures with Python's own whole numbers."""
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        counts[lang, source].update(words)
        counts[lang, None].update(words)
        held[lang].update(set(words))
    kept = {lang: [t for t, n in held[lang].items() if n >= min_documents] for lang, _ in groups}
    share = {}
    for lang, source in [*groups, *((lang, None) for lang in kept)]:
        n = sum(counts[lang, source][t] for t in kept[lang])
        share[lang, source] = {t: 1 + 10**9 * (counts[lang, source][t] + 5) // (n + 5 * len(kept[lang])) for t in kept[lang]}
    out = set()
    for lang, source in groups:
        p, q = share[lang, source], share[lang, None]
        pairs = [(-sum(abs(p[t] - share[lang, other][t]) for t in kept[lang]), other) for of, other in groups if of == lang and other != source]
        terms = [(q[t] - p[t], t) for t in kept[lang] if counts[lang, source][t] and p[t] > q[t]]
        for part, found, most in ("pair", pairs, None), ("term", terms, 50):
            found.sort(key=lambda x: (x[0], x[1].encode()))
            out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found[:most], 1)}
    return out


@pytest.mark.parametrize("broadcast_bytes", [1, source_audit.BROADCAST_BYTES])
@pytest.mark.parametrize("shard_terms", [50, source_audit.SHARD_TERMS])
def test_equals_plain_count(spark, sf_small, monkeypatch, broadcast_bytes, shard_terms):
    monkeypatch.setattr(source_audit.perfect_hashes, "__defaults__", (shard_terms,))
    docs = read_table(spark, sf_small, "documents")
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    found = source_audit.source_divergence(docs, 10, broadcast_bytes).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain(rows, 10)


def test_odd_rows(spark):
    long = "many words " * 3000
    rows = [("Äb c ab", "x", "s"), ("ab ab", "x", None), (None, "x", "t"), (None, None, None), (long, "y", "s"), (long, "y", "s"), ("c", "x", "s"), ("", "", "s")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as slot", "'a' as term", "2 as n")
    monkey = {tuple(r) for r in source_audit.source_divergence(docs, 2).collect()}
    assert monkey == plain(rows, 2)
    assert source_audit.source_divergence(docs.limit(0)).count() == 0


def test_long_text_counts_each_term_once(spark, monkeypatch):
    docs = spark.createDataFrame([("one two " * 100, "x"), ("two", "x")], "text string, lang string").coalesce(1)
    monkeypatch.setattr(source_audit.blocks, "__defaults__", (64,))
    found = source_audit.document_frequencies(docs).groupBy("term").sum("n_docs").collect()
    assert {tuple(r) for r in found} == {("one", 1), ("two", 2)}


def test_shares_of_huge_counts():
    import numpy as np

    counts = np.array([5, 10**14 + 7, 8 * 10**15])
    total = np.array([8 * 10**15 + 11])
    assert source_audit.shares(counts, total).tolist() == [1 + 10**9 * int(c) // int(total[0]) for c in counts]
