"""Words one edit apart are found exactly, whatever the tiles, and forms are followed to their root."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from pixlake.llm import spelling
from pixlake.sources.tables import read_table


def near(a: str, b: str) -> bool:
    """One insertion, deletion or replacement turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(rows):
    counts = Counter()
    for doc_id, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if h % 199 == 0:
                at = h % len(word)
                word = word[:at] + word[at + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    gaps = defaultdict(set)
    for w in words:
        for i in range(len(w)):
            gaps[w[:i] + "*" + w[i + 1 :]].add(w)
        for i in range(len(w) + 1):
            gaps[w[:i] + "*" + w[i:]].add(w)
    found = {w: set() for w in words}
    for same in gaps.values():
        for w in same:
            found[w] |= {v for v in same if near(w, v)}
    form = {}
    for w, others in found.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(found[w]), words.get(form[w])))
    return out


def test_equals_plain_search(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents")
    expected = plain([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    assert len(expected) > 100
    found = spelling.spelling_variants(docs).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("tile", [3, 2048])
def test_all_pairs_of_made_up_words(spark, tile):
    rng = random.Random(tile)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 8))) for _ in range(400)} | {"a" * n for n in (6, 7, 8, 40, 41, 5000, 5001)}
    frame = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    found = [(r.word, r.near) for r in spelling.near_words(frame, tile).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if a != b and near(a, b)}


def test_chain_of_forms_ties_and_odd_rows(spark):
    # Made-up words: each is a misspelling of the next.
    counts = {"abcdef": 5, "abcdeg": 25, "abcdhg": 125, "abcihg": 625, "bbcihg": 3125, "zzzzzz": 6, "zzzzzy": 30, "zzzzzx": 30}
    rows = [(i, " ".join([w] * n)) for i, (w, n) in enumerate(counts.items())] + [(90, None), (91, ""), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as word", "2 as n")
    found = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in found} == plain(rows)
    assert {r.word: r.root for r in found}["abcdef"] == "bbcihg"
    assert {r.word: r.form for r in found}["zzzzzz"] == "zzzzzx"
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
