"""Benchmark passages in documents, against a plain search."""

import random
import re

from pixlake.llm import decontaminate


def plain(docs, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = []
    for doc_id, text in docs:
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            n = min(10, len(w))
            for window in {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else ():
                for at in range(len(own) - n + 1):
                    if tuple(own[at : at + n]) == window:
                        hit |= set(range(at, at + n))
                        names.add(str(item))
        found.append((doc_id, len(own), len(hit), sorted(names)))
    return sorted(found, key=str)


def test_hits_match_a_plain_search(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abcdefgh") * 2 + str(rng.randrange(9)) for _ in range(n))
    items = [(i, text(rng.choice([3, 10, 14, 30]))) for i in range(12)] + [(20, None), (21, ""), (22, "..."), (23, "Short É one"), (3, "other text")]
    docs = [(i, text(20) + " " + (rng.choice(items)[1] or "").upper() + ", " + text(9)) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "!?"), (53, "short É one, short É one"), (53, "short É one"), (None, items[3][1]), (54, text(20_000))]
    got = decontaminate.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.items) for r in got), key=str) == plain(docs, items)


def test_only_documents_with_passages_go(spark):
    docs = spark.createDataFrame([(1, "a b c", 5), (2, "x y z", 6), (None, "a b c", 7)], "doc_id long, text string, n_hit int")
    items = spark.createDataFrame([("q", "A, b c")], "item_id string, text string")
    assert sorted(r.n_hit for r in decontaminate.remove_contaminated(docs, items).collect()) == [6, 7]
    assert decontaminate.remove_contaminated(docs, items.limit(0)).count() == 3
    assert decontaminate.remove_contaminated(docs.limit(0), items).count() == 0
