"""Language identification on made-up sentences of common words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pixlake.llm import language

WORDS = {
    "en": "the and of water house green which would people there morning through little",
    "de": "der und das wasser haus grün welche würde leute dort morgen durch kleine",
    "fr": "le et de eau maison vert laquelle serait gens matin travers petite où",
}


def test_unseen_texts_and_odd_rows(spark):
    rng = random.Random(5)
    text = lambda lang: " ".join(rng.choices(WORDS[lang].split(), k=25))
    labelled = [(i, text(lang), lang) for i in range(60) for lang in WORDS] + [(900, None, "en"), (901, "", "de"), (902, "the and", None)]
    model = language.learn(spark.createDataFrame(labelled, "doc_id long, text string, lang string"))
    unseen = [(i, text(lang), lang) for i, lang in enumerate(list(WORDS) * 20)]
    odd = [(100, None, "en"), (101, "", "en"), (102, "123 !?", "en"), (103, text("de") * 3000, "fr"), (None, text("fr"), None)]
    docs = spark.createDataFrame(unseen + odd, "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in language.with_language(docs, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in unseen) >= 57
    assert [got[i].lang_pred for i in (100, 101, 102, 103, None)] == ["und", "und", "und", "de", "fr"]
    assert all(0 <= r.score <= 1 for r in got.values())


@pytest.mark.parametrize("block", [5, 64, 1 << 20])
def test_any_block_size_counts_the_same(monkeypatch, block):
    """The filter has all n-grams of its languages, so counts can be compared with exact sets."""
    texts = {"x": "abcd efgh " * 30, "y": "stuv wxyz " * 30}
    monkeypatch.setattr(language, "BLOCK", 1 << 20)
    grams = {lang: language.gram_counts(pa.array([text])) for lang, text in texts.items()}
    monkeypatch.setattr(language, "BLOCK", block)
    assert all((a == b).all() for lang, text in texts.items() for a, b in zip(grams[lang], language.gram_counts(pa.array([text])), strict=True))
    bits = np.zeros((language.SLOTS, 1), np.uint8)
    for i, lang in enumerate(texts):
        for slots in language._slots(grams[lang][0]):
            bits[slots, 0] |= 1 << i
    mixed = [texts["x"], texts["y"] + texts["x"][:60], None, "", "123", texts["x"] * 20, texts["y"]]
    names, scores = language.classify(pa.array(mixed, pa.string()), language.LanguageFilter(["x", "y"], bits))
    assert names == ["x", "y", "und", "und", "und", "x", "y"]
    known = {g for g in grams["y"][0].tolist()}
    exact = [g in known for _, found in language.gram_blocks(pa.array([mixed[1]])) for g in found.tolist()]
    assert scores[1] == pytest.approx(sum(exact) / len(exact), abs=0.02) and scores[0] == pytest.approx(1)


def test_empty_and_repeated_rows(spark):
    rows = [(1, "aaaa bbbb", "x"), (1, "aaaa bbbb", "x"), (2, None, "y"), (3, "cccc", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs)
    assert model.languages == ["x"]
    assert language.with_language(docs, model).count() == 4
    empty = language.learn(docs.limit(0))
    assert {r.lang_pred for r in language.with_language(docs, empty).collect()} == {"und"}
