"""The corpus pipeline over small made-up tables."""

import os
import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch_dir):
    rng = random.Random(4)
    text = lambda n: " ".join("w" + str(rng.randrange(5000)) for _ in range(n))
    texts = {i: text(120) for i in range(60)}
    passage = text(30)
    texts[61], texts[62] = texts[5], texts[6] + " more"
    texts[63] = text(60) + " " + passage + " " + text(60)
    texts[64] = text(60) + " " + texts[7][:300]
    texts[65] = texts[8] + " " + text(18)
    rows = [(i, t, "site", "en", len(t)) for i, t in texts.items()] + [(70, None, None, None, None), (71, "", "site", "en", 0)]
    labels = [(i, 1, 0) for i in range(30)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q1", passage)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(range(60)) <= set(kept)
    assert not {61, 62, 63, 65} & set(kept)
    assert kept[7].text == texts[7] and texts[7][:300] not in kept[64].text
