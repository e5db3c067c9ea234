"""Quality classifier on made-up good and bad texts."""

import random

from pixlake.llm import quality


def tables(spark):
    rng = random.Random(2)
    good, bad = "river stone report measured autumn library careful study".split(), "click buy cheap winner casino prize bonus spam".split()
    rows = []
    for i in range(400):
        is_bad = i % 4 == 0
        words = rng.choices(bad if is_bad else good, k=30) + rng.choices(["the", "and", "of"], k=10)
        rows.append((i, " ".join(words), "site" + str(i % 3) if i % 5 else None, "en", is_bad))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, evidence boolean")
    labels = spark.createDataFrame([(i, 0 if i % 4 == 0 else 1, 0) for i in range(200)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_unlabelled_bad_documents_go(spark):
    docs, labels = tables(spark)
    kept = quality.remove_rejected(docs, labels)
    assert kept.columns == docs.columns
    left = [r.evidence for r in kept.where("doc_id >= 200").collect()]
    assert left.count(False) >= 145 and left.count(True) <= 5


def test_sparse_sites_stay_near_the_overall_rate(spark):
    scored = spark.createDataFrame([("a", "x", 3.0)] * 50 + [("b", "x", -3.0)] * 50 + [("c", "x", 3.0)], "host string, path string, evidence double")
    rate = {r.host: r.path_rate for r in quality.site_rates(scored).collect()}
    assert rate["b"] < 0.5 < rate["c"] < rate["a"]


def test_odd_rows(spark):
    docs, labels = tables(spark)
    odd = docs.limit(0).union(spark.createDataFrame([(None, None, None, None, None), (1, "", "s", None, True), (1, "", "s", None, True)], docs.schema))
    evidence = quality.learn(docs, labels)
    assert quality.judge(odd.drop("evidence"), evidence, "source", "lang").where("rejected is not null").count() == 3
    assert quality.remove_rejected(docs.limit(0), labels).count() == 0
    assert quality.remove_rejected(docs, labels.limit(0)).count() > 0


def test_texts_are_scored_once_for_the_result(spark):
    docs, labels = tables(spark)
    plan = quality.remove_rejected(docs, labels)._jdf.queryExecution().optimizedPlan().toString()
    # The sites' rates come from a cached table, whose own plan follows its name.
    assert plan.split("InMemoryRelation")[0].count("ArrowEvalPython") == 1
