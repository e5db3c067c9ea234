"""Quality classifier: evidence of each document, combined with what is known of its site.

A logistic regression on words and on the shape of the text gives each document's evidence. Sites and their sections get
posterior rates of bad documents by grouped sums: a section is shrunk towards its site, a site towards all documents.
How strongly is estimated from the data, by how much sites differ beyond chance. A document's evidence is then moved by how
much its section's rate differs from the overall one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixlake.llm.columns import boxed
from pixlake.sources.tables import read_table

#: Labelled documents that the regression is fitted on.
SAMPLE = 8_000
#: Words need so many bad or good documents of the sample; of those, so many with the clearest difference are used.
SEEN = 8
FEATURES = 600
#: Documents are rejected from this probability on.
REJECT = 0.5
#: Site rates are broadcast up to this many sections, and joined by a shuffle beyond it.
BROADCAST_SECTIONS = 100_000
_WORD = re.compile(r"[^\W\d_]+")
_SYMBOLS = np.array([33 <= c < 127 and not chr(c).isalnum() for c in range(128)])


@dataclass
class Evidence:
    weights: dict[str, float]
    bias: float

    def __post_init__(self) -> None:
        self.names = frozenset(self.weights)

    def __call__(self, text: str | None) -> float:
        """Log-odds that a text is bad."""
        return self.bias + sum(map(self.weights.__getitem__, sorted(self.names & features(text))))


def features(text: str | None) -> set[str]:
    """A text's words, and coarse steps of how much of it is symbols, capitals, digits and repetition."""
    text = text or ""
    words = _WORD.findall(text.lower())
    found = set(words)
    letters = sum(map(len, words))
    ascii_counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)[:128]
    shape = {
        "symbols": ascii_counts[_SYMBOLS].sum() / (len(text) + 1),
        "capitals": ascii_counts[65:91].sum() / (letters + 1),
        "digits": ascii_counts[48:58].sum() / (len(text) + 1),
        "repeats": 1 - len(found) / (len(words) + 20),
    }
    # Every step up to the value, so that weights add up along the scale.
    return found | {f"#{name}>{step}" for name, value in shape.items() for step in (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7) if value > step}


def fit(texts: list[str | None], bad: list[bool]) -> Evidence:
    """Logistic regression on the features that differ most between bad and good texts."""
    y = np.array(bad, float)
    if not len(y) or y.min() == y.max():
        return Evidence({}, 8.0 if len(y) and y[0] else -8.0)
    # Most words are rare. Counting them by hash first keeps them out of the index.
    counts = np.zeros(1 << 20, np.int32)
    slots = lambda found: np.fromiter(map(hash, found), np.int64, len(found)) % len(counts)
    for text in texts:
        counts[np.unique(slots(features(text)))] += 1
    index: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        found = list(features(text))
        for at in np.flatnonzero(counts[slots(found)] >= SEEN):
            index.setdefault(found[at], []).append(i)
    n_bad, n_good = y.sum(), len(y) - y.sum()
    difference = {}
    for name, at in index.items():
        if len(at) >= SEEN:
            b = y[at].sum()
            p, q, both = b / n_bad, (len(at) - b) / n_good, len(at) / len(y)
            difference[name] = abs(p - q) / np.sqrt(both * (1 - both) * (1 / n_bad + 1 / n_good) + 1e-12)
    # Differences below six standard deviations are what chance gives among so many words.
    names = sorted((x for x in difference if difference[x] > 6), key=lambda x: (-difference[x], x))[:FEATURES]
    x = np.zeros((len(y), len(names) + 1))
    x[:, -1] = 1
    for column, name in enumerate(names):
        x[index[name], column] = 1
    weights, penalty = np.zeros(len(names) + 1), np.append(np.full(len(names), 0.5), 0)
    for _ in range(25):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty + 1e-6)
        step = np.linalg.solve(curvature, x.T @ (y - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return Evidence(dict(zip(names, weights.tolist(), strict=False)), float(weights[-1]))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Evidence:
    """Fit on up to ``sample`` labelled documents. ``labels`` has doc_id, quality (0 is bad) and toxic (1 is bad)."""
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    chosen = labels.select("doc_id", bad.alias("bad")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "bad").toArrow()
    return fit(rows["text"].to_pylist(), rows["bad"].to_pylist())


def _with_evidence(docs: DataFrame, evidence: Evidence) -> DataFrame:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(evidence).astype("float64")

    # Never NULL, and Spark has to know: it would score texts once more just to test for NULL.
    return docs.withColumn("evidence", F.coalesce(score("text"), F.lit(0.0)))


def site_rates(scored: DataFrame) -> DataFrame:
    """``host, path, n, host_rate, path_rate, shift``: posterior rates of bad documents, and their effect in log-odds.

    ``scored`` has host, path and evidence. NULL hosts and paths are groups of their own.
    """
    p = 1 / (1 + F.exp(-F.col("evidence")))
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(p).alias("bad"), F.sum(p * p).alias("squares"))
    paths = paths.select(F.struct("host").alias("site"), "*")  # a struct with NULL inside joins with its like
    hosts = paths.groupBy("site").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"), F.sum("squares").alias("host_squares"))
    every = hosts.agg(
        F.sum("host_n").alias("all_n"), (F.sum("host_bad") / F.sum("host_n")).alias("rate"), F.count("*").alias("hosts"),
        F.sum(F.col("host_bad") ** 2 / F.col("host_n")).alias("explained"), F.sum("host_squares").alias("all_squares"),
    ).first()
    # Variance between sites beyond what documents alone give; the prior counts as many documents as fit it.
    n, rate, k = every.all_n or 1, every.rate if every.rate is not None else 0.5, every.hosts
    within = ((every.all_squares or 0) - (every.explained or 0)) / max(n - k, 1)
    between = max(((every.explained or 0) - n * rate**2 - (k - 1) * within) / n, 1e-9)
    strength = max(within, 1e-9) / between
    logit = lambda x: F.log(x / (1 - x))
    shrunk = lambda bad, count, prior: (bad + strength * prior) / (count + strength)
    bounded = lambda x: F.least(F.greatest(x, F.lit(1e-6)), F.lit(1 - 1e-6))
    return (
        paths.join(hosts, "site")
        .withColumn("host_rate", shrunk(F.col("host_bad"), F.col("host_n"), F.lit(rate)))
        .withColumn("path_rate", shrunk(F.col("bad"), F.col("n"), F.col("host_rate")))
        .select("host", "path", "n", "host_rate", "path_rate", (logit(bounded(F.col("path_rate"))) - logit(bounded(F.lit(rate)))).alias("shift"))
    )


def judge(docs: DataFrame, evidence: Evidence, host: str | Column, path: str | Column) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``host, path, evidence, host_rate, path_rate, bad_probability, rejected``.

    Texts are scored twice, once for the sites' rates and once for the result, which costs less than shuffling them. NULL
    and empty texts are scored like any other. Give boxed columns if names could clash.
    """
    as_text = lambda c: (F.col(c) if isinstance(c, str) else c).cast("string")
    scored = _with_evidence(docs.withColumns({"host": as_text(host), "path": as_text(path)}), evidence)
    rates = site_rates(scored.select("host", "path", "evidence")).persist()
    if rates.count() <= BROADCAST_SECTIONS:
        rates = F.broadcast(rates)
    key = lambda df: F.struct(F.coalesce(df["host"], F.lit("")), df["host"].isNull(), F.coalesce(df["path"], F.lit("")), df["path"].isNull())
    joined = scored.withColumn("section", key(scored)).join(rates.select(key(rates).alias("section"), "host_rate", "path_rate", "shift"), "section", "left")
    return (
        joined.withColumn("bad_probability", 1 / (1 + F.exp(-(F.col("evidence") + F.coalesce("shift", F.lit(0.0))))))
        .withColumn("rejected", F.col("bad_probability") >= REJECT)
        .drop("section", "shift")
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: evidence, the rates of its source and of the source's section in that language, and the verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    evidence = learn(docs, read_table(spark, tables_dir, "labels"))
    return judge(docs, evidence, "source", "lang").drop("text", "source", "lang")


def remove_rejected(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` without the documents that the classifier rejects. ``host`` and ``path`` name their site and its section."""
    evidence = learn(docs, labels)
    judged = judge(boxed(docs), evidence, F.col(f"rest.{host}"), F.col(f"rest.{path}"))
    return judged.where("not rejected").select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"rest.`{c}`").alias(c) for c in docs.columns))
