"""Training-corpus pipeline: from raw documents to clean, distinct, tokenised ones.

Each stage takes what the one before kept, and its result is written before the next one starts, so a stage can be
repeated by itself and a lost executor costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixlake.llm import bpe, decontaminate, jaccard, quality, suffix_dedup
from pixlake.sources.tables import read_table, shared_work_dir


def drop_bad(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.remove_rejected(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word n-grams, similarity 0.8."""
    return jaccard.keep_one_of_each(docs, 5, 80)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without long strings that an earlier document has."""
    return suffix_dedup.remove_repeated_strings(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.with_tokens(docs)


STAGES = [
    ("quality", drop_bad),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = shared_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
