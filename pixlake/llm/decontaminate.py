"""Benchmark decontamination: documents that contain passages of test items.

Every window of ten words of an item (all its words, if it has fewer) is hashed, and the set of these hashes goes to all
tasks. Training documents are scanned once: their own windows are hashed in place, and only those in the set leave the
scan. A hit counts once its words are equal to the item's. No text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixlake.sources.tables import read_table

WINDOW = 10
#: So many hashes go into the scan, and so many windows are broadcast to confirm hits. Larger test sets give the same
#: result by a shuffled join.
SET_WINDOWS = 100_000
BROADCAST_WINDOWS = 1_000_000
#: What lies between words, which are runs of ASCII letters and digits and of anything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``words``, the array of its words, with only A-Z lower-cased. Empty for NULL."""
    parts = F.split(F.coalesce(F.translate("text", UPPER, LOWER), F.lit("")), BETWEEN_WORDS)
    # A text that begins or ends between words has an empty part there.
    before, after = ((F.element_at("words", at) == "").cast("int") for at in (1, -1))
    return texts.withColumn("words", parts).drop("text").withColumn(
        "words", F.slice("words", before + 1, F.greatest(F.size("words") - before - after, F.lit(0)))
    )


def item_windows(benchmark: DataFrame) -> DataFrame:
    """``print, length, passage, items``: each distinct window of the items, and the items that have it."""
    items = with_words(benchmark.select("item_id", "text")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    passage = F.transform(starts, lambda at: F.slice("words", at, length))
    return (
        items.select("item_id", F.explode(passage).alias("passage"))
        .groupBy("passage")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .select(F.xxhash64("passage").alias("print"), F.size("passage").alias("length"), "passage", "items")
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_hit, items`` (sorted ids, as text, of the items found in it).

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text. Texts that are NULL or without a word hit nothing.
    """
    windows = item_windows(benchmark).persist()
    n_windows, lengths = windows.agg(F.count("*"), F.collect_set("length")).first()
    in_set = (
        (lambda h: h.isin([r[0] for r in windows.select("print").collect()])) if 0 < n_windows <= SET_WINDOWS else lambda h: F.lit(n_windows > 0)
    )

    def likely(length: int) -> Column:
        starts = F.when(F.size("words") >= length, F.sequence(F.lit(1), F.size("words") - length + 1)).otherwise(F.array().cast("array<int>"))
        hit = F.filter(starts, lambda at: in_set(F.xxhash64(F.slice("words", at, length))))
        return F.transform(hit, lambda at: F.struct(at.alias("at"), F.lit(length).alias("length")))

    none = F.array().cast("array<struct<at:int,length:int>>")
    hits = (
        with_words(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text"))
        .select("doc_id", "row", F.size("words").alias("n_words"), "words", F.explode_outer(F.concat(none, *map(likely, sorted(lengths)))).alias("hit"))
        .select("doc_id", "row", "n_words", "hit.*", F.slice("words", F.coalesce("hit.at", F.lit(1)), F.coalesce("hit.length", F.lit(0))).alias("found"))
        .withColumn("print", F.xxhash64("found"))
        .join(F.broadcast(windows) if n_windows <= BROADCAST_WINDOWS else windows, ["print", "length"], "left")
        .withColumn("equal", F.coalesce(F.col("found") == F.col("passage"), F.lit(False)))
    )
    return (
        hits.groupBy("row", "doc_id", "n_words")
        .agg(
            F.flatten(F.collect_list(F.expr("if(equal, sequence(at, at + length - 1), null)"))).alias("hit"),
            F.flatten(F.collect_set(F.expr("if(equal, items, null)"))).alias("items"),
        )
        .select(
            "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(F.array_distinct("hit")).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct("items")).alias("items"),
        )
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages of the benchmark, and a digest of the items' ids."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a passage of the benchmark. Rows without doc_id are kept."""
    hit = contamination(docs, benchmark).where("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
