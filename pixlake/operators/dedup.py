"""Deduplication and "latest row" operators.

All of them pick one row per key with ``row_number() == 1`` over a window.
Spark plans that as a *partial* top-1 before the shuffle and a final top-1
after it (``WindowGroupLimit``), so a hot key -- such as the placeholder
image hash that can hold a large share of all rows -- is reduced to one row
per map task before anything crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixlake.functions.times import parse_utc_timestamp


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order`` (a top-1 per group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def first_per_key_or_keep(df: DataFrame, keys: Sequence[str], keep_all_when: Column, order: Sequence[Column]) -> DataFrame:
    """Top-1 per ``keys``, except rows where ``keep_all_when`` holds, which are all kept.

    Kept rows get a unique id as an extra partition key, so each forms its
    own group and wins it. One scan and one shuffle serve both kinds of row,
    and the many kept rows never share one group (no hot NULL key).
    """
    marked = df.withColumn("_single", F.when(keep_all_when, F.monotonically_increasing_id()))
    return first_per_key(marked, [*keys, "_single"], order).drop("_single")


def with_parsed_timestamp(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace an ISO-8601 text column by a TIMESTAMP; already typed columns are kept."""
    if dict(df.dtypes).get(column) == "string":
        return df.withColumn(column, parse_utc_timestamp(column))
    return df


def dedup_latest(manifest: DataFrame) -> DataFrame:
    """Within each run (NULL run id is one group), keep one row per content hash.

    The newest timestamp wins (NULL is oldest), then the smallest
    ``source_path``, then the smallest ``image_id``. Rows without a hash are
    error rows and are all kept, repeats included.
    """
    return first_per_key_or_keep(
        with_parsed_timestamp(manifest),
        ["run_id", "image_hash"],
        F.col("image_hash").isNull(),
        [F.col("timestamp").desc_nulls_last(), F.col("source_path").asc_nulls_last(), F.col("image_id").asc_nulls_last()],
    )


def latest_per_hash_order() -> list[Column]:
    """Order for the current row of a content hash across the history."""
    return [
        F.col("timestamp").desc_nulls_last(),
        F.col("run_id").desc_nulls_last(),
        F.col("source_path").asc_nulls_last(),
        F.col("image_id").asc_nulls_last(),
    ]


def dedup_across_runs(history: DataFrame) -> DataFrame:
    """The current dataset: the newest row of every content hash over all runs.

    Adds ``n_versions``, the number of distinct non-NULL run ids holding the
    hash. Both the top-1 and the distinct count are keyed by ``image_hash``,
    so they share one hash partitioning.
    """
    parsed = with_parsed_timestamp(history).filter(F.col("image_hash").isNotNull())
    current = first_per_key(parsed, ["image_hash"], latest_per_hash_order())
    versions = (
        parsed.select("image_hash", "run_id")
        .filter(F.col("run_id").isNotNull())
        .distinct()
        .groupBy("image_hash")
        .agg(F.count("*").alias("n_versions"))
    )
    return current.join(versions, "image_hash", "left").withColumn(
        "n_versions", F.coalesce(F.col("n_versions"), F.lit(0)).cast("bigint")
    )


def latest_per_source(history: DataFrame) -> DataFrame:
    """The newest row of each source file: latest timestamp, then larger run id, then smaller image id."""
    parsed = with_parsed_timestamp(history)
    return first_per_key(
        parsed,
        ["source_path"],
        [F.col("timestamp").desc_nulls_last(), F.col("run_id").desc_nulls_last(), F.col("image_id").asc_nulls_last()],
    )


def changed_sources(history: DataFrame) -> DataFrame:
    """Rows whose content hash differs from the previous version of the same source.

    Versions of a source are its distinct ok rows ordered by timestamp, then
    run id, then hash. The per-source window holds a source's distinct
    versions only (normally one per run that processed it), not its
    repeated rows.
    """
    parsed = with_parsed_timestamp(history)
    rows = (
        parsed.filter(
            (F.col("status") == "ok")
            & F.col("image_hash").isNotNull()
            & F.col("run_id").isNotNull()
            & F.col("timestamp").isNotNull()
        )
        .select("source_path", "run_id", "timestamp", "image_hash")
        .distinct()
    )
    w = Window.partitionBy("source_path").orderBy("timestamp", "run_id", "image_hash")
    return (
        rows.withColumn("prev_hash", F.lag("image_hash").over(w))
        .filter(F.col("prev_hash").isNotNull() & (F.col("prev_hash") != F.col("image_hash")))
        .select("source_path", "run_id", "timestamp", "prev_hash", F.col("image_hash").alias("new_hash"))
    )


def duplicate_groups(history: DataFrame) -> DataFrame:
    """Content hashes produced by at least two distinct source files, largest groups first."""
    parsed = with_parsed_timestamp(history).filter(F.col("image_hash").isNotNull())
    return (
        parsed.groupBy("image_hash")
        .agg(
            F.count_distinct("source_path").alias("n_sources"),
            F.count("*").alias("n_rows"),
            F.count_distinct("run_id").alias("n_runs"),
            F.min("timestamp").alias("first_seen"),
        )
        .filter(F.col("n_sources") >= 2)
        .orderBy(F.col("n_sources").desc(), F.col("n_rows").desc(), "image_hash")
    )


def unseen_hashes(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Hashes of ok staged rows that were never published, with their row count and first source."""
    new = staged.filter((F.col("status") == "ok") & F.col("image_hash").isNotNull())
    grouped = new.groupBy("image_hash").agg(
        F.count("*").alias("n_rows"), F.min("source_path").alias("first_source")
    )
    # distinct() combines map-side, so a hash repeated across the whole history
    # ships once per map task instead of once per row.
    published = history.select("image_hash").filter(F.col("image_hash").isNotNull()).distinct()
    return grouped.join(published, "image_hash", "left_anti")
