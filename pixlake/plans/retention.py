"""Thinning out the version history: rows that newer versions have replaced go after a while."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixlake.operators.dedup import first_per_key, latest_per_hash_order, latest_per_source, with_parsed_timestamp
from pixlake.plans._sql import parsed_ts
from pixlake.plans.withdrawal import EMPTY, PART, rewrite_touched, stored_rows, write_store
from pixlake.sources.tables import ensure_checkpoint_dir, read_table, shared_work_dir

#: Days that replaced rows are kept.
RETENTION_DAYS = 90
#: What rows have in common that retried runs wrote more than once.
VERSION = ("run_id", "source_path", "image_hash", "timestamp")


def expired_versions(history: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """The versions (:data:`VERSION`) that are over ``days`` older than the latest one and that no current row belongs to.

    Current are the newest row of every content hash and of every source file. Rows without a run id or a time don't expire.
    """
    rows = with_parsed_timestamp(history)
    latest = rows.agg(F.unix_micros(F.max("timestamp"))).first()[0] or 0
    current = first_per_key(rows.where("image_hash is not null"), ["image_hash"], latest_per_hash_order())
    needed = current.select(*VERSION).union(latest_per_source(rows).select(*VERSION)).distinct()
    old = rows.where(F.col("run_id").isNotNull() & (F.unix_micros("timestamp") < latest - days * 86_400_000_000)).select(*VERSION).distinct()
    return old.alias("old").join(needed.alias("needed"), _same_version("old", "needed"), "left_anti")


def _same_version(one: str, other: str) -> Column:
    same = F.lit(True)
    for name in VERSION:
        same = same & F.col(f"{one}.{name}").eqNullSafe(F.col(f"{other}.{name}"))
    return same


def expire(spark: SparkSession, root: str, days: int = RETENTION_DAYS) -> DataFrame:
    """Remove expired versions from the history stored under ``root``, and log what each run lost.

    Runs that lose nothing keep their files. Gives ``run_id, n_rows, n_removed, dropped`` for every run that had rows; the log is
    also written to ``expiries``. A second call removes nothing.
    """
    ensure_checkpoint_dir(spark)
    stored = stored_rows(spark, root, "dataset_rows")
    gone = expired_versions(stored.where(~F.col(EMPTY)), days).checkpoint()
    # The stored time stays as it was written; the parsed one only finds the version.
    version = with_parsed_timestamp(stored.select(F.struct(*stored.columns).alias("row"), *VERSION))
    joined = version.alias("row_version").join(gone.withColumn("_gone", F.lit(True)).alias("gone"), _same_version("row_version", "gone"), "left")
    marked = joined.select("row.*", F.col("_gone").isNotNull().alias("_removed"))
    log = marked.where(~F.col(EMPTY) & F.col("run_id").isNotNull()).groupBy("run_id", PART).agg(
        F.count("*").alias("n_rows"), F.count_if("_removed").alias("n_removed")
    ).checkpoint()
    touched = log.where("n_removed > 0").select(PART).distinct()
    if not touched.isEmpty():
        rewrite_touched(marked, touched, stored.columns, root, "dataset_rows")
    path = posixpath.join(root, "expiries", f"call={uuid.uuid4().hex}")
    report = log.select("run_id", "n_rows", "n_removed", (F.col("n_rows") == F.col("n_removed")).alias("dropped"))
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def expire_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the version history in a new folder and thin it out."""
    root = shared_work_dir(spark, "history")
    write_store(read_table(spark, tables_dir, "dataset_rows"), root, "dataset_rows")
    return expire(spark, root)


EXPIRE_HISTORY_SQL = f"""
WITH p AS (SELECT run_id, source_path, image_hash, image_id, {parsed_ts('timestamp')} AS ts FROM dataset_rows),
needed AS (
  SELECT run_id, source_path, image_hash, ts FROM p WHERE image_hash IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY image_hash ORDER BY ts DESC NULLS LAST, run_id DESC NULLS LAST, source_path NULLS LAST, image_id NULLS LAST) = 1
  UNION SELECT run_id, source_path, image_hash, ts FROM p QUALIFY row_number() OVER (
    PARTITION BY source_path ORDER BY ts DESC NULLS LAST, run_id DESC NULLS LAST, image_id NULLS LAST) = 1),
m AS (
  SELECT p.run_id, coalesce(p.ts < (SELECT max(ts) FROM p) - INTERVAL {RETENTION_DAYS} DAY, false) AND n.source_path IS NULL AS removed
  FROM p LEFT JOIN needed n ON p.source_path = n.source_path AND p.run_id IS NOT DISTINCT FROM n.run_id
    AND p.image_hash IS NOT DISTINCT FROM n.image_hash AND p.ts IS NOT DISTINCT FROM n.ts
  WHERE p.run_id IS NOT NULL)
SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE removed) AS n_removed, bool_and(removed) AS dropped FROM m GROUP BY run_id
"""
