"""Taking an upload folder out of the dataset, with everything derived from its images.

The stores are partitioned: manifests and captions by run, embeddings and processed files by a hash of their path. Only
partitions that lose a row are written again.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pixlake.sources.tables import ensure_checkpoint_dir, read_table, shared_work_dir

#: Upload folder that the job over a tables folder withdraws.
FOLDER = "camera roll"
#: The column that partitions each store. Derived stores come first: if a call is cut short, the next one still finds in the
#: manifests what belongs to the folder.
STORES = {
    "caption_outputs": "run_id", "image_embeddings": "processed_path", "processed_files": "path", "stage_manifests": "run_id", "dataset_rows": "run_id",
}
#: Rows in one hash partition, about.
BUCKET_ROWS = 1_000_000
#: Technical columns: a row's partition, and whether the row only stands for a partition that has lost all others.
PART, EMPTY = "_part", "_empty"


def write_store(rows: DataFrame, root: str, name: str) -> None:
    """Store a table in its partitions, replacing an earlier store."""
    key = STORES[name]
    if key == "run_id":
        part = F.coalesce("run_id", F.lit("none"))
    else:
        part = F.pmod(F.xxhash64(key), F.lit(1 + rows.count() // BUCKET_ROWS)).cast("string")
    _write(rows.withColumns({EMPTY: F.lit(False), PART: part}), root, name, "static")


def _write(rows: DataFrame, root: str, name: str, mode: str) -> None:
    rows.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(PART).parquet(posixpath.join(root, name))


def stored_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = posixpath.join(root, name)
    # Each read lists every partition, so a second one only follows if it's needed.
    rows = spark.read.parquet(path)
    if rows.schema[PART].dataType == StringType():
        return rows
    # Declared as text, so that a run named 007 is found again.
    fields = [StructField(f.name, StringType()) if f.name == PART else f for f in rows.schema]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_store(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of a store with the columns that were written."""
    return stored_rows(spark, root, name).where(~F.col(EMPTY)).drop(PART, EMPTY)


def rewrite_touched(marked: DataFrame, touched: DataFrame, columns: list[str], root: str, name: str) -> None:
    """Write the partitions named in ``touched`` again, without the stored rows where ``_removed`` is true."""
    # A partition is only replaced if something is written to it, so one row stands for those that are left empty.
    marker = touched.select(PART, F.lit(True).alias(EMPTY))
    kept = marked.where(~F.col("_removed") & ~F.col(EMPTY)).join(touched, PART, "left_semi").select(columns)
    # Checkpointed, since it can't be read from the files that it replaces.
    _write(kept.unionByName(marker, allowMissingColumns=True).select(columns).checkpoint(), root, name, "dynamic")


def _inside(folder: str) -> Column:
    """Whether ``source_path`` has a folder of exactly this name at any depth; the file's own name doesn't count."""
    parts = F.split("source_path", "/")
    return F.coalesce(F.array_contains(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), folder), F.lit(False))


def withdraw(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Remove an upload folder's images from all stores under ``root``, and log what was removed.

    Manifest rows of the folder go, and every caption, embedding and processed file that belongs to such a row, also if other rows
    share it. Partitions that lose nothing keep their files. Gives ``store, item, n_rows``; the log is also written to
    ``removals``. A second call removes nothing.
    """
    ensure_checkpoint_dir(spark)
    removed = _inside(folder)
    stores = {name: stored_rows(spark, root, name) for name in STORES}
    manifests = [stores[name].where(removed).select("image_id", "processed_path") for name in ("dataset_rows", "stage_manifests")]
    derived = manifests[0].union(manifests[1]).checkpoint()
    ids, paths = (derived.select(c).where(F.col(c).isNotNull()).distinct() for c in ("image_id", "processed_path"))
    matches = {
        "caption_outputs": ("image_id", ids),
        "image_embeddings": ("processed_path", paths),
        "processed_files": ("path", paths.select(F.concat(F.lit("file:"), "processed_path").alias("path"))),
    }
    log = []
    for name, rows in stores.items():
        if name in matches:
            key, keys = matches[name]
            marked = rows.join(keys.withColumn("_removed", F.lit(True)), key, "left").withColumn("_removed", F.col("_removed").isNotNull())
            item = F.col("processed_path") if name == "image_embeddings" else F.regexp_replace(key, "^file:", "")
        else:
            marked, item = rows.withColumn("_removed", removed), F.col("source_path")
        lost = marked.where("_removed").select(PART, item.alias("item")).checkpoint()
        log.append(lost.groupBy(F.lit(name).alias("store"), "item").agg(F.count("*").alias("n_rows")))
        touched = lost.select(PART).distinct()
        if not touched.isEmpty():
            rewrite_touched(marked, touched, rows.columns, root, name)
    path = posixpath.join(root, "removals", f"call={uuid.uuid4().hex}")
    found = log[0]
    for part in log[1:]:
        found = found.union(part)
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def withdraw_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the five tables in a new folder and withdraw one upload folder from them."""
    root = shared_work_dir(spark, "stores")
    for name in STORES:
        write_store(read_table(spark, tables_dir, name), root, name)
    return withdraw(spark, root, FOLDER)


WITHDRAW_FOLDER_SQL = f"""
WITH gone AS (
  SELECT 'dataset_rows' AS store, source_path, image_id, processed_path FROM dataset_rows
  UNION ALL SELECT 'stage_manifests', source_path, image_id, processed_path FROM stage_manifests),
r AS (SELECT * FROM gone WHERE list_contains(string_split(source_path, '/')[:-2], '{FOLDER}'))
SELECT store, source_path AS item, count(*) AS n_rows FROM r GROUP BY ALL
UNION ALL SELECT 'caption_outputs', image_id, count(*) FROM caption_outputs WHERE image_id IN (SELECT image_id FROM r) GROUP BY ALL
UNION ALL SELECT 'image_embeddings', processed_path, count(*) FROM image_embeddings
  WHERE processed_path IN (SELECT processed_path FROM r) GROUP BY ALL
UNION ALL SELECT 'processed_files', path[6:], count(*) FROM processed_files
  WHERE path IN (SELECT 'file:' || processed_path FROM r) GROUP BY ALL
"""
