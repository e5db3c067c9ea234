"""The current dataset as a package that stands alone: image files, and their metadata as Parquet and as JSON."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixlake.functions.tags import parse_tags
from pixlake.operators.dedup import first_per_key, latest_per_hash_order, with_parsed_timestamp
from pixlake.operators.imaging.stored import filesystem, write_files
from pixlake.plans._sql import parsed_ts, tags_list
from pixlake.sources.tables import read_table, shared_work_dir

#: Metadata of an exported image, in the package's order.
METADATA = (
    "image_id", "source_path", "processed_path", "caption", "tags", "model_backend", "model_name", "pipeline_version", "run_id", "timestamp",
    "image_hash", "width", "height", "file_size_bytes", "processing_duration_ms",
)
#: File that names the package in force.
CURRENT = "CURRENT"


def exported_rows(history: DataFrame, store: DataFrame) -> DataFrame:
    """:data:`METADATA` of every usable content hash, from its newest row, with ``stored_path``.

    That is the smallest path in ``store`` (path, content) whose bytes have the hash, whatever the file is called; NULL if none has.
    """
    usable = with_parsed_timestamp(history).where("status = 'ok' and image_hash is not null")
    newest = first_per_key(usable, ["image_hash"], latest_per_hash_order()).withColumns(
        {"tags": parse_tags("tags"), "width": F.col("processed_width").cast("int"), "height": F.col("processed_height").cast("int")}
    )
    surviving = store.groupBy(F.sha2("content", 256).alias("image_hash")).agg(F.min("path").alias("stored_path"))
    return newest.select(*METADATA).join(surviving, "image_hash", "left").select(*METADATA, "stored_path")


def export(history: DataFrame, store: DataFrame, root: str) -> DataFrame:
    """Write a package under ``root`` and put it in force in place of the one before. Gives its metadata.

    ``images`` holds each surviving image once, named by its hash with the ending of its stored file; ``metadata`` and
    ``metadata_json`` describe all usable images. A package is complete before ``CURRENT`` names it, so readers never see half of
    one. Earlier packages stay in their own folders until somebody removes them.
    """
    spark, name = history.sparkSession, f"package-{uuid.uuid4().hex[:12]}"
    folder = posixpath.join(root, name)
    rows = exported_rows(history, store)
    rows.write.parquet(posixpath.join(folder, "metadata"))
    written = spark.read.schema(rows.schema).parquet(posixpath.join(folder, "metadata"))
    written.write.option("ignoreNullFields", "false").json(posixpath.join(folder, "metadata_json"))
    ending = F.regexp_extract("stored_path", r"(\.[A-Za-z0-9]+)?$", 0)
    named = written.where("stored_path is not null").select(F.col("stored_path").alias("path"), F.concat(F.lit("images/"), "image_hash", ending).alias("name"))
    write_files(store.join(named, "path").dropDuplicates(["name"]), folder)
    fs, base = filesystem(root)
    with fs.open_output_stream(posixpath.join(base, CURRENT)) as stream:
        stream.write(name.encode())
    return written


def current_package(root: str) -> str:
    """Folder of the package in force."""
    fs, base = filesystem(root)
    with fs.open_input_stream(posixpath.join(base, CURRENT)) as stream:
        return posixpath.join(root, stream.read().decode())


def export_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the current dataset to a new folder."""
    return export(read_table(spark, tables_dir, "dataset_rows"), read_table(spark, tables_dir, "processed_files"), shared_work_dir(spark, "export"))


EXPORT_DATASET_SQL = f"""
WITH p AS (SELECT * REPLACE ({parsed_ts('timestamp')} AS timestamp, {tags_list('tags')} AS tags) FROM dataset_rows
           WHERE status = 'ok' AND image_hash IS NOT NULL),
newest AS (SELECT * FROM p QUALIFY row_number() OVER (
  PARTITION BY image_hash ORDER BY timestamp DESC NULLS LAST, run_id DESC NULLS LAST, source_path NULLS LAST, image_id NULLS LAST) = 1),
store AS (SELECT sha256(content) AS image_hash, min(path) AS stored_path FROM processed_files GROUP BY 1)
SELECT image_id, source_path, processed_path, caption, tags, model_backend, model_name, pipeline_version, run_id, timestamp, image_hash,
       CAST(processed_width AS INTEGER) AS width, CAST(processed_height AS INTEGER) AS height, file_size_bytes, processing_duration_ms, stored_path
FROM newest LEFT JOIN store USING (image_hash)
"""
