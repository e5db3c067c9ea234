"""Jobs over file listings: candidate scan, input validation, inventory, fingerprints and integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixlake.sources import files
from pixlake.sources.tables import read_table

_EXT = (
    "lower(CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '.') > 0 "
    "THEN regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$') ELSE '' END)"
)
_CANDIDATE = f"{_EXT} IN ('jpg', 'jpeg', 'png', 'bmp', 'tif', 'tiff', 'webp')"


def scan_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image candidates of the drop-folder listing with their lower-cased extension."""
    listing = read_table(spark, tables_dir, "image_files").select("path", "modification_time", "length")
    return files.scan_images(listing)


SCAN_IMAGES_SQL = f"""
SELECT path, modification_time AT TIME ZONE 'UTC' AS modification_time, length, {_EXT} AS ext
FROM image_files WHERE {_CANDIDATE}
"""


def validate_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of candidate image files; fails when there are none."""
    return files.validate_inputs(read_table(spark, tables_dir, "image_files"))


VALIDATE_INPUTS_SQL = f"""
SELECT count(*) AS n_images FROM image_files WHERE {_CANDIDATE}
"""


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop folder summary per extension: files, bytes, empty files and candidacy."""
    return files.file_inventory(read_table(spark, tables_dir, "image_files"))


FILE_INVENTORY_SQL = f"""
SELECT {_EXT} AS ext, count(*) AS n_files, CAST(sum(length) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE length = 0) AS n_empty,
       {_EXT} IN ('jpg', 'jpeg', 'png', 'bmp', 'tif', 'tiff', 'webp') AS is_candidate
FROM image_files GROUP BY 1
"""


def fingerprint_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content hash and byte length of every listed file."""
    return files.fingerprint_content(read_table(spark, tables_dir, "image_files"))


FINGERPRINT_CONTENT_SQL = """
SELECT path, sha256(content) AS sha256, CAST(octet_length(content) AS BIGINT) AS n_bytes FROM image_files
"""


def verify_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every processed file named by an ok staged row still exists with its recorded hash."""
    return files.verify_integrity(
        read_table(spark, tables_dir, "stage_manifests"), read_table(spark, tables_dir, "processed_files")
    )


VERIFY_INTEGRITY_SQL = """
WITH n AS (SELECT DISTINCT processed_path, image_hash FROM stage_manifests WHERE status = 'ok'),
f AS (SELECT CASE WHEN starts_with(path, 'file:') THEN substr(path, 6) ELSE path END AS processed_path,
             CASE WHEN octet_length(content) > 0 THEN sha256(content) END AS file_hash FROM processed_files)
SELECT n.processed_path, n.image_hash,
       CASE WHEN NOT EXISTS (SELECT 1 FROM f WHERE f.processed_path = n.processed_path) THEN 'missing'
            WHEN EXISTS (SELECT 1 FROM f WHERE f.processed_path = n.processed_path
                         AND f.file_hash = n.image_hash) THEN 'ok'
            ELSE 'changed' END AS state
FROM n
UNION ALL
SELECT f.processed_path, NULL AS image_hash, 'orphan' AS state FROM f
WHERE f.processed_path NOT IN (SELECT processed_path FROM n WHERE processed_path IS NOT NULL)
"""


def stale_processed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored processed files that only superseded staged rows still name, with their size."""
    return files.stale_processed_files(
        read_table(spark, tables_dir, "stage_manifests"),
        read_table(spark, tables_dir, "dag_runs"),
        read_table(spark, tables_dir, "processed_files"),
    )


STALE_PROCESSED_FILES_SQL = """
WITH runs AS (SELECT substr(replace(replace(dag_run_id, ':', '_'), '+', '_'), 1, 64) AS run_id,
                     max(logical_date) AS logical_date
              FROM dag_runs GROUP BY 1),
ok AS (SELECT DISTINCT s.source_path, s.processed_path, s.run_id, r.logical_date
       FROM stage_manifests s LEFT JOIN runs r ON r.run_id = s.run_id
       WHERE s.status = 'ok' AND s.processed_path IS NOT NULL),
old AS (SELECT o.* FROM ok o
        WHERE EXISTS (SELECT 1 FROM ok n WHERE n.source_path = o.source_path
                      AND (n.logical_date > o.logical_date OR (n.logical_date = o.logical_date AND n.run_id > o.run_id)))),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY processed_path
                                  ORDER BY logical_date DESC, run_id DESC, source_path DESC) AS rn FROM old) WHERE rn = 1),
in_use AS (SELECT processed_path FROM (SELECT * FROM ok EXCEPT SELECT * FROM old)),
f AS (SELECT CASE WHEN starts_with(path, 'file:') THEN substr(path, 6) ELSE path END AS processed_path,
             max(length) AS n_bytes
      FROM processed_files GROUP BY 1)
SELECT l.processed_path, l.source_path, l.run_id, f.n_bytes
FROM last l JOIN f USING (processed_path) WHERE l.processed_path NOT IN (SELECT processed_path FROM in_use)
"""
