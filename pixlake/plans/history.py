"""Jobs over the versioned history (``dataset_rows``) and the staged manifests.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in SQL over the tables registered
as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixlake.operators import components, dedup, stats
from pixlake.plans._sql import parsed_ts, structural, tags_list
from pixlake.sources.tables import read_table

_TS = parsed_ts("timestamp")


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each run's manifest, one row per content hash (newest first); rows without a hash all kept."""
    rows = dedup.dedup_latest(read_table(spark, tables_dir, "dataset_rows"))
    return rows.select("run_id", "image_hash", "source_path", "image_id", "status", "timestamp")


_DEDUP_CTE = f"""
p AS (SELECT *, {_TS} AS ts FROM dataset_rows),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, image_hash
    ORDER BY ts DESC NULLS LAST, source_path ASC NULLS LAST, image_id ASC NULLS LAST) AS rn
  FROM p WHERE image_hash IS NOT NULL),
d AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
      UNION ALL SELECT * FROM p WHERE image_hash IS NULL)
"""

DEDUP_LATEST_SQL = f"""
WITH {_DEDUP_CTE}
SELECT run_id, image_hash, source_path, image_id, status, ts AS timestamp FROM d
"""


def run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: total, ok and error counts after within-run deduplication."""
    return stats.run_stats(read_table(spark, tables_dir, "dataset_rows"))


RUN_STATS_SQL = f"""
WITH {_DEDUP_CTE}
SELECT run_id, count(*) AS total_images,
       count(*) FILTER (WHERE status = 'ok') AS ok_count,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 'ok') AS error_count
FROM d GROUP BY run_id
"""


def shape_counts_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each run, distinct usable images per shape and resolution tag."""
    return stats.shape_counts_per_run(read_table(spark, tables_dir, "dataset_rows"))


SHAPE_COUNTS_PER_RUN_SQL = f"""
WITH {_DEDUP_CTE},
t AS (SELECT run_id, unnest({structural('processed_width', 'processed_height')}) AS tag
      FROM d WHERE status = 'ok' AND run_id IS NOT NULL)
SELECT run_id, tag, count(*) AS n_images FROM t GROUP BY run_id, tag
"""


def dedup_across_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current dataset: newest row per content hash over all runs, with its version count."""
    rows = dedup.dedup_across_runs(read_table(spark, tables_dir, "dataset_rows"))
    return rows.select("image_hash", "run_id", "source_path", "image_id", "timestamp", "n_versions")


_CURRENT_CTE = f"""
p AS (SELECT *, {_TS} AS ts FROM dataset_rows WHERE image_hash IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY image_hash
    ORDER BY ts DESC NULLS LAST, run_id DESC NULLS LAST, source_path ASC NULLS LAST, image_id ASC NULLS LAST) AS rn
  FROM p),
v AS (SELECT image_hash, count(DISTINCT run_id) AS n_versions FROM p GROUP BY image_hash),
cur AS (SELECT r.image_hash, r.run_id, r.source_path, r.image_id, r.ts AS timestamp, v.n_versions
        FROM ranked r JOIN v USING (image_hash) WHERE rn = 1)
"""

DEDUP_ACROSS_RUNS_SQL = f"""
WITH {_CURRENT_CTE}
SELECT * FROM cur
"""


def latest_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest published state of every source file, error rows included."""
    rows = dedup.latest_per_source(read_table(spark, tables_dir, "dataset_rows"))
    return rows.select("source_path", "run_id", "status", "image_hash", "timestamp")


LATEST_PER_SOURCE_SQL = f"""
WITH p AS (SELECT *, {_TS} AS ts FROM dataset_rows),
r AS (SELECT *, row_number() OVER (
        PARTITION BY source_path
        ORDER BY ts DESC NULLS LAST, run_id DESC NULLS LAST, image_id ASC NULLS LAST) AS rn FROM p)
SELECT source_path, run_id, status, image_hash, ts AS timestamp FROM r WHERE rn = 1
"""


def changed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files whose processed content hash changed from one version to the next."""
    return dedup.changed_sources(read_table(spark, tables_dir, "dataset_rows"))


CHANGED_SOURCES_SQL = f"""
WITH p AS (SELECT DISTINCT source_path, run_id, {_TS} AS ts, image_hash FROM dataset_rows
           WHERE status = 'ok' AND image_hash IS NOT NULL AND run_id IS NOT NULL),
q AS (SELECT * FROM p WHERE ts IS NOT NULL),
l AS (SELECT *, lag(image_hash) OVER (PARTITION BY source_path ORDER BY ts, run_id, image_hash) AS prev_hash FROM q)
SELECT source_path, run_id, ts AS timestamp, prev_hash, image_hash AS new_hash
FROM l WHERE prev_hash IS NOT NULL AND prev_hash <> image_hash
"""


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content hashes shared by at least two distinct source files, largest first."""
    return dedup.duplicate_groups(read_table(spark, tables_dir, "dataset_rows"))


DUPLICATE_GROUPS_SQL = f"""
SELECT image_hash, count(DISTINCT source_path) AS n_sources, count(*) AS n_rows,
       count(DISTINCT run_id) AS n_runs, min({_TS}) AS first_seen
FROM dataset_rows WHERE image_hash IS NOT NULL
GROUP BY image_hash HAVING count(DISTINCT source_path) >= 2
"""


def unseen_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashes of new ok staged rows never published before."""
    return dedup.unseen_hashes(
        read_table(spark, tables_dir, "stage_manifests"), read_table(spark, tables_dir, "dataset_rows")
    )


UNSEEN_HASHES_SQL = """
SELECT image_hash, count(*) AS n_rows, min(source_path) AS first_source
FROM stage_manifests
WHERE status = 'ok' AND image_hash IS NOT NULL
  AND image_hash NOT IN (SELECT image_hash FROM dataset_rows WHERE image_hash IS NOT NULL)
GROUP BY image_hash
"""


def storage_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes stored and processing time per run and pipeline version."""
    return stats.storage_per_run(read_table(spark, tables_dir, "dataset_rows"))


STORAGE_PER_RUN_SQL = """
SELECT run_id, pipeline_version, count(*) AS n_rows,
       CAST(sum(coalesce(file_size_bytes, 0)) AS BIGINT) AS total_bytes,
       CAST(sum(coalesce(processing_duration_ms, 0)) AS BIGINT) AS total_processing_ms,
       max(processing_duration_ms) AS max_processing_ms
FROM dataset_rows WHERE run_id IS NOT NULL GROUP BY run_id, pipeline_version
"""


def duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile processing time per run."""
    return stats.duration_quantiles(read_table(spark, tables_dir, "dataset_rows"))


def approx_distinct_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct content hashes per UTC month."""
    return stats.approx_distinct_hashes(read_table(spark, tables_dir, "dataset_rows"))


def error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable inputs per source folder and error text, over published and staged manifests."""
    return stats.error_report(
        [read_table(spark, tables_dir, "dataset_rows"), read_table(spark, tables_dir, "stage_manifests")]
    ).select("folder", "error", "n_rows", "n_sources")


ERROR_REPORT_SQL = """
WITH r AS (SELECT source_path, status, error FROM dataset_rows
           UNION ALL SELECT source_path, status, error FROM stage_manifests)
SELECT coalesce(regexp_extract(source_path, '^(.*)/[^/]*$', 1), '') AS folder, error,
       count(*) AS n_rows, count(DISTINCT source_path) AS n_sources
FROM r WHERE status IS NOT NULL AND status <> 'ok'
GROUP BY 1, 2
"""


def image_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source files grouped into identities linked through shared content hashes, across all runs."""
    return components.image_identity_components(read_table(spark, tables_dir, "dataset_rows"))


IMAGE_IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT source_path AS s, image_hash AS h FROM dataset_rows WHERE image_hash IS NOT NULL),
hl(h, label) AS (
  SELECT h, min(s) FROM e GROUP BY h
  UNION
  SELECT e2.h, hl.label FROM hl JOIN e e1 ON e1.h = hl.h JOIN e e2 ON e2.s = e1.s
),
sl AS (SELECT e.s AS source_path, min(hl.label) AS component FROM e JOIN hl ON e.h = hl.h GROUP BY e.s)
SELECT source_path, component, count(*) OVER (PARTITION BY component) AS n_sources FROM sl
"""


def explain_output_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often captions and tags changed between runs over the same image, by model and version."""
    return stats.output_changes(read_table(spark, tables_dir, "dataset_rows"))


EXPLAIN_OUTPUT_CHANGES_SQL = f"""
WITH p AS (SELECT *, {_TS} AS ts FROM dataset_rows WHERE status = 'ok' AND image_hash IS NOT NULL AND run_id IS NOT NULL),
r AS (SELECT *, list_sort(list_distinct(coalesce({tags_list('tags')}, []))) AS tag_set, row_number() OVER (
        PARTITION BY run_id, image_hash ORDER BY ts DESC, source_path NULLS LAST, image_id NULLS LAST, caption NULLS LAST,
        tags NULLS LAST, model_name NULLS LAST, pipeline_version NULLS LAST) AS rn FROM p WHERE ts IS NOT NULL),
l AS (SELECT *, row_number() OVER w AS n, lag(model_name) OVER w AS prev_model, lag(pipeline_version) OVER w AS prev_version,
        lag(caption) OVER w AS prev_caption, lag(tag_set) OVER w AS prev_tags
      FROM r WHERE rn = 1 WINDOW w AS (PARTITION BY image_hash ORDER BY ts, run_id))
SELECT prev_model, prev_version, model_name AS model, pipeline_version AS version, count(*) AS n_reruns,
       count(*) FILTER (WHERE caption IS DISTINCT FROM prev_caption) AS n_caption_changed,
       count(*) FILTER (WHERE tag_set IS DISTINCT FROM prev_tags) AS n_tags_changed
FROM l WHERE n > 1 GROUP BY ALL
"""
