"""Captioning jobs: stand-in captions, manifest captioning, model runner, caption merges and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixlake.operators import captioning, stats
from pixlake.sources.tables import read_table, shared_work_dir

# Backend used by the captioning jobs over a tables folder; model presets need their libraries on the executors.
DEFAULT_BACKEND = captioning.MOCK_NAME
ENSEMBLE_BACKENDS = ("blip", "git")


def caption_mock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in caption of every distinct processed path of ok staged rows."""
    stage = read_table(spark, tables_dir, "stage_manifests")
    paths = stage.filter(F.col("status") == "ok").select("processed_path").distinct()
    return paths.select("processed_path", captioning.mock_caption("processed_path").alias("caption"))


def _mock_sql(path: str) -> str:
    words = [f"CAST(('0x' || substr(md5({path}), {1 + 8 * i}, 8)) AS BIGINT)" for i in range(4)]
    m = f"((4 * ({words[0]} + {words[1]} + {words[2]}) + {words[3]}) % 12)"
    openings = ", ".join(f"'{s}'" for s in captioning.MOCK_OPENINGS)
    subjects = ", ".join(f"'{s}'" for s in captioning.MOCK_SUBJECTS)
    return f"([{openings}][1 + {m} % 3] || ' ' || [{subjects}][1 + {m} % 4])"


CAPTION_MOCK_SQL = f"""
SELECT processed_path, {_mock_sql('processed_path')} AS caption
FROM (SELECT DISTINCT processed_path FROM stage_manifests WHERE status = 'ok')
"""


def caption_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caption every ok staged row with the chosen backend; the captioned manifest is written as Parquet."""
    stage = read_table(spark, tables_dir, "stage_manifests")
    captioned = captioning.caption_manifest(stage, DEFAULT_BACKEND)
    out = shared_work_dir(spark, "captioned-manifest")
    captioned.write.mode("overwrite").parquet(out)
    back = spark.read.schema(captioned.schema).parquet(out)
    return back.select(
        "image_id", "source_path", "processed_path", "status", "run_id", "caption", "model_backend", "model_name",
        "caption_duration_ms",
    )


CAPTION_MANIFEST_SQL = f"""
SELECT image_id, source_path, processed_path, status, run_id,
       CASE WHEN status = 'ok' THEN {_mock_sql('processed_path')} END AS caption,
       'mock' AS model_backend, 'mock' AS model_name, CAST(0 AS BIGINT) AS caption_duration_ms
FROM stage_manifests
"""


def caption_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caption ok staged images through the batch model runner (one model load per worker).

    The job runs the stand-in preset through the same runner that
    serves the pretrained presets, so batching, caching and per-row failure
    isolation are exercised without model downloads.
    """
    stage = read_table(spark, tables_dir, "stage_manifests")
    backend = captioning.get_backend(DEFAULT_BACKEND)
    captioned = captioning.caption_with_model(stage, backend)
    return captioned.select(
        "image_id", "source_path", "processed_path", "status", "caption", "model_backend", "model_name",
        "caption_duration_ms",
    )


def caption_ensemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image, the longer caption of two backends."""
    return captioning.caption_ensemble(read_table(spark, tables_dir, "caption_outputs"), *ENSEMBLE_BACKENDS)


CAPTION_ENSEMBLE_SQL = """
WITH c AS (SELECT image_id, backend, caption FROM caption_outputs
           WHERE backend IN ('blip', 'git') AND caption IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY image_id, backend
                                   ORDER BY length(caption) DESC, caption COLLATE "C" ASC) AS rn FROM c),
b AS (SELECT image_id, max(caption) FILTER (WHERE backend = 'blip') AS a,
             max(caption) FILTER (WHERE backend = 'git') AS g
      FROM r WHERE rn = 1 GROUP BY image_id)
SELECT image_id,
       CASE WHEN g IS NULL OR (a IS NOT NULL AND length(a) >= length(g)) THEN a ELSE g END AS caption,
       CASE WHEN g IS NULL OR (a IS NOT NULL AND length(a) >= length(g)) THEN 'blip' ELSE 'git' END AS source
FROM b
"""


def merge_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with every separately produced caption of the same image id."""
    merged = captioning.merge_manifests(
        read_table(spark, tables_dir, "stage_manifests"), read_table(spark, tables_dir, "caption_outputs")
    )
    return merged.select("image_id", "source_path", "status", "caption", "alt_backend", "alt_caption")


MERGE_MANIFESTS_SQL = """
SELECT s.image_id, s.source_path, s.status, s.caption, c.backend AS alt_backend, c.caption AS alt_caption
FROM stage_manifests s LEFT JOIN caption_outputs c ON s.image_id = c.image_id
"""


def backend_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caption volume, images, batches, time and empty captions per backend."""
    return stats.backend_cost(read_table(spark, tables_dir, "caption_outputs"))


BACKEND_COST_SQL = """
SELECT backend, count(*) AS n_captions, count(DISTINCT image_id) AS n_images,
       count(DISTINCT (run_id, batch_no)) AS n_batches, CAST(sum(duration_ms) AS BIGINT) AS total_ms,
       count(*) FILTER (WHERE caption IS NULL OR regexp_matches(caption, '^\\s*$')) AS n_empty
FROM caption_outputs GROUP BY backend
"""


def caption_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caption hygiene per backend and run: empty, padded, stuttering and run-away captions."""
    return stats.caption_quality(read_table(spark, tables_dir, "caption_outputs"))


CAPTION_QUALITY_SQL = f"""
WITH c AS (SELECT backend, run_id, caption, string_split_regex(lower(trim(caption)), ' +') AS w FROM caption_outputs)
SELECT backend, run_id, count(*) AS n_captions,
       count(*) FILTER (WHERE caption IS NULL OR regexp_matches(caption, '^\\s*$')) AS n_empty,
       count(*) FILTER (WHERE caption IS NOT NULL AND trim(caption) <> caption) AS n_padded,
       count(*) FILTER (WHERE caption IS NOT NULL AND len(w) >= 2
                        AND len(list_filter(range(2, len(w) + 1), lambda i: w[i] = w[i - 1] AND w[i] <> '')) > 0)
         AS n_repeated_word,
       count(*) FILTER (WHERE length(caption) > {stats.LONG_CAPTION_CHARS}) AS n_long,
       avg(length(caption)) AS mean_length
FROM c GROUP BY backend, run_id
"""


def caption_new_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caption the staged manifests; contents captioned in the history are not captioned again."""
    pending, history = (read_table(spark, tables_dir, t) for t in ("stage_manifests", "dataset_rows"))
    captioned = captioning.caption_new_content(pending, history, shared_work_dir(spark, "captions-by-content"), _keeping_model_name)
    return captioned.select("image_id", "source_path", "run_id", "image_hash", "model_name", "caption", "origin")


def _keeping_model_name(rows: DataFrame) -> DataFrame:
    """The stand-in captioner under the name of the model that it stands in for."""
    return rows.withColumn("caption", captioning.mock_caption("processed_path"))
