"""Run-level jobs: scheduler run settings, run stamping, outcomes, lineage, run comparison and data contracts."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixlake.functions.runs import sanitize_run_id
from pixlake.functions.tags import valid_json
from pixlake.operators import schema, stats
from pixlake.operators.dedup import first_per_key
from pixlake.plans._sql import is_json_array, is_json_object, parsed_ts, sanitized
from pixlake.sources.tables import read_table, shared_work_dir

# Settings a scheduler trigger may override, with their defaults.
RUN_DEFAULTS = {
    "raw_images_dir": None,
    "captioning_backend": "blip",
    "device": "cpu",
    "target_size": [512, 512],
}

# Pipeline version stamped by the stamping job over a tables folder.
PIPELINE_VERSION = "1.2.0"

# What all runs have in common; lineage records fingerprint it together with each run's own settings.
DEFAULT_CONFIG = {
    "pipeline_version": PIPELINE_VERSION,
    "preprocessing": {
        "denoise": True,
        "sharpen": True,
        "auto_contrast": True,
        "target_size": [512, 512],
        "color_mode": "RGB",
        "output_format": "PNG",
    },
    "captioning": {"backend": "blip", "device": "cpu", "batch_size": 4},
    "tagging": {"backend": "clip", "vocabulary": "default", "top_k": 5, "threshold": 0.15, "scale": 100},
}

_TS = parsed_ts("timestamp")

# Manifest location recorded in lineage by the jobs over the history table.
MANIFEST_NAME = "dataset_rows"


def parse_run_conf_frame(dag_runs: DataFrame) -> DataFrame:
    """Effective settings of every scheduler run from its JSON trigger overrides and the defaults."""
    conf = F.col("conf")
    keys = F.json_object_keys(conf)
    conf_ok = conf.isNull() | valid_json(conf)
    usable = valid_json(conf) & keys.isNotNull()

    def text(key: str, default):
        value = F.get_json_object(conf, f"$.{key}")
        fallback = F.lit(default).cast("string")
        return F.when(usable, F.coalesce(value, fallback)).otherwise(fallback)

    has_size = usable & F.coalesce(F.array_contains(keys, "target_size"), F.lit(False))
    size = F.from_json(F.get_json_object(conf, "$.target_size"), "array<int>")
    width = F.when(has_size, size[0]).otherwise(F.lit(RUN_DEFAULTS["target_size"][0]))
    height = F.when(has_size, size[1]).otherwise(F.lit(RUN_DEFAULTS["target_size"][1]))
    return dag_runs.select(
        "run_key",
        sanitize_run_id("dag_run_id").alias("run_id"),
        text("raw_images_dir", RUN_DEFAULTS["raw_images_dir"]).alias("raw_images_dir"),
        text("captioning_backend", RUN_DEFAULTS["captioning_backend"]).alias("captioning_backend"),
        text("device", RUN_DEFAULTS["device"]).alias("device"),
        width.cast("int").alias("target_width"),
        height.cast("int").alias("target_height"),
        conf_ok.alias("conf_ok"),
    )


def parse_run_conf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scheduler run's effective settings, flagging unparseable trigger overrides."""
    return parse_run_conf_frame(read_table(spark, tables_dir, "dag_runs"))


PARSE_RUN_CONF_SQL = f"""
WITH r AS (SELECT *, {is_json_object('conf')} AS usable FROM dag_runs)
SELECT run_key, {sanitized('dag_run_id')} AS run_id,
       CASE WHEN usable THEN json_extract_string(conf, '$.raw_images_dir') END AS raw_images_dir,
       CASE WHEN usable THEN coalesce(json_extract_string(conf, '$.captioning_backend'), 'blip') ELSE 'blip' END
         AS captioning_backend,
       CASE WHEN usable THEN coalesce(json_extract_string(conf, '$.device'), 'cpu') ELSE 'cpu' END AS device,
       CASE WHEN usable AND list_contains(json_keys(conf), 'target_size')
            THEN CAST(json_extract(conf, '$.target_size[0]') AS INTEGER) ELSE 512 END AS target_width,
       CASE WHEN usable AND list_contains(json_keys(conf), 'target_size')
            THEN CAST(json_extract(conf, '$.target_size[1]') AS INTEGER) ELSE 512 END AS target_height,
       conf IS NULL OR json_valid(conf) AS conf_ok
FROM r
"""


def _first_run(spark: SparkSession, tables_dir: str):
    """The earliest scheduler run (smallest run key): one bounded row."""
    return (
        read_table(spark, tables_dir, "dag_runs")
        .select("dag_run_id", "logical_date")
        .orderBy("run_key")
        .limit(1)
        .collect()
    )


def stamp_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp every staged row with a scheduler run's sanitised id, a pipeline version and the run time."""
    first = _first_run(spark, tables_dir)
    if not first:
        raise ValueError("no scheduler run to stamp with")
    stage = read_table(spark, tables_dir, "stage_manifests")
    stamped = schema.stamp_run(stage, first[0].dag_run_id, PIPELINE_VERSION, first[0].logical_date)
    return stamped.select("image_id", "source_path", "status", "run_id", "pipeline_version", "timestamp")


STAMP_RUN_SQL = f"""
WITH r AS (SELECT dag_run_id, logical_date FROM dag_runs ORDER BY run_key LIMIT 1)
SELECT s.image_id, s.source_path, s.status, {sanitized('r.dag_run_id')} AS run_id,
       '{PIPELINE_VERSION}' AS pipeline_version, r.logical_date AT TIME ZONE 'UTC' AS timestamp
FROM stage_manifests s, r
"""


def enforce_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published rows with the required columns cast to their declared types."""
    typed = schema.enforce_schema(read_table(spark, tables_dir, "dataset_rows"))
    return typed.select(
        "image_id", "source_path", "processed_width", "processed_height", "file_size_bytes", "image_hash", "run_id",
        "status", "tags", "timestamp",
    )


ENFORCE_SCHEMA_SQL = """
SELECT CAST(image_id AS VARCHAR) AS image_id, CAST(source_path AS VARCHAR) AS source_path,
       try_cast(processed_width AS INTEGER) AS processed_width, try_cast(processed_height AS INTEGER) AS processed_height,
       try_cast(file_size_bytes AS BIGINT) AS file_size_bytes, CAST(image_hash AS VARCHAR) AS image_hash,
       CAST(run_id AS VARCHAR) AS run_id, CAST(status AS VARCHAR) AS status, CAST(tags AS VARCHAR) AS tags, timestamp
FROM dataset_rows
"""


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scheduler run with its state, duration and the manifest rows it left."""
    return stats.run_outcomes(
        read_table(spark, tables_dir, "dag_runs"),
        read_table(spark, tables_dir, "dataset_rows"),
        read_table(spark, tables_dir, "stage_manifests"),
    )


RUN_OUTCOMES_SQL = f"""
WITH p AS (SELECT run_id, count(*) AS n FROM dataset_rows WHERE run_id IS NOT NULL GROUP BY run_id),
s AS (SELECT run_id, count(*) AS n FROM stage_manifests WHERE run_id IS NOT NULL GROUP BY run_id),
r AS (SELECT *, {sanitized('dag_run_id')} AS rid FROM dag_runs)
SELECT r.run_key, r.rid AS run_id, r.state, r.run_type,
       CAST(floor((epoch_us(r.end_date) - epoch_us(r.start_date)) / 1000000) AS BIGINT) AS duration_s,
       coalesce(p.n, 0) AS n_published, coalesce(s.n, 0) AS n_staged
FROM r LEFT JOIN p ON p.run_id = r.rid LEFT JOIN s ON s.run_id = r.rid
"""


def run_settings(dag_runs: DataFrame, run_ids: DataFrame) -> DataFrame:
    """``run_id, device, target_size`` of each of ``run_ids``; the defaults if the scheduler doesn't know the run."""
    settings = parse_run_conf_frame(dag_runs).select(
        "run_id", "run_key", F.struct("device", F.array("target_width", "target_height").alias("target_size")).alias("known")
    )
    default = F.struct(F.lit(RUN_DEFAULTS["device"]).alias("device"), F.array(*map(F.lit, RUN_DEFAULTS["target_size"])).alias("target_size"))
    known = first_per_key(settings, ["run_id"], [F.col("run_key")]).select("run_id", "known")
    found = run_ids.select("run_id").where("run_id is not null").distinct().join(known, "run_id", "left")
    return found.select("run_id", F.coalesce("known", default).alias("known")).select("run_id", "known.*")


def lineage_of_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    history, dag_runs = (read_table(spark, tables_dir, t) for t in ("dataset_rows", "dag_runs"))
    return stats.lineage_record(history, MANIFEST_NAME, DEFAULT_CONFIG, run_settings(dag_runs, history))


def lineage_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lineage record per run of the history: counts, provenance, time and config fingerprint."""
    return lineage_of_history(spark, tables_dir)


def _config_hash_sql() -> str:
    """The configuration as JSON with sorted keys, from the columns of a run."""
    own = ("captioning_backend", "device", "model_name", "pipeline_version", "tagging_backend", "target_size")
    parts = [
        f"""'"{name}":' || coalesce(CAST(to_json({name}) AS VARCHAR), 'null')""" if name in own
        else "'" + json.dumps({name: DEFAULT_CONFIG[name]}, sort_keys=True)[1:-1] + "'"
        for name in sorted({*own, *DEFAULT_CONFIG})
    ]
    return "md5('{' || " + " || ',' || ".join(parts) + " || '}')"


def _lineage_sql(manifest: str) -> str:
    return f"""
p AS (SELECT *, {_TS} AS ts FROM dataset_rows),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, image_hash
    ORDER BY ts DESC NULLS LAST, source_path ASC NULLS LAST, image_id ASC NULLS LAST) AS rn
  FROM p WHERE image_hash IS NOT NULL),
d AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1 UNION ALL SELECT * FROM p WHERE image_hash IS NULL),
n AS (
  SELECT run_id, count(*) AS total_images, count(*) FILTER (WHERE status = 'ok') AS ok_count,
         count(*) FILTER (WHERE status IS NOT NULL AND status <> 'ok') AS error_count
  FROM d WHERE run_id IS NOT NULL GROUP BY run_id),
made AS (
  SELECT run_id, min(pipeline_version) AS pipeline_version, max(ts) AS timestamp, min(model_backend) AS captioning_backend,
         min(model_name) AS model_name, min(tagging_backend) AS tagging_backend
  FROM p WHERE run_id IS NOT NULL GROUP BY run_id),
conf AS (SELECT * FROM ({PARSE_RUN_CONF_SQL}) QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_key) = 1),
sett AS (
  SELECT made.*, CASE WHEN conf.run_id IS NULL THEN 'cpu' ELSE device END AS device,
         CASE WHEN conf.run_id IS NULL THEN [512, 512] ELSE [target_width, target_height] END AS target_size
  FROM made LEFT JOIN conf ON conf.run_id = made.run_id),
lin AS (
  SELECT run_id, pipeline_version, timestamp, captioning_backend, model_name, tagging_backend, '{manifest}' AS input_manifest,
         total_images, ok_count, error_count, {_config_hash_sql()} AS config_hash
  FROM sett JOIN n USING (run_id))
"""


LINEAGE_RECORD_SQL = f"WITH {_lineage_sql('dataset_rows')} SELECT * FROM lin"


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each run's counts and captioning backend changed from the previous run."""
    return stats.compare_runs(lineage_of_history(spark, tables_dir), read_table(spark, tables_dir, "dag_runs"))


COMPARE_RUNS_SQL = f"""
WITH {_lineage_sql('')},
j AS (SELECT l.*, r.logical_date AT TIME ZONE 'UTC' AS logical_date, r.run_key
      FROM lin l JOIN dag_runs r ON {sanitized('r.dag_run_id')} = l.run_id),
w AS (SELECT *, lag(run_id) OVER o AS prev_run_id, lag(total_images) OVER o AS pt, lag(ok_count) OVER o AS po,
             lag(captioning_backend) OVER o AS pb, row_number() OVER o AS rn
      FROM j WINDOW o AS (ORDER BY logical_date, run_key))
SELECT run_id, logical_date, prev_run_id, total_images - pt AS delta_total, ok_count - po AS delta_ok,
       CASE WHEN rn = 1 THEN false ELSE captioning_backend IS DISTINCT FROM pb END AS backend_changed
FROM w
"""


def check_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of each data-quality rule over the history; fails when no row is ok."""
    return stats.check_contract(read_table(spark, tables_dir, "dataset_rows"))


_RULES_SQL = {
    "status_allowed": "status IS NULL OR status NOT IN ('ok', 'error')",
    "ok_id_not_null": "status = 'ok' AND image_id IS NULL",
    "ok_hash_not_null": "status = 'ok' AND image_hash IS NULL",
    "hash_format": "image_hash IS NOT NULL AND NOT regexp_full_match(image_hash, '[0-9a-f]{64}')",
    "size_positive": (
        "status = 'ok' AND (processed_width IS NULL OR processed_height IS NULL "
        "OR processed_width <= 0 OR processed_height <= 0)"
    ),
    "tags_json": f"NOT {is_json_array('tags')}",
    "scores_json": f"NOT {is_json_object('tag_scores')}",
}

CHECK_CONTRACT_SQL = (
    "WITH c AS (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE coalesce({cond}, false)) AS {name}" for name, cond in _RULES_SQL.items())
    + " FROM dataset_rows),\n"
    + "u AS (SELECT image_id, count(*) - 1 AS extra FROM (SELECT DISTINCT * FROM dataset_rows WHERE image_id IS NOT NULL)"
    + " GROUP BY image_id),\n"
    + "dup AS (SELECT CAST(coalesce(sum(extra), 0) AS BIGINT) AS duplicate_image_id FROM u)\n"
    + "SELECT rule, n_violations, n_violations = 0 AS passed FROM (\n"
    + "\nUNION ALL ".join(f"SELECT '{name}' AS rule, {name} AS n_violations FROM c" for name in _RULES_SQL)
    + "\nUNION ALL SELECT 'duplicate_image_id', duplicate_image_id FROM dup)"
)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the history into publishable and quarantined rows, each written to a table of its own."""
    flagged = stats.quarantine_reason(read_table(spark, tables_dir, "dataset_rows"))
    out = shared_work_dir(spark, "quarantine-split")
    for table, side in (("publishable", ~F.col("quarantined")), ("quarantined", F.col("quarantined"))):
        flagged.where(side).write.parquet(f"{out}/{table}")
    back = spark.read.schema(flagged.schema).parquet(f"{out}/publishable", f"{out}/quarantined")
    return back.select("image_id", "source_path", "status", "quarantined", "reason")


QUARANTINE_BAD_ROWS_SQL = (
    "WITH r AS (SELECT image_id, source_path, status, CASE "
    + " ".join(f"WHEN coalesce({cond}, false) THEN '{name}'" for name, cond in _RULES_SQL.items())
    + " END AS reason FROM dataset_rows)\n"
    + "SELECT image_id, source_path, status, reason IS NOT NULL AS quarantined, reason FROM r"
)
