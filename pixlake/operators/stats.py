"""Aggregations over manifests and the versioned history.

Every aggregate here is partial-then-final: Spark combines rows map-side
before the shuffle, so a run, month or tag that holds a large share of all
rows costs one combined row per map task on the network. Distinct counts use
Spark's two-level distinct aggregation, which also combines map-side.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixlake.functions.paths import folder_of
from pixlake.functions.runs import sanitize_run_id
from pixlake.functions.tags import empty_tags, parse_scores, parse_tags, structural_tags, valid_json_array, valid_json_object
from pixlake.functions.times import utc_month
from pixlake.operators.dedup import dedup_latest, first_per_key, with_parsed_timestamp
from pixlake.sources.tables import ensure_checkpoint_dir
from pixlake.sources.versioned import LINEAGE_SCHEMA

OK = "ok"
ERROR = "error"


#: Columns of a lineage record that say what made a run's rows, and the manifest column that each comes from.
PROVENANCE = {
    "pipeline_version": "pipeline_version", "captioning_backend": "model_backend", "model_name": "model_name", "tagging_backend": "tagging_backend",
}


def config_hash(config: Mapping, settings: Mapping[str, Column]) -> Column:
    """MD5 hex of the effective configuration: ``config`` as JSON with sorted keys, with a run's own ``settings`` put in."""
    parts = []
    for name in sorted({*config, *settings}):
        if name in settings:
            value = F.to_json(F.struct(settings[name].alias(name)), {"ignoreNullFields": "false"})
            parts.append(F.substring(value, F.lit(2), F.length(value) - 2))
        else:
            parts.append(F.lit(json.dumps({name: config[name]}, sort_keys=True)[1:-1]))
    return F.md5(F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}")))


def _is_ok() -> Column:
    return F.col("status") == F.lit(OK)


def status_counts() -> list[Column]:
    """Total, ok and error counts; a NULL status counts only in the total."""
    return [
        F.count("*").alias("total_images"),
        F.count_if(_is_ok()).alias("ok_count"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != F.lit(OK))).alias("error_count"),
    ]


def run_stats(history: DataFrame) -> DataFrame:
    """Per run (NULL run id as its own row): counts after within-run deduplication."""
    return dedup_latest(history).groupBy("run_id").agg(*status_counts())


def _rows_of_runs(rows: DataFrame) -> DataFrame:
    absent = {name: F.lit(None).cast("string") for name in PROVENANCE.values() if name not in rows.columns}
    return with_parsed_timestamp(rows).filter(F.col("run_id").isNotNull()).withColumns(absent)


def _described() -> list[Column]:
    """What made a run's rows (the smallest value if there are several), and the time of its latest row."""
    return [F.max("timestamp").alias("timestamp"), *(F.min(column).alias(name) for name, column in PROVENANCE.items())]


def _records(runs: DataFrame, input_manifest: str, config: Mapping, run_settings: DataFrame | None) -> DataFrame:
    settings = {name: F.col(name) for name in PROVENANCE}
    if run_settings is not None:
        runs = runs.join(run_settings, "run_id", "left")
        settings |= {name: F.col(name) for name in run_settings.columns if name != "run_id"}
    return runs.withColumns({"input_manifest": F.lit(input_manifest), "config_hash": config_hash(config, settings)}).select(
        "run_id", *(f.name for f in LINEAGE_SCHEMA.fields if f.name != "run_id")
    )


def lineage_record(history: DataFrame, input_manifest: str, config: Mapping, run_settings: DataFrame | None = None) -> DataFrame:
    """One lineage record per non-NULL run: deduplicated counts, provenance, time and config fingerprint.

    ``config`` is what all runs have in common. The provenance of each run and its row in ``run_settings`` (run_id and any
    settings) are put into it before the fingerprint is taken.
    """
    rows = _rows_of_runs(history)
    described = rows.groupBy("run_id").agg(*_described())
    return _records(run_stats(rows).join(described, "run_id"), input_manifest, config, run_settings)


def lineage_from_published(published: DataFrame, input_manifest: str, config: Mapping, run_settings: DataFrame | None = None) -> DataFrame:
    """:func:`lineage_record` of rows that are deduplicated already."""
    runs = _rows_of_runs(published).groupBy("run_id").agg(*status_counts(), *_described())
    return _records(runs, input_manifest, config, run_settings)


def lineage_metrics() -> list[Column]:
    """The lineage figures of one run as aggregates that can be observed while its rows are written."""
    return [*status_counts(), *_described()]


def lineage_from_metrics(
    spark: SparkSession, run_id: str, metrics: Mapping, input_manifest: str, config: Mapping
) -> DataFrame:
    """One lineage record built from observed metrics (no second pass over the data)."""
    counts = {name: int(metrics.get(name) or 0) for name in ("total_images", "ok_count", "error_count")}
    row = {**metrics, **counts, "run_id": run_id}
    fields = [f for f in LINEAGE_SCHEMA.fields if f.name not in ("input_manifest", "config_hash")]
    run = spark.createDataFrame([tuple(row.get(f.name) for f in fields)], StructType(fields))
    return _records(run, input_manifest, config, None).select(*(f.name for f in LINEAGE_SCHEMA.fields))


def with_previous(rows: DataFrame, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``previous``: the named columns of the row before, over the whole table in ``order``; NULL for the first.

    Rows are dealt into ranges, so that each task looks back in its own range only. The last row of each range is carried over
    to the next one.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range").orderBy(*order)
    found = ranged.withColumn("previous", F.lag(F.struct(*columns)).over(inside))
    # One row for each range.
    lasts = ranged.groupBy((F.col("_range") + 1).alias("_range")).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
    ranges = ranged.select("_range").distinct()
    before = ranges.join(lasts.withColumnRenamed("_range", "_from"), F.col("_from") <= F.col("_range")).groupBy("_range").agg(F.max_by("_last", "_from").alias("_last"))
    first = F.row_number().over(inside) == 1
    return found.withColumn("_first", first).join(F.broadcast(before), "_range", "left").withColumn(
        "previous", F.when(F.col("_first"), F.col("_last")).otherwise(F.col("previous"))
    ).drop("_range", "_first", "_last")


def compare_runs(lineage: DataFrame, dag_runs: DataFrame) -> DataFrame:
    """Each run's change against the previous run in scheduler order."""
    runs = dag_runs.select(sanitize_run_id("dag_run_id").alias("run_id"), "logical_date", "run_key")
    compared = ["run_id", "total_images", "ok_count", "captioning_backend"]
    joined = lineage.join(runs, "run_id", "inner").select(*compared, "logical_date", "run_key")
    before = F.col("previous")
    return with_previous(joined, ["logical_date", "run_key"], compared).select(
        "run_id",
        "logical_date",
        before["run_id"].alias("prev_run_id"),
        (F.col("total_images") - before["total_images"]).alias("delta_total"),
        (F.col("ok_count") - before["ok_count"]).alias("delta_ok"),
        (before.isNotNull() & ~F.col("captioning_backend").eqNullSafe(before["captioning_backend"])).alias("backend_changed"),
    )


def output_changes(history: DataFrame) -> DataFrame:
    """How often caption and tags changed when an image was processed again, by the models and versions before and after.

    A run counts once for each content hash, with its latest row. Runs of one hash follow each other by time, then run id. Tags are
    compared as sets; text that isn't a JSON list counts as no tags.
    """
    usable = with_parsed_timestamp(history).where((F.col("status") == OK) & F.expr("image_hash is not null and run_id is not null and timestamp is not null"))
    ties = ("source_path", "image_id", "caption", "tags", "model_name", "pipeline_version")
    latest = first_per_key(usable, ["run_id", "image_hash"], [F.desc("timestamp"), *(F.asc_nulls_last(c) for c in ties)])
    outputs = latest.withColumn("tag_set", F.array_sort(F.array_distinct(F.coalesce(parse_tags("tags"), empty_tags()))))
    order = Window.partitionBy("image_hash").orderBy("timestamp", "run_id")
    before = F.col("before")
    reruns = outputs.withColumn("before", F.lag(F.struct("model_name", "pipeline_version", "caption", "tag_set")).over(order)).where(before.isNotNull())
    return reruns.groupBy(
        before["model_name"].alias("prev_model"), before["pipeline_version"].alias("prev_version"),
        F.col("model_name").alias("model"), F.col("pipeline_version").alias("version"),
    ).agg(
        F.count("*").alias("n_reruns"),
        F.count_if(~F.col("caption").eqNullSafe(before["caption"])).alias("n_caption_changed"),
        F.count_if(~F.col("tag_set").eqNullSafe(before["tag_set"])).alias("n_tags_changed"),
    )


# Row rules of the dataset's data-quality contract, in reporting order.
ROW_RULES = (
    "status_allowed",
    "ok_id_not_null",
    "ok_hash_not_null",
    "hash_format",
    "size_positive",
    "tags_json",
    "scores_json",
)
DUPLICATE_ID_RULE = "duplicate_image_id"
_HASH_PATTERN = r"^[0-9a-f]{64}\z"


def row_rule_checks() -> dict[str, Column]:
    """Each row rule as a boolean that is true when the row violates it."""
    ok = F.coalesce(_is_ok(), F.lit(False))
    width, height = F.col("processed_width"), F.col("processed_height")
    return {
        "status_allowed": F.col("status").isNull() | ~F.col("status").isin(OK, ERROR),
        "ok_id_not_null": ok & F.col("image_id").isNull(),
        "ok_hash_not_null": ok & F.col("image_hash").isNull(),
        "hash_format": F.col("image_hash").isNotNull() & ~F.col("image_hash").rlike(_HASH_PATTERN),
        "size_positive": ok & (width.isNull() | height.isNull() | (width <= 0) | (height <= 0)),
        "tags_json": ~valid_json_array("tags"),
        "scores_json": ~valid_json_object("tag_scores"),
    }


def check_contract(history: DataFrame) -> DataFrame:
    """Violation count of every rule; evaluating the result fails when no row is ok.

    One aggregate pass counts the row rules; duplicate image ids need
    distinct whole rows (compared by fingerprint), then a count per id.
    """
    checks = row_rule_checks()
    counts = history.agg(
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
        F.count_if(_is_ok()).alias("_ok_rows"),
    )
    dup = (
        distinct_rows(history.filter(F.col("image_id").isNotNull()), ["image_id"])
        .groupBy("image_id")
        .agg((F.count("*") - 1).alias("extra"))
        .agg(F.coalesce(F.sum("extra"), F.lit(0)).cast("bigint").alias(DUPLICATE_ID_RULE))
    )
    # Both sides are single-row aggregates; stack them into one row per rule.
    names = list(checks) + [DUPLICATE_ID_RULE]
    both = counts.unionByName(dup, allowMissingColumns=True).agg(
        *[F.sum(F.coalesce(F.col(n), F.lit(0))).cast("bigint").alias(n) for n in names],
        F.sum("_ok_rows").alias("_ok_rows"),
    )
    stacked = both.select(
        F.col("_ok_rows"),
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("n_violations")) for n in names])
        ).alias("r"),
    )
    gate = F.when(
        F.coalesce(F.col("_ok_rows"), F.lit(0)) == 0,
        F.raise_error(F.lit("data contract: no row with status 'ok'; refusing to publish")),
    )
    return stacked.select(
        F.coalesce(gate.cast("string"), F.col("r.rule")).alias("rule"),
        F.col("r.n_violations").alias("n_violations"),
        (F.col("r.n_violations") == 0).alias("passed"),
    )


def quarantine_reason(history: DataFrame) -> DataFrame:
    """Flag each row with the first row rule it violates (NULL reason when clean)."""
    reason = F.lit(None).cast("string")
    for name, cond in reversed(list(row_rule_checks().items())):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return history.withColumn("reason", reason).withColumn("quarantined", F.col("reason").isNotNull())


def storage_per_run(history: DataFrame) -> DataFrame:
    """Rows, bytes and processing time per run and pipeline version."""
    return (
        history.filter(F.col("run_id").isNotNull())
        .groupBy("run_id", "pipeline_version")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.coalesce(F.col("file_size_bytes"), F.lit(0))).cast("bigint").alias("total_bytes"),
            F.sum(F.coalesce(F.col("processing_duration_ms"), F.lit(0))).cast("bigint").alias("total_processing_ms"),
            F.max("processing_duration_ms").alias("max_processing_ms"),
        )
    )


def error_report(manifests: Iterable[DataFrame]) -> DataFrame:
    """Non-ok rows per source folder and error text."""
    parts = [m.select("source_path", "status", "error") for m in manifests]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (
        rows.filter(F.col("status").isNotNull() & (F.col("status") != F.lit(OK)))
        .withColumn("folder", folder_of("source_path"))
        .groupBy("folder", "error")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("source_path").alias("n_sources"))
    )


def backend_cost(captions: DataFrame) -> DataFrame:
    """Caption volume, distinct images and batches, time and empty captions per backend."""
    empty = F.col("caption").isNull() | F.col("caption").rlike(r"^\s*$")
    return captions.groupBy("backend").agg(
        F.count("*").alias("n_captions"),
        F.count_distinct("image_id").alias("n_images"),
        F.count_distinct("run_id", "batch_no").alias("n_batches"),
        F.sum("duration_ms").cast("bigint").alias("total_ms"),
        F.count_if(empty).alias("n_empty"),
    )


def duration_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 processing time per run from a mergeable quantile sketch."""
    rows = history.filter(_is_ok() & F.col("run_id").isNotNull() & F.col("processing_duration_ms").isNotNull())
    q = F.percentile_approx("processing_duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("run_id")
        .agg(F.count("*").alias("n_rows"), q.alias("q"))
        .select(
            "run_id",
            "n_rows",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_distinct_hashes(history: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Rows and HyperLogLog++ distinct-hash estimate per UTC month."""
    parsed = with_parsed_timestamp(history)
    return (
        parsed.filter(F.col("image_hash").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(utc_month("timestamp").alias("month"))
        .agg(F.count("*").alias("n_rows"), F.approx_count_distinct("image_hash", rsd).alias("approx_hashes"))
    )


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 of the whole row's JSON: equal rows, and in practice only equal rows, share it."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``df`` with exact repeated rows collapsed.

    Rows are compared through a fingerprint of the whole row, so the shuffle
    carries the fingerprint and the needed columns instead of entire rows
    (captions and tag texts stay behind).
    """
    return df.select(row_fingerprint(df).alias("_row"), *columns).dropDuplicates(["_row"]).drop("_row")


def _ok_distinct_rows(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Needed columns of the ok rows, with exact repeats (retried runs) collapsed."""
    return distinct_rows(history.filter(_is_ok()), columns)


def tag_stats(history: DataFrame) -> DataFrame:
    """Rows, mean and largest score per semantic tag."""
    rows = _ok_distinct_rows(history, ["tag_scores"]).select(parse_scores("tag_scores").alias("scores"))
    return (
        rows.filter(F.col("scores").isNotNull())
        .select(F.explode("scores").alias("label", "score"))
        .groupBy("label")
        .agg(F.count("*").alias("n_rows"), F.avg("score").alias("mean_score"), F.max("score").alias("max_score"))
    )


def tag_trend_by_month(history: DataFrame) -> DataFrame:
    """Rows and distinct hashes per UTC month and tag; a tag repeated within a row counts once."""
    parsed = with_parsed_timestamp(_ok_distinct_rows(history, ["timestamp", "image_hash", "tags"])).filter(
        F.col("timestamp").isNotNull()
    )
    return (
        parsed.select(
            utc_month("timestamp").alias("month"),
            "image_hash",
            F.explode(F.array_distinct(F.coalesce(parse_tags("tags"), F.array().cast("array<string>")))).alias("tag"),
        )
        .groupBy("month", "tag")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("image_hash").alias("n_hashes"))
    )


def label_overlap(history: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Label pairs scoring at least ``threshold`` on the same row, with their support.

    Pairs are formed within one row's own score map, which holds only the
    row's top-k semantic labels (and, as probabilities, at most
    ``floor(1 / threshold)`` of them reach the threshold), so the per-row
    pair list is small; no pairs are formed across rows. A sentinel pair
    per qualifying row carries the support denominator through the same
    aggregation.
    """
    rows = _ok_distinct_rows(history, ["tag_scores"]).select(parse_scores("tag_scores").alias("scores"))
    high = rows.filter(F.col("scores").isNotNull()).select(
        F.array_sort(F.array_distinct(F.map_keys(F.map_filter("scores", lambda k, v: v >= F.lit(threshold))))).alias(
            "labels"
        )
    )
    qualifying = high.filter(F.size("labels") > 0)
    pairs = F.flatten(
        F.transform(
            "labels",
            lambda x, i: F.transform(
                F.slice("labels", i + 2, F.greatest(F.size("labels"), F.lit(1))),
                lambda y: F.struct(x.alias("label_a"), y.alias("label_b")),
            ),
        )
    )
    sentinel = F.array(F.struct(F.lit(None).cast("string").alias("label_a"), F.lit(None).cast("string").alias("label_b")))
    counted = (
        qualifying.select(F.explode(F.concat(pairs, sentinel)).alias("p"))
        .groupBy(F.col("p.label_a").alias("label_a"), F.col("p.label_b").alias("label_b"))
        .agg(F.count("*").alias("n_rows"))
    )
    # The aggregated result has at most one row per label pair; a global window over it is tiny.
    denominator = F.max(F.when(F.col("label_a").isNull(), F.col("n_rows"))).over(Window.partitionBy())
    return (
        counted.withColumn("support", F.col("n_rows") / denominator)
        .filter(F.col("label_a").isNotNull())
        .select("label_a", "label_b", "n_rows", "support")
    )


def best_tag(scores: Column) -> tuple[Column, Column]:
    """Largest score of a label -> score map and its label (smallest label on ties)."""
    best = F.array_max(F.map_values(scores))
    label = F.array_min(F.map_keys(F.map_filter(scores, lambda k, v: v == best)))
    return label, best


def top_confidence(current: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` current images with the highest best-tag score, ranked from 1."""
    scored = current.withColumn("scores", parse_scores("tag_scores")).filter(
        F.col("scores").isNotNull() & (F.size("scores") > 0)
    )
    label, best = best_tag(F.col("scores"))
    ranked = (
        scored.select("image_hash", "source_path", label.alias("best_label"), best.alias("best_score"))
        .filter(F.col("best_score").isNotNull())
        .orderBy(F.col("best_score").desc(), F.col("image_hash").asc())
        .limit(n)
    )
    # At most n rows reach this window.
    w = Window.orderBy(F.col("best_score").desc(), F.col("image_hash").asc())
    return ranked.select(
        F.row_number().over(w).alias("rank"), "image_hash", "source_path", "best_label", "best_score"
    )


def filter_by_tags(history: DataFrame, tags: Iterable[str] = (), min_count: int = 0) -> DataFrame:
    """Rows carrying any of ``tags`` (whole, case-sensitive match) and at least ``min_count`` tags."""
    parsed = F.coalesce(parse_tags("tags"), F.array().cast("array<string>"))
    out = history.withColumn("parsed_tags", parsed).withColumn("n_tags", F.size("parsed_tags"))
    wanted = sorted(set(tags))
    if wanted:
        out = out.filter(F.exists("parsed_tags", lambda t: t.isin(*wanted)))
    if min_count > 0:
        out = out.filter(F.col("n_tags") >= min_count)
    return out.drop("parsed_tags")


def shape_counts_per_run(history: DataFrame) -> DataFrame:
    """Per run and structural tag, the number of deduplicated ok images carrying it."""
    deduped = dedup_latest(history).filter(_is_ok() & F.col("run_id").isNotNull())
    return (
        deduped.select("run_id", F.explode(structural_tags("processed_width", "processed_height")).alias("tag"))
        .groupBy("run_id", "tag")
        .agg(F.count("*").alias("n_images"))
    )


def run_outcomes(dag_runs: DataFrame, published: DataFrame, staged: DataFrame) -> DataFrame:
    """Every scheduler run with state, duration and the manifest rows it left."""
    pub = published.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(F.count("*").alias("n_published"))
    stg = staged.filter(F.col("run_id").isNotNull()).groupBy("run_id").agg(F.count("*").alias("n_staged"))
    runs = dag_runs.select(
        "run_key",
        sanitize_run_id("dag_run_id").alias("run_id"),
        "state",
        "run_type",
        F.floor((F.unix_micros("end_date") - F.unix_micros("start_date")) / F.lit(1_000_000)).alias("duration_s"),
    )
    return (
        runs.join(pub, "run_id", "left")
        .join(stg, "run_id", "left")
        .select(
            "run_key",
            "run_id",
            "state",
            "run_type",
            F.col("duration_s").cast("bigint").alias("duration_s"),
            F.coalesce("n_published", F.lit(0)).cast("bigint").alias("n_published"),
            F.coalesce("n_staged", F.lit(0)).cast("bigint").alias("n_staged"),
        )
    )


# Captions longer than this many characters are flagged as run-away generations.
LONG_CAPTION_CHARS = 1500


def caption_quality(captions: DataFrame) -> DataFrame:
    """Per backend and run: captions, empty ones, padded ones, ones repeating a word, over-long ones, mean length.

    A repeated word is the same word (ignoring case) twice in a row after
    splitting the trimmed caption on spaces.
    """
    text = F.col("caption")
    words = F.split(F.lower(F.trim(text)), " +")
    repeated = F.exists(
        F.sequence(F.lit(2), F.greatest(F.size(words), F.lit(2))),
        lambda i: (F.element_at(words, i) == F.element_at(words, i - 1)) & (F.element_at(words, i) != F.lit("")),
    )
    return captions.groupBy("backend", "run_id").agg(
        F.count("*").alias("n_captions"),
        F.count_if(text.isNull() | text.rlike(r"^\s*$")).alias("n_empty"),
        F.count_if(text.isNotNull() & (F.trim(text) != text)).alias("n_padded"),
        F.count_if(text.isNotNull() & (F.size(words) >= 2) & repeated).alias("n_repeated_word"),
        F.count_if(F.length(text) > LONG_CAPTION_CHARS).alias("n_long"),
        F.avg(F.length(text)).alias("mean_length"),
    )
