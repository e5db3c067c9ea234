"""Tagging jobs: zero-shot scores, top tags, hierarchy, stand-in tags, structural tags and tag analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixlake.functions.tags import structural_tags as shape_tags
from pixlake.operators import dedup, embedding, search, stats, tagging
from pixlake.plans._sql import is_json_object, parsed_ts, structural, tags_list
from pixlake.sources.tables import read_table, shared_work_dir

# Tags and minimum tag count used by the tag filter over a tables folder.
FILTER_TAGS = ("woodland", "night sky", "portrait")
FILTER_MIN_COUNT = 2
TOP_CONFIDENCE_N = 100
OVERLAP_THRESHOLD = 0.3

_TS = parsed_ts("timestamp")


def structural_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and resolution tags of every staged manifest row from its processed size."""
    stage = read_table(spark, tables_dir, "stage_manifests")
    return stage.select(
        "image_id",
        "source_path",
        "processed_width",
        "processed_height",
        shape_tags("processed_width", "processed_height").alias("struct_tags"),
    )


STRUCTURAL_TAGS_SQL = f"""
SELECT image_id, source_path, processed_width, processed_height,
       {structural('processed_width', 'processed_height')} AS struct_tags
FROM stage_manifests
"""


def merge_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored semantic tags followed by structural tags, without repeats, for ok rows."""
    rows = tagging.merge_tags(read_table(spark, tables_dir, "dataset_rows"))
    return rows.select("image_id", "source_path", "status", "merged")


MERGE_TAGS_SQL = f"""
WITH t AS (
  SELECT image_id, source_path, status,
         coalesce({tags_list('tags')}, CAST([] AS VARCHAR[])) || {structural('processed_width', 'processed_height')} AS l
  FROM dataset_rows)
SELECT image_id, source_path, status,
       CASE WHEN status = 'ok' THEN list_filter(l, lambda x, i: list_position(l, x) = i)
            ELSE CAST([] AS VARCHAR[]) END AS merged
FROM t
"""


def tags_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tag JSON parsed into typed columns and written back as JSON."""
    return tagging.tags_json(read_table(spark, tables_dir, "dataset_rows"))


def filter_by_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carrying any of a set of whole tags and at least a minimum number of tags."""
    rows = stats.filter_by_tags(read_table(spark, tables_dir, "dataset_rows"), FILTER_TAGS, FILTER_MIN_COUNT)
    return rows.select("image_id", "source_path", "run_id", F.col("n_tags").cast("int").alias("n_tags"))


FILTER_BY_TAGS_SQL = f"""
WITH t AS (SELECT *, coalesce({tags_list('tags')}, CAST([] AS VARCHAR[])) AS l FROM dataset_rows)
SELECT image_id, source_path, run_id, CAST(len(l) AS INTEGER) AS n_tags
FROM t
WHERE list_has_any(l, {list(FILTER_TAGS)}) AND len(l) >= {FILTER_MIN_COUNT}
"""


def tag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mean and largest confidence of every semantic tag."""
    return stats.tag_stats(read_table(spark, tables_dir, "dataset_rows"))


_OK_DISTINCT = "d AS (SELECT DISTINCT * FROM dataset_rows WHERE status = 'ok')"

TAG_STATS_SQL = f"""
WITH {_OK_DISTINCT},
o AS (SELECT tag_scores FROM d WHERE {is_json_object('tag_scores')}),
e AS (SELECT j.key AS label, CAST(j.value AS DOUBLE) AS score FROM o, json_each(o.tag_scores) AS j)
SELECT label, count(*) AS n_rows, avg(score) AS mean_score, max(score) AS max_score FROM e GROUP BY label
"""


def tag_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows and distinct hashes per tag over the history."""
    return stats.tag_trend_by_month(read_table(spark, tables_dir, "dataset_rows"))


TAG_TREND_BY_MONTH_SQL = f"""
WITH {_OK_DISTINCT},
p AS (SELECT image_hash, {_TS} AS ts, coalesce({tags_list('tags')}, CAST([] AS VARCHAR[])) AS l FROM d),
e AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, image_hash, unnest(list_distinct(l)) AS tag
      FROM p WHERE ts IS NOT NULL)
SELECT month, tag, count(*) AS n_rows, count(DISTINCT image_hash) AS n_hashes FROM e GROUP BY month, tag
"""


def label_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of labels that both score high on the same image, with their support."""
    return stats.label_overlap(read_table(spark, tables_dir, "dataset_rows"), OVERLAP_THRESHOLD)


LABEL_OVERLAP_SQL = f"""
WITH {_OK_DISTINCT},
o AS (SELECT row_number() OVER () AS rid, tag_scores FROM d WHERE {is_json_object('tag_scores')}),
e AS (SELECT DISTINCT rid, j.key AS label FROM o, json_each(o.tag_scores) AS j
      WHERE CAST(j.value AS DOUBLE) >= {OVERLAP_THRESHOLD}),
q AS (SELECT count(DISTINCT rid) AS n FROM e),
pr AS (SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_rows
       FROM e a JOIN e b ON a.rid = b.rid AND a.label < b.label GROUP BY 1, 2)
SELECT label_a, label_b, n_rows, n_rows / q.n AS support FROM pr, q
"""


def top_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current images whose best tag score is highest."""
    current = dedup.dedup_across_runs(read_table(spark, tables_dir, "dataset_rows"))
    return stats.top_confidence(current, TOP_CONFIDENCE_N)


TOP_CONFIDENCE_SQL = f"""
WITH p AS (SELECT *, {_TS} AS ts FROM dataset_rows WHERE image_hash IS NOT NULL),
r AS (SELECT *, row_number() OVER (
        PARTITION BY image_hash
        ORDER BY ts DESC NULLS LAST, run_id DESC NULLS LAST, source_path ASC NULLS LAST, image_id ASC NULLS LAST) AS rn
      FROM p),
cur AS (SELECT * FROM r WHERE rn = 1 AND {is_json_object('tag_scores')}),
s AS (SELECT image_hash, source_path, j.key AS label, CAST(j.value AS DOUBLE) AS v
      FROM cur, json_each(cur.tag_scores) AS j),
b AS (SELECT image_hash, max(v) AS best FROM s GROUP BY image_hash),
bl AS (SELECT s.image_hash, any_value(s.source_path) AS source_path, min(s.label) AS best_label, b.best AS best_score
       FROM s JOIN b ON s.image_hash = b.image_hash AND s.v = b.best GROUP BY s.image_hash, b.best)
SELECT CAST(row_number() OVER (ORDER BY best_score DESC, image_hash) AS INTEGER) AS rank,
       image_hash, source_path, best_label, best_score
FROM bl ORDER BY best_score DESC, image_hash LIMIT {TOP_CONFIDENCE_N}
"""


def _vocab(spark: SparkSession, tables_dir: str, vocab: str | None = "default"):
    return tagging.load_vocabulary(read_table(spark, tables_dir, "label_vocab"), vocab)


def zero_shot_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every default-vocabulary label for every image embedding."""
    labels = _vocab(spark, tables_dir)
    return tagging.zero_shot_scores(read_table(spark, tables_dir, "image_embeddings"), labels)


ZERO_SHOT_CTE = """
lab AS (SELECT label_idx, label, parent_label, CAST(embedding AS DOUBLE[]) AS e FROM label_vocab WHERE vocab = 'default'),
labu AS (SELECT label_idx, label,
                list_transform(e, lambda x: x / sqrt(list_sum(list_transform(e, lambda y: y * y)))) AS u FROM lab),
img AS (SELECT processed_path, CAST(min_by(embedding, (model_name, computed_at)) AS DOUBLE[]) AS e
        FROM image_embeddings
        WHERE embedding IS NOT NULL AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
        GROUP BY processed_path),
imgu AS (SELECT processed_path,
                list_transform(e, lambda x: x / sqrt(list_sum(list_transform(e, lambda y: y * y)))) AS u FROM img),
cosz AS (SELECT i.processed_path, l.label_idx, l.label, list_dot_product(i.u, l.u) AS cosine FROM imgu i, labu l),
mx AS (SELECT *, max(cosine) OVER (PARTITION BY processed_path) AS m FROM cosz),
z AS (SELECT processed_path, label_idx, label, cosine,
             exp(100 * (cosine - m)) / sum(exp(100 * (cosine - m))) OVER (PARTITION BY processed_path) AS prob FROM mx)
"""

ZERO_SHOT_SCORES_SQL = f"""
WITH {ZERO_SHOT_CTE}
SELECT processed_path, label_idx, label, cosine, prob FROM z
"""


def select_top_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per image, up to 5 best labels with probability at least 0.15, ranked, scores rounded."""
    labels = _vocab(spark, tables_dir)
    return tagging.select_top_tags(read_table(spark, tables_dir, "image_embeddings"), labels)


SELECT_TOP_TAGS_SQL = f"""
WITH {ZERO_SHOT_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY processed_path ORDER BY prob DESC, label_idx) AS rk FROM z)
SELECT processed_path, CAST(rk AS INTEGER) AS rank, label, round_even(prob, 4) AS score
FROM r WHERE rk <= 5 AND prob >= 0.15
"""


def tag_hierarchical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best coarse label per image, then the best of its children scored among themselves."""
    coarse = _vocab(spark, tables_dir, "default")
    fine = _vocab(spark, tables_dir, "fine")
    return tagging.tag_hierarchical(read_table(spark, tables_dir, "image_embeddings"), coarse, fine)


TAG_HIERARCHICAL_SQL = f"""
WITH {ZERO_SHOT_CTE},
c AS (SELECT processed_path, label AS coarse_label, prob AS coarse_prob FROM (
        SELECT *, row_number() OVER (PARTITION BY processed_path ORDER BY prob DESC, label_idx) AS rk FROM z) WHERE rk = 1),
fl AS (SELECT label_idx, label, parent_label, CAST(embedding AS DOUBLE[]) AS e FROM label_vocab WHERE vocab = 'fine'),
flu AS (SELECT label_idx, label, parent_label,
               list_transform(e, lambda x: x / sqrt(list_sum(list_transform(e, lambda y: y * y)))) AS u FROM fl),
fc AS (SELECT c.processed_path, f.label_idx, f.label, list_dot_product(i.u, f.u) AS cosine
       FROM c JOIN imgu i USING (processed_path) JOIN flu f ON f.parent_label = c.coarse_label),
fm AS (SELECT *, max(cosine) OVER (PARTITION BY processed_path) AS m FROM fc),
fp AS (SELECT processed_path, label_idx, label,
              exp(100 * (cosine - m)) / sum(exp(100 * (cosine - m))) OVER (PARTITION BY processed_path) AS prob FROM fm),
fb AS (SELECT processed_path, label AS fine_label, prob AS fine_prob FROM (
        SELECT *, row_number() OVER (PARTITION BY processed_path ORDER BY prob DESC, label_idx) AS rk FROM fp) WHERE rk = 1)
SELECT c.processed_path, coarse_label, coarse_prob, fine_label, fine_prob FROM c LEFT JOIN fb USING (processed_path)
"""


def label_embedding_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label, how well the images whose top label it is fit it."""
    labels = _vocab(spark, tables_dir)
    return tagging.label_embedding_drift(read_table(spark, tables_dir, "image_embeddings"), labels)


LABEL_EMBEDDING_DRIFT_SQL = f"""
WITH {ZERO_SHOT_CTE},
t AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY processed_path ORDER BY prob DESC, label_idx) AS rk FROM z) WHERE rk = 1)
SELECT label, count(*) AS n_images, avg(cosine) AS mean_cosine, min(cosine) AS min_cosine, avg(prob) AS mean_prob
FROM t GROUP BY label
"""


def tag_mock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in tags (first three default labels, fixed scores) for every ok staged row."""
    labels = [lab.label for lab in _vocab(spark, tables_dir)]
    rows = tagging.tag_mock(read_table(spark, tables_dir, "stage_manifests"), labels)
    return rows.select("image_id", "source_path", "status", "tags", "tag_scores")


TAG_MOCK_SQL = """
WITH l AS (SELECT list(label ORDER BY label_idx) AS ls FROM label_vocab WHERE vocab = 'default'),
p AS (SELECT [ls[1 + (0 % len(ls))], ls[1 + (1 % len(ls))], ls[1 + (2 % len(ls))]] AS ks FROM l),
m AS (SELECT list_filter(ks, lambda x, i: list_position(ks, x) = i) AS tags,
             map_from_entries(list_filter(
                 [{'k': ks[1], 'v': 0.9::DOUBLE}, {'k': ks[2], 'v': 0.82::DOUBLE}, {'k': ks[3], 'v': 0.74::DOUBLE}],
                 lambda e, i: NOT list_contains(list_slice(ks, i + 1, 3), e.k))) AS tag_scores
      FROM p)
SELECT s.image_id, s.source_path, s.status,
       CASE WHEN s.status = 'ok' THEN m.tags ELSE CAST([] AS VARCHAR[]) END AS tags,
       CASE WHEN s.status = 'ok' THEN m.tag_scores ELSE MAP {} END AS tag_scores
FROM stage_manifests s, m
"""


def tag_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag every ok staged row from its image embedding plus structural tags; the tagged manifest is written as Parquet."""
    labels = _vocab(spark, tables_dir)
    tagged = tagging.tag_with_embeddings(
        read_table(spark, tables_dir, "stage_manifests"), read_table(spark, tables_dir, "image_embeddings"), labels
    ).withColumn("tagging_duration_ms", F.lit(None).cast("bigint"))
    out = shared_work_dir(spark, "tagged-manifest")
    tagged.write.mode("overwrite").parquet(out)
    back = spark.read.schema(tagged.schema).parquet(out)
    return back.select(
        "image_id", "source_path", "processed_path", "status", "tags", "tag_scores", "tagging_backend",
        "tagging_duration_ms",
    )


# Embedding backend of the embedding job over a tables folder; the image-text model preset needs its libraries.
EMBED_BACKEND = "mock"


def embed_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed every ok staged image (one vector per processed path) and every label text with one image-text model.

    ``processed_path`` is NULL for labels, ``vocab`` and ``label`` are NULL for images.
    """
    images = embedding.embed_images(read_table(spark, tables_dir, "stage_manifests"), EMBED_BACKEND)
    labels = embedding.embed_labels(read_table(spark, tables_dir, "label_vocab"), EMBED_BACKEND, None)
    return images.unionByName(labels, allowMissingColumns=True).select(
        "processed_path", "vocab", "label", "model_name", "embedding", "computed_at"
    )


def search_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best images of the collection for each fine label, by the cosine of stored embeddings."""
    return search.search_images(read_table(spark, tables_dir, "image_embeddings"), _vocab(spark, tables_dir, "fine"))


SEARCH_IMAGES_SQL = """
WITH i AS (
  SELECT DISTINCT processed_path, CAST(embedding AS DOUBLE[]) AS v FROM image_embeddings
  WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
c AS (
  SELECT label_idx, label, processed_path, max(list_cosine_similarity(v, CAST(l.embedding AS DOUBLE[]))) AS cosine
  FROM i, label_vocab l WHERE vocab = 'fine' GROUP BY ALL)
SELECT label_idx, label, CAST(row_number() OVER (PARTITION BY label_idx ORDER BY cosine DESC, processed_path) AS INTEGER) AS rank,
       processed_path, cosine
FROM c QUALIFY rank <= 10
"""
