"""Jobs whose result SQL cannot state exactly: checked against brute-force answers and round trips."""

import json
import os

import duckdb
import pytest
from pixlake.operators.stats import caption_quality
from pixlake.plans import history, tags


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW dataset_rows AS SELECT * FROM read_parquet('{tables_dir}/dataset_rows.parquet')")
    return con.execute(sql).fetchall()


def test_duration_quantiles_rank_within_one_percent(spark, tables):
    got = {r.run_id: r for r in history.duration_quantiles(spark, tables).collect()}
    rows = _duck(
        tables,
        "SELECT run_id, list(processing_duration_ms ORDER BY processing_duration_ms) FROM dataset_rows "
        "WHERE status = 'ok' AND run_id IS NOT NULL AND processing_duration_ms IS NOT NULL GROUP BY run_id",
    )
    assert set(got) == {r[0] for r in rows}
    for run, values in rows:
        n = len(values)
        assert got[run].n_rows == n
        for q, v in ((0.5, got[run].p50), (0.9, got[run].p90), (0.99, got[run].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (run, q, v)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_approx_distinct_hashes_within_five_percent(spark, tables):
    got = {r.month: r for r in history.approx_distinct_hashes(spark, tables).collect()}
    ts = (
        "(CASE WHEN regexp_matches(trim(timestamp), '(Z|[+-][0-9][0-9]:[0-9][0-9])$') "
        "THEN try_cast(trim(timestamp) AS TIMESTAMPTZ) ELSE try_cast(trim(timestamp) || '+00:00' AS TIMESTAMPTZ) END)"
    )
    exact = _duck(
        tables,
        f"SELECT CAST(date_trunc('month', {ts}) AS DATE), count(*), count(DISTINCT image_hash) FROM dataset_rows "
        f"WHERE image_hash IS NOT NULL AND {ts} IS NOT NULL GROUP BY 1",
    )
    assert len(got) == len(exact)
    for month, n, distinct in exact:
        assert got[month].n_rows == n
        assert abs(got[month].approx_hashes - distinct) <= 0.05 * distinct


def test_tags_json_round_trip(spark, data_root):
    for folder in ("sf0.01", "odd"):
        out = tags.tags_json(spark, os.path.join(data_root, folder)).collect()
        assert out
        for r in out:
            if r.valid:
                assert json.loads(r.tags_out) == r.tags_arr
                assert json.loads(r.scores_out) == pytest.approx(r.scores_map)
            else:
                assert r.tags_arr is None or r.scores_map is None


def test_tag_manifest_agrees_with_top_tags_and_structural(spark, tables):
    tagged = tags.tag_manifest(spark, tables).collect()
    top = {}
    for r in tags.select_top_tags(spark, tables).orderBy("rank").collect():
        top.setdefault(r.processed_path, []).append((r.label, r.score))
    struct = {(r.image_id, r.source_path): r.struct_tags for r in tags.structural_tags(spark, tables).collect()}
    for r in tagged:
        if r.status != "ok":
            assert r.tags == [] and r.tag_scores == {}
            continue
        semantic = top.get(r.processed_path, [])
        expected = list(dict.fromkeys([lab for lab, _ in semantic] + struct[(r.image_id, r.source_path)]))
        assert r.tags == expected
        assert r.tag_scores == dict(semantic)
        assert r.tagging_backend == "clip"


def test_caption_quality_flags(spark):
    rows = [
        ("blip", "r1", "a dog on a a beach"),  # repeated word
        ("blip", "r1", "  padded caption "),
        ("blip", "r1", "   "),
        ("blip", "r1", None),
        ("blip", "r1", "x" * 1501),
        ("git", "r1", "The the cat"),  # repeated word, case-insensitive
    ]
    df = spark.createDataFrame(rows, "backend string, run_id string, caption string")
    got = {r.backend: r for r in caption_quality(df).collect()}
    b = got["blip"]
    assert (b.n_captions, b.n_empty, b.n_padded, b.n_repeated_word, b.n_long) == (5, 2, 2, 1, 1)
    assert got["git"].n_repeated_word == 1
