"""Nearest-neighbour search against a comparison with every vector."""

import tracemalloc

import numpy as np
import pytest

from pixlake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 1500)] + 0.3 * rng.normal(size=(1500, 16))).astype(np.float32)
    vectors[7] = vectors[3]  # a tie
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    got = neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), 10).collect()
    exact = vectors.astype(np.float64)
    shared = 0
    for query in range(0, 1500, 20):
        found = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        scores = exact @ exact[query]
        assert [r["rank"] for r in found] == list(range(1, 11))
        assert np.allclose([r.score for r in found], scores[[r.vec_id for r in found]], rtol=1e-12)
        assert found == sorted(found, key=lambda r: (-r.score, r.vec_id))
        scores[query] = -np.inf
        shared += len({r.vec_id for r in found} & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
    assert shared >= 0.9 * 10 * 75


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0], "a"), (1, [1.0, 0.0], "b"), (1, [1.0, 0.0], "b"), (2, [0.0, 0.0], "c"), (3, None, "d"),
            (4, [1.0, None], "e"), (5, [float("nan"), 1.0], "f"), (6, [-1.0, 0.0], None), (8, [1.0, 0.0], "g")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest(vectors, vectors.where("vec_id in (0, 2, 3)")).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 1, 1.0), (2, 8, 1.0), (3, 6, -1.0)]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_repeated_ids_leave_room_for_others(spark):
    rows = [(0, [1.0, 0.0], "a")] + [(1, [x, 0.0], "b") for x in (3.0, 5.0, 4.0, 5.0, 5.0)] + [(2, [2.0, 0.0], "c"), (3, [1.0, 0.0], "d")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest(vectors, vectors.where("vec_id = 0"), 2).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [(1, 1, 5.0), (2, 2, 2.0)]


def test_one_very_long_vector_leaves_the_others_findable(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[11] *= 20
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score string")
    got = neighbours.nearest(rows, rows.where("vec_id % 50 = 0"), 10).collect()
    shared = 0
    for query in range(0, 3000, 50):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        shared += len({r.vec_id for r in got if r.query_id == query} & set(np.argsort(-scores)[:10].tolist()))
    assert shared >= 0.9 * 10 * 60


def test_full_shards_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 20)
    rows = spark.createDataFrame([(i, [1.0, float(i % 7)], "x") for i in range(100)], SCHEMA)
    got = neighbours.nearest(rows, rows, 5).collect()
    assert len(got) == 500
    assert all(r.vec_id % 7 == 6 and r.vec_id != r.query_id for r in got if r.query_id % 7)
    assert {r.vec_id for r in got if r.query_id == 1} == {6, 13, 20, 27, 34}


def test_vectors_of_mixed_size_fail_clearly(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], "a"), (1, [1.0], "b")], SCHEMA)
    with pytest.raises(ValueError, match="components"):
        neighbours.nearest(rows, rows)


def test_graph_of_many_centroids_takes_little_memory():
    centroids = np.random.default_rng(5).normal(size=(1500, 65))
    tracemalloc.start()
    graph = neighbours._near_centroids(centroids)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
    distances = np.linalg.norm(centroids[1234] - centroids, axis=1)
    assert graph[1234].tolist() == np.argsort(distances, kind="stable")[: neighbours.DEGREE + 1].tolist()
