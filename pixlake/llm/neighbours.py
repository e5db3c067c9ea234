"""Approximate nearest neighbours by largest inner product, with balanced posting lists.

A bounded sample is split into lists of equal size, whose means are the centroids. All tasks hold the centroids and a graph
of near centroids, and find a vector's lists by walking that graph. Every vector is indexed in its nearest list and, if it
lies near a boundary, in the lists almost as near. A query looks into the lists whose distance is within a ratio of its
nearest one's, ``QUERY_VIEW`` at most. Neighbouring lists stand together in a shard, which a query visits once and which returns
one set of best vectors for it. Shards with many vectors or queries are dealt over several tasks.

The largest inner product becomes the smallest distance when each vector gets one more component that brings all to one length.
The few vectors that are much longer than the rest are shortened to that length for the choice of lists, and go into more lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixlake.llm.columns import grouped
from pixlake.sources.tables import ensure_checkpoint_dir, read_table

#: Vectors that the centroids are fitted on.
SAMPLE = 20_000
#: Vectors that a list should hold; there are at most SAMPLE / 8 lists.
LIST_SIZE = 400
#: A vector also goes into lists up to this much farther than its nearest, and a query looks into lists up to this much farther.
BOUNDARY_RATIO = 1.01
QUERY_RATIO = 1.3
#: Neighbours of a centroid in the graph, and how many centroids a step of the walk goes on from.
DEGREE = 16
STRIDE = 4
#: Centroids whose distances to all others are taken at once.
ROWS = 16
#: Nearest centroids kept in view while walking the graph, for a vector to index and for a query.
INDEX_VIEW = 16
QUERY_VIEW = 64
#: Share of the vectors whose length decides the common length; the others are longer.
USUAL = 0.999
#: Shards at least, and the vectors and queries that one task compares at most.
SHARDS = 8
SHARD_ROWS = 20_000
#: Queries whose scores are held at once.
BLOCK = 256


@dataclass
class Lists:
    centroids: np.ndarray
    graph: np.ndarray
    #: Length that every vector is brought to.
    length: float

    def placed(self, vectors: np.ndarray, as_query: bool) -> np.ndarray:
        """Vectors with the component that turns inner products into distances. Queries and overlong vectors are scaled to the common length."""
        norm = np.linalg.norm(vectors, axis=1)
        scale = self.length / (norm if as_query else np.maximum(norm, self.length))
        rest = np.zeros(len(vectors)) if as_query else np.sqrt(np.maximum(self.length**2 - norm**2, 0))
        return np.column_stack((vectors * scale[:, None], rest))

    def of(self, vectors: np.ndarray, as_query: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector, list) of the lists that a vector is kept in, or that a query looks into."""
        points = self.placed(vectors, as_query)
        wide = np.full(len(points), as_query) | (np.linalg.norm(vectors, axis=1) > self.length * (1 + 1e-9))
        found = [np.empty((0, 2), np.int64)]
        for rows, ratio, view in ((np.flatnonzero(wide), QUERY_RATIO, QUERY_VIEW), (np.flatnonzero(~wide), BOUNDARY_RATIO, INDEX_VIEW)):
            for block in (rows[low : low + 512] for low in range(0, len(rows), 512)):
                distance, view = self._walk(points[block], view)
                limit = np.minimum(ratio * distance.min(1), np.partition(distance, view - 1, axis=1)[:, view - 1])
                row, at = np.nonzero(distance <= limit[:, None])
                found.append(np.column_stack((block[row], at)))
        pairs = np.concatenate(found)
        return pairs[:, 0], pairs[:, 1]

    def _walk(self, points: np.ndarray, view: int) -> tuple[np.ndarray, int]:
        """Distances to the centroids that a best-first search meets, infinite for the others; and how many are in view."""
        n, k = len(points), len(self.centroids)
        view, stride = min(k, view), min(k, STRIDE)
        seen, done, rows = np.full((n, k), np.inf), np.zeros((n, k), bool), np.arange(n)
        lengths = (self.centroids**2).sum(1)
        new = np.tile(np.linspace(0, k - 1, min(k, DEGREE)).astype(int), (n, 1))
        while len(rows):
            here = points[rows]
            squares = (here**2).sum(1)[:, None] + lengths[new] - 2 * (self.centroids[new] @ here[:, :, None])[:, :, 0]
            seen[rows[:, None], new] = np.sqrt(np.maximum(squares, 0))
            left = np.where(done[rows], np.inf, seen[rows])
            best = np.argpartition(left, stride - 1, axis=1)[:, :stride]
            first = left.argmin(1)
            best = np.where(np.isfinite(np.take_along_axis(left, best, 1)), best, first[:, None])
            # Go on while an unvisited centroid is among the nearest in view.
            nearest = left[np.arange(len(rows)), first]
            on = np.isfinite(nearest) & (nearest <= np.partition(seen[rows], view - 1, axis=1)[:, view - 1])
            rows, best = rows[on], best[on]
            done[rows[:, None], best] = True
            new = self.graph[best].reshape(len(rows), -1 if len(rows) else 0)
        return seen, view


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (array of double) without vectors that are NULL, zero or hold NULL or non-finite components."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return vectors.select("vec_id", vector.alias("vector")).where("vec_id is not null").where(fine)


def fit(vectors: DataFrame, sample: int = SAMPLE) -> Lists | None:
    """Centroids of up to ``sample`` vectors; None if there are no vectors."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n, usual, least, most = vectors.agg(
        F.count("*"), F.percentile_approx(length, USUAL, F.lit(10_000)), F.min(F.size("vector")), F.max(F.size("vector"))
    ).first()
    if not n:
        return None
    if least != most:
        raise ValueError(f"vectors have between {least} and {most} components; all must have the same number")
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow().combine_chunks()
    lists = Lists(np.empty((0, 0)), np.empty((0, 0), int), usual)
    points = lists.placed(_matrix(rows["vector"].chunk(0)), as_query=False)
    # Halve at the median along the direction between two halves' means, until the number of lists is about right.
    parts, wanted = [points], min(-(-n // LIST_SIZE), max(1, len(points) // 8))
    while len(parts) * 1.5 < wanted:
        parts = [half for part in parts for half in _halves(part)]
    lists.centroids = np.stack([p.mean(0) for p in parts])
    lists.graph = _near_centroids(lists.centroids)
    return lists


def _near_centroids(centroids: np.ndarray) -> np.ndarray:
    """Each centroid's nearest ones, itself included. A few rows at a time, as all differences together take gigabytes."""
    near = []
    for low in range(0, len(centroids), ROWS):
        distances = np.linalg.norm(centroids[low : low + ROWS, None, :] - centroids[None, :, :], axis=2)
        near.append(np.argsort(distances, axis=1, kind="stable")[:, : DEGREE + 1])
    return np.concatenate(near)


def _halves(points: np.ndarray) -> list[np.ndarray]:
    if len(points) < 2:
        return [points]
    direction = points[np.linalg.norm(points - points[0], axis=1).argmax()] - points[0]
    for _ in range(8):
        side = points @ direction
        high = side > np.median(side)
        if high.all() or not high.any():
            break
        direction = points[high].mean(0) - points[~high].mean(0)
    order = np.argsort(points @ direction, kind="stable")
    return [points[order[: len(order) // 2]], points[order[len(order) // 2 :]]]


def _in_shards(vectors: DataFrame, lists: Lists, shards: int, as_query: bool) -> DataFrame:
    """A row for each vector and shard, with the vector's ``lists`` in it."""
    count = len(lists.centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                row, at = lists.of(_matrix(batch.column("vector")), as_query)
                order = np.lexsort((at, row))
                row, at = row[order], at[order]
                # Halving puts lists that lie near each other next to each other.
                both, ends = grouped(row * shards + at * shards // count)
                kept = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(at, pa.int32()))
                yield pa.record_batch([pa.array(both % shards, pa.int32()), kept, *(c.take(pa.array(both // shards)) for c in batch.columns)], ["shard", "lists", "vec_id", "vector"])

    return vectors.mapInArrow(run, "shard int, lists array<int>, vec_id long, vector array<double>")


def _best(listed: pa.Table, asking: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best vectors among those that share a list with it. Rows of one vec_id count once, with their best score."""
    out: list[tuple] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(listed) and len(asking):
        listed = listed.sort_by("vec_id")
        matrix, wanted = (_matrix(t["vector"].combine_chunks()) for t in (listed, asking))
        every, queries = listed["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
        _, ends = grouped(every)
        starts = np.append(0, ends[:-1])
        (row, row_list), (query, query_list) = (_memberships(t["lists"].combine_chunks()) for t in (listed, asking))
        # Sums in another order differ in the last digits; everything that near to the k-th best is scored again.
        slack = 1e-12 * np.linalg.norm(matrix, axis=1).max() * np.linalg.norm(wanted, axis=1)
        rows_of = {at: row[row_list == at] for at in np.unique(row_list)}
        for low in range(0, len(queries), BLOCK):
            block = slice(low, low + BLOCK)
            scores = np.full((len(queries[block]), len(every)), -np.inf)
            inside = (query >= low) & (query < low + BLOCK)
            for at in np.intersect1d(query_list[inside], row_list):
                those, rows = query[inside & (query_list == at)], rows_of[at]
                scores[np.ix_(those - low, rows)] = wanted[those] @ matrix[rows].T
            scores[queries[block][:, None] == every] = -np.inf
            by_id = np.maximum.reduceat(scores, starts, axis=1)
            limit = np.partition(by_id, -k, axis=1)[:, -k] if by_id.shape[1] > k else np.full(len(by_id), -np.inf)
            for i, own in enumerate(queries[block]):
                near = np.flatnonzero((scores[i] >= limit[i] - slack[low + i]) & (scores[i] > -np.inf))
                if len(near):
                    exact = (matrix[near] * wanted[low + i]).sum(1)
                    ids, last = grouped(every[near])
                    exact = np.maximum.reduceat(exact, np.append(0, last[:-1]))
                    best = np.lexsort((ids, -exact))[:k]
                    out.append((np.full(len(best), own), ids[best], exact[best]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(x) for x in zip(*out, strict=True)), strict=True)))


def _memberships(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False)), lists.flatten().to_numpy()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors found with the largest inner product.

    Both have vec_id and embedding, all of one length. A query doesn't find its own vec_id. Ties go to the smaller vec_id;
    rows that repeat a vec_id count once. Unusable vectors (see :func:`usable`) are left out on both sides.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vectors, queries = usable(vectors), usable(queries)
    lists = fit(vectors)
    if lists is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shards = min(len(lists.centroids), max(SHARDS, -(-vectors.count() // SHARD_ROWS)))
    indexed = _in_shards(vectors, lists, shards, as_query=False).checkpoint()
    asked = _in_shards(queries, lists, shards, as_query=True).checkpoint()

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias(name))

    # One row for each shard, at most SAMPLE / 8. Each part of a shard's vectors meets each part of its queries.
    sizes = F.broadcast(parts(indexed, "parts").join(parts(asked, "asking"), "shard"))

    def dealt(rows: DataFrame, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.col(own_parts)).cast("int")
        placed = rows.join(sizes, "shard").withColumn(own, part).withColumn(other, F.explode(F.expr(f"sequence(0, {other_parts} - 1)")))
        return placed.select("shard", "part", "ask", "lists", "vec_id", "vector")

    def compare(listed: pa.Table, asking: pa.Table) -> pa.Table:
        return _best(listed, asking, k)

    found = (
        dealt(indexed, "part", "parts", "ask", "asking").groupBy("shard", "part", "ask")
        .cogroup(dealt(asked, "ask", "asking", "part", "parts").groupBy("shard", "part", "ask"))
        .applyInArrow(compare, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
