"""Centroid clustering that skips most distances.

A vector remembers its distance to every centroid and the round it was measured in.  The triangle
inequality bounds today's distance by the old one and the length of the centroid's whole move since that
round, taken from a history of all centroids.  That is tighter than adding up the moves of single rounds.
Only centroids that the bounds can't rule out are measured again, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.tables import store

#: Larger components are set to this, so that squared distances fit in 64 bits.
LARGEST = 1 << 24
_STATE = "vec_id {}, point array<int>, cluster int, distance long, measured array<double>, since array<int>, n_measured int"


def whole_points(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``(vec_id, point)`` with ``floor(scale * x)`` for every component, of vectors with ``size`` finite components."""
    scaled = F.transform("embedding", lambda x: F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where((F.size("embedding") == size) & finite).select("vec_id", scaled.alias("point"))


def nearest(points: np.ndarray, history: np.ndarray, measured: np.ndarray, since: np.ndarray, cluster: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest of the last centroids, its squared distance and the number of distances measured, for every point.

    ``measured`` and ``since`` (points x centroids) hold old distances and their rounds (-1: none yet); new ones are written into them.
    """
    now, rows = len(history) - 1, np.arange(len(points))
    moved = np.sqrt(((history - history[-1]).astype(float) ** 2).sum(axis=2))
    # The small allowance covers the rounding of roots.
    low = np.where(since < 0, -1.0, (measured - moved[since, np.arange(measured.shape[1])]) * (1 - 1e-9) - 1e-6)
    own = ((points - history[-1][cluster]) ** 2).sum(axis=1)
    best, best_distance = cluster.copy(), own.copy()
    measured[rows, cluster], since[rows, cluster] = np.sqrt(own), now
    n_measured = np.ones(len(points), np.int32)
    for c, centroid in enumerate(history[-1]):
        left = np.flatnonzero((low[:, c] <= np.sqrt(best_distance)) & (cluster != c))
        distance = ((points[left] - centroid) ** 2).sum(axis=1)
        measured[left, c], since[left, c] = np.sqrt(distance), now
        n_measured[left] += 1
        closer = (distance < best_distance[left]) | ((distance == best_distance[left]) & (c < best[left]))
        best[left[closer]], best_distance[left[closer]] = c, distance[closer]
    return best, best_distance, n_measured


def clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Vectors grouped around ``k`` centroids: ``(vec_id, cluster, distance, cluster_inertia, inertia, centroid, n_measured)``.

    Vectors of ``vectors(vec_id, embedding)`` are scaled to whole numbers, so that results don't depend on
    the order of rows.  NULL vectors, other sizes and those with NULL, NaN or infinite components are left
    out; components are limited to 2^24 either way.  The first centroids are the vectors with the smallest
    SHA-256 of ``seed:vec_id`` (those without a vec_id last, then by their components); repeated rows may
    give equal centroids.  ``rounds`` times every vector goes to its nearest centroid, the lowest of equally
    near ones, and each centroid to the floor of its vectors' mean; empty ones stay.  Then vectors are
    assigned once more.  ``distance`` is squared, inertias are its sums, ``n_measured`` counts the distances
    measured in the last assignment.  Fewer than ``k`` vectors give as many centroids, an empty table none.
    """
    points = whole_points(vectors, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order.asc_nulls_last(), "point").limit(k).select("point").collect()
    history = np.array([row["point"] for row in first], np.int64).reshape(1, len(first), size)
    if not first:
        history = np.zeros((1, 1, size), np.int64)
    id_type = points.schema["vec_id"].dataType.simpleString()
    state = points
    for step in range(rounds + 1):
        state = store(state.mapInArrow(_assign(history), _STATE.format(id_type)), "clusters")
        if step < rounds:
            history = np.concatenate([history, _means(state, history[-1])[None]])
    return _with_inertia(state, history[-1])


def _assign(history: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = history.shape[1:]
        for batch in batches:
            n = len(batch)
            points = _matrix(batch, "point", size).astype(np.int64)
            if "measured" in batch.schema.names:
                measured, since = _matrix(batch, "measured", k).copy(), _matrix(batch, "since", k).copy()
                cluster = batch.column("cluster").to_numpy().astype(np.int64)
            else:
                measured, since, cluster = np.zeros((n, k)), np.full((n, k), -1, np.int32), np.zeros(n, np.int64)
            best, distance, n_measured = nearest(points, history, measured, since, cluster)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("point"), pa.array(best, pa.int32()), pa.array(distance),
                 _lists(measured, pa.float64()), _lists(since, pa.int32()), pa.array(n_measured)],
                ["vec_id", "point", "cluster", "distance", "measured", "since", "n_measured"])

    return assign


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of every cluster's mean.  Tasks send one row of sums per batch and cluster."""
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            cluster, points = batch.column("cluster").to_numpy(), _matrix(batch, "point", size)
            for c in np.unique(cluster):
                mine = points[cluster == c]
                total[c] += mine.sum(axis=0, dtype=np.int64)
                count[c] += len(mine)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype=np.int32)), pa.array(count), _lists(total, pa.int64())],
                                         ["cluster", "n", "total"])

    rows = (state.select("cluster", "point").mapInArrow(sums, "cluster int, n long, total array<long>")
            .select("cluster", "n", F.posexplode("total").alias("at", "total"))
            .groupBy("cluster", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
            .where("n > 0").collect())
    moved = centroids.copy()
    for row in rows:
        moved[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
    return moved


def _with_inertia(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    sums = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    values = [(row["cluster"], row["cluster_inertia"], sum(r["cluster_inertia"] for r in sums), centroids[row["cluster"]].tolist()) for row in sums]
    table = state.sparkSession.createDataFrame(values, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (state.join(F.broadcast(table), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid", "n_measured"))


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))
