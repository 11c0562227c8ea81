"""Clusters around centroids, with most distances ruled out by Ptolemy's inequality.

For any four points q, c, p and s, d(q,c) * d(p,s) is at least the difference of
d(q,p) * d(c,s) and d(q,s) * d(c,p). The distances of all vectors to a few
pivots are computed once and stored, so each round gets a lower bound for every
distance to a centroid without touching the vectors. Only centroids whose bound
does not exceed the best distance so far are measured, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import settled
from ledgerline.llm.vectors import matrix, whole

PIVOTS = 5
SLACK = 1e-12  # far more than the rounding of a bound's terms, relative to their size


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of whole-numbered rows, exact."""
    gap = a - b
    return (gap * gap).sum(axis=-1)


def choose_pivots(centroids: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Centroids far from each other: the first one, then always the one farthest from those chosen."""
    chosen = [0]
    reach = squared(centroids, centroids[0])
    while len(chosen) < count and reach.max() > 0:
        chosen.append(int(reach.argmax()))
        reach = np.minimum(reach, squared(centroids, centroids[chosen[-1]]))
    return centroids[chosen]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.column_stack([squared(points, p) for p in pivots]).astype(float))


def lower_bounds(near: np.ndarray, centroids_near: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distances that no vector and centroid can fall below, from their distances to the pivots."""
    bounds = np.zeros((len(near), len(centroids_near)))
    for p, s in combinations(range(len(pivots)), 2):
        one = near[:, p, None] * centroids_near[:, s]
        other = near[:, s, None] * centroids_near[:, p]
        apart = np.sqrt(float(squared(pivots[p], pivots[s])))
        np.maximum(bounds, (np.abs(one - other) - SLACK * (one + other)) / apart, out=bounds)
    return bounds * bounds * (1 - SLACK)


def nearest(vectors: np.ndarray, near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smallest of several, and its squared distance."""
    bounds = lower_bounds(near, pivot_distances(centroids, pivots), pivots)
    best = bounds.argmin(axis=1)
    distance = squared(vectors, centroids[best])
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(bounds[:, number] <= distance)
        measured = squared(vectors[rows], centroid)
        closer = (measured < distance[rows]) | (measured == distance[rows]) & (number < best[rows])
        best[rows[closer]], distance[rows[closer]] = number, measured[closer]
    return best, distance


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays.

    A task sends one sum per centroid and component, whatever it has read.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            vectors = matrix(batch.column("vector"))
            if len(vectors):
                best, _ = nearest(vectors, matrix(batch.column("near"), float), centroids, pivots)
                np.add.at(total, best, np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])], ["cluster", "place", "total"])

    parts = table.select("vector", "near").mapInArrow(sums, "cluster bigint, place bigint, total bigint")
    totals = [[0] * (centroids.shape[1] + 1) for _ in centroids]
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect():
        totals[row.cluster][row.place] = int(row.total)
    return np.array([[x // count for x in total] if count else centroid for (*total, count), centroid in zip(totals, centroids.tolist())], np.int64)


def cluster_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, count: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Per vector its cluster and squared distance, the sums of these over the cluster and over all, and its centroid's digest.

    Components count in steps of 1/256. The first centroids are the ``count``
    vectors whose ids have the smallest digests together with ``seed``; after
    ``rounds`` moves the vectors are assigned once more. Equal distances go to
    the smaller number.

    Left out are vectors that have not ``size`` components, or have one that is
    null, not finite or as large as 2**19. With fewer vectors than ``count``
    there are as many clusters as vectors; without any, the result is empty. A
    repeated row is a vector of its own. Other columns are not read. Only
    centroids and their sums reach the driver, never vectors of the table.
    """
    found = rows.select(F.col(key).alias("id"), whole(F.col(vector)).alias("vector")).where(F.size("vector") == size)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = found.orderBy(digest.asc_nulls_last(), "vector").limit(count).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)
    id_type = found.schema["id"].dataType.simpleString()
    if not len(centroids):
        return found.limit(0).selectExpr(f"id AS {key}", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    pivots = choose_pivots(centroids)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = pivot_distances(matrix(batch.column("vector")), pivots)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near), pa.list_(pa.float64()))], [*batch.schema.names, "near"])

    table = settled(found.mapInArrow(measured, f"id {id_type}, vector array<int>, near array<double>"), "vectors")
    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                best, distance = nearest(matrix(batch.column("vector")), matrix(batch.column("near"), float), centroids, pivots)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    placed = settled(table.mapInArrow(assigned, f"id {id_type}, cluster int, distance bigint"), "clusters")
    sums = {r.cluster: int(r.total) for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = rows.sparkSession.createDataFrame([(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()],
                                                 "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(clusters), "cluster").select(  # one row per centroid
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
