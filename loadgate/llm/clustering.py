"""K-means of vectors in exact integer arithmetic, with Ptolemaic pivots.

By Ptolemy's inequality, the distance of a vector and a centroid is at least
``|d(v, p) d(c, s) - d(v, s) d(c, p)| / d(p, s)`` for any two pivots p and s.
The pivots are fixed, so each vector's distances to them are computed once and
stored with it. In every round they rule out most centroids that are too far;
bounds are rounded down and the rest is compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import stored
from loadgate.plans.tables import table

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3

#: Components below this keep the squared distance of any two vectors, and sums of 2**36 of them, within 64 bits.
LARGEST = 2 ** 17
#: Relative error allowed for in bounds; rounding stays far below it.
SLACK = 1e-12


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector to the point of the same row, or to one point."""
    difference = vectors - points
    return np.einsum("ij,ij->i", difference, difference)


class PivotBounds:
    """Lower bounds of squared distances from the distances to fixed pivots."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots.astype(np.int64)
        gaps = {(p, s): float(d) for p, s in combinations(range(len(pivots)), 2)
                if (d := squared_distances(self.pivots[p:p + 1], self.pivots[s])[0] ** 0.5)}
        self.gaps = gaps | {(s, p): d for (p, s), d in gaps.items()}

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """The distance of each vector to each pivot."""
        return np.sqrt(np.stack([squared_distances(vectors, p) for p in self.pivots], axis=1).astype(float))

    def below(self, cached: np.ndarray, point: np.ndarray) -> np.ndarray:
        """For each row of :meth:`distances`, a number not above the squared distance to ``point``.

        Uses the pairs that hold the pivot nearest to the point, where the bounds are tightest.
        """
        own = self.distances(point[None])[0]
        near = int(own.argmin())
        bound = np.zeros(len(cached))
        for (p, s), gap in self.gaps.items():
            if p == near:
                one, two = cached[:, p] * own[s], cached[:, s] * own[p]
                np.maximum(bound, (np.abs(one - two) - SLACK * (one + two)) / gap, out=bound)
        return bound ** 2 * (1 - SLACK)


def nearest(vectors: np.ndarray, cached: np.ndarray, centroids: np.ndarray, bounds: PivotBounds) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid and the squared distance; of equally near ones the smaller number."""
    below = np.stack([bounds.below(cached, c) for c in centroids], axis=1)
    label = below.argmin(axis=1)
    least = squared_distances(vectors, centroids[label])
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((below[:, number] <= least) & (label != number))
        distance = squared_distances(vectors[left], centroid)
        closer = (distance < least[left]) | ((distance == least[left]) & (number < label[left]))
        least[left[closer]], label[left[closer]] = distance[closer], number
    return label, least


def integer_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``vector``, the components times :data:`SCALE`, rounded down.

    Vectors are left out when they are null, have another number of components,
    or one that is null, not finite or not below :data:`LARGEST`. Equal vectors
    and repeated ids stay.
    """
    sound = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.filter((F.size(vector_column) == dimensions) & sound).select(
        F.col(id_column).alias("vec_id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))


def _lists(matrix: np.ndarray) -> pa.Array:
    """One list per row."""
    return pa.ListArray.from_arrays(np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel())


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Assign each row of :func:`integer_vectors` to a cluster: (``vec_id``, ``cluster``, ``distance``) and the centroids.

    The centroids start as the vectors with the smallest hashes of seed and id.
    A round assigns all vectors and moves every centroid that has some to their
    mean, rounded down; it ends early when none moves. Each round is one pass
    over the stored vectors and returns one sum per cluster and component. With fewer vectors
    than clusters there are fewer centroids; without vectors there are no rows.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = vectors.orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    bounds = PivotBounds(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cached = bounds.distances(_matrix(batch.column(1), np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(cached)],
                                             names=["vec_id", "vector", "pivots"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    measured = stored(vectors.mapInArrow(measure, f"vec_id {id_type}, vector array<int>, pivots array<double>"), "pivot-distances")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            own = _matrix(batch.column(0), np.int64)
            label, _ = nearest(own, _matrix(batch.column(1), float), centroids, bounds)
            total[:, -1] += np.bincount(label, minlength=len(total))
            for number in np.unique(label):
                total[number, :-1] += own[label == number].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), _lists(total)], names=["cluster", "total"])

    for _ in range(rounds):
        sums = measured.select("vector", "pivots").mapInArrow(totals, "cluster int, total array<long>").select(
            "cluster", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")))
        total = {(number, at): int(x) for number, at, x in sums.collect()}
        moved = centroids.copy()
        for number, at in np.ndindex(centroids.shape):
            if count := total[number, centroids.shape[1]]:
                moved[number, at] = total[number, at] // count
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, least = nearest(_matrix(batch.column(1), np.int64), _matrix(batch.column(2), float), centroids, bounds)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(label.astype(np.int32)), pa.array(least)],
                                             names=["vec_id", "cluster", "distance"])

    return stored(measured.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters"), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster and distance, with the sums of distances and a digest of the cluster's centroid."""
    assigned, centroids = clustered(integer_vectors(table(spark, data_dir, "embeddings")))
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")))
    inertia = {number: int(total) for number, total in sums.collect()}
    per_cluster = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids.tolist())], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
