"""Clustering of integer vectors around centroids, with exact arithmetic.

The nearest centroid is found by a tournament. For every two centroids the plane halfway
between them is known in advance as an integer normal and threshold, so the sign of one
product tells which of the two is nearer. The winner so far meets each next centroid once;
no distance is computed before the last winner is known.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.tables import read_corpus, stored

BLOCK = 4096


class Tournament:
    """The planes between all centroids (one centroid a row, all integers)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        norms = (centroids * centroids).sum(1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = norms[None] - norms[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of every point, the smaller one of equals, and the squared distance."""
        best = np.zeros(len(points), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", points, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        away = points - self.centroids[best]
        return best, np.einsum("ij,ij->i", away, away)


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and points (one a row) of at most BLOCK vectors at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            yield part["id"], part["point"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _sums(centroids: np.ndarray):
    """Number of vectors and sum of each component, for every cluster that a task meets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament, (k, dims) = Tournament(centroids), centroids.shape
        for _, points in _blocks(batches, dims):
            best, _ = tournament.nearest(points)
            order = np.argsort(best, kind="stable")
            found, starts, counts = np.unique(best[order], return_index=True, return_counts=True)
            totals = np.add.reduceat(points[order], starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(found, dims)), pa.array(np.tile(np.arange(dims), len(found))),
                 pa.array(np.repeat(counts, dims)), pa.array(totals.ravel())], ["cluster", "component", "n", "total"])
    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for ids, points in _blocks(batches, centroids.shape[1]):
            best, distance = tournament.nearest(points)
            yield pa.RecordBatch.from_arrays([ids, pa.array(best.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])
    return run


def integer_points(vectors: DataFrame, id_column: str, vector_column: str, dims: int, scale: int) -> DataFrame:
    """``id`` and ``point``, the floor of every component times ``scale``, of all usable vectors.

    Usable are vectors of ``dims`` components, none of them null, non-finite or so large that
    a squared distance would not fit 64 bits (for 64 components at scale 256: about 370,000).
    """
    largest = math.isqrt(2**61 // dims) // 2
    scaled = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(F.col(vector_column), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < largest, F.lit(False)))
    return (vectors.where((F.size(vector_column) == dims) & usable)
            .select(F.col(id_column).cast("long").alias("id"), scaled.cast("array<long>").alias("point")))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64,
                    scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The cluster of every usable vector (see :func:`integer_points`) after ``rounds`` of k-means.

    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<id>``. A round
    assigns all vectors and moves each centroid to the floored mean of its vectors; one without
    vectors stays. Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and ``centroid_sha256`` (of the
    centroid's components, joined by commas). The result depends neither on partitioning nor on
    the order of rows. Fewer vectors than clusters make fewer clusters; without usable vectors
    the result is empty. Rows that repeat an id count as vectors of their own.

    Only sums and centroids reach the Spark driver: ``clusters`` times ``dims`` numbers a round.
    """
    spark = vectors.sparkSession
    points = stored(integer_points(vectors, id_column, vector_column, dims, scale), "points")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(lot, "point").limit(clusters).select("point").collect()
    if not first:
        return spark.createDataFrame([], f"{id_column} long, {RESULT}")
    centroids = np.array([row.point for row in first], np.int64)
    for _ in range(rounds):
        sums = (points.mapInArrow(_sums(centroids), "cluster long, component long, n long, total long")
                .groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
        centroids = centroids.copy()
        for row in sums.collect():
            centroids[row.cluster, row.component] = int(row.total) // row.n
    assigned = stored(points.mapInArrow(_assign(centroids), "id long, cluster int, distance long"), "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    marks = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    about = spark.createDataFrame([(k, own, sum(inertia.values()), marks[k]) for k, own in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(about), "cluster")
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def run_cluster_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return cluster_vectors(read_corpus(spark, source_dir, "embeddings"))
