"""Centroid clustering of integer vectors, where planes between centroids decide who is nearest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventwide.llm.storage import written

#: Scaled components beyond this count as this, so that every product and distance fits 64 bits.
LARGEST = 1 << 27


class Tournament:
    """Finds the nearest of k centroids with k - 1 tests of a sign for each vector.

    Centroids i < j have a plane between them: x is nearer to j if x * normals[i, j] > limits[i, j]. On the
    plane both are equally near, and the smaller number stays.
    """

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.limits = squares[None] - squares[:, None]

    def nearest(self, x: np.ndarray) -> np.ndarray:
        best = np.zeros(len(x), np.int64)
        for j in range(1, len(self.centroids)):
            best[np.einsum("nd,nd->n", x, self.normals[best, j]) > self.limits[best, j]] = j
        return best


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Cluster the vectors that have exactly `size` components, all of them finite; others have no row.

    A component x becomes the integer floor(scale * x). The first centroids are the `clusters` vectors with the smallest SHA-256 of
    `<seed>:<key>`; of equal keys, the smaller vector goes first. In each round all vectors go to their nearest centroid (the
    smaller number on a tie), and each centroid moves to the mean of its vectors, rounded down. One without vectors stays.

    Returns a row for each row: the key as it is (null and repeated keys too), `cluster`, `distance` (squared), `cluster_inertia`
    and `inertia` (distances summed over the cluster and over all) and `centroid`, the final one. With fewer rows than
    `clusters` there are as many centroids as rows, and an empty table gives an empty table.
    """
    x = F.col(vector)
    fine = (F.size(x) == size) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kind = vectors.schema[key].dataType.simpleString()
    kept = vectors.where(fine).select(F.col(key).alias("key"), x.cast("array<double>").alias("x"))

    def integers(column: pa.Array) -> np.ndarray:
        values = np.floor(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size) * scale)
        return np.clip(values, -LARGEST, LARGEST).astype(np.int64)

    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256).asc_nulls_last(), "x").limit(clusters).select("x").toArrow()
    centroids = integers(first["x"].combine_chunks())
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], f"`{key}` {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")

    def sums(batches: Iterator[pa.RecordBatch], planes: Tournament) -> Iterator[pa.RecordBatch]:
        """How many vectors of these are nearest to each centroid, and their sum."""
        counts, totals = np.zeros(len(planes.centroids), np.int64), np.zeros((len(planes.centroids), size), np.int64)
        for batch in batches:
            x = integers(batch["x"])
            nearest = planes.nearest(x)
            counts += np.bincount(nearest, minlength=len(counts))
            for c in np.unique(nearest):
                totals[c] += x[nearest == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(counts)), pa.int32()), pa.array(counts), pa.array(totals.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    for _ in range(rounds):
        planes = Tournament(centroids)
        parts = kept.select("x").mapInArrow(lambda b, planes=planes: sums(b, planes), "cluster int, n long, total array<long>")
        total = F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(size)))
        centroids = centroids.copy()
        for cluster, n, added in parts.groupBy("cluster").agg(F.sum("n"), total).collect():
            if n:
                centroids[cluster] = [s // n for s in added]
    planes = Tournament(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = integers(batch["x"])
            nearest = planes.nearest(x)
            distance = ((x - planes.centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(nearest.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    found = written(kept.mapInArrow(assigned, f"key {kind}, cluster int, distance long"))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(c, inertia.get(c, 0), sum(inertia.values()), centroids[c].tolist()) for c in range(len(centroids))]
    final = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(final), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")  # as many rows as centroids

