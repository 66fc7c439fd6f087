"""Clusters of embeddings around centroids, in exact integers.

A vector's nearest centroid is found by a tournament. For two centroids the points equally far from both
form a plane, with an integer normal and threshold that are worked out once a round. A vector's side of the
plane says which of the two is nearer, so k - 1 such tests leave one centroid. A vector on the plane goes
to the centroid with the smaller number. Only the winner's distance is then computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.session import checkpoint_root

#: Components are held within this bound, so that every distance fits in 64 bits.
MAX_COMPONENT = 1 << 27
#: Below this bound the sums of 64-bit floats are exact, and much faster than those of integers.
EXACT_IN_FLOATS = 1 << 21
#: Vectors compared at once.
BLOCK = 4096


class Tournament:
    """Planes between the pairs of centroids (an integer array with a row for each)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        #: normals[i, j] @ x > thresholds[i, j] where x is nearer to j than to i.
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and the squared distance to it."""
        largest = max(abs(vectors).max(initial=0), abs(self.centroids).max(initial=0))
        exact = np.float64 if largest < EXACT_IN_FLOATS else object
        points, normals = vectors.astype(exact), self.normals.astype(exact)
        winner = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            for holder in range(rival):
                # Vectors with the same centroid in the lead take the same test.
                at = np.flatnonzero(winner == holder)
                if len(at):
                    side = points[at] @ normals[holder, rival]
                    winner[at[side > self.thresholds[holder, rival]]] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def usable_vectors(embeddings: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """vec_id and ``point``, the floor of scale times each component, of the vectors with size finite components."""
    values = F.col(vector)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    bound = F.lit(float(MAX_COMPONENT))
    point = F.transform(
        values, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, bound), -bound)).cast("long")
    )
    kept = embeddings.where((F.size(values) == size) & finite)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), point.alias("point"))


def _points(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield batch.slice(start, BLOCK)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after each has moved to the floor of the mean of its vectors; ones without any stay.

    Tasks add up their own vectors, so a row for each task and centroid is shuffled, and k rows return.
    """
    k, size = centroids.shape
    tournament = Tournament(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, size), dtype=np.int64)
        for batch in _blocks(batches):
            vectors = _points(batch, size)
            cluster = tournament.nearest(vectors)[0]
            counts += np.bincount(cluster, minlength=k)
            for number in np.unique(cluster):
                sums[number] += vectors[cluster == number].sum(axis=0)
        used = np.flatnonzero(counts)
        rows = [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(rows, ["cluster", "n", "sums"])

    parts = points.select("point").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    total = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(size)]
    moved = centroids.copy()
    for cluster, n, *sums in parts.groupBy("cluster").agg(F.sum("n"), *total).collect():
        moved[cluster] = [int(s) // n for s in sums]
    return moved


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster_vectors(
    embeddings: DataFrame, vector: str = "embedding", k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64
) -> DataFrame:
    """Cluster the rows of ``embeddings`` (vec_id and an array of numbers) around k centroids.

    Returns vec_id, cluster, distance (squared, to the cluster's centroid), cluster_inertia and inertia (the
    distances' sums over the cluster and over all) and centroid_sha256. Components are floor(scale * x).
    The first centroids are the k vectors with the smallest SHA-256 of ``1:<vec_id>``.

    Vectors that are null, have another size than the one given, or hold a null or a component that is not
    finite are left out. Components beyond 2^27 after scaling count as 2^27. Repeated rows count each. With
    fewer than k vectors there are as many centroids; without any there are no rows. A null vec_id counts as
    empty text in the hash. Other columns are not read.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    points = usable_vectors(embeddings, vector, size, scale)
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = points.orderBy(order, "point").limit(k).select("point").collect()
    centroids = np.array([row["point"] for row in first], dtype=np.int64).reshape(len(first), size)
    for _ in range(rounds if first else 0):
        centroids = _moved(points, centroids)
    tournament = Tournament(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            cluster, distance = tournament.nearest(_points(batch, size))
            columns = [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = points.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()
    inertia = {cluster: int(total) for cluster, total in sums}
    per_cluster = [inertia.get(i, 0) for i in range(len(centroids))]
    return assigned.select(
        "*",
        _of_cluster(per_cluster, "long").alias("cluster_inertia"),
        F.lit(sum(per_cluster)).cast("long").alias("inertia"),
        _of_cluster([_digest(c) for c in centroids], "string").alias("centroid_sha256"),
    )


def _of_cluster(values: list, kind: str) -> Column:
    """The value of the row's cluster."""
    return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
