"""Clustering of embedding vectors around centroids, in whole numbers.

Vectors are turned into integers first, so sums and distances are exact and a
result does not depend on how rows are dealt over tasks. The nearest centroid is
found by a threshold algorithm: in every dimension the centroids are sorted, and
a vector walks outward from its own value, one centroid per step. The sum of the
next squared gaps is the least distance that a centroid not met yet can have;
once it exceeds the best distance so far, the search is over.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gurney.llm.tables import extended, read, stage

SCALE = 1024
#: Components are held within this bound, so that squared distances fit 64 bits up to 64 dimensions.
LARGEST = 1 << 27
BLOCK = 4096


class SortedCentroids(NamedTuple):
    """Centroids with, for every dimension, their values in order (one sentinel on either side) and their numbers."""

    centers: np.ndarray
    values: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, centers: np.ndarray) -> "SortedCentroids":
        numbers = np.argsort(centers, axis=0, kind="stable")
        edge = np.full((1, centers.shape[1]), 4 * LARGEST)
        return cls(centers, np.concatenate([-edge, np.take_along_axis(centers, numbers, 0), edge]), numbers)


def nearest(points: np.ndarray, lists: SortedCentroids) -> tuple[np.ndarray, np.ndarray]:
    """The number of each point's nearest centroid, the smallest of equally near ones, and its squared distance."""
    k, width = lists.centers.shape
    dim = np.arange(width)
    best = np.full(len(points), np.iinfo(np.int64).max)
    which = np.full(len(points), k)
    met = np.zeros((len(points), k), bool)
    high = np.empty(points.shape, np.int64)
    for d in dim:
        high[:, d] = np.searchsorted(lists.values[1:-1, d], points[:, d]) + 1
    low, active = high - 1, np.arange(len(points))

    def gaps(rows, below, above):
        return rows - lists.values[below, dim], lists.values[above, dim] - rows

    while len(active):
        rows = points[active]
        under, over = gaps(rows, low, high)
        down = under <= over
        step = lists.numbers[np.where(down, low, high) - 1, dim]
        low, high = low - down, high + ~down
        new = np.zeros((len(active), k), bool)
        new[np.arange(len(active))[:, None], step] = True
        new &= ~met[active]
        met[active] |= new
        for c in range(k):
            at = np.flatnonzero(new[:, c])
            far = ((rows[at] - lists.centers[c]) ** 2).sum(1)
            to = active[at]
            closer = (far < best[to]) | ((far == best[to]) & (c < which[to]))
            best[to[closer]], which[to[closer]] = far[closer], c
        frontier = np.minimum(*gaps(rows, low, high))
        # A dimension walked to both ends has met every centroid.
        going = ~met[active].all(1) & ((np.minimum(frontier, 2 * LARGEST) ** 2).sum(1) <= best[active])
        active, low, high = active[going], low[going], high[going]
    return which, best


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, width: int) -> DataFrame:
    """``id`` and ``vector``, the components times 1,024 rounded down.

    Vectors of another width and those with a NULL or non-finite component are
    left out. Components beyond 2**27 after scaling count as that bound.
    """
    x = F.col("vector")
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.greatest(F.least(F.floor(v * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    return rows.where((F.size(x) == width) & finite).select("id", scaled.alias("vector"))


def _blocks(batches, width: int):
    for batch in batches:
        for first in range(0, len(batch), BLOCK):
            part = batch.slice(first, BLOCK)
            yield part, part.column(part.schema.get_field_index("vector")).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _moved(rows: DataFrame, centers: np.ndarray) -> np.ndarray:
    """Every centroid's new place: the mean of its vectors, rounded down; one without vectors stays."""
    k, width = centers.shape
    lists = SortedCentroids.of(centers)

    def run(batches):
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for _, points in _blocks(batches, width):
            which, _ = nearest(points, lists)
            for c in np.unique(which):
                sums[c] += points[which == c].sum(0)
            counts += np.bincount(which, minlength=k)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(some, width)), pa.array(np.tile(np.arange(width), len(some))), pa.array(sums[some].ravel()), pa.array(np.repeat(counts[some], width)),
        ], ["cluster", "dim", "total", "n"])

    parts = rows.select("vector").mapInArrow(run, "cluster long, dim long, total long, n long")
    out = centers.copy()
    # One row per centroid and dimension, whatever the number of vectors.
    for c, d, total, n in parts.groupBy("cluster", "dim").agg(F.sum("total"), F.sum("n")).collect():
        out[c, d] = total // n
    return out


def first_centroids(rows: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes with ``seed``."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return np.array([r["vector"] for r in rows.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()], np.int64)


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, width: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Vectors with their cluster after ``rounds`` rounds of assigning vectors and moving centroids.

    Returns ``id, cluster, distance`` (squared, of the whole-number vectors),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid``. Vectors that :func:`whole_vectors` leaves out
    have no row; repeated rows count as often as they occur. With fewer than
    ``k`` vectors, each is a centroid; an empty table gives no rows.
    """
    rows = stage(whole_vectors(vectors, id_column, vector_column, width), "vectors")
    centers = first_centroids(rows, k, seed).reshape(-1, width)
    for _ in range(rounds if len(centers) else 0):
        before, centers = centers, _moved(rows, centers)
        if (before == centers).all():  # nothing moves from here on
            break
    lists = SortedCentroids.of(centers)

    def run(batches):
        for part, points in _blocks(batches, width):
            which, distance = nearest(points, lists)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(which.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    placed = stage(rows.mapInArrow(run, extended(rows.select("id"), "cluster int, distance long")), "clusters")
    totals = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(c, total, sum(totals.values()), centers[c].tolist()) for c, total in totals.items()]
    known = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(known), "cluster")  # at most k rows


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 64-component embeddings in eight clusters, with the hash of their centroid's components."""
    found = cluster(read(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
