"""Clusters of embedding vectors: k-means on whole numbers, with Orchard's search for the nearest centroid.

Every centroid has a list of all centroids, ordered by their distance from it.
A vector walks along the list of the nearest centroid found so far.  When it
meets a closer one, it goes on with that one's list; what it has met before is
marked and not measured again.  By the triangle inequality it can stop as soon
as the list is further from its owner than twice the vector's own distance.

Vectors are rounded to whole numbers first, so all distances and means are exact
and the result does not depend on how the rows are split over tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetting.llm.tables import saved

#: Vectors that walk together; scratch memory is this many rows by the number of centroids.
BLOCK = 4096


def largest_component(dims: int) -> int:
    """The size up to which four times the squared distance of two vectors fits into 64 bits."""
    return math.isqrt(2**60 // dims) // 2


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=1)


class Centroids:
    """Centroids with the distance-ordered list of all others for each of them."""

    def __init__(self, places: np.ndarray):
        self.places = places
        self.apart = np.array([_squares(places, p) for p in places], np.int64).reshape(len(places), len(places))
        self.lists = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid, the smaller one of equally near ones, and squared distance of each vector."""
        n, k = len(vectors), len(self.places)
        best, distance = np.zeros(n, np.int64), _squares(vectors, self.places[0])
        met = np.zeros((n, k), dtype=bool)
        met[:, 0] = True
        step, walking = np.zeros(n, np.int64), np.arange(n)
        while len(walking):
            owner = best[walking]
            other = self.lists[owner, step[walking]]
            near = self.apart[owner, other] <= 4 * distance[walking]
            walking, other = walking[near], other[near]
            step[walking] += 1
            new = ~met[walking, other]
            rows, other = walking[new], other[new]
            met[rows, other] = True
            found = _squares(vectors[rows], self.places[other])
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], step[rows] = other[closer], found[closer], 0
            walking = walking[step[walking] < k]
        return best, distance


def _matrix(column: pa.Array, dims: int, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, dims)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel()))


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """``vec_id`` and ``place``, floor(scale * x) of each component, of the complete and finite vectors."""
    limit = largest_component(dims)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("embedding"), dims, np.float64)
            sound = np.isfinite(x).all(axis=1)
            with np.errstate(over="ignore"):
                place = np.clip(np.floor(x[sound] * scale), -limit, limit).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(sound)), _lists(place)], ["vec_id", "place"])

    embedding = F.col("embedding").cast("array<double>")
    complete = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")).where(F.size("embedding") == dims)
    return complete.mapInArrow(convert, "vec_id long, place array<int>")


def _moved(rows: DataFrame, places: np.ndarray) -> np.ndarray:
    """The centroids after one round: each is the mean, rounded down, of the vectors nearest to it."""
    k, dims = places.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, members, sums = Centroids(places), np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("place"), dims, np.int64)
            for at in range(0, len(vectors), BLOCK):
                block = vectors[at : at + BLOCK]
                cluster, _ = centroids.nearest(block)
                members += np.bincount(cluster, minlength=k)
                for c in np.unique(cluster):
                    sums[c] += block[cluster == c].sum(axis=0)
        found = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(members[found]), _lists(sums[found])], ["cluster", "members", "sums"])

    partial = rows.mapInArrow(add_up, "cluster long, members long, sums array<long>")
    totals = (partial.select("cluster", "members", F.posexplode("sums").alias("component", "value")).groupBy("cluster", "component")
              .agg(F.sum("members").alias("members"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
    moved = places.copy()
    for row in totals.collect():  # one row per centroid and component
        moved[row["cluster"], row["component"]] = int(row["value"]) // row["members"]
    return moved


def _if_long(number: int) -> int | None:
    return number if number < 2**63 else None


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster the ``embedding`` vectors of ``vectors`` and return one row per vector that takes part.

    Vectors with exactly ``dims`` components, none of them NULL, NaN or
    infinite, take part, as whole numbers floor(``scale`` * x).  The first
    centroids are those whose ``vec_id`` has the smallest SHA-256 together with
    ``seed``.  Each of the ``rounds`` moves every centroid to the mean of the
    vectors nearest to it, rounded down; one without vectors stays.

    Returns ``vec_id``; ``cluster``, the nearest centroid's number, the smaller
    one of equally near ones; ``distance``, squared; ``cluster_inertia`` and
    ``inertia``, the distances summed over the cluster and over all (NULL beyond
    64 bits); and ``centroid_sha256``, a digest of the centroid's components.

    Components beyond ``largest_component`` count as that size.  Fewer vectors
    than ``clusters`` make fewer clusters; none give an empty result.  Repeated
    rows and rows without a vec_id count each.  Extra columns are ignored.  The
    centroids are held by the driver and every task.
    """
    rows = saved(whole_vectors(vectors, dims, scale), "whole-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.select(draw.alias("draw"), "place").orderBy("draw", "place").limit(clusters).collect()
    places = np.array([row["place"] for row in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if first else 0):
        places = _moved(rows, places)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(places)
        for batch in batches:
            vectors = _matrix(batch.column("place"), dims, np.int64)
            for at in range(0, len(vectors), BLOCK):
                cluster, distance = centroids.nearest(vectors[at : at + BLOCK])
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").slice(at, BLOCK), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    placed = saved(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clustered-vectors")
    sums = {row[0]: int(row[1]) for row in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    whole = _if_long(sum(sums.values()))
    described = [(c, _if_long(inertia), whole, hashlib.sha256(",".join(map(str, places[c])).encode()).hexdigest()) for c, inertia in sums.items()]
    centroids = vectors.sparkSession.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(centroids), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
