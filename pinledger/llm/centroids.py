"""Exact k-means clustering in integers, with the Shallot search for the nearest centroid.

Every vector remembers its nearest and second-nearest centroid, an upper bound of its
distance to the first and a lower bound of that to all others. Only where the bounds
meet, the search starts from the closer of the two and goes through that centroid's
neighbours in order of their distance from it; the ball that can hold a better one shrinks
as better ones are found. What lies in the ball is compared by exact integer distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinledger.llm.exact_vectors import exact, scaled, usable
from pinledger.session import shared_dir

SLACK = 1e-9  # relative allowance for rounding in the bounds; distances themselves are exact


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


class Centroids:
    """The current centroids, their neighbours by distance, and how far each moved since the last search."""

    def __init__(self, places: np.ndarray, before: np.ndarray | None = None):
        self.places = places
        gaps = np.sqrt(_squares(places[:, None], places[None]).astype(float))
        np.fill_diagonal(gaps, -1)
        self.near = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.near, axis=1)
        self.moved = np.zeros(len(places)) if before is None else np.sqrt(_squares(places, before).astype(float))
        most = np.argsort(self.moved)[::-1]
        self.others_moved = np.full(len(places), self.moved[most[0]])
        self.others_moved[most[0]] = self.moved[most[1]] if len(places) > 1 else 0

    def assign(self, points: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray,
               lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """The four remembered values of every point, brought up to date."""
        places, points = exact(self.places, points)
        upper, lower = upper + self.moved[cluster], lower - self.others_moved[cluster]
        cluster, second = cluster.copy(), second.copy()
        open_ = np.flatnonzero(upper + SLACK * (1 + upper) >= lower)
        own = _squares(points[open_], places[cluster[open_]])
        upper[open_] = np.sqrt(own.astype(float))
        meets = upper[open_] + SLACK * (1 + upper[open_]) >= lower[open_]
        open_, own = open_[meets], own[meets]
        if len(open_) and len(places) > 1:
            best, second[open_], first, next_ = self._search(points[open_], places, cluster[open_], second[open_], own)
            cluster[open_], upper[open_], lower[open_] = best, np.sqrt(first), np.sqrt(next_)
        return cluster, second, upper, lower

    def _search(self, points: np.ndarray, places: np.ndarray, a: np.ndarray, b: np.ndarray,
                from_a: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroid of each point, and their squared distances."""
        from_b = _squares(points, places[b])
        swap = (from_b < from_a) | ((from_b == from_a) & (b < a))
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        from_a, from_b = np.where(swap, from_b, from_a), np.where(swap, from_a, from_b)
        start, known, reach = a.copy(), b.copy(), np.sqrt(from_a.astype(float))
        left = np.arange(len(points))
        for step in range(len(places) - 1):
            ball = reach[left] + np.sqrt(from_b[left].astype(float))
            left = left[self.gaps[start[left], step] <= ball + SLACK * (1 + ball)]
            if not len(left):
                break
            rows = left[self.near[start[left], step] != known[left]]
            other = self.near[start[rows], step]
            far = _squares(points[rows], places[other])
            first = (far < from_a[rows]) | ((far == from_a[rows]) & (other < a[rows]))
            next_ = ~first & ((far < from_b[rows]) | ((far == from_b[rows]) & (other < b[rows])))
            moved = rows[first]
            b[moved], from_b[moved] = a[moved], from_a[moved]
            a[moved], from_a[moved] = other[first], far[first]
            b[rows[next_]], from_b[rows[next_]] = other[next_], far[next_]
        return a, b, from_a.astype(float), from_b.astype(float)


STATE = "vec_id long, embedding array<float>, cluster int, second int, upper double, lower double"


def _assigned(state: DataFrame, centroids: Centroids, size: int, scale: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = centroids.assign(scaled(batch["embedding"], size, scale), *(c.to_numpy() for c in batch.columns[2:]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], *(pa.array(v, c.type) for v, c in zip(values, batch.columns[2:]))],
                    names=batch.schema.names)

    return state.mapInArrow(run, STATE)


def _means(state: DataFrame, before: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid's new place: the sums of its vectors are added up in the tasks first."""
    size = before.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(before.shape, np.int64), np.zeros(len(before), np.int64)
        for batch in batches:
            cluster, values = batch["cluster"].to_numpy(), scaled(batch["embedding"], size, scale).astype(np.int64)
            for number in np.unique(cluster).tolist():
                sums[number] += values[cluster == number].sum(axis=0)
            counts += np.bincount(cluster, minlength=len(before))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "count": counts[used], "sums": list(sums[used])})

    parts = state.mapInArrow(run, "cluster int, count long, sums array<long>")
    total = parts.groupBy("cluster").agg(F.sum("count"), *(F.sum(F.col("sums")[k]) for k in range(size)))
    after = before.copy()
    for cluster, count, *sums in total.collect():  # one row per centroid
        after[cluster] = [s // count for s in sums]
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, size: int = 64,
                    scale: int = 64) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) and return each one's centroid and squared distance.

    Vectors of ``size`` components take part, unless one is NULL, not finite or beyond 64-bit results.
    Components are scaled and rounded down. The first centroids are the vectors whose
    ``seed:vec_id`` has the smallest SHA-256; each round assigns all vectors and moves the
    centroids to the floor of their means, and one more assignment follows. Ties go to the
    smaller centroid. Fewer vectors than ``clusters`` give fewer centroids, an empty table no
    rows; repeated rows count each.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.where((F.size("embedding") == size) & usable("embedding", scale)) \
        .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(named.asc_nulls_last(), "embedding").limit(clusters).collect()
    places = np.floor(scale * np.array([r.embedding for r in first], float).reshape(-1, size)).astype(np.int64)
    none = F.lit(0).cast("int")
    state = rows.select("*", none.alias("cluster"), F.lit(min(1, max(0, len(first) - 1))).alias("second"),
                        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    before = None
    for _ in range(rounds if first else 0):
        state = _assigned(state, Centroids(places, before), size, scale).checkpoint()
        before, places = places, _means(state, places, scale)
    if first:
        state = _assigned(state, Centroids(places, before), size, scale)
    return _with_distances(state, places, scale)


def _with_distances(state: DataFrame, places: np.ndarray, scale: int) -> DataFrame:
    """The clusters with exact distances, their sums and each centroid's digest."""
    size = places.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = scaled(batch["embedding"], size, scale).astype(np.int64)
            far = _squares(points, places[batch["cluster"].to_numpy()])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["cluster"], pa.array(far)], ["vec_id", "cluster", "distance"])

    found = state.mapInArrow(run, "vec_id long, cluster int, distance long").checkpoint()
    digests = [(k, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for k, row in enumerate(places.tolist())]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    named = state.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string").join(sums, "cluster")
    return found.join(F.broadcast(named), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
