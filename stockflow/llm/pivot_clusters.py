"""k-means over integer vectors that measures few distances, by a table of pivots.

The distances from every vector to a few fixed pivots are stored once. In each
round the difference between a vector's and a centroid's distance to a pivot is a lower
bound of the distance between the two, so only centroids that might be the nearest
are measured, and those exactly, in integers.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.tables import stored
from stockflow.session import ship_package

CLUSTERS = 8
ROUNDS = 10
PIVOTS = 16
SCALE = 1024


def integer_vectors(vectors: DataFrame, size: int, scale: int = SCALE) -> DataFrame:
    """(vec_id, v) with v = floor(scale * x) of every component of `embedding`.

    Rows whose vector is null, has another number of components or a component
    that is null or not finite are left out. So are those with a component so large
    (131,072 for 64 components) that squared distances wouldn't fit 64 bits.
    """
    largest = (1 << 30) / math.sqrt(size)
    x = F.col("embedding").cast("array<double>")
    whole = F.transform(x, lambda c: F.floor(c * scale))
    # A comparison with null or NaN is null or false, so such components fail it too.
    usable = F.forall(x, lambda c: F.coalesce(F.abs(c * scale) < largest, F.lit(False)))
    return vectors.filter((F.size("embedding") == size) & usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"))


def seed_order(seed: int) -> list[Column]:
    """An order by hash of the ids that looks random and is the same on every run."""
    return [F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256), F.col("v")]


def _rows(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.square(vectors - point).sum(axis=1)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid (the smaller of equals), its squared distance, and distances measured."""
    bound = np.zeros((len(vectors), len(centroids)))
    for k, centroid in enumerate(centroids):
        # Roots of exact integers are off by less than this margin.
        apart = np.abs(to_pivots - np.sqrt(_squared(pivots, centroid))).max(axis=1)
        bound[:, k] = np.square(np.maximum(0, apart * (1 - 1e-9) - 1e-3))
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), np.int64)
    measured = 0
    guess = bound.argmin(axis=1)
    for turn in (True, False):  # first the most likely centroid, then all others that may be as near
        for k, centroid in enumerate(centroids):
            rows = np.flatnonzero((guess == k) if turn else (guess != k) & (bound[:, k] <= best))
            found = _squared(vectors[rows], centroid)
            nearer = (found < best[rows]) | ((found == best[rows]) & (k < cluster[rows]))
            best[rows[nearer]], cluster[rows[nearer]] = found[nearer], k
            measured += len(rows)
    return cluster, best, measured


def cluster_vectors(vectors: DataFrame, size: int, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    pivots: int = PIVOTS, seed: int = 3) -> DataFrame:
    """The cluster of every vector (vec_id, embedding) that `integer_vectors` keeps.

    The first vectors in seed order are the centroids, and with the next ones the
    pivots. Each round assigns all vectors to their nearest centroid and moves every
    non-empty centroid to the exact floor of its vectors' mean; at the end the vectors
    are assigned once more. Returns vec_id, cluster, distance (squared),
    cluster_inertia, inertia and centroid_sha256. Fewer vectors than clusters give
    fewer clusters, repeated rows count each, and an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = stored(integer_vectors(vectors, size))
    chosen = np.array([row.v for row in kept.orderBy(*seed_order(seed)).limit(max(clusters, pivots)).collect()], np.int64).reshape(-1, size)
    points, centroids = chosen[:pivots], chosen[:clusters]

    def measure(batches):
        for batch in batches:
            rows = _rows(batch.column("v"))
            table = np.sqrt(np.stack([_squared(rows, point) for point in points], axis=1)) if len(rows) else np.zeros((0, len(points)))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(points), pa.int32()), pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], names=["vec_id", "v", "to_pivots"])

    table = stored(kept.mapInArrow(measure, "vec_id long, v array<long>, to_pivots array<double>"))

    def assigned(centers):
        def assign(batches):
            for batch in batches:
                if batch.num_rows:
                    cluster, distance, _ = nearest(_rows(batch.column("v")), _rows(batch.column("to_pivots")), centers, points)
                    yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                     names=["vec_id", "cluster", "distance"])
        return assign

    def summed(centers):
        def add_up(batches):
            count, total = np.zeros(len(centers), np.int64), np.zeros((len(centers), size), np.int64)
            for batch in batches:
                if batch.num_rows:
                    rows = _rows(batch.column("v"))
                    cluster, _, _ = nearest(rows, _rows(batch.column("to_pivots")), centers, points)
                    count += np.bincount(cluster, minlength=len(centers))
                    for k in np.unique(cluster):
                        total[k] += rows[cluster == k].sum(axis=0)
            used = np.flatnonzero(count)
            places = np.tile(np.arange(size), len(used))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(used, size), pa.int32()), pa.array(places, pa.int32()),
                 pa.array(np.repeat(count[used], size)), pa.array(total[used].ravel())], names=["cluster", "place", "n", "total"])
        return add_up

    if not len(chosen):
        return kept.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))])
    for _ in range(rounds):
        sums = table.select("v", "to_pivots").mapInArrow(summed(centroids), "cluster int, place int, n long, total long")
        sums = sums.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        centroids = centroids.copy()
        for row in sums.collect():  # a row per component of each centroid
            centroids[row.cluster, row.place] = int(row.total) // row.n
    result = stored(table.mapInArrow(assigned(centroids), "vec_id long, cluster int, distance long"))
    inertia = {row.cluster: row.total for row in result.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]

    def of(values, kind: str) -> Column:
        return F.get(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("cluster"))

    return result.select("vec_id", "cluster", "distance", of([inertia.get(k, 0) for k in range(len(centroids))], "long").alias("cluster_inertia"),
                         F.lit(sum(inertia.values())).cast("long").alias("inertia"), of(digest, "string").alias("centroid_sha256"))
