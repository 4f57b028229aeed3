"""Clustering of vectors around centroids, with exact integer distances.

The nearest centroid is found by equal-average equal-variance search. Centroids
are sorted by component mean. A vector starts between the two whose means are
closest to its own and looks outward. For vectors of ``w`` components with means
``m`` and deviations ``v`` (the length of what is left after taking off the mean),

    distance² >= w * (m1 - m2)² + (v1 - v2)²

so the search ends once the means alone are further apart than the best centroid
so far, and a centroid whose deviation differs too much is passed over without a
look at its components. What is left is compared in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.tables import read

WIDTH, SCALE = 64, 64
CLUSTERS, ROUNDS = 16, 3
SLACK = 1e-9                    # share of a squared length by which a computed bound may be off


class Centroids:
    """Centroids in order of their means."""

    def __init__(self, points: np.ndarray):
        self.numbers = np.argsort(points.sum(axis=1), kind="stable")
        self.points = points[self.numbers]
        self.sums, self.deviations, self.squares = self._measures(self.points)

    @staticmethod
    def _measures(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sums = vectors.sum(axis=1)
        rest = vectors - (sums / max(1, vectors.shape[1]))[:, None]
        return sums, np.sqrt((rest**2).sum(axis=1)), (vectors.astype(float)**2).sum(axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid (ties: the smaller number)."""
        width = max(1, vectors.shape[1])
        largest = max(np.abs(vectors).max(initial=0), np.abs(self.points).max(initial=0))
        if width * (2.0 * largest)**2 >= 2.0**63:
            raise ValueError("vector components are too large for integer distances")
        sums, deviations, squares = self._measures(vectors)
        slack = SLACK * (1 + squares + self.squares.max())
        number = np.full(len(vectors), len(self.points))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        last = len(self.points) - 1
        going = np.arange(len(vectors))
        while len(going):
            low, high, own = left[going], right[going], sums[going]
            below = np.where(low >= 0, own - self.sums[np.maximum(low, 0)], np.inf)
            above = np.where(high <= last, self.sums[np.minimum(high, last)] - own, np.inf)
            down = below <= above
            apart = np.where(down, below, above)**2 / width
            limit = best[going] + slack[going]
            open_ = apart <= limit                   # false, too, when both sides are used up
            going, down, apart, limit = going[open_], down[open_], apart[open_], limit[open_]
            at = np.where(down, left[going], right[going])
            left[going[down]] -= 1
            right[going[~down]] += 1
            close = apart + (deviations[going] - self.deviations[at])**2 <= limit
            some, at = going[close], at[close]
            distance = ((vectors[some] - self.points[at])**2).sum(axis=1)
            better = (distance < best[some]) | ((distance == best[some]) & (self.numbers[at] < number[some]))
            best[some[better]], number[some[better]] = distance[better], self.numbers[at[better]]
        return number, best


def _whole(batch: pa.RecordBatch, width: int, scale: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and components ``floor(scale * x)`` of the vectors of full width without missing or infinite parts."""
    lists = batch.column("embedding")
    batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(lists), width), False))
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    values = flat.astype(float).reshape(batch.num_rows, width)
    fine = np.isfinite(values).all(axis=1)
    return batch.column("vec_id").filter(pa.array(fine)), np.floor(scale * values[fine]).astype(np.int64)


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH,
            scale: int = SCALE, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id, cluster, distance`` of every vector, and the final centroids.

    Takes the columns ``vec_id`` and ``embedding``. Components become
    ``floor(scale * x)``. Vectors that are NULL, have other than ``width``
    components, or hold a NULL or non-finite one are left out; repeated rows
    count each. The first centroids are the vectors whose ids have the smallest
    SHA-256 after ``seed`` (fewer vectors: fewer centroids). Each of ``rounds``
    moves every centroid to the floor of its vectors' mean; one without vectors
    stays. Only the centroids and their sums reach the driver. Components from
    about 2**27 on, after scaling, are an error: their squares would not fit.
    """
    source = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                            F.col("embedding").cast("array<double>").alias("embedding"))

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = _whole(batch, width, scale)
            yield pa.RecordBatch.from_arrays([ids, pa.array(list(parts), pa.list_(pa.int64()))], ["vec_id", "parts"])

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = (source.mapInArrow(usable, "vec_id long, parts array<long>")
             .orderBy(order.asc_nulls_last(), "parts").limit(clusters).collect())
    points = [row["parts"] for row in first]
    if not points:
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), points

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], points=points) -> Iterator[pa.RecordBatch]:
            centroids = Centroids(np.array(points, np.int64).reshape(-1, width))
            total, count = np.zeros((len(points), width), np.int64), np.zeros(len(points), np.int64)
            for batch in batches:
                _, parts = _whole(batch, width, scale)
                number, _ = centroids.nearest(parts)
                for c in np.unique(number).tolist():
                    total[c] += parts[number == c].sum(axis=0)
                count += np.bincount(number, minlength=len(points))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(points)), pa.int32()), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))],
                ["cluster", "n", "total"])

        parts = source.mapInArrow(sums, "cluster int, n long, total array<long>")
        moved = (parts.filter("n > 0").select("cluster", "n", F.posexplode("total").alias("place", "part"))
                 .groupBy("cluster", "place").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect())
        points = [list(p) for p in points]
        for row in moved:
            points[row["cluster"]][row["place"]] = row["total"] // row["n"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(np.array(points, np.int64).reshape(-1, width))
        for batch in batches:
            ids, parts = _whole(batch, width, scale)
            number, distance = centroids.nearest(parts)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return source.mapInArrow(assign, "vec_id long, cluster int, distance long"), points


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with how tight its cluster and the whole clustering are."""
    assigned, points = cluster(read(spark, tables_dir, "embeddings"))
    assigned = assigned.checkpoint(eager=True)
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    about = spark.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), ",".join(map(str, p))) for number, p in enumerate(points)],
        "cluster int, cluster_inertia long, inertia long, components string")
    return (assigned.join(F.broadcast(about), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    F.sha2("components", 256).alias("centroid_sha256")))
