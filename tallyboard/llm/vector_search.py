"""Exact search for the largest inner products, with vectors grouped by length.

Vectors are sorted by length and cut into groups, and these into buckets of
similar length. A first pass over the longest vectors gives every query a score
that its result must reach. It is then joined to the groups long enough for
that score; each task holds one group and reads its queries as a stream.
Divided by the query's length and a bucket's greatest length, the score is the
cosine which a bucket's vector needs at least:

* above 1, the whole bucket is skipped;
* if high, the vector's share in the query's main coordinate must lie in a
  narrow range, and only vectors in that range are verified;
* if low, only vectors that are long enough are verified.

Verification computes the true products, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyboard.llm.tables import read

SCALE = 1024
BUCKET = 2048                   # vectors in a bucket
STEEP = 0.7                     # local cosine from which coordinates prune better than lengths
GROUP = 1 << 16                 # vectors that a task holds at once, at most
QUERIES = 1 << 20               # queries that a task compares with a group; further ones go to further tasks
SLACK = 1e-9

FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, parts, length``: components turned into ``floor(scale * x)``.

    Vectors that are NULL or hold a NULL or non-finite component are left out,
    as are rows without a ``vec_id``.
    """
    def fine(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    parts = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .filter(F.forall(F.col("embedding").cast("array<double>"), fine))
            .select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("parts"))
            .withColumn("length", F.sqrt(F.aggregate("parts", F.lit(0.0), lambda s, x: s + x * x))))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one width; missing components are 0, further ones meet no query."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy()
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    result = np.zeros((len(sizes), width))
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    result[row[place < width], place[place < width]] = flat[place < width]
    return result


class Queries:
    """A block of queries with the ``k``-th best score that each has seen so far, and whose score that is."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors**2).sum(axis=1))
        self.floor = np.full(len(ids), -np.inf)
        self.holder = np.full(len(ids), np.iinfo(np.int64).max)
        self.best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0), np.zeros(0, np.int64))] * len(ids)

    def _offer(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        floor = self.floor[query]
        good = ((scores > floor) | (scores == floor) & (ids <= self.holder[query])) & (ids != self.ids[query])
        if not good.any():
            return
        scores = np.concatenate([self.best[query][0], scores[good]])
        ids = np.concatenate([self.best[query][1], ids[good]])
        top = np.lexsort((ids, -scores))[:self.k]
        self.best[query] = scores[top], ids[top]
        if len(top) == self.k:
            self.floor[query], self.holder[query] = scores[top[-1]], ids[top[-1]]

    def search(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        """Look through one bucket, longest vectors first."""
        if not len(ids) or not len(self.ids):
            return
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = self.floor / self.lengths                   # length a vector needs at cosine 1
            every = (self.lengths == 0) | ((lengths[0] == 0) & (self.floor <= 0))       # zero vectors score 0
            cosine = np.where(every, -1, needed / lengths[0])
        steep = (cosine >= STEEP) & (cosine <= 1 + SLACK)
        if steep.any():
            directions = vectors / np.maximum(lengths, 1e-300)[:, None]
            for q in np.flatnonzero(steep).tolist():
                own, t = self.vectors[q] / self.lengths[q], min(cosine[q], 1)
                main = int(np.abs(own).argmax())
                spread = math.sqrt(max(0, (1 - t * t) * (1 - own[main] ** 2))) + SLACK
                near = np.flatnonzero(np.abs(directions[:, main] - t * own[main]) <= spread
                                      if abs(own[main]) <= t else directions[:, main] * np.sign(own[main])
                                      >= t * abs(own[main]) - spread)
                self._offer(q, vectors[near] @ self.vectors[q], ids[near])
        flat = np.flatnonzero(cosine < STEEP)
        if len(flat):
            low = np.where(self.lengths[flat] > 0, needed[flat], -np.inf).min()
            count = len(ids) if low <= 0 else int(np.searchsorted(-lengths, -low * (1 - SLACK), side="right"))
            products = self.vectors[flat] @ vectors[:count].T
            for q, scores in zip(flat[(products >= self.floor[flat, None]).any(axis=1)].tolist(),
                                 products[(products >= self.floor[flat, None]).any(axis=1)], strict=True):
                self._offer(q, scores, ids[:count])

    def shortest_useful(self) -> np.ndarray:
        """Length that a vector needs to reach each query's score; 0 where any may do."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where((self.lengths > 0) & (self.floor > 0), self.floor / self.lengths * (1 - SLACK), 0)

    def found(self) -> pa.RecordBatch:
        sizes = [len(x) for x, _ in self.best]
        scores = np.concatenate([np.zeros(0), *(x for x, _ in self.best)])
        ids = np.concatenate([np.zeros(0, np.int64), *(x for _, x in self.best)])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, sizes), pa.int64()), pa.array(ids, pa.int64()),
             pa.array(scores.astype(np.int64), pa.int64())], ["query_id", "vec_id", "score"])


def _buckets(table: pa.Table | pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for start in range(0, table.num_rows, BUCKET):
        part = table.slice(start, BUCKET)
        yield part.column("vec_id").to_numpy(), _matrix(part.column("parts"), width), part.column("length").to_numpy()


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """A sorted batch cut where the group, the share of queries or the kind of row changes."""
    keys = np.stack([batch.column(c).cast(pa.int64()).to_numpy() for c in ("group", "share", "asks")])
    cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        if last > first:
            yield (int(keys[0, first]), int(keys[1, first])), bool(keys[2, first]), batch.slice(first, last - first)


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best vectors other than itself.

    Both inputs come from :func:`whole_vectors`. Ties go to the smaller
    ``vec_id``. Repeated rows are vectors of their own, except that no row
    with the query's id is its match. Vectors of different sizes are compared
    as if the shorter one ended in zeros. Products are exact below 2**53.
    """
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("parts"))).first()
    asked, widest = queries.agg(F.count(F.lit(1)), F.max(F.size("parts"))).first()
    width, shares = max(width or 0, widest or 0), math.ceil(asked / QUERIES) or 1
    by_length = (vectors.repartitionByRange(max(tasks, math.ceil(count / GROUP)), F.col("length").desc(), "vec_id")
                 .sortWithinPartitions(F.col("length").desc(), "vec_id")
                 .withColumn("group", F.floor(F.monotonically_increasing_id() / GROUP)).checkpoint(eager=True))
    limits = by_length.groupBy("group").agg(F.max("length").alias("length")).toArrow()
    group, limit = limits["group"].to_numpy(), limits["length"].to_numpy()
    longest = vectors.orderBy(F.col("length").desc(), "vec_id").limit(BUCKET).toArrow()

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's first score and the groups that may hold better ones."""
        for batch in batches:
            own = Queries(batch.column("vec_id").to_numpy(), _matrix(batch.column("parts"), width), k)
            for bucket in _buckets(longest, width):
                own.search(*bucket)
            useful = [group[limit >= x] for x in own.shortest_useful()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("parts"), batch.column("length"), pa.array(own.floor),
                 pa.array(own.holder), pa.array(useful, pa.list_(pa.int64()))],
                ["vec_id", "parts", "length", "floor", "holder", "groups"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each group's vectors, which come first, with its queries."""
        current, held = None, []
        for batch in batches:
            for key, asks, rows in _runs(batch):
                if key != current:
                    current, held = key, []
                if not asks:
                    held.extend(_buckets(rows, width))
                    continue
                own = Queries(rows.column("vec_id").to_numpy(), _matrix(rows.column("parts"), width), k)
                own.floor, own.holder = rows.column("floor").to_numpy().copy(), rows.column("holder").to_numpy().copy()
                for bucket in held:
                    own.search(*bucket)
                yield own.found()

    aimed = queries.select("vec_id", "parts", "length").mapInArrow(
        aim, "vec_id long, parts array<double>, length double, floor double, holder long, groups array<long>")
    asking = aimed.select("vec_id", "parts", "length", "floor", "holder", F.explode("groups").alias("group"),
                          F.pmod(F.xxhash64("vec_id"), F.lit(shares)).alias("share"), F.lit(1).alias("asks"))
    held = by_length.select("vec_id", "parts", "length", F.lit(0.0).alias("floor"), F.lit(0).cast("long").alias("holder"),
                            "group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"),
                            F.lit(0).alias("asks"))
    found = (held.unionByName(asking).repartition(max(tasks, len(group) * shares), "group", "share")
             .sortWithinPartitions("group", "share", "asks", F.col("length").desc(), "vec_id").mapInArrow(search, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = whole_vectors(read(spark, tables_dir, "embeddings"))
    return largest_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
