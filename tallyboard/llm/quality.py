"""Text quality scores from document statistics.

Random Fourier features turn each document's statistics into a vector whose
inner products approximate a Gaussian kernel, so a linear fit on them is a
kernel fit. Partitions sum their share of the normal equations; the ridge
solution gives raw scores, which isotonic regression on documents that the
fit has not seen turns into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm import words
from tallyboard.llm.tables import read

FEATURES = 256
WIDTH = 4.0                     # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1.0
FOLDS, HELD_OUT_FOLD, CALIBRATION_FOLD = 4, 2, 3
BINS_PER_UNIT = 500
GOOD = 0.7

# Byte classes: other, lower case, upper case, digit, blank, sentence marks, further marks, line end
KINDS = np.zeros(256, np.int64)
for _kind, _members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                  b" \t\r\v\f", b".,;:?'\"-()", b"!#$%&*+/<=>@[\\]^_`{|}~", b"\n"), start=1):
    KINDS[list(_members)] = _kind
CLASSES = 8
LINE_END = KINDS[10]
STATISTICS = CLASSES + 7


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text: shares of byte classes, word lengths and repetition."""
    rows = [np.zeros((0, STATISTICS))]
    for slab in words.slabs(texts):
        n = slab.count
        hashes = slab.word_hashes()
        size = np.bincount(slab.texts, minlength=n)
        some = np.maximum(size, 1)
        length = slab.ends - slab.starts
        sizes = np.diff(slab.stops, prepend=-1)               # with the newline that joins the texts,
        kinds = np.bincount(np.repeat(np.arange(n), sizes) * CLASSES + KINDS[slab.data], minlength=n * CLASSES)
        kinds = kinds.reshape(n, CLASSES)
        kinds[:, LINE_END] -= 1                               # which belongs to none of them
        shares, lines = kinds / np.maximum(sizes - 1, 1)[:, None], kinds[:, LINE_END]
        same = np.zeros(len(hashes), dtype=bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (slab.texts[1:] == slab.texts[:-1])
        keyed = np.unique(np.stack([slab.texts.astype(np.uint64), hashes], axis=1).view("u8,u8").ravel())
        distinct = np.bincount(keyed["f0"].astype(np.int64), minlength=n)
        mean = np.bincount(slab.texts, weights=length, minlength=n) / some
        square = np.bincount(slab.texts, weights=length.astype(float) ** 2, minlength=n) / some
        marked = ~np.isin(KINDS[slab.data[slab.ends - 1]], (0, 1, 2, 3, 5))
        rows.append(np.column_stack([
            shares, np.log1p(size), np.minimum(mean, 50), np.minimum(np.sqrt(np.maximum(square - mean**2, 0)), 50),
            distinct / some, np.bincount(slab.texts, weights=same, minlength=n) / some,
            np.bincount(slab.texts, weights=marked, minlength=n) / some, np.minimum(lines / some, 1)]))
    return np.concatenate(rows)


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of every row; NULL texts count as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(rows), pa.list_(pa.float64()))],
                                             ["doc_id", "statistics"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(compute, "doc_id long, statistics array<double>")


@dataclass
class Model:
    """Raw scores by ridge regression on random features; probabilities by a rising curve."""

    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    probability: np.ndarray | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(11)
        directions = random.normal(size=(rows.shape[1], FEATURES)) / WIDTH
        phases = random.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((rows - self.mean) / self.deviation, -8, 8)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + phases), np.ones(len(rows))])

    def raw_scores(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.features(rows) @ self.weights, -1, 2)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(rows), 0.5)
        raw = self.raw_scores(rows)
        return np.clip(raw, 0, 1) if self.raw is None else np.interp(raw, self.raw, self.probability)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest never-falling sequence (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u, x, m = pools.pop()
            pools.append([(u * x + v * w) / (x + w), x + w, m + n])
    return np.concatenate([np.full(int(n), v) for v, _, n in pools])


def fit(known: DataFrame) -> Model:
    """Fit on ``known`` (``doc_id, statistics, label``); labels are 0 or 1.

    The calibration fold is kept from the ridge fit. Without labels every
    score is 0.5. Only sums of fixed size reach the driver.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    seen, unseen = known.filter(fold != CALIBRATION_FOLD), known.filter(fold == CALIBRATION_FOLD)
    spread = seen.agg(F.count(F.lit(1)), *(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop)
                                           for i in range(STATISTICS))).first()
    if not spread[0]:
        return Model(np.zeros(STATISTICS), np.ones(STATISTICS))
    mean, deviation = np.array(spread[1:], dtype=float).reshape(2, -1)
    model = Model(mean, np.where(deviation > 1e-9, deviation, 1))

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column("statistics")))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                          pa.array([r.tobytes() for r in total], pa.binary())], ["line", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x) for x in rows["sums"].to_pylist())
        return pa.table({"line": rows["line"].slice(0, 1), "sums": pa.array([total.tobytes()], pa.binary())})

    kind = "line int, sums binary"
    sums = seen.select("statistics", "label").mapInArrow(share, kind).groupBy("line").applyInArrow(add, kind)
    equations = np.stack([np.frombuffer(r["sums"]) for r in sorted(sums.collect(), key=lambda r: r["line"])])
    model.weights = np.linalg.solve(equations[:, :-1] + RIDGE * np.eye(FEATURES + 1), equations[:, -1])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.round(model.raw_scores(_matrix(batch.column("statistics"))) * BINS_PER_UNIT).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch.column("label").cast(pa.float64())], ["bin", "label"])

    curve = (unseen.select("statistics", "label").mapInArrow(score, "bin int, label double").groupBy("bin")
             .agg(F.avg("label").alias("share"), F.count(F.lit(1)).alias("n")).orderBy("bin").collect())
    if len(curve) > 1:
        model.raw = np.array([r["bin"] / BINS_PER_UNIT for r in curve])
        model.probability = rising(np.array([r["share"] for r in curve]), np.array([r["n"] for r in curve], dtype=float))
    return model


def apply(stats: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for rows of ``doc_id, statistics``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(_matrix(batch.column("statistics"))), pa.float64())],
                ["doc_id", "score"])

    return stats.select("doc_id", "statistics").mapInArrow(score, "doc_id long, score double")


def _held_out(doc_id):
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(True))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be of good quality, learned from three quarters of the labels."""
    stats = with_statistics(read(spark, tables_dir, "documents")).checkpoint(eager=True)
    labels = (read(spark, tables_dir, "labels").filter(F.col("quality").isin(0, 1) & ~_held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").cast("double").alias("label")))
    model = fit(stats.join(labels, "doc_id").checkpoint(eager=True))
    return apply(stats, model).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= GOOD).cast("int").alias("predicted"))
