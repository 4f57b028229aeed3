"""Language identification with hyperdimensional profiles.

Every letter has a random vector of ones and minus ones. Three letters in a
row are bound into one vector by shifting each by its place and multiplying;
a text is the sum of these vectors. A language's prototype is the sum over
its training documents, each with the same weight, and a document gets the
language whose prototype has the largest cosine with its own vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.tables import read
from tallyboard.llm.token_counts import slices

DIMENSIONS = 1024
UNDETERMINED = "und"
LOWEST_SCORE = 0.1              # three times what unrelated vectors reach by chance
ENOUGH_TRIPLES = 100            # in shorter texts, even a known language can score lower
HELD_OUT_FOLD, FOLDS = 0, 5

GAP = 0                         # stands for everything between words
LETTERS = 1 << 12               # letter numbers; rare letters of large alphabets may share one
CHUNK_CHARS = 1 << 20
TRIPLES_AT_ONCE = 1 << 16       # vectors of letter triples held together, which texts in large alphabets have many of


@lru_cache(maxsize=1)
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Each character's letter number (lower and upper case alike), and each letter's random vector."""
    numbers = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            numbers[point] = 1 + ord(char.lower()[0]) % (LETTERS - 1)
    vectors = np.random.default_rng(7).integers(0, 2, (LETTERS, DIMENSIONS), np.int8) * 2 - 1
    return numbers, vectors


@lru_cache(maxsize=100_000)
def _bound(code: int) -> np.ndarray:
    """The vector of three letters in a row."""
    vectors = _alphabet()[1]
    first, second, third = code // LETTERS**2, code // LETTERS % LETTERS, code % LETTERS
    return np.roll(vectors[first], 2) * np.roll(vectors[second], 1) * vectors[third]


def _profiles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's vector, scaled to length 1 (0 without letters), and its number of letter triples."""
    result = np.zeros((len(texts), DIMENSIONS), np.float32)
    chars = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    letters = _alphabet()[0][chars]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    kept = np.ones(len(letters), dtype=bool)         # one gap between words
    kept[1:] = (letters[1:] != GAP) | (letters[:-1] != GAP)
    letters, owner = letters[kept], owner[kept]
    if not len(letters):
        return result, np.zeros(len(texts), dtype=np.int64)
    padded = np.concatenate([[GAP], letters, [GAP]])
    codes = (padded[:-2] * LETTERS + padded[1:-1]) * LETTERS + padded[2:]
    inside = letters != GAP
    codes, owner = codes[inside], owner[inside]
    distinct, which = np.unique(codes, return_inverse=True)
    pairs, counts = np.unique(owner * len(distinct) + which, return_counts=True)
    text, gram = np.divmod(pairs, max(len(distinct), 1))
    for first in range(0, len(distinct), TRIPLES_AT_ONCE):
        vectors = np.stack([_bound(c) for c in distinct[first:first + TRIPLES_AT_ONCE].tolist()])
        here = (gram >= first) & (gram < first + TRIPLES_AT_ONCE)
        row, at, count = text[here], gram[here] - first, counts[here].astype(np.float32)
        edges = np.searchsorted(row, np.arange(len(texts) + 1))
        for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
            if a < b:
                result[i] += count[a:b] @ vectors[at[a:b]].astype(np.float32)
    length = np.linalg.norm(result, axis=1, keepdims=True)
    return result / np.where(length, length, 1), np.bincount(owner, minlength=len(texts))


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for part in slices(texts, CHUNK_CHARS):
        yield _profiles(part)


def learn(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit-length prototype for each language in ``labelled`` (columns ``text`` and ``lang``).

    Rows without a language are left out. What reaches the driver is one
    vector a language, however many documents there are.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, done = np.array(batch.column("lang").to_pylist(), dtype=object), 0
            for vectors, _ in _chunks(batch.column("text")):
                own, done = langs[done:done + len(vectors)], done + len(vectors)
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + vectors[own == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))],
            ["lang", "total"])

    partial = (labelled.select("text", "lang").filter(F.col("lang").isNotNull())
               .mapInArrow(bundle, "lang string, total array<double>"))
    totals = (partial.select("lang", F.posexplode("total").alias("place", "value"))
              .groupBy("lang", "place").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("total")))
    found = {r["lang"]: np.array([x["value"] for x in r["total"]]) for r in totals.collect()}
    return {lang: x / np.linalg.norm(x) for lang, x in sorted(found.items()) if x.any()}


class Judge:
    """Compares texts with language prototypes."""

    def __init__(self, prototypes: dict[str, np.ndarray]):
        self.names = np.array([*prototypes, UNDETERMINED], dtype=object)
        self.matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS)]).astype(np.float32)

    def judge(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and number of letter triples of each text."""
        langs, scores, sizes = [], [np.zeros(0)], [np.zeros(0, np.int64)]
        for vectors, triples in _chunks(texts):
            cosines = np.clip(vectors @ self.matrix.T, 0, 1).astype(float)
            cosines[:, -1] = np.where((triples > 0) & (len(self.names) > 1), -1, 2)
            best = cosines.argmax(axis=1)
            langs.extend(self.names[best])
            scores.append(np.where(best < len(self.names) - 1, cosines[np.arange(len(best)), best], 0))
            sizes.append(triples)
        return langs, np.concatenate(scores), np.concatenate(sizes)


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score``: each row's closest language and the cosine with its prototype.

    Texts that are NULL or hold no letter get ``und`` with score 0, as all
    texts do without prototypes. Negative cosines count as 0. Of languages
    that are equally close, the first by name is taken.
    """
    judge = Judge(prototypes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, _ = judge.judge(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(compare, "doc_id long, lang_pred string, score double")


def held_out(doc_id):
    """Whether a document belongs to the fold that is never learned from; without an id it does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(True))


def in_known_language(docs: DataFrame, lowest_score: float = LOWEST_SCORE) -> DataFrame:
    """The rows of ``docs`` that read like one of its languages.

    Texts without letters go, and so do those whose best cosine is below
    ``lowest_score`` if they have enough letter triples to judge by. Without
    any labelled document there is nothing to compare with, and all texts with
    letters stay. Rows keep all their columns.
    """
    prototypes = learn(docs.filter(~held_out(F.col("doc_id"))))
    judge = Judge(prototypes)
    enough = ENOUGH_TRIPLES if prototypes else math.inf
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, scores, triples = judge.judge(batch.column(at))
            yield batch.filter(pa.array((triples > 0) & ((triples < enough) | (scores >= lowest_score))))

    return docs.mapInArrow(keep, docs.schema)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the labelled documents."""
    docs = read(spark, tables_dir, "documents")
    found = identify(docs, learn(docs.filter(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
