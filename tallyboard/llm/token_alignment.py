"""Alignment of two tokenizers: which of their tokens end at the same byte of a text.

Both token lists of a text are ascending lists of end positions, merged with one
pointer each. All texts of a batch are merged in lockstep: one array holds every
text's pointers, and one step moves all of them past whichever token ends first.
Where two tokens end together, the step emits a link and a cut. Finished texts
are taken out of the array. A long text takes part as several stretches, which
can be merged apart, because tokens that end together lie in the same stretch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.bpe import WORDS, Codec, vocabulary_path
from tallyboard.llm.tables import read
from tallyboard.llm.token_counts import BLANK, MODEL_FILE, slices
from tallyboard.session import run_folder

STRETCH = 4096                  # bytes that one pair of pointers works through
SLAB_CHARS = 1 << 20
ALIGNED = "doc_id long, n_a long, n_b long, n_links long, links binary, groups string"


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray,
                stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions, in the two ascending lists, of all ends that both hold between each start and stop."""
    a, last_a = (np.searchsorted(ends_a, x, side="right") for x in (starts, stops))
    b, last_b = (np.searchsorted(ends_b, x, side="right") for x in (starts, stops))
    state = np.stack([a, b, last_a, last_b])
    found = [np.zeros((2, 0), np.int64)]
    while True:
        going = (state[0] < state[2]) & (state[1] < state[3])
        if not going.all():
            state = state[:, going]
        if not state.shape[1]:
            break
        end_a, end_b = ends_a[state[0]], ends_b[state[1]]
        found.append(state[:2, end_a == end_b])
        state[0] += end_a <= end_b
        state[1] += end_b <= end_a
    links = np.concatenate(found, axis=1)
    return tuple(links[:, np.argsort(links[0])])


def _decimals(count: int) -> np.ndarray:
    """The decimal digits of 0, 1, ... as rows of bytes, filled up with zero bytes."""
    return np.array([str(i) for i in range(count)], "S").view(np.uint8).reshape(count, -1)


def _pack(kind: pa.DataType, data: bytes | np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class Aligner:
    """Encodes texts with a byte-level vocabulary (A) and a piece vocabulary (B), and aligns the tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        source = self.patient = Codec(vocabulary)
        ranks = {string: i for i, string in enumerate(source.strings) if string and string.decode("latin-1") not in source.added}
        source.marks = None                      # names of special tokens are plain text here
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.vocab_size())]
        self.pieces = [bytes([int(p[1:-1], 16)]) if byte else p.replace(BLANK, " ").encode() for p, byte in pieces]
        self.sizes = tuple(np.array([len(s) for s in strings]) for strings in (source.strings, self.pieces))
        self.digits = _decimals(max(map(len, self.sizes)))

    def encode_a(self, text: str) -> np.ndarray:
        """Token ids of one text on side A."""
        try:
            return self.a.encode_to_numpy(text)
        except ValueError:                       # the library gives up on blanks by the million
            return np.frombuffer(self.patient.encode(text), "<u4")

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The token ids of each text on both sides, or none where B doesn't spell the text (A always does)."""
        found = [], []
        for text, ids in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            whole = " " + text
            spelt = text and b"".join(map(self.pieces.__getitem__, ids)) == whole.encode()
            found[0].append(self.encode_a(whole) if spelt else np.zeros(0, np.uint32))
            found[1].append(np.array(ids if spelt else [], np.uint32))
        return found

    def align(self, texts: list[str]) -> list[pa.Array]:
        """``n_a, n_b, n_links, links, groups`` of each text."""
        encoded = self.encode(texts)
        counts = [np.array([len(ids) for ids in side]) for side in encoded]
        a, b = (np.concatenate(side).astype(np.int64) for side in encoded)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # The texts lie end to end, so their borders are the ends of their last tokens.
        borders = np.concatenate([[0], ends_a])[np.concatenate([[0], np.cumsum(counts[0])])]
        stretches = -(-np.diff(borders) // STRETCH)
        number = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        starts = np.repeat(borders[:-1], stretches) + number * STRETCH
        link_a, link_b = common_ends(ends_a, ends_b, starts, np.minimum(starts + STRETCH, np.repeat(borders[1:], stretches)))
        cuts = np.searchsorted(ends_a[link_a], borders, side="right")         # links up to each border

        # A group is written as its A tokens, then its B tokens: each token moves back by those of the other side before it.
        group_a = np.searchsorted(link_a, np.arange(len(a)))
        group_b = np.searchsorted(link_b, np.arange(len(b)))
        written = np.zeros((len(a) + len(b), self.digits.shape[1] + 1), np.uint8)
        last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        last_a[link_a], last_b[link_b] = True, True
        place_b = np.arange(len(b)) + link_a[group_b] + 1
        written[np.arange(len(a)) + np.concatenate([[-1], link_b])[group_a] + 1] = np.column_stack(
            [self.digits[a], np.where(last_a, ord("|"), ord(","))])
        written[place_b] = np.column_stack([self.digits[b], np.where(last_b, ord(";"), ord(","))])
        tokens = counts[0] + counts[1]
        written[np.cumsum(tokens)[tokens > 0] - 1, -1] = 0                    # nothing follows a text's last group
        used = np.concatenate([[0], np.cumsum((written > 0).sum(axis=1))])[np.concatenate([[0], np.cumsum(tokens)])]
        pairs = np.column_stack([a[link_a], b[link_b]]).astype("<u4")
        return [pa.array(counts[0]), pa.array(counts[1]), pa.array(np.diff(cuts)),
                _pack(pa.binary(), pairs, 8 * np.diff(cuts)), _pack(pa.string(), written[written > 0], np.diff(used))]


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def align(docs: DataFrame, vocabulary_path: str, model_path: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_links, links, groups`` of every row.

    A encodes the text behind a blank with a byte-level vocabulary in JSON, B the
    text with a ``sentencepiece`` model, which adds that blank itself; both files
    are read by the calling process. Names of special tokens are plain text.
    ``links`` packs the ids of each A and B token that end at the same byte, as
    pairs of little-endian unsigned 32-bit numbers. Every link closes a group:
    ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``. Texts that are NULL or empty,
    or that one side can't spell, have no tokens.
    """
    vocabulary, model = Path(vocabulary_path).read_text(encoding="utf-8"), Path(model_path).read_bytes()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabulary, model)
        for batch in batches:
            done = 0
            for part in slices(batch.column("text"), SLAB_CHARS):
                if part:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(done, len(part)), *aligner.align(part)],
                        ["doc_id", "n_a", "n_b", "n_links", "links", "groups"])
                done += len(part)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(compute, ALIGNED)


def _pairs(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch as numbers ``a << 32 | b``, and where each row's begin and end."""
    packed = links.to_pylist()
    ids = np.frombuffer(b"".join(packed), "<u4").reshape(-1, 2).astype(np.int64)
    return ids[:, 0] << 32 | ids[:, 1], np.cumsum([0, *(len(x) // 8 for x in packed)])


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n``: how often each pair of ids (``a << 32 | b``) is linked in all rows.

    Of two tokens that end together, the shorter is the end of the longer. So
    there are at most as many pairs as the two vocabularies have bytes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_pairs(batch.column("links"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds each row's ``n_best``, its links that no other A token outdoes for their B token, and
    ``count_sum``, the sum of its links' counts. ``counts`` (:func:`link_counts`) is sent to all executors."""
    table = counts.orderBy("pair").toArrow()
    pairs, n = (table[c].to_numpy().astype(np.int64) for c in ("pair", "n"))
    _, side_b = np.unique(pairs & 0xFFFFFFFF, return_inverse=True)
    highest = np.zeros(len(pairs), np.int64)
    np.maximum.at(highest, side_b, n)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, n, n == highest[side_b]))
    kept = aligned.select("doc_id", "n_a", "n_b", "n_links", "groups", "links")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            own, borders = _pairs(batch.column("links"))
            at = np.searchsorted(pairs, own)
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[borders]) for x in (best, n)]
            rows = batch.drop_columns(["links"])
            yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, sums)], [*rows.schema.names, "n_best", "count_sum"])

    return kept.mapInArrow(look_up, "doc_id long, n_a long, n_b long, n_links long, groups string, n_best long, count_sum long")


def tokenizer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two common vocabularies match in every document, to move token labels from one to the other."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups")
    aligned = align(read(spark, tables_dir, "documents"), vocabulary_path(), model).withColumn("groups", digest)
    folder = run_folder(spark, "alignment")
    aligned.write.parquet(folder)
    stored = spark.read.schema(ALIGNED).parquet(folder)
    return with_link_counts(stored, link_counts(stored)).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))
