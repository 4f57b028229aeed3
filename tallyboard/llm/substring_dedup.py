"""Substring deduplication by relative Lempel-Ziv parsing.

Documents are cut into blocks of consecutive ids. Every block is at once a
reference for the later ones and a text to be parsed:

1. A block publishes its seeds (every window of ``seed_words`` words), each
   with the place where it first occurs, dealt out by hash range.
2. Each range of the index answers every block with the first place of the
   seeds that an earlier block holds.
3. A block's documents are parsed greedily. A seed that an earlier document
   holds opens a factor, which grows for as long as the text and its source
   go on alike. At a factor's boundary, seeds that begin in its last words
   are looked at too: a repeat from another source that starts there follows
   as a factor of its own, from the boundary on.

The reference holds every seed at one place only, its first, so there is one
longest match from any position, and factors cover exactly the words of seeds
that occur in an earlier document. A passage repeated in very many documents
costs one index entry per block, not per document. Seeds are compared by
64-bit hashes: two different windows meet with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm import words
from tallyboard.llm.tables import read

BLOCK_BYTES = 8 << 20

FACTORS = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64()), ("source", pa.int64())])
PARSED = ("doc_id long, n_words long, n_removed long, kept_text string, "
          "factors array<struct<first_word:long,n_words:long,source:long>>")


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their lowest bytes first, then their second ones and so on: high zeros compress well."""
    return numbers.astype("<i8" if numbers.dtype.kind == "i" else "<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _in_order(block: pa.Table) -> pa.Table:
    """One order for equal ids as well, as places in a block are counted twice."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _seeds(slabs: Iterable[words.Slab], width: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Seed hashes of a block in text order, their places in the block, and each slab's first words of seeds."""
    hashes, places, starts, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [], 0
    for slab in slabs:
        found, at = slab.window_hashes(width)
        hashes.append(found)
        places.append(at + before)
        starts.append(at)
        before += len(slab.starts)
    return np.concatenate(hashes), np.concatenate(places), starts


def _range_ends(sorted_hashes: np.ndarray, ranges: int) -> np.ndarray:
    limits = [(i << 64) // ranges for i in range(1, ranges)]
    return np.searchsorted(sorted_hashes, np.array(limits, dtype=np.uint64)) if limits else np.zeros(0, int)


def block_starts(docs: DataFrame, block_bytes: int) -> np.ndarray:
    """The smallest ``doc_id`` of each block: blocks hold ``block_bytes`` of text, or one id if that has more."""
    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = 0, -1
        for batch in batches:
            reached = total + np.cumsum(batch.column("size").to_numpy())
            blocks = np.concatenate([[block], reached // block_bytes])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").filter(pa.array(blocks[1:] != blocks[:-1]))], ["doc_id"])
            total, block = (reached[-1], blocks[-1]) if len(reached) else (total, block)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    found = (sizes.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(starts, "doc_id long").toArrow())
    return np.unique(found["doc_id"].to_numpy())


def parse(docs: DataFrame, seed_words: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Factor every document against all documents with a smaller ``doc_id``.

    Returns ``doc_id, n_words, n_removed, kept_text, factors``: ``kept_text``
    holds the words outside all factors, joined by one space, and ``factors``
    the removed spans as word positions. A factor's ``source`` is the place of
    its first word in the whole corpus: factors with equal sources repeat the
    same passage. NULL texts count as empty. Rows without a ``doc_id`` come
    after all others, and rows with equal ids do not count as earlier than one
    another. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bounds = block_starts(docs, block_bytes)
    parts = len(bounds) + 1

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        at = np.searchsorted(bounds, ids.where(known, 0).astype("int64"), side="right")
        return pd.Series(np.where(known, at, len(bounds) + 1))

    blocks = docs.withColumn("block", block_of("doc_id")).repartition(parts, "block")

    def publish(table: pa.Table) -> pa.Table:
        table = _in_order(table)
        hashes, places, _ = _seeds(words.slabs(table["text"]), seed_words)
        seeds, first = np.unique(hashes, return_index=True)
        ends = _range_ends(seeds, parts)
        cells = [(i, x, at) for i, (x, at) in enumerate(zip(np.split(seeds, ends), np.split(places[first], ends), strict=True))
                 if len(x)]
        return pa.table({"range": pa.array([i for i, _, _ in cells], pa.int32()),
                         "block": pa.array([table["block"][0].as_py()] * len(cells), pa.int32()),
                         "seeds": pa.array([_packed(np.diff(x, prepend=np.uint64(0))) for _, x, _ in cells], pa.binary()),
                         "places": pa.array([_packed(at) for _, _, at in cells], pa.binary())})

    def answer(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("block", "ascending")])
        lists = [np.cumsum(_unpacked(x.as_py(), "<u8"), dtype=np.uint64) for x in cells["seeds"]]
        sizes = [len(x) for x in lists]
        owner = np.repeat(cells["block"].to_numpy().astype(np.int64), sizes)
        _, first, which = np.unique(np.concatenate(lists), return_index=True, return_inverse=True)
        source = (owner << 32 | np.concatenate([_unpacked(x.as_py(), "<i8") for x in cells["places"]]))[first][which]
        known, cuts = owner > source >> 32, np.cumsum(sizes)[:-1]
        parted = list(zip(np.split(known, cuts), np.split(source, cuts), strict=True))
        return pa.table({"range": cells["range"], "block": cells["block"],
                         "known": pa.array([np.packbits(x).tobytes() for x, _ in parted], pa.binary()),
                         "sources": pa.array([_packed(at[x]) for x, at in parted], pa.binary())})

    def factor(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _in_order(table)
        slabs = list(words.slabs(table["text"]))
        hashes, places, at = _seeds(slabs, seed_words)
        seeds, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        earlier = np.full(len(seeds), -1)
        ends = [0, *_range_ends(seeds, parts), len(seeds)]
        for i, bits, sources in zip(*(answers[c].to_pylist() for c in ("range", "known", "sources")), strict=True):
            known = np.unpackbits(np.frombuffer(bits, np.uint8), count=ends[i + 1] - ends[i]).astype(bool)
            earlier[ends[i]:ends[i + 1]][known] = _unpacked(sources, "<i8")
        ids = pd.factorize(table["doc_id"].to_pandas(), use_na_sentinel=False)[0]
        row = np.concatenate([np.zeros(0, int), *(s.texts[a] + s.first for s, a in zip(slabs, at, strict=True))])
        own = np.where(ids[row] > ids[row[first]][which],
                       table["block"][0].as_py() << 32 | places[first][which], -1) if len(row) else row
        source = np.where(earlier[which] >= 0, earlier[which], own)
        return _parsed(table["doc_id"], slabs, at, np.split(source, np.cumsum([len(a) for a in at])[:-1]), seed_words)

    cells = blocks.groupBy("block").applyInArrow(publish, "range int, block int, seeds binary, places binary")
    answers = cells.groupBy("range").applyInArrow(answer, "range int, block int, known binary, sources binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(factor, PARSED)


def _factors(at: np.ndarray, source: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and source of each factor, from the seeds at words ``at`` and their sources (-1: none)."""
    at, source = at[source >= 0], source[source >= 0]
    opens = np.ones(len(at), dtype=bool)
    opens[1:] = (np.diff(at) != 1) | (np.diff(source) != 1)
    closes = np.append(opens[1:], True)[:len(at)]
    first, end, source = at[opens], at[closes] + width, source[opens]
    start = np.maximum(first, np.concatenate([[0], end[:-1]])[:len(first)])      # from the last factor's boundary on
    return start, end, source + start - first


def _parsed(ids: pa.ChunkedArray, slabs: list[words.Slab], at: list[np.ndarray], sources: list[np.ndarray],
            width: int) -> pa.Table:
    """Every text of a block without its factors."""
    pieces, lengths, totals, removed, factors = [], [], [], [], []
    for slab, seeds, source in zip(slabs, at, sources, strict=True):
        start, end, source = _factors(seeds, source, width)
        change = np.zeros(len(slab.starts) + 1, dtype=np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
        covered = np.cumsum(change[:-1]) > 0
        data, length = words.joined_words(slab, ~covered)
        pieces.append(data)
        lengths.append(length)
        totals.append(np.bincount(slab.texts, minlength=slab.count))
        removed.append(np.bincount(slab.texts[covered], minlength=slab.count))
        owner, origin = slab.texts[start], np.searchsorted(slab.texts, np.arange(slab.count))
        factors.append(pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owner, np.arange(slab.count + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - origin[owner], end - start, source)],
                                       fields=list(FACTORS))))
    return pa.table({
        "doc_id": ids,
        "n_words": pa.array(np.concatenate(totals), pa.int64()),
        "n_removed": pa.array(np.concatenate(removed), pa.int64()),
        "kept_text": words.string_array(pieces, lengths).cast(pa.string()),
        "factors": pa.chunked_array(factors, pa.list_(FACTORS)).combine_chunks()})


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, with a digest of what stays."""
    parsed = parse(read(spark, tables_dir, "documents"))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"),
                         F.size("factors").alias("n_factors"))
