"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment variants.

Two 64-bit fingerprints that differ in ``d`` bits, cut into ``d // 2 + 1``
segments, have at least one segment that differs in one bit at most. Every
fingerprint is therefore indexed under each of its segments with each single
bit blanked out; fingerprints that can link always meet under one such key.
Equal fingerprints are one entry, so copies add nothing. Within a key, true
distances are checked and every linked cluster is reported as a star around
its smallest fingerprint, never as pairs; stars from all keys are then joined
into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm import words
from tallyboard.llm.tables import free_name, read
from tallyboard.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

ONES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per group of ``counts[i]`` hashes, the bits set in more than half of them.

    Eight bit positions are summed at once, one in each byte of a 64-bit
    number, over runs of at most 255 hashes so that no byte overflows.
    """
    result = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return result
    begins = np.cumsum(counts) - counts
    runs = -(-counts[full] // 255)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    cuts = np.repeat(begins[full], runs) + 255 * within
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & ONES, cuts)
        sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        wins = (2 * sums > counts[full][:, None]).astype(np.uint8)
        result[full] |= np.ascontiguousarray(wins).view(np.uint64).ravel() << np.uint64(bit)
    return result


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text over its word shingles, A-Z lower-cased; 0 without words."""
    found = [np.zeros(0, np.uint64)]
    for slab in words.slabs(texts, lower=True):
        data, lengths = words.joined_words(slab, np.ones(len(slab.starts), dtype=bool))
        size = slab.ends - slab.starts
        per_text = np.bincount(slab.texts, minlength=slab.count)
        # Where words lie in the joined text: one space between words, none between texts.
        begin = np.cumsum(size + 1) - size - 1
        begin -= slab.texts - np.cumsum(per_text == 0)[slab.texts] if len(begin) else 0
        end = begin + size
        last_of_text = np.cumsum(per_text)[slab.texts]
        index = np.arange(len(begin))
        first_of_text = last_of_text - per_text[slab.texts]
        opens = (index + shingle_words <= last_of_text) | (index == first_of_text)
        closes = np.minimum(index + shingle_words, last_of_text)[opens] - 1
        whole, digest = data.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(whole[a:b], HASH_SEED) for a, b in
                              zip(begin[opens].tolist(), end[closes].tolist(), strict=True)),
                             dtype=np.uint64, count=len(closes))
        found.append(_majority(hashes, np.bincount(slab.texts[opens], minlength=slab.count)))
    return np.concatenate(found)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) of every row; NULL texts count as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = fingerprints(batch.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(compute, "doc_id long, fingerprint long")


def _signed(bits: int) -> int:
    """The 64-bit number with these bits, as Spark's signed long."""
    return bits - (1 << 64) if bits >> 63 else bits


def _clusters(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For sorted distinct fingerprints, the first member of each one's cluster of linked ones."""
    root = np.arange(len(points))
    rest = np.arange(len(points))
    while len(rest):
        seed, rest = rest[0], rest[1:]
        reached = [seed]
        while reached and len(rest):
            near = np.bitwise_count(points[rest] ^ points[reached.pop()]) <= max_bits
            joined = rest[near]
            root[joined] = seed
            reached.extend(joined.tolist())
            rest = rest[~near]
    return root


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Stars ``(member, centre)`` that connect all fingerprints differing in ``max_bits`` or fewer bits."""
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    keys = [F.col("fingerprint").bitwiseAND(F.lit(_signed(((1 << high) - (1 << low)) & ~(1 << bit))))
            for low, high in zip(edges, edges[1:], strict=False) for bit in range(low, high)]
    variants = F.posexplode(F.array(*keys)).alias("variant", "bits")
    indexed = (prints.select("fingerprint").distinct().select("fingerprint", variants)
               .repartition("variant", "bits"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column("variant").to_numpy(), b.column("bits").to_numpy(),
                 b.column("fingerprint").to_numpy().view(np.uint64)) for b in batches]
        if not rows:
            return
        variant, bits, points = (np.concatenate(x) for x in zip(*rows, strict=True))
        order = np.lexsort((points, bits, variant))
        variant, bits, points = variant[order], bits[order], points[order]
        new = np.flatnonzero(np.concatenate([[True], (variant[1:] != variant[:-1]) | (bits[1:] != bits[:-1])]))
        size = np.diff(np.append(new, len(points)))
        pair = new[size == 2]
        pair = pair[np.bitwise_count(points[pair] ^ points[pair + 1]) <= max_bits]
        members, centres = [points[pair + 1]], [points[pair]]
        for start, n in zip(new[size > 2].tolist(), size[size > 2].tolist(), strict=True):
            group = points[start:start + n]
            root = _clusters(group, max_bits)
            linked = root != np.arange(n)
            members.append(group[linked])
            centres.append(group[root[linked]])
        stars = np.unique(np.stack([np.concatenate(members), np.concatenate(centres)], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(stars[:, 0].view(np.int64) if len(stars) else [], pa.int64()),
                                          pa.array(stars[:, 1].view(np.int64) if len(stars) else [], pa.int64())],
                                         ["member", "centre"])

    return indexed.mapInArrow(link, "member long, centre long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_bits`` or
    fewer bits; ``component_id`` is the smallest ``doc_id`` reachable over
    links. Texts without words have fingerprint 0. A component in which no
    row has a ``doc_id`` has a NULL ``component_id``.
    """
    prints = with_fingerprints(docs, shingle_words).checkpoint(eager=True)
    groups = connected_components(links(prints, max_bits))
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    group = F.coalesce("component", "fingerprint").alias("component")
    placed = (lowest.join(groups, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "lowest", group))
    named = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    per_print = placed.join(named, "component").select("fingerprint", "component_id")
    return prints.join(per_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` names their own group of near-duplicates.

    Rows without a ``doc_id`` stay. Rows sharing a ``doc_id`` are all kept if one is.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    extra = free_name("extra_id", docs)
    extras = (found.filter(F.col("doc_id") != F.col("component_id"))
              .select(F.col("doc_id").alias(extra)).distinct())
    return docs.join(extras, docs["doc_id"].cast("long") == F.col(extra), "left_anti")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
