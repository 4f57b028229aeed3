"""Byte-pair encoding and decoding.

A word starts as a doubly linked list of byte symbols. A priority queue holds
the rank of every adjacent pair that can merge; the best pair is merged, its
neighbours are linked to the new symbol and their new pairs queued. Entries
whose symbols have changed since are skipped when they surface. Decoding
concatenates the vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.tables import free_name, read
from tallyboard.llm.token_counts import slices

VOCABULARY_FILE = "byte_bpe_50k.json"

# How byte-level vocabularies cut text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SHIFT = 20                      # symbol ids stay below 2**20,
PLACE = 40                      # positions in a word below 2**40
CACHED_WORDS = 600_000
CACHED_LENGTH = 64


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec(dict):
    """Encoder and decoder of one vocabulary; as a mapping, the packed ids of every word met so far."""

    def __init__(self, vocabulary: str):
        super().__init__()
        source = json.loads(vocabulary)
        ids, letters = source["model"]["vocab"], _byte_letters()
        self.strings = [b""] * (max([*ids.values(), *(t["id"] for t in source["added_tokens"])]) + 1)
        for token, at in ids.items():
            if all(c in letters for c in token):
                self.strings[at] = bytes(letters[c] for c in token)
        self.added = {t["content"]: np.uint32(t["id"]).tobytes() for t in source["added_tokens"]}
        for t in source["added_tokens"]:
            self.strings[t["id"]] = t["content"].encode()
        self.bytes = [ids[c] for c in sorted(letters, key=letters.get)]
        self.merges = {}
        for rank, pair in enumerate(source["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[left] << SHIFT | ids[right]] = rank << SHIFT | ids[left + right]
        self.words = regex.compile(WORDS)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        merges, symbols = self.merges, [self.bytes[b] for b in word]
        size = len(symbols)
        queue = []
        for i in range(size - 1):
            found = merges.get(symbols[i] << SHIFT | symbols[i + 1])
            if found is not None:
                queue.append((found >> SHIFT) << PLACE | i)
        if not queue:
            return symbols
        heapq.heapify(queue)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        symbol, place = (1 << SHIFT) - 1, (1 << PLACE) - 1
        pop, push = heapq.heappop, heapq.heappush
        while queue:
            entry = pop(queue)
            i = entry & place
            left = symbols[i]
            j = after[i]
            if left < 0 or j >= size:
                continue
            found = merges.get(left << SHIFT | symbols[j])
            if found is None or found >> SHIFT != entry >> PLACE:
                continue                             # stale: one of the two symbols has changed
            symbols[i], symbols[j] = found & symbol, -1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                found = merges.get(symbols[i] << SHIFT | symbols[k])
                if found is not None:
                    push(queue, (found >> SHIFT) << PLACE | i)
            h = before[i]
            if h >= 0:
                found = merges.get(symbols[h] << SHIFT | symbols[i])
                if found is not None:
                    push(queue, (found >> SHIFT) << PLACE | h)
        return [s for s in symbols if s >= 0]

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.merge(word.encode()), np.uint32).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit numbers."""
        if self.marks is None or not any(mark in text for mark in self.added):
            return b"".join(map(self.__getitem__, self.words.findall(text)))
        return b"".join(self.added[part] if part in self.added else
                        b"".join(map(self.__getitem__, self.words.findall(part)))
                        for part in self.marks.split(text))

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that form no character become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def encode(docs: DataFrame, vocabulary_path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep``, and every text's ``n_tokens, token_ids, decoded_text``.

    ``token_ids`` holds little-endian unsigned 32-bit ids; ``decoded_text`` is
    decoded from them. NULL texts count as empty. ``vocabulary_path`` is a
    byte-level vocabulary in JSON that the calling process can read.
    """
    vocabulary = Path(vocabulary_path).read_text(encoding="utf-8")
    text = free_name("text_to_encode", docs)
    kept = docs.select("doc_id", *keep, F.col("text").cast("string").alias(text))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != text)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            done = 0
            for part in slices(batch.column(text)):
                ids = [codec.encode(t) for t in part]
                own = batch.slice(done, len(part)).drop_columns([text])
                done += len(part)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([codec.decode(x) for x in ids], pa.string())],
                    [*own.schema.names, "n_tokens", "token_ids", "decoded_text"])

    return kept.mapInArrow(compute, fields + ", n_tokens long, token_ids binary, decoded_text string")


def vocabulary_path() -> str:
    """The default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    encoded = encode(read(spark, tables_dir, "documents"), vocabulary_path())
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded_text", 256).alias("decoded_sha256"))
