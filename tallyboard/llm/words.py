"""Words of many texts at once, as numpy arrays over one UTF-8 buffer.

A word is a maximal run of bytes other than space and the control characters
9 to 13. Texts are handled in slabs of a few megabytes, so memory stays
bounded for any number of texts; a text longer than a slab forms its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

WORDS_AT_ONCE = 1 << 16         # words that are hashed as single objects together

STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def _inverse(odd: np.uint64) -> np.uint64:
    """The number whose product with ``odd`` is 1 modulo 2**64."""
    return np.uint64(pow(int(odd), -1, 2**64))


class _Powers:
    """Powers of an odd number and of its inverse, extended on demand."""

    def __init__(self, base: np.uint64):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLAB_BYTES + 4096)
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x)]))
                for x in (self.base, _inverse(self.base)))
        return self.up[:n], self.down[:n]


_WORDS = _Powers(STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Slab:
    """Texts ``first`` to ``last`` (exclusive) of an array, joined by newlines."""

    first: int
    last: int
    data: np.ndarray      # bytes
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    texts: np.ndarray     # text of each word, counted from ``first``
    stops: np.ndarray     # byte after each text, where the newline stands

    @property
    def count(self) -> int:
        return self.last - self.first

    def word_hashes(self) -> np.ndarray:
        """SipHash of each word: no two words are known to share one, made-up words included."""
        hashes = np.zeros(len(self.starts), np.uint64)
        for first in range(0, len(hashes), WORDS_AT_ONCE):
            last = min(first + WORDS_AT_ONCE, len(hashes))
            found = np.empty(last - first, dtype=object)
            # Without an argument, split cuts bytes at the same six characters as SPACE.
            found[:] = self.data[self.starts[first]:self.ends[last - 1]].tobytes().split()
            hashes[first:last] = pd.util.hash_array(found, categorize=False)
        return hashes

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``width`` words inside one text, and its first word's index."""
        n = len(self.starts)
        if n < width:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        up, down = _WORDS.upto(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.word_hashes() * up[:-1], out=total[1:])
        inside = np.flatnonzero(self.texts[width - 1:] == self.texts[: n - width + 1])
        return mix((total[width:] - total[:-width]) * down[: n - width + 1])[inside], inside


def slabs(texts: pa.Array, lower: bool = False) -> Iterator[Slab]:
    """Cut an array of texts (NULL: empty) into slabs; ``lower`` folds A-Z to a-z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    reach = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        done = reach[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(reach, done + SLAB_BYTES, side="right")))
        joined = "\n".join(texts.slice(first, last - first).to_pylist()) + "\n"
        data = np.frombuffer(joined.encode(), dtype=np.uint8)
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        blank = np.ones(len(data) + 1, dtype=bool)
        blank[1:] = SPACE[data]
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        yield Slab(first, last, data, starts, ends,
                   np.searchsorted(reach[first:last] - done, starts, side="right"), reach[first:last] - done - 1)
        first = last


def joined_words(slab: Slab, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's kept words joined by one space: the bytes, and each text's length in bytes."""
    starts, ends, texts = slab.starts[keep], slab.ends[keep], slab.texts[keep]
    stop = ends + 1                                    # a word and the blank after it,
    closing = np.ones(len(texts), dtype=bool)
    closing[:-1] = texts[1:] != texts[:-1]
    stop[closing] -= 1                                 # but none after a text's last word
    change = np.zeros(len(slab.data) + 1, dtype=np.int8)
    change[starts] += 1
    change[stop] -= 1
    taken = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data = np.where(SPACE[slab.data], np.uint8(32), slab.data)[taken]
    lengths = np.bincount(texts, weights=stop - starts, minlength=slab.count).astype(np.int64)
    return data, lengths


def string_array(pieces: list[np.ndarray], lengths: list[np.ndarray]) -> pa.Array:
    """Texts from their bytes and lengths."""
    size = np.concatenate([np.zeros(1, np.int64), *lengths])
    data = np.concatenate(pieces) if pieces else np.zeros(0, np.uint8)
    return pa.LargeStringArray.from_buffers(len(size) - 1, pa.py_buffer(np.cumsum(size).tobytes()),
                                            pa.py_buffer(data.tobytes()))
