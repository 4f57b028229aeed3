"""Which files of a table may hold a key: Bloom filters, one set of blocks for each file.

Keys are spread over blocks by the leading bits of their hash. A block is a
bitmap of 4 KB for about ``KEYS_IN_BLOCK`` keys, each setting a few bits. A
lookup is an equality join of the wanted keys with the blocks they fall in, so it
grows with the number of keys, not with keys times files. A file that holds a key
is always found; about one in 200 others is found by mistake.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_IN_BLOCK = 2500
BITS = 4096 * 8                 # in the bitmaps that Spark's bitmap functions make
SET_BITS = 4

SCHEMA = "file string, block long, bits binary"


def depth_for(rows: int) -> int:
    """How many leading bits of the hash number the blocks of a table with this many rows."""
    return max(0, math.ceil(math.log2(max(1, rows) / KEYS_IN_BLOCK)))


def _block(key: str, depth: str | int) -> Column:
    return F.expr(f"shiftrightunsigned(shiftrightunsigned(xxhash64({key}), 1), 63 - {depth})")


def _positions(key: str) -> Column:
    hashed = F.xxhash64(F.col(key), F.lit("bits"))
    return F.array(*[F.pmod(F.shiftrightunsigned(hashed, 15 * i), F.lit(BITS)) for i in range(SET_BITS)])


def build(table: DataFrame, key: str, depth: int) -> DataFrame:
    """The index of a stored table (just read from its files) by the column ``key``."""
    placed = table.select(F.col("_metadata.file_name").alias("file"), _block(key, depth).alias("block"),
                          F.explode(_positions(key)).alias("position"))
    # Whole words of bits are added up by hashing; bitmaps are too wide for that, so all keys would be sorted.
    words = (placed.groupBy("file", "block", F.expr("cast(position div 64 as int)").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast((7 - position % 64 div 8) * 8 + position % 8 as int))")).alias("bits")))
    # Each word in hexadecimal digits, after zeros for the words left out since the one before it.
    digits = ("transform(words, (x, i) -> concat(repeat('0', 16 * (x.word - if(i = 0, -1, words[i - 1].word) - 1)), "
              "lpad(hex(x.bits), 16, '0')))")
    return (words.groupBy("file", "block").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"))
            .select("file", "block", F.expr(f"unhex(rpad(array_join({digits}, ''), {BITS // 4}, '0'))").alias("bits")))


def keys_found(index: DataFrame, folders: Mapping[str, int], keys: DataFrame, key: str) -> DataFrame:
    """Each of ``keys`` that a file may hold, with its ``folder`` and ``file``.

    ``index`` holds the blocks of several tables, told apart by the column
    ``folder``; ``folders`` gives the depth of each.
    """
    depths = F.explode(F.array(*[F.lit(d) for d in sorted(set(folders.values()))]))
    wanted = keys.select(key).withColumn("depth", depths).select("depth", _block(key, "depth").alias("block"), key)
    depth = F.element_at(F.create_map(*[F.lit(x) for pair in folders.items() for x in pair]), F.col("folder"))
    hits = index.withColumn("depth", depth).join(wanted, ["depth", "block"]).withColumn("positions", _positions(key))
    for i in range(SET_BITS):
        hits = hits.filter(F.expr(
            f"getbit(cast(conv(hex(substring(bits, cast(positions[{i}] div 8 as int) + 1, 1)), 16, 10) as int), "
            f"cast(positions[{i}] % 8 as int)) = 1"))
    return hits.select("folder", "file", key)


def files_of(found: DataFrame) -> list[str]:
    """The files of :func:`keys_found`, as ``folder/file``."""
    return [f"{r[0]}/{r[1]}" for r in found.select("folder", "file").distinct().orderBy("folder", "file").collect()]


def files_with(index: DataFrame, folders: Mapping[str, int], keys: DataFrame, key: str) -> list[str]:
    """Files, as ``folder/file``, that may hold one of ``keys``."""
    return files_of(keys_found(index, folders, keys, key)) if folders else []
