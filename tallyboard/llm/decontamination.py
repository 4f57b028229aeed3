"""Documents that contain benchmark items, found by pigeonhole edit matching.

Texts are compared in lower case with single spaces. An item may differ from
a document's passage in a budget of edits (characters put in, left out or
replaced). Cut into one piece more than that budget, an item always has a
piece without an edit, so one pass over a document for exact pieces finds
every possible place; each is verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.tables import read

EDIT_SHARE = 0.08
SHORT_ITEM = 20                 # shorter items must occur as they are, in whole words
FEWEST_WORDS = 3                # short items of fewer words occur in ordinary text by chance
WORD = re.compile(r"\w+")
ITEM_BYTES_AT_ONCE = 16 << 20   # most benchmark text that is sent to the executors together


def plain(text: str | None) -> str:
    """Lower case, with one space for every stretch of white space."""
    return " ".join((text or "").lower().split())


def in_whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` is cut at ``start`` or ``end``."""
    return not any(text[max(0, at - 1):at].isalnum() and text[at:at + 1].isalnum() for at in (start, end))


def edit_distance_inside(passage: str, text: str) -> int:
    """The fewest edits that turn ``passage`` into some part of ``text``."""
    size = len(passage)
    if not size:
        return 0
    every, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, char in enumerate(passage):
        places[char] = places.get(char, 0) | 1 << i
    up, down, score = every, 0, size
    best = score
    for char in text:
        equal = places.get(char, 0)
        vertical = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (every & ~(diagonal | up)), up & diagonal
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
            best = min(best, score)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | (every & ~(vertical | rise)), rise & vertical
    return best


class Matcher:
    """Finds items in texts, each within its edit budget."""

    def __init__(self, items: tuple[tuple[int, str], ...], edit_share: float, fewest_words: int = FEWEST_WORDS):
        self.passages: list[tuple[int, str, int, bool]] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item, text in items:
            text = plain(text)
            short = len(text) < SHORT_ITEM
            if not text or short and len(WORD.findall(text)) < fewest_words:
                continue
            budget = 0 if short else int(len(text) * edit_share)
            cuts = [i * len(text) // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[a:b], []).append((len(self.passages), a))
            self.passages.append((item, text, budget, short))
        self.search = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.search.add_word(piece, (len(piece), places))
        self.search.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Items in ``text``, each with the edits of its closest occurrence."""
        found: dict[int, int] = {}
        if not self.passages:
            return found
        text, tried = plain(text), set()
        for end, (size, places) in self.search.iter(text):
            for number, offset in places:
                start = end + 1 - size - offset
                item, passage, budget, short = self.passages[number]
                if (number, start) in tried or found.get(item) == 0:
                    continue
                tried.add((number, start))
                if short and not in_whole_words(text, start, end + 1):
                    continue
                if text.startswith(passage, max(start, 0)):
                    edits = 0
                else:
                    edits = edit_distance_inside(
                        passage, text[max(0, start - budget):start + len(passage) + budget])
                if edits <= budget:
                    found[item] = min(edits, found.get(item, edits))
        return found


@lru_cache(maxsize=2)
def _matcher(items: tuple[tuple[int, str], ...], edit_share: float, fewest_words: int) -> Matcher:
    return Matcher(items, edit_share, fewest_words)


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark's items in blocks of bounded size, each sent to the executors."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(
        F.col("item_id").isNotNull() & F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = math.ceil(2 * size / ITEM_BYTES_AT_ONCE) if size > ITEM_BYTES_AT_ONCE else 1
    for number in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        yield benchmark.sparkSession.sparkContext.broadcast(tuple(sorted((r[0], r[1]) for r in block.collect())))


def leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
          fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """``doc_id, item_id, edits``: every benchmark item that a document contains.

    ``benchmark`` has columns ``item_id`` and ``text``. An item of ``n``
    characters may differ in ``edit_share * n`` edits, however long it is. Items
    shorter than ``SHORT_ITEM`` must occur without an edit and in whole words.
    Those of them with fewer than ``fewest_words`` words, which ordinary text holds
    by chance, are not looked for; with 1, all are. NULL texts contain nothing. A
    benchmark too large to send at once is worked through in blocks of bounded
    size, each against all documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def one_block(items: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = _matcher(items.value, edit_share, fewest_words)
            for batch in batches:
                rows = [(doc, item, edits) for doc, text in zip(*batch.columns, strict=True)
                        for item, edits in matcher.find(text.as_py()).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0].as_py() for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                     pa.array([r[2] for r in rows], pa.int64())], ["doc_id", "item_id", "edits"])

        return docs.mapInArrow(search, "doc_id long, item_id long, edits long")

    found = reduce(DataFrame.unionByName, map(one_block, _blocks(benchmark)))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
                  fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, with all their columns."""
    at = docs.columns.index("text")

    def clean_of(items: Broadcast):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = _matcher(items.value, edit_share, fewest_words)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.find(t.as_py()) for t in batch.column(at)], pa.bool_()))
        return keep

    for items in _blocks(benchmark):
        docs = docs.mapInArrow(clean_of(items), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, and how closely."""
    return leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
