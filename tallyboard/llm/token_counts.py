"""Token counts from a piece vocabulary compiled into a finite-state transducer.

The encoding of a text by ranked merges can be grown character by character:
the last token of each longer prefix is the one vocabulary string that ends
there and cannot merge differently with the token before it. What the next
step needs is bounded, because no token is longer than the longest piece:
the end of the text that may still open a token, with the last token and the
token count at each position inside it. These are the transducer's states;
a transition carries the change in the number of tokens. States are made when
a text first reaches them and kept by the worker process.

Texts are laid end to end and cut into equal chunks that advance in step, one
array operation per character position. What a chunk does to the transducer is
its state map, from the state it is entered in to the one it is left in. No
piece continues across the start of a word, so a chunk with a word start has a
constant map. The maps of other chunks are worked out for the states that
their left neighbours' maps lead to, mostly one or two, as states forget what
lies further back than a few tokens. A parallel prefix scan composes the maps,
over twice as many chunks at each step, and gives every chunk's true entry
state. What comes before a chunk's first word start is then counted from there,
and a prefix sum of the emitted counts gives each text's total.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.tables import read

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

BLANK = "▁"
FENCE = 0            # character class between texts; classes 1 to 4 are characters that always make
FIRST_CLASS = 5      # so many tokens of their own, classes from 5 on are characters that may merge
CHUNKS = 4096
SLAB_CHARS = 4 << 20
MAX_CELLS = 1 << 26             # of the transition table (4 bytes each), before it is started anew
ROWS, COLUMNS = 1 << 10, 16     # the table starts with so many rows, which double, and gets so many columns at a time
OFFSET = 32          # counts in the table are shifted to be positive


class Transducer:
    """Counts the tokens of texts as the ``sentencepiece`` library does, for merge-ranked models
    with byte fallback and no text normalisation besides the leading blank."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(pieces.vocab_size()) if not (
            pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]
        self.scores = {pieces.id_to_piece(i): pieces.get_score(i) for i in plain}
        if any(BLANK in piece.lstrip(BLANK) for piece in self.scores):
            raise ValueError("a piece of this model spans two words")
        self.openings = {piece[:i] for piece in self.scores for i in range(1, len(piece))}
        self.follows: dict[tuple, bool] = {}
        self.classes = np.zeros(0x110000, np.int16)
        points = np.arange(0x110000)
        for size, low in enumerate((0, 0x80, 0x800, 0x10000), start=1):
            self.classes[points >= low] = size
        self.known: dict[int, str] = {}
        joining = set("".join(p for p in self.scores if len(p) > 1))
        for piece in self.scores:
            if len(piece) == 1:      # one that is in no longer piece is a token by itself wherever it stands
                self.classes[ord(piece)] = -1 if piece in joining else 1
        self._restart()

    def _restart(self) -> None:
        self.states = [("", (None,), (0,))]
        self.index = {self.states[0]: 0}
        columns = max(6, 1 + (FIRST_CLASS + len(self.known)) // COLUMNS) * COLUMNS
        self.table = np.full((ROWS, columns), -1, np.int32)

    def _segment(self, text: str) -> list[str]:
        """Merge the best-scored adjacent pair, leftmost first, while any pair is a piece."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                      if a + b in self.scores]
            if not scored:
                break
            i = min(scored)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, before: str | None, token: str) -> bool:
        key = (before, token)
        if key not in self.follows:
            wanted = [token] if before is None else [before, token]
            self.follows[key] = self._segment("".join(wanted)) == wanted
        return self.follows[key]

    def _step(self, state: int, kind: int) -> int:
        """The packed transition (next state, tokens gained) of one state and character class."""
        if kind < FIRST_CLASS:
            return OFFSET + kind                     # back to the start, one token a byte
        char = self.known[kind]
        tail, tokens, counts = self.states[state]
        if char == BLANK and not tail.endswith(BLANK):
            tail, tokens, counts = self.states[0]    # a new word
        text = tail + char
        for begin in range(len(text)):
            token = text[begin:]
            if token in self.scores and self._may_follow(tokens[begin], token):
                break
        else:
            raise ValueError(f"no piece ends {text!r}")
        gain = counts[begin] + 1
        tokens, counts = (*tokens, token), (*counts, gain)
        keep = next(i for i in range(len(text) + 1) if i == len(text) or text[i:] in self.openings)
        # Where no piece can open, neither the token nor the count matters.
        live = [i == len(text) or text[i:] in self.openings for i in range(keep, len(text) + 1)]
        new = (text[keep:], tuple(t if ok else "" for t, ok in zip(tokens[keep:], live, strict=True)),
               tuple(x - gain if ok else 0 for x, ok in zip(counts[keep:], live, strict=True)))
        at = self.index.setdefault(new, len(self.states))
        if at == len(self.states):
            self.states.append(new)
            if at == len(self.table):
                self.table = np.vstack([self.table, np.full_like(self.table, -1)])
        return at << 6 | gain + OFFSET

    def _advance(self, state: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        packed = self.table[state, kinds]
        missing = np.flatnonzero(packed < 0)
        if len(missing):
            for s, k in set(zip(state[missing].tolist(), kinds[missing].tolist(), strict=True)):
                made = self._step(s, k)              # may replace the table by a larger one
                self.table[s, k] = made
            packed[missing] = self.table[state[missing], kinds[missing]]
        return packed

    def _kinds(self, chars: np.ndarray) -> np.ndarray:
        kinds = self.classes[chars]
        if kinds.min(initial=0) < 0:                 # characters seen for the first time
            for point in np.unique(chars[kinds < 0]).tolist():
                number = FIRST_CLASS + len(self.known)
                self.classes[point], self.known[number] = number, chr(point)
                if number == self.table.shape[1]:
                    more = np.full((len(self.table), COLUMNS), -1, np.int32)
                    self.table = np.hstack([self.table, more])
            kinds = self.classes[chars]
        return kinds

    def _entry_states(self, left: np.ndarray, depends: np.ndarray, by_step: np.ndarray) -> np.ndarray:
        """The state in which each chunk is entered, by composing the chunks' state maps.

        ``left`` holds the state in which each chunk is left when entered in state 0, and ``depends`` tells
        whether that may differ for other states. A map's entries are numbered by chunk and entry state.
        """
        entries, exits, width = np.arange(len(left)) << 32, left, len(left)
        while True:
            chunk = (entries >> 32) + 1
            following = chunk << 32 | np.where(depends[np.minimum(chunk, width - 1)], exits, 0)
            missing = np.setdiff1d(following[chunk < width], entries)
            if not len(missing):
                break
            chunk, state = missing >> 32, missing & 0xFFFFFFFF
            for kinds in by_step:
                state = self._advance(state, kinds[chunk]) >> 6
            entries, exits = np.concatenate([entries, missing]), np.concatenate([exits, state])
            order = np.argsort(entries)
            entries, exits = entries[order], exits[order]
        jump = np.minimum(np.searchsorted(entries, following), len(entries) - 1)     # over one chunk
        reached = np.zeros(1, np.int64)
        while len(reached) < width:
            reached = np.concatenate([reached, jump[reached]])
            jump = jump[jump]                                                        # over twice as many
        return np.concatenate([[0], exits[reached[:width - 1]]])

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        if len(self.states) * self.table.shape[1] > MAX_CELLS:
            self._restart()
        joined = "\0".join(BLANK + t if t else "" for t in texts).replace(" ", BLANK) + "\0"
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds = self._kinds(chars)
        ends = np.cumsum([len(t) + 2 if t else 1 for t in texts]) - 1
        kinds[ends] = FENCE

        # One row per step; each column is a chunk.
        width = min(CHUNKS, -(-len(kinds) // 64))
        steps = -(-len(kinds) // width)
        grid = np.full(width * steps, FENCE, np.int16)
        grid[:len(kinds)] = kinds
        grid = grid.reshape(width, steps)
        blank = self.classes[ord(BLANK)]
        before = np.concatenate([[FENCE], grid.ravel()[:-1]]).reshape(grid.shape)
        resets = (grid < FIRST_CLASS) | ((grid == blank) & (before != blank))
        opening = np.where(resets.any(axis=1), resets.argmax(axis=1), steps)
        by_step = np.ascontiguousarray(grid.T)
        gained = np.zeros((steps, width), np.int8)
        state = np.zeros(width, np.int64)
        for i in range(steps):
            packed = self._advance(state, by_step[i])
            gained[i], state = (packed & 63) - OFFSET, packed >> 6
        entered = self._entry_states(state, opening == steps, by_step)
        chunk = np.flatnonzero((opening > 0) & (entered > 0))
        state = entered[chunk]
        for i in range(int(opening[chunk].max(initial=0))):
            going = opening[chunk] > i
            chunk, state = chunk[going], state[going]
            packed = self._advance(state, by_step[i, chunk])
            gained[i, chunk], state = (packed & 63) - OFFSET, packed >> 6
        total = np.concatenate([[0], np.cumsum(gained.T.ravel(), dtype=np.int64)])
        return np.diff(total[np.concatenate([[0], ends + 1])])


@lru_cache(maxsize=2)
def _transducer(model: bytes) -> Transducer:
    return Transducer(model)


def slices(texts: pa.Array, most_chars: int = SLAB_CHARS) -> Iterator[list[str]]:
    """The texts (NULL: empty) in lists of bounded total length."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    group = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False)) // most_chars
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for first, last in zip(cuts, cuts[1:], strict=False):
        yield texts.slice(first, last - first).to_pylist()


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row; a NULL text counts as empty.

    ``model_path`` is a ``sentencepiece`` model file that the calling process
    can read; executors get its contents.
    """
    model = Path(model_path).read_bytes()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model)
        for batch in batches:
            texts = batch.column("text")
            counts = [transducer.count(part) for part in slices(texts) if part]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array(np.concatenate(counts) if counts else [], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(compute, "doc_id long, n_bytes long, n_tokens long")


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's context."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    counts = count_tokens(read(spark, tables_dir, "documents"), model)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
