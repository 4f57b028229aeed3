"""Credentials in documents: fixed patterns, and a small convolutional network for the rest.

Three patterns (assignments to password-like names, access keys, long
hexadecimal strings) give certain findings. Every further run of key-like
characters is a candidate. A character-level convolutional network reads each
candidate with the text around it, a long one in overlapping parts of which the
most suspicious counts. It is trained on two
bounded samples: pattern findings are the positive cases, other candidates the
negative ones. Its outputs are calibrated on cases that it has not seen, with
the true shares of both, and the threshold is the highest one that still
recalls the wanted share of known secrets there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.tables import read

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
NAMES = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")        # as short as the shortest password of a pattern
KINDS = ("assign", "access", "hex", "network")

SAMPLE = 8000                   # most known secrets, and most other candidates, to train and calibrate on
AT_ONCE = 4096                  # windows that the network reads together
BEFORE, INSIDE, AFTER = 20, 36, 8
SHORT = (8, 13)                 # sizes of candidates that are read in narrower windows
LETTERS, DEPTH, REACH, FILTERS = 128, 8, 5, 24
RECALL = 0.95


def patterns(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every pattern finding, in order."""
    found, lower = [], text.lower()
    if any(name in lower for name in NAMES):     # much faster than the pattern, which most texts do not need
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def window(text: str, start: int, end: int, name: int | None = None) -> str:
    """A candidate's beginning with its surroundings, in fixed places.

    What stands from ``name`` to ``start`` is left out.
    """
    name = start if name is None else name
    return (text[max(0, name - BEFORE):name].rjust(BEFORE) + text[start:min(end, start + INSIDE)].ljust(INSIDE)
            + text[end:end + AFTER].ljust(AFTER))


def parts(start: int, end: int) -> list[tuple[int, int]]:
    """A candidate in parts that fit into a window, each overlapping half of the one before."""
    if end - start <= INSIDE:
        return [(start, end)]
    return [(at, min(at + INSIDE, end)) for at in range(start, end - INSIDE // 2, INSIDE // 2)]


def candidates(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of every candidate in the text between the pattern findings."""
    at = 0
    for start, _, end in [*found, (len(text), 0, len(text))]:
        for m in CANDIDATE.finditer(text, at, max(at, start)):
            yield m.span()
        at = max(at, end)


class Smallest:
    """The texts with the smallest hashes among all offered, each with one of its windows."""

    def __init__(self, size: int):
        self.size, self.limit, self.seen = size, 1 << 32, 0
        self.windows: dict[int, str] = {}

    def offer(self, text: str, start: int, end: int, name: int | None = None) -> None:
        self.seen += 1
        number = crc32(text[start:end].encode())
        if number < self.limit:
            shown = window(text, start, end, name)
            self.windows[number] = min(shown, self.windows.get(number, shown))
            if len(self.windows) > 2 * self.size:
                self.cut()

    def cut(self) -> None:
        kept = sorted(self.windows)[:self.size]
        self.windows = {n: self.windows[n] for n in kept}
        if len(kept) == self.size:
            self.limit = kept[-1] + 1


def cases(docs: DataFrame, size: int) -> tuple[list[str], list[str], float]:
    """Windows of at most ``size`` known secrets and of as many other candidates, and how many
    known secrets there are for each other candidate.

    Both are chosen by the hash of the text found, so repeated texts count once.
    Names like ``password=`` are left out of the windows: the network is to
    learn what secrets look like, not what the patterns look for.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = Smallest(size), Smallest(size)
        for batch in batches:
            for value in batch.column("text"):
                text = value.as_py() or ""
                found = patterns(text)
                for name, kind, end in found:
                    start = ASSIGN.match(text, name).start(2) if kind == 0 else name
                    drawn[1].offer(text, start, end, name)
                for candidate in candidates(text, found):
                    for start, end in parts(*candidate):
                        drawn[0].offer(text, start, end)
        for known, part in enumerate(drawn):
            part.cut()
            rows = [*part.windows.items(), (None, None)]         # the last row holds the count
            yield pa.RecordBatch.from_arrays(
                [pa.array([known] * len(rows), pa.int32()), pa.array([n for n, _ in rows], pa.int64()),
                 pa.array([w for _, w in rows], pa.string()), pa.array([0] * (len(rows) - 1) + [part.seen], pa.int64())],
                ["known", "number", "window", "seen"])

    drawn = (docs.select(F.col("text").cast("string").alias("text"))
             .mapInArrow(draw, "known int, number long, window string, seen long")
             .groupBy("known", "number").agg(F.min("window").alias("window"), F.sum("seen").alias("seen"))
             .checkpoint(eager=True))
    seen = {r["known"]: r["seen"] for r in drawn.filter("number is null").collect()}
    other, known = ([r["window"] for r in drawn.filter((F.col("known") == kind) & F.col("number").isNotNull())
                     .orderBy("number").limit(size).collect()] for kind in (0, 1))
    return known, other, seen.get(1, 0) / max(seen.get(0, 0), 1)


def _codes(windows: list[str]) -> np.ndarray:
    points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32).reshape(len(windows), -1)
    codes = np.minimum(points, LETTERS - 1).astype(np.int64)
    codes[:, :BEFORE] += LETTERS                # a letter beside a candidate is not one inside it
    codes[:, BEFORE + INSIDE:] += LETTERS
    return codes


@dataclass
class Network:
    """Letters as vectors, one layer of filters, each filter's maximum, one output."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0      # above every probability: nothing is found

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        letters = w["letters"][codes]
        views = np.lib.stride_tricks.sliding_window_view(letters, REACH, axis=1).reshape(len(codes), -1, DEPTH * REACH)
        responses = views @ w["filters"] + w["bias"]
        place = responses.argmax(axis=1)
        peak = np.take_along_axis(responses, place[:, None], axis=1)[:, 0]
        active = np.maximum(peak, 0)
        return views, place, peak, active, active @ w["out"] + w["out_bias"]

    def train(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64) -> None:
        """Adam on the cross-entropy; both classes weigh the same."""
        random = np.random.default_rng(3)
        self.weights = {"letters": random.normal(0, 0.5, (2 * LETTERS, DEPTH)), "bias": np.zeros(FILTERS),
                        "filters": random.normal(0, (DEPTH * REACH) ** -0.5, (DEPTH * REACH, FILTERS)),
                        "out": random.normal(0, FILTERS ** -0.5, FILTERS), "out_bias": np.zeros(1)}
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(codes))
            for rows in np.array_split(order, -(-len(order) // batch)):
                step += 1
                views, place, peak, active, output = self._forward(codes[rows])
                error = balance[rows] * (1 / (1 + np.exp(-output)) - labels[rows]) / len(rows)
                back = np.outer(error, self.weights["out"]) * (peak > 0)
                chosen = views[np.arange(len(rows))[:, None], place]              # rows, filters, inputs
                to_input = back[:, :, None] * self.weights["filters"].T
                letters = np.zeros_like(self.weights["letters"])
                seen = codes[rows][np.arange(len(rows))[:, None, None], place[:, :, None] + np.arange(REACH)]
                np.add.at(letters, seen, to_input.reshape(len(rows), FILTERS, DEPTH, REACH).transpose(0, 1, 3, 2))
                slopes = {"out": active.T @ error, "out_bias": error.sum(keepdims=True), "bias": back.sum(axis=0),
                          "filters": np.einsum("nf,nfi->if", back, chosen), "letters": letters}
                for name, slope in slopes.items():
                    first, second = moments[name]
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope**2 - second)
                    self.weights[name] -= 0.005 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, recall: float, odds: float | None = None) -> None:
        """Fit the logistic curve of outputs, then the highest threshold with the wanted recall.

        ``odds`` is how many secrets there are for each other candidate where
        the network will be used; by default, as many as in ``labels``.
        """
        raw = self._forward(codes)[-1]
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -30, 30))) - labels
            self.slope -= 0.05 * (error * raw).mean()
            self.shift -= 0.05 * error.mean()
        if odds:
            self.shift += np.log(odds * (labels == 0).sum() / max((labels == 1).sum(), 1))
        if (labels == 1).any():
            known = np.sort(self.probabilities(codes)[labels == 1])
            self.threshold = known[int((1 - recall) * len(known))]

    def _outputs(self, codes: np.ndarray) -> np.ndarray:
        """The last result of ``_forward``, from each letter's share in each filter."""
        w = self.weights
        shares = np.einsum("ld,drf->rlf", w["letters"], w["filters"].reshape(DEPTH, REACH, FILTERS)).astype(np.float32)
        result = np.zeros(len(codes))

        def fill(rows: np.ndarray, columns: np.ndarray) -> None:
            wide = len(columns) - REACH + 1
            half = -(-wide // 2)
            for at in range(0, len(rows), 128):                  # few enough for the processor's cache
                part = codes[rows[at:at + 128, None], columns]
                responses = shares[0].take(part[:, :wide], axis=0)
                for place in range(1, REACH):
                    responses += shares[place].take(part[:, place:place + wide], axis=0)
                peak = np.maximum(responses[:, :half], responses[:, -half:]).max(axis=1)     # faster than one maximum
                result[rows[at:at + 128]] = np.maximum(peak + w["bias"], 0) @ w["out"] + w["out_bias"]

        # Of the blanks behind a short candidate, a filter's reach gives the same maximum as all.
        columns = np.arange(codes.shape[1])
        left = np.full(len(codes), True)
        for size in SHORT:
            short = left & (codes[:, BEFORE + size:BEFORE + INSIDE] == ord(" ")).all(axis=1)
            fill(np.flatnonzero(short), np.delete(columns, slice(BEFORE + size + REACH, BEFORE + INSIDE)))
            left &= ~short
        fill(np.flatnonzero(left), columns)
        return result

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self._outputs(codes) + self.shift, -30, 30)))


def fit(docs: DataFrame, sample: int = SAMPLE, recall: float = RECALL) -> Network:
    """Train on at most ``sample`` known secrets and as many other candidates.

    With fewer than ten of either kind the network finds nothing.
    """
    known, other, odds = cases(docs, sample)
    network = Network()
    if min(len(known), len(other)) < 10:
        return network
    codes, labels = _codes(known + other), np.repeat([1.0, 0.0], [len(known), len(other)])
    unseen = np.arange(len(codes)) % 4 == 0
    network.train(codes[~unseen], labels[~unseen])
    network.calibrate(codes[unseen], labels[unseen], recall, odds)
    return network


def find(docs: DataFrame, sample: int = SAMPLE, recall: float = RECALL) -> DataFrame:
    """``doc_id, spans``: every secret's ``start``, ``kind`` (a place in ``KINDS``) and ``end``.

    Positions count characters; ``end`` is exclusive. NULL texts count as
    empty. Pattern findings always stay; the network adds candidates that
    overlap none of them.
    """
    network = fit(docs, sample, recall)
    kinds = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: list[set[tuple[int, int, int]]] = []

            def unknown(texts: pa.Array, spans=spans) -> Iterator[tuple[int, int, int, str]]:
                for row, value in enumerate(texts):
                    text = value.as_py() or ""
                    found = patterns(text)
                    spans.append(set(found))
                    if network.weights:
                        for start, end in candidates(text, found):
                            for part in parts(start, end):
                                yield row, start, end, window(text, *part)

            for part in batched(unknown(batch.column("text")), AT_ONCE):
                sure = network.probabilities(_codes([c[-1] for c in part])) >= network.threshold
                for i in np.flatnonzero(sure).tolist():
                    row, start, end, _ = part[i]
                    spans[row].add((start, len(KINDS) - 1, end))
            listed = [[{"start": a, "kind": k, "end": b} for a, k, b in sorted(s)] for s in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(listed, kinds)], ["doc_id", "spans"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(scan, "doc_id long, spans array<struct<start:long,kind:int,end:long>>")


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, all spans, and a digest of the pattern findings."""
    found = find(read(spark, tables_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s.kind < 3)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
