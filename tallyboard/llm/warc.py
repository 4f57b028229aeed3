"""Web archives (WARC): writing pages as records, and reading archives record by record.

Every record is a gzip member of its own. The reader inflates an archive piece by
piece, splits off each record's header, takes as many bytes as its content length
says, and compares the payload's digest on the way. A damaged record costs only
itself: reading goes on at the next gzip header.

Pages with equal payloads are stored once. The one with the smallest id is a
``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.tables import read
from tallyboard.session import run_folder

SMALLEST_REVISIT = 100          # bytes from which an equal payload is not stored again
COMMON = 1000                   # the most repeated payloads, looked up without a shuffle
ROW_BYTES = 4 << 20             # archive data that is handed to Spark at once
ROWS_IN_FILE = 8
PIECE = 64 << 10                # compressed bytes that are inflated at once

PAGE = "urn:page:"
GZIP = b"\x1f\x8b\x08"
BREAK = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
           "payload_digest string, intact boolean, payload binary")


def member(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member; headers without a value are left out."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(lines).encode() + BREAK + block + BREAK) + packer.flush()


def page_record(page: str | None, url: str | None, payload: bytes, digest: str, original: str | None, date: str) -> bytes:
    """A page as a response, or as a revisit of the page ``original``."""
    own = PAGE + quote(page, safe="") if page is not None else uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {digest}").urn
    headers = {
        "WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<{own}>", "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%") if url else own, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if original is None else PROFILE,
        "WARC-Refers-To": None if original is None else f"<{PAGE}{quote(original, safe='')}>",
        "Content-Type": "application/http;msgtype=response"}
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    return member(headers, answer + BREAK + (payload if original is None else b""))


@dataclass
class Record:
    """A record that has been read; ``intact`` tells whether its length and digest hold."""
    headers: dict[str, str] = field(default_factory=dict)
    size: int = 0
    digest: str | None = None
    intact: bool = False
    payload: bytes | None = None


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


class Reader:
    """Reads the records of one archive from pieces of its bytes, in one pass."""

    def __init__(self, pieces: Iterable[bytes], payloads: bool = True):
        self.pieces, self.payloads = iter(pieces), payloads
        self.packed, self.ready, self.inflater = b"", b"", None
        self.begun: list[bytes] = []             # what the current member has taken, to search after damage

    def _inflate(self) -> None:
        """Add to ``ready`` from the current member."""
        if self.inflater.eof:
            raise ValueError("the record is shorter than it says")
        self.packed = self.packed or next(self.pieces, b"")
        if not self.packed:
            raise ValueError("the archive ends inside a record")
        self.begun.append(self.packed)
        self.ready += self.inflater.decompress(self.packed)
        self.packed = self.inflater.unused_data

    def _head(self) -> bytes:
        while BREAK not in self.ready:
            self._inflate()
        head, _, self.ready = self.ready.partition(BREAK)
        return head

    def _record(self, record: Record) -> None:
        record.headers = _fields(self._head())
        rest = int(record.headers["content-length"])
        answer = {}
        if record.headers.get("content-type", "").startswith("application/http"):
            head = self._head()
            answer, rest = _fields(head), rest - len(head) - len(BREAK)
        digest, kept = hashlib.sha256(), []
        record.size = rest
        while rest > 0:
            if not self.ready:
                self._inflate()
            part, self.ready = self.ready[:rest], self.ready[rest:]
            rest -= len(part)
            digest.update(part)
            if self.payloads:
                kept.append(part)
        while not self.inflater.eof:
            self._inflate()
        stated = record.headers.get("warc-payload-digest", "").removeprefix("sha256:")
        if record.headers.get("warc-type") == "revisit":
            record.size, record.digest = int(answer.get("content-length", 0)), stated
            record.intact = self.ready == BREAK
        else:
            record.digest, record.payload = digest.hexdigest(), b"".join(kept) if self.payloads else None
            record.intact = self.ready == BREAK and stated in ("", record.digest)

    def __iter__(self) -> Iterator[Record]:
        while True:
            self.packed = self.packed or next(self.pieces, b"")
            if not self.packed:
                return
            self.inflater, self.ready, self.begun = zlib.decompressobj(wbits=31), b"", []
            record = Record()
            try:
                self._record(record)
            except (zlib.error, ValueError, KeyError):
                record.intact = False
                if not self.inflater.eof:
                    self._skip()
            yield record

    def _skip(self) -> None:
        """Move on to the next gzip header after that of the current member."""
        rest = b"".join(self.begun)[1:]
        while (at := rest.find(GZIP)) < 0:
            more = next(self.pieces, b"")
            rest = rest[-2:] + more
            if not more:
                break
        self.packed = rest[at:] if at >= 0 else b""


def originals(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, original``: the page whose payload each page repeats, or NULL.

    Payloads are the html in UTF-8 (NULL: empty). Pages of a payload under
    ``SMALLEST_REVISIT`` bytes stand for themselves, as do all rows that share
    the smallest id. Among equal pages without any id, none is a revisit.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"),
                         F.sha2(payload, 256).alias("digest"))
    repeated = (pages.filter(F.length("payload") >= SMALLEST_REVISIT).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").checkpoint(eager=True))
    # Any payload that is not among the most common ones has less than one in COMMON of all rows, so no task gets many.
    common = repeated.orderBy(F.desc("n"), "digest").limit(COMMON).select("digest", F.col("first").alias("common"))
    others = repeated.select(F.col("digest").alias("key"), "first").hint("shuffle_hash")
    key = F.when(F.col("common").isNull(), F.col("digest")).otherwise(F.concat_ws(" ", "digest", "page_id", "url"))
    first = F.coalesce("common", "first")
    return (pages.join(F.broadcast(common), "digest", "left").withColumn("key", key).join(others, "key", "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(~F.col("page_id").eqNullSafe(first), first).alias("original")))


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) to gzipped archives in ``folder``.

    ``date`` is when the pages were fetched (default: now). Spark's text writer
    stores the bytes, so that repeated and lost tasks leave no partial files. It
    ends each row with a separator, for which the last byte of a gzip member is
    left to it: the highest byte of the record's length, zero below 16 MB. A
    longer record is followed by a short one that describes the archive.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    columns = ["page", "url", "payload", "digest", "original"]
    info = member({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": stamp,
                   "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(members: list[bytes]) -> pa.RecordBatch:
            data = b"".join(members if members[-1].endswith(b"\0") else [*members, info])
            return pa.RecordBatch.from_arrays([pa.array([data[:-1]], pa.binary())], ["data"])

        members, size = [], 0
        for batch in batches:
            for values in zip(*(batch.column(c) for c in columns), strict=True):
                members.append(page_record(*(v.as_py() for v in values), stamp))
                size += len(members[-1])
                if size >= ROW_BYTES:
                    yield row(members)
                    members, size = [], 0
        if members:
            yield row(members)

    named = originals(pages).select(F.col("page_id").cast("string").alias("page"), "url", "payload", "digest",
                                    F.col("original").cast("string").alias("original"))
    (named.mapInArrow(pack, "data binary").select(F.col("data").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", ROWS_IN_FILE).text(folder))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all gzipped archives in ``folder``, with their payloads if wanted.

    ``intact`` is false for a record that is cut off, damaged or unlike its digest.
    A revisit has the size and digest of the payload it stands for. A task holds
    the compressed bytes of its archives, which are best kept below a few hundred MB.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(records: list[Record]) -> pa.RecordBatch:
            names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")
            texts = [[r.headers.get(name) for r in records] for name in names]
            texts = [[t and t.strip("<>") for t in column] for column in texts]
            others = [[r.size for r in records], [r.digest for r in records], [r.intact for r in records],
                      [r.payload for r in records]]
            types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.bool_(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*texts, *others], types, strict=True)],
                                              [f.split()[0] for f in RECORDS.split(", ")])

        for batch in batches:
            for content in batch.column("content"):
                data = content.as_buffer()
                pieces = (data[at:at + PIECE].to_pybytes() for at in range(0, len(data), PIECE))
                records, size = [], 0
                for record in Reader(pieces, payloads):
                    records.append(record)
                    size += record.size if payloads else 0
                    if size >= ROW_BYTES or len(records) >= 10_000:
                        yield rows(records)
                        records, size = [], 0
                if records:
                    yield rows(records)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(unpack, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold: each page's payload, and the page that stores it."""
    pages, folder = read(spark, tables_dir, "pages"), run_folder(spark, "warc")
    write_archives(pages, folder)
    records = read_archives(spark, folder, payloads=False).filter("record_type in ('response', 'revisit')")

    def page(column: str):
        own = F.when(F.col(column).startswith(PAGE), F.url_decode(F.substring(column, len(PAGE) + 1, 1 << 30)))
        return own.cast(pages.schema["page_id"].dataType)

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "intact")
