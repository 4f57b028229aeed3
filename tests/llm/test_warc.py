"""Web archives: written, read back, damaged and large."""

import gzip
import hashlib

import pytest

from tallyboard.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, payload int, n int"
LONG = "<html>" + "made-up page " * 30


def test_pages_survive_the_archive(spark, tmp_path):
    texts = [(3, LONG), (1, LONG), (2, LONG), (4, None), (5, ""), (6, "short"), (7, "short"), (8, "é" * 50), (9, "é" * 50),
             (10, "x" * 99), (11, "x" * 99), (12, "a\r\n\r\nb\0" * 99), (13, "y" * 200), (13, "y" * 200), (None, "z" * 200)]
    rows = [(i, None if i == 4 else f"https://example.org/ü {i}\r\n?a=b", t, "x", 1, 2) for i, t in texts]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for i, text in texts:
        data = (text or "").encode()
        first = min(j for j, t in texts if t == text and j) if i and len(data) >= 100 else i
        expected.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if first == i else "revisit",
                         None if first == i else first, True))
    found = warc.archived_pages(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)

    warc.write_archives(pages, f"{tmp_path}/archive")
    stored = warc.read_archives(spark, f"{tmp_path}/archive").filter("record_type = 'response'").collect()
    assert {bytes(r.payload).decode() for r in stored} == {t or "" for _, t in texts}
    plain = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "archive").glob("part-*"))
    assert plain.count(b"WARC/1.1\r\n") == len(rows)


def test_common_and_other_copies(spark, monkeypatch):
    monkeypatch.setattr(warc, "COMMON", 2)
    rows = [(i, None, str(i % 7 if i < 90 else 7) * 200, "x", 1, 2) for i in range(100, 0, -1)]
    found = {r.page_id: r.original for r in warc.originals(spark.createDataFrame(rows, SCHEMA)).collect()}
    first = {i: min(j for j, _, t, *_ in rows if t == text) for i, _, text, *_ in rows}
    assert found == {i: None if first[i] == i else first[i] for i in first}


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0


def record(text):
    return warc.page_record(text[:5], "u", text.encode(), hashlib.sha256(text.encode()).hexdigest(), None, "2000-01-01T00:00:00Z")


@pytest.mark.parametrize("size", [1, 7, 100_000])
def test_damage_costs_one_record(size):
    # archives spoilt on purpose
    good = [record(f"{i} page " * 50) for i in range(4)]
    cases = {"none": good, "flipped": [good[0], good[1][:60] + b"\x00\xff\x00" + good[1][63:], *good[2:]],
             "cut": [good[0], good[1][:-30], *good[2:]], "other payload": [
                 good[0], warc.page_record("1", "u", b"other", "0" * 64, None, "2000-01-01T00:00:00Z"), *good[2:]],
             "end": [*good[:3], good[3][:80]]}
    for name, members in cases.items():
        data = b"".join(members)
        found = list(warc.Reader(data[i:i + size] for i in range(0, len(data), size)))
        sound = [r.payload.decode()[0] for r in found if r.intact]
        assert sound == {"none": list("0123"), "end": list("012")}.get(name, list("023")), name
        assert len(found) == 4, name


def test_long_records_end_in_the_separator(spark, tmp_path):
    rows = [(1, "u", "long page " * 1_800_000, "x", 1, 2), (2, "u", "b", "x", 1, 2)]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), f"{tmp_path}/archive")
    records = warc.read_archives(spark, f"{tmp_path}/archive", payloads=False).collect()
    assert all(r.intact for r in records)
    assert sorted(r.payload_bytes for r in records if r.record_type == "response") == [1, 18_000_000]
