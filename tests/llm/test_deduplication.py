"""Substring, near-duplicate and line deduplication against plain Python versions."""

import math
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyboard.llm import line_dedup, simhash_dedup, substring_dedup

WORD = re.compile("[^\x20\x09-\x0D]+")


def kept_words(rows, width):
    """Words that no window repeats from a smaller id; rows without an id come last."""
    first, rank = {}, [math.inf if i is None else i for i, _ in rows]
    lists = [WORD.findall(t or "") for _, t in rows]
    for at, words in zip(rank, lists, strict=True):
        for k in range(len(words) - width + 1):
            key = tuple(words[k:k + width])
            first[key] = min(first.get(key, math.inf), at)
    result = []
    for (i, _), at, words in zip(rows, rank, lists, strict=True):
        gone = {k + j for k in range(len(words) - width + 1) if first[tuple(words[k:k + width])] < at for j in range(width)}
        result.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("width, block_bytes", [(3, 1 << 22), (13, 1 << 16)])
def test_repeated_passages_go(docs, rows_of, width, block_bytes):
    parsed = substring_dedup.parse(docs, width, block_bytes).checkpoint()
    expected = kept_words([tuple(r) for r in docs.select("doc_id", "text").collect()], width)
    assert rows_of(parsed, "doc_id", "n_words", "n_removed", "kept_text") == expected
    assert parsed.filter(F.aggregate("factors", F.lit(0).cast("long"), lambda s, f: s + f.n_words)
                         != F.col("n_removed")).count() == 0


def test_factors_follow_one_source_each(spark):
    """A document put together from two earlier ones, its second passage starting inside the first one's last words."""
    letters, tail = [f"a{i}" for i in range(20)], [f"b{i}" for i in range(20)]
    texts = [letters, [*letters[15:], *tail], ["new", *letters, *tail, "end"], [*tail[3:12], "x", *tail[3:12]], tail[3:12]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for block_bytes in (1, 1 << 20):
        found = {r.doc_id: r.factors for r in substring_dedup.parse(docs, 4, block_bytes).collect()}
        assert [(f.first_word, f.n_words) for f in found[1]] == [(0, 5)]
        assert [(f.first_word, f.n_words) for f in found[2]] == [(1, 20), (21, 20)]
        assert [(f.first_word, f.n_words) for f in found[3]] == [(0, 9), (10, 9)]
        assert len({f.source for f in [*found[3], *found[4]]}) == 1
        assert found[3][0].source == found[2][1].source + 3


def test_blocks_are_cut_by_bytes(spark):
    docs = spark.createDataFrame([(i, "x" * (1000 if i < 10 else 10)) for i in range(1000)], "doc_id long, text string")
    starts = substring_dedup.block_starts(docs, 2000)
    sizes = np.add.reduceat([1000 if i < 10 else 10 for i in range(1000)], starts)
    assert starts[0] == 0 and sizes.max() <= 3000


def test_words_built_to_collide_stay_apart(spark):
    """Made-up words that polynomial hashes modulo a power of two cannot tell apart."""
    one = "".join("ab"[n.bit_count() % 2] for n in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(n, f"{word} is followed by these") for n, word in enumerate([one, other, one])],
                                 "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in substring_dedup.parse(docs, 5).collect()}
    assert found == {0: 0, 1: 0, 2: 5}


def simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_share_a_group(docs, rows_of):
    rows = [(r[0], simhash(r[1])) for r in docs.select("doc_id", "text").collect()]
    group = {p: {p} for _, p in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[a]:
                    group[x] = group[a]
    lowest = {p: min((i for i, q in rows if i is not None and q in group[p]), default=None) for p in group}
    found = simhash_dedup.near_duplicates(docs)
    expected = sorted(((i, int(np.uint64(p).view(np.int64)), lowest[p]) for i, p in rows), key=repr)
    assert rows_of(found, "doc_id", "fingerprint", "component_id") == expected


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4])
def test_links_join_all_close_fingerprints(spark, max_bits):
    random = np.random.default_rng(5)
    base = random.integers(-2**63, 2**63, 40)
    prints = {int(b) for b in base}
    for b in base:
        for flips in range(1, 6):
            prints.add(int(b ^ np.bitwise_or.reduce(np.int64(1) << random.choice(63, flips, replace=False))))
    linked = simhash_dedup.connected_components(
        simhash_dedup.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits))
    component = {r["node"]: r["component"] for r in linked.collect()}
    for a in prints:
        for b in prints:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                assert component[a] == component[b]


def test_one_document_of_each_group_stays(docs):
    left = simhash_dedup.keep_one_of_each(docs)
    assert left.columns == docs.columns
    ids = {r["doc_id"] for r in left.collect()}
    assert {0, 3, 4, 5, 12, None} <= ids and not {1, 2, 6, 13} & ids


def test_lines_on_many_sites_stay_once(spark, rows_of):
    rows = [(i, f"own line {i}\n  All rights reserved \n\nshared by two {i // 2}", f"site{i}", "x") for i in range(12)]
    rows += [(20 + i, "often, but on one site", "single", "x") for i in range(30)]
    rows += [(60 + i, "often, but without a site", None, "x") for i in range(30)]
    rows += [(90, None, "site0", "x"), (91, "", "site1", "x"), (None, "All rights reserved", "site2", "x"),
             (92, "All rights reserved", None, "x"), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line string")
    gone = [(i, t.replace("  All rights reserved \n", "") if i and t else t) for i, t, _, _ in rows]
    gone = [(i, "" if i == 92 else t) for i, t in gone]
    assert rows_of(line_dedup.remove_boilerplate(docs), "doc_id", "text") == sorted(gone, key=repr)
    assert rows_of(line_dedup.remove_boilerplate(docs, 13), "doc_id", "text") == rows_of(docs, "doc_id", "text")


@pytest.mark.parametrize("sites", [9, 10, 11])
def test_the_number_of_sites_is_exact_near_the_threshold(spark, sites):
    docs = spark.createDataFrame([(i, "same", f"s{i % sites}") for i in range(200)], "doc_id long, text string, source string")
    assert line_dedup.boilerplate_lines(docs, 10).count() == (sites >= 10)


def test_line_removal_runs_without_python(docs):
    plan = line_dedup.remove_boilerplate(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_tables(no_docs):
    assert substring_dedup.parse(no_docs).count() == 0
    assert simhash_dedup.near_duplicates(no_docs).count() == 0
    assert simhash_dedup.keep_one_of_each(no_docs).count() == 0
    assert line_dedup.remove_boilerplate(no_docs).count() == 0
