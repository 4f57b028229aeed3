"""Vector search and benchmark decontamination against plain versions."""

import numpy as np
import pytest

from tallyboard.llm import decontamination, vector_search


@pytest.mark.parametrize("kind", ["even", "long tail", "ties"])
def test_largest_products_are_exact(spark, rows_of, kind, monkeypatch):
    random = np.random.default_rng(6)
    values = random.normal(size=(600, 8))
    if kind == "long tail":
        values *= random.pareto(1.5, 600)[:, None]
    if kind == "ties":
        values = np.sign(values[:, :3])
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    bad = [(1000, None), (1001, [None, 1.0]), (1002, [float("nan"), 1.0]), (1003, [float("inf")]), (None, [1.0, 1.0])]
    monkeypatch.setattr(vector_search, "BUCKET", 64)
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>"))
    found = vector_search.largest_products(vectors, vectors.filter("vec_id % 50 = 0"))
    whole, ids, expected = np.floor(values * 1024), np.arange(600), []
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:10]
        expected += [(q, rank, int(j), int(scores[j])) for rank, j in enumerate(best, start=1)]
    assert rows_of(found, "query_id", "rank", "vec_id", "score") == sorted(expected, key=repr)


def test_repeated_rows_and_extra_columns(spark, rows_of, monkeypatch):
    """Columns named like the search's own do not matter; copies are matches of their own, but not of their id."""
    monkeypatch.setattr(vector_search, "GROUP", 2)
    monkeypatch.setattr(vector_search, "QUERIES", 1)
    rows = [(1, [1.0], 9, 9, "x"), (1, [1.0], 9, 9, "x"), (2, [2.0], 9, 9, "x"), (2, [2.0], 9, 9, "x"), (3, [-1.0], 9, 9, "x")]
    vectors = vector_search.whole_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, group int, share int, floor string"), 1)
    found = vector_search.largest_products(vectors, vectors.filter("vec_id IN (1, 3)").dropDuplicates(["vec_id"]), 3)
    assert rows_of(found, "query_id", "rank", "vec_id", "score") == [
        (1, 1, 2, 2), (1, 2, 2, 2), (1, 3, 3, -1), (3, 1, 1, -1), (3, 2, 1, -1), (3, 3, 2, -2)]


def test_zero_vectors_tie_with_unrelated_ones(spark, rows_of, monkeypatch):
    monkeypatch.setattr(vector_search, "BUCKET", 64)
    rows = [(i, [0.0] * 64) for i in range(200)] + [(1000 + i, [float(i == j) for j in range(64)]) for i in range(64)]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = vector_search.largest_products(vectors, vectors.filter("vec_id = 1000"))
    assert rows_of(found, "rank", "vec_id", "score") == sorted([(i + 1, i, 0) for i in range(10)], key=repr)


def test_few_and_no_vectors(spark):
    vectors = vector_search.whole_vectors(spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [])], "vec_id long, embedding array<double>"))
    assert vector_search.largest_products(vectors, vectors).count() == 6
    assert vector_search.largest_products(vectors.filter("false"), vectors.filter("false")).count() == 0


def distance_inside(passage, text):
    """The textbook table, with free text before and after the passage."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, start=1):
        above, row = row, [i]
        for j, b in enumerate(text, start=1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
    return min(row)


def test_bit_parallel_distance():
    random = np.random.default_rng(8)
    for _ in range(300):
        passage, text = ("".join(random.choice(list("abc"), random.integers(0, n))) for n in (12, 30))
        assert decontamination.edit_distance_inside(passage, text) == distance_inside(passage, text)


def test_edited_items_are_found_and_clean_documents_stay(spark, docs, no_docs, rows_of):
    item = "Which river runs through the old town before it reaches the northern sea near the harbour?"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "one"), (None, item)],
                                      "item_id long, text string")
    rows = [(100, f"Quiz night. {item} Answer below."), (101, item.upper().replace(" ", "\n")),
            (102, "x " + item.replace("river", "rivers").replace("old", "odd") + " y"),
            (103, "Which river runs through a very different place?"), (104, None)]
    own = spark.createDataFrame(rows, "doc_id long, text string")
    assert rows_of(decontamination.leaks(own, benchmark), "doc_id", "item_id", "edits") == [(100, 1, 0), (101, 1, 0), (102, 1, 2)]
    assert rows_of(decontamination.without_leaks(own, benchmark), "doc_id") == [(103,), (104,)]
    assert rows_of(decontamination.without_leaks(docs, benchmark), *docs.columns) == rows_of(docs, *docs.columns)
    assert decontamination.leaks(no_docs, benchmark).count() == 0
    assert decontamination.leaks(own, benchmark.filter("false")).count() == 0


@pytest.mark.parametrize("size", [5, 19, 20, 60, 499, 501, 2000])
def test_items_of_every_length_follow_one_rule(size):
    """Whole items within their budget are found, halves and items with more edits are not."""
    random = np.random.default_rng(size)
    item = "".join(random.choice(list("abcdefgh"), size))
    matcher = decontamination.Matcher(((1, item),), 0.08, fewest_words=1)
    budget = int(size * 0.08) if size >= 20 else 0
    for edits in sorted({0, budget, budget + 1, 2 * budget + 2}):
        chars = list(item)
        for i in random.choice(size, min(edits, size), replace=False):
            chars[i] = "z"
        text = f"before {''.join(chars)} after"
        nearest = distance_inside(item, text)
        assert matcher.find(text) == ({1: nearest} if nearest <= budget else {})
    assert matcher.find(f"before {item[:size // 2]} after") == {}


def test_short_items_are_found_in_whole_words(spark, rows_of):
    benchmark = spark.createDataFrame([(1, "Who won it?"), (2, "is 2 a prime"), (3, "of the")], "item_id long, text string")
    texts = ["Quiz: who  won it? Nobody.", "Is 2 a prime", "this 2 a prime", "is 2 a primer", "is 2 a prime.", "who wins it? one of the"]
    own = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert rows_of(decontamination.leaks(own, benchmark), "doc_id", "item_id", "edits") == [(0, 1, 0), (1, 2, 0), (4, 2, 0)]
    assert rows_of(decontamination.without_leaks(own, benchmark), "doc_id") == [(2,), (3,), (5,)]


def test_a_large_benchmark_is_worked_through_in_blocks(spark, rows_of, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_AT_ONCE", 400)
    items = [(i, f"benchmark question number {i} about {'abcdefghij'[i] * 9}") for i in range(10)]
    found = decontamination.leaks(spark.createDataFrame(items, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"), edit_share=0.0)
    assert rows_of(found, "doc_id", "item_id") == [(i, i) for i in range(10)]
