"""Clustering against a plain version."""

import hashlib
import math

import numpy as np
import pytest

from tallyboard.llm import centroids

NAN, INF = float("nan"), float("inf")


def plain_clusters(rows, k, rounds, width, scale):
    """Every distance to every centroid, in plain integers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    points = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    for turn in range(rounds + 1):
        found = [min((sum((a - b)**2 for a, b in zip(v, p)), c) for c, p in enumerate(points)) for _, v in kept]
        if turn == rounds:
            return [(i, c, d) for (i, _), (d, c) in zip(kept, found)], points
        for c in range(len(points)):
            own = [v for (_, v), (_, at) in zip(kept, found) if at == c]
            if own:
                points[c] = [sum(column) // len(own) for column in zip(*own)]


@pytest.mark.parametrize("kind", ["normal", "coarse", "one direction", "copies"])
def test_clusters_equal_the_plain_version(spark, rows_of, kind):
    random = np.random.default_rng(4)
    values = random.normal(size=(400, 5))
    if kind == "coarse":
        values = np.round(values) / 64           # many ties
    if kind == "one direction":
        values = np.outer(random.normal(size=400), np.ones(5)) + np.arange(5)      # the bounds are met exactly
    if kind == "copies":
        values[50:] = values[7]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [rows[3], (900, None), (901, []), (902, [1.0] * 4), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [NAN] * 5), (905, [INF] * 5)]
    source = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    found, points = centroids.cluster(source.repartition(3), clusters=9, width=5)
    expected, centres = plain_clusters(rows, 9, 3, 5, 64)
    assert points == centres
    assert rows_of(found, "vec_id", "cluster", "distance") == sorted(expected, key=repr)


def test_search_finds_what_all_distances_give():
    random = np.random.default_rng(5)
    points = random.integers(-50, 50, (200, 1)) + random.integers(-3, 4, (200, 16))
    vectors = random.integers(-50, 50, (300, 1)) + random.integers(-3, 4, (300, 16))
    every = ((vectors[:, None] - points)**2).sum(axis=2)
    number, distance = centroids.Centroids(points).nearest(vectors)
    assert number.tolist() == every.argmin(axis=1).tolist() and distance.tolist() == every.min(axis=1).tolist()


def test_few_and_no_vectors(spark, rows_of):
    schema = "vec_id long, embedding array<float>"
    few = spark.createDataFrame([(1, [0.5, 0.0]), (2, [0.0, 1.0]), (None, [0.0, 1.0])], schema)
    found, points = centroids.cluster(few, width=2)
    assert len(points) == 3 and rows_of(found, "distance") == [(0,)] * 3
    found, points = centroids.cluster(few.filter("false"))
    assert points == [] and found.count() == 0
    with pytest.raises(ValueError, match="too large"):
        centroids.Centroids(np.array([[2**40]])).nearest(np.array([[1]]))


def test_registered_columns(spark, tmp_path):
    random = np.random.default_rng(6)
    rows = [(i, random.normal(size=64).tolist()) for i in range(60)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [(i, np.array(v, np.float32).astype(float).tolist()) for i, v in rows]
    expected, points = plain_clusters(rows, 16, 3, 64, 64)
    found = {r.vec_id: r for r in centroids.embedding_clusters(spark, str(tmp_path)).collect()}
    for i, c, d in expected:
        inertia = sum(x for _, at, x in expected if at == c)
        digest = hashlib.sha256(",".join(map(str, points[c])).encode()).hexdigest()
        assert tuple(found[i]) == (i, c, d, inertia, sum(x for *_, x in expected), digest)
    assert len(found) == 60
