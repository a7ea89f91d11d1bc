"""Clusters of small made-up vectors against a plain version in exact integers."""

import hashlib
import math

import numpy as np
import pytest

pytest.importorskip("billfold.llm")

from billfold.llm.clustering import _rotate, cluster_vectors, nearest


def plain(rows, k, rounds, width):
    """Every vector against every centroid, in Python integers."""
    kept = [
        (i, [math.floor(64 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(place(v)[1], []).append(v)
        for j, own in members.items():
            centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i, place(v)[1], place(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize("k", [1, 5, 16])
def test_clusters_equal_all_comparisons(spark, k):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20)) * 0.3
    vectors = (centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 20)) * 0.1).tolist()
    rows = [*enumerate(vectors), *[(1000 + i, vectors[7]) for i in range(120)], (3, vectors[3])]
    rows += [(2000, None), (2001, []), (2002, [0.1] * 19), (2003, [None, *vectors[0][1:]]),
             (2004, [float("nan"), *vectors[0][1:]]), (2005, [float("-inf"), *vectors[0][1:]]), (2006, [0.0] * 20)]
    df = spark.createDataFrame([(i, v, -1) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    got = cluster_vectors(df, k, width=20)
    want, centroids = plain(rows, k, 3, 20)
    assert got.centroids.tolist() == centroids
    assert sorted(tuple(r) for r in got.vectors.collect()) == want


def test_few_vectors_and_none(spark):
    df = spark.createDataFrame([(1, [0.5, -0.01]), (2, None)], "vec_id long, embedding array<float>")
    one = cluster_vectors(df, width=2)
    assert [tuple(r) for r in one.vectors.collect()] == [(1, 0, 0)] and one.centroids.tolist() == [[32, -1]]
    none = cluster_vectors(df.where("vec_id = 2"), width=2)
    assert none.vectors.count() == 0 and len(none.centroids) == 0


def test_equal_distances_go_to_the_first_centroid_and_bounds_never_mislead():
    rng = np.random.default_rng(8)
    whole = rng.integers(-3, 4, (3000, 6))
    centroids = np.concatenate([rng.integers(-3, 4, (9, 6)), np.zeros((2, 6), int)]).astype(np.int64)
    axes = np.linalg.qr(rng.normal(size=(6, 6)))[0][:, :2]
    cluster, distance = nearest(whole, *_rotate(whole, axes), centroids, axes)
    every = ((whole[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
