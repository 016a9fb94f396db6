"""Clusters of vectors against a plain version, on vectors made up for the test."""

import hashlib
import math
import random

import pytest

from threadlens.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _plain(rows, k, rounds, size, seed):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]
    near = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for v in kept.values():
            members.setdefault(near(v)[1], []).append(v)
        for n, held in members.items():
            centroids[n] = [sum(x) // len(held) for x in zip(*held)]
    found = {i: near(v) for i, v in kept.items()}
    return {i: (n, d, sum(e for e, m in found.values() if m == n), sum(e for e, _ in found.values()), centroids[n])
            for i, (d, n) in found.items()}


@pytest.mark.parametrize(("k", "spread"), [(3, 1.0), (8, 0.0), (40, 2.0)])
def test_clusters_are_those_of_the_plain_version(spark, k, spread):
    rng = random.Random(k)
    rows = [(i, [rng.randrange(-64, 64) / 64 + (i % 3) * spread for _ in range(4)]) for i in range(90)]
    rows += [(100, rows[0][1]), (101, rows[0][1]), (102, [0.0] * 4), (103, None), (104, []), (105, [1.0] * 5),
             (106, [1.0, None, 0.0, 0.0]), (107, [float("nan"), 0.0, 0.0, 0.0]), (108, [0.0, float("-inf"), 0.0, 0.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(3)
    found = clustering.cluster_vectors(vectors, k, 5, 4, 3, "vec_id", "embedding").collect()
    assert {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in found} == _plain(rows, k, 5, 4, 3)


def test_few_vectors_and_none(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5], "x"), (1, [0.5, 0.5], "x"), (2, [3e38, 0.0], "x")], SCHEMA)
    found = clustering.cluster_vectors(vectors, 8, 2, 2, key="vec_id", vector="embedding").collect()
    assert [(r.vec_id, r.cluster, r.distance) for r in found] == [(1, 0, 0)] * 2
    assert clustering.cluster_vectors(vectors.limit(0), 8, 2, 2, key="vec_id", vector="embedding").isEmpty()
