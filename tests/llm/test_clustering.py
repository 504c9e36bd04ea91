"""Sharded clustering against the plain algorithm on whole vectors made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from wharf.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def expected(rows, clusters, rounds, dims, scale, seed):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    x = np.array([[math.floor(scale * float(np.float32(c))) for c in v] for _, v in kept], dtype=object)
    start = sorted(range(len(kept)), key=lambda k: hashlib.sha256(f"{seed}:{kept[k][0]}".encode()).hexdigest())[:clusters]
    centroids = [list(x[k]) for k in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        chosen = [nearest(v)[1] for v in x]
        for k in range(len(centroids)):
            mine = [v for v, c in zip(x, chosen) if c == k]
            if mine:
                centroids[k] = [sum(col) // len(mine) for col in zip(*mine)]
    last = [nearest(v) for v in x]
    sums = [sum(d for d, k in last if k == c) for c in range(len(centroids))]
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, sums[k], sum(sums), hashes[k]) for (i, _), (d, k) in zip(kept, last))


def rows(n, dims):
    rng = random.Random(n)
    vectors = [(i, [rng.uniform(-1, 1) + i % 3 for _ in range(dims)]) for i in range(n)]
    return vectors + [(n, vectors[0][1]), (n + 1, None), (n + 2, [0.5] * (dims - 1)), (n + 3, [math.nan] + [0.5] * (dims - 1)),
                      (n + 4, [None] + [0.5] * (dims - 1)), (n + 5, [math.inf] + [0.5] * (dims - 1)), (n + 6, [3e5] * dims)]


@pytest.mark.parametrize("n, dims, clusters", [(60, 40, 4), (2, 5, 8)])
def test_equals_plain_algorithm(spark, n, dims, clusters):
    data = rows(n, dims)
    vectors = spark.createDataFrame([(i, v, "c", "d") for i, v in data], SCHEMA)
    got = clustering.cluster(vectors, clusters, 3, dims, 1024, 3)
    assert sorted(tuple(r) for r in got.collect()) == expected(data, clusters, 3, dims, 1024, 3)


def test_empty_table(spark):
    got = clustering.cluster(spark.createDataFrame([], SCHEMA), 8, 10, 64, 1024, 3)
    assert got.count() == 0 and got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
