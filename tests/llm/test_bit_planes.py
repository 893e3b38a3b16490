"""Bit-plane k-means against whole-number k-means in plain Python."""

import hashlib
import math
import random

import numpy as np

from hexfire.llm.bit_planes import cluster_vectors, component_sums, pack, products
from hexfire.llm.queries import vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k=8, rounds=10):
    """Cluster, distance and final centroids by comparing every vector with every centroid."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in start]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[near(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return {i: near(v)[::-1] for i, v in kept}, centroids


def vectors(n, seed):
    """Made-up vectors around a few centres, with odd rows."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(5)]
    near = lambda c: [float(np.float32(x + rng.gauss(0, 0.05))) for x in c]
    rows = [(i, near(rng.choice(centres))) for i in range(n)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] * 64, [float("nan")] + [0.1] * 63, [float("inf")] * 64, [0.0] * 64, [-3.0] * 64]
    return rows + list(enumerate(odd, n))


def test_packed_arithmetic_is_exact():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2000, 2000, (30, 64)), rng.integers(-2000, 2000, (7, 64))
    assert (products(pack(a, 12)[:, None], pack(b, 15)) == a @ b.T).all()
    assert (component_sums(pack(a, 12)) == a.sum(0)).all()


def test_same_clusters_as_plain_k_means(spark):
    rows = vectors(300, 7)
    found, centroids = cluster_vectors(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5))
    expected, centres = plain(rows)
    assert centroids.tolist() == centres
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected


def test_few_repeated_and_missing_rows(spark):
    same = [(1, [0.25] * 64, None), (1, [0.25] * 64, None), (None, [0.5] * 64, None), (2, [0.75] * 64, None), (3, [1e30] * 64, None)]
    found, centroids = cluster_vectors(spark.createDataFrame(same, SCHEMA))
    assert len(centroids) == 3
    # both copies start a centroid; the second one stays empty
    assert sorted((r.vec_id, r.distance) for r in found.collect()) == [(1, 0), (1, 0), (2, 0)]
    assert len({r.cluster for r in found.collect()}) == 2
    assert cluster_vectors(spark.createDataFrame([], SCHEMA))[0].collect() == []


def test_query_reports_inertia_and_centroids(spark, tmp_path):
    rows = vectors(120, 3)
    spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, centres = plain(rows)
    got = vector_clusters(spark, str(tmp_path)).collect()
    assert len(got) == len(expected)
    for r in got:
        assert (r.cluster, r.distance) == expected[r.vec_id]
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
