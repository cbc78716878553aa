"""Integer clustering against a plain computation."""

import math
from hashlib import sha256

import numpy as np
import pytest

from tidemark.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def by_hand(rows, number, rounds):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, sha256(f"2:{r[0]}".encode()).hexdigest()))[:number]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        held = {}
        for _, v in kept:
            held.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*held[k])] if k in held else c for k, c in enumerate(centroids)]
    return [(i, near(v)[1], near(v)[0], [str(x) for x in centroids[near(v)[1]]]) for i, v in kept]


@pytest.mark.parametrize("factor", [1, 0.004, 4e4])  # ordinary vectors, many ties, and values beyond 64-bit sums
def test_clusters_equal_a_plain_computation(spark, factor):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 64)) + rng.integers(0, 4, (300, 1))) * factor
    vectors[50:60] = vectors[50]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + [(1, vectors[1].tolist(), "x"), (None, vectors[2].tolist(), "x")]
    odd = [(900, None, "x"), (901, [1.0] * 63, "x"), (902, [None] + [1.0] * 63, "x"), (903, [float("nan")] * 64, "x"), (904, [float("inf")] * 64, "x"),
           (905, [0.0] * 64, "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    got = clusters.cluster_vectors(spark, table, clusters=9, rounds=3).collect()
    want = by_hand(rows + odd, 9, 3)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.vec_id, r.cluster, r.distance, r.centroid) for r in got), key=key) == sorted(want, key=key)
    for k in {r.cluster for r in got}:
        assert {r.cluster_inertia for r in got if r.cluster == k} == {sum(w[2] for w in want if w[1] == k)}
    assert {r.inertia for r in got} == {sum(w[2] for w in want)}


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(7, [1e30] * 64, "x"), (8, [-1e30] * 64, "x")], SCHEMA)
    assert {(r.vec_id, r.distance) for r in clusters.cluster_vectors(spark, one).collect()} == {(7, 0), (8, 0)}
    assert {r.distance for r in clusters.cluster_vectors(spark, one, clusters=1).collect()} == {clusters.MOST_LONG}
    assert clusters.cluster_vectors(spark, one.limit(0)).count() == 0
