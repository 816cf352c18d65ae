"""Clusters against plain Python, on made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

from laborstat.llm.centroids import cluster_vectors

DDL = "vec_id long, embedding array<float>, cluster string, vector int"


def plain(rows: list[tuple], number: int, rounds: int, size: int) -> set[tuple]:
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda row: (digest(f"3:{row[0]}"), row[1]))[:number]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[v for _, v in kept if nearest(v)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return sorted((i, k, d, sum(e for _, e, j in found if j == k), total,
                   digest(",".join(map(str, centroids[k])))) for i, d, k in found)


def made_up(rng: random.Random, size: int) -> list[float]:
    return [rng.randrange(-5000, 5000) / 1024 for _ in range(size)]


def test_equals_plain_version(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, 5)) for i in range(80)]
    rows += [(i, rows[3][1]) for i in range(80, 110)]  # copies
    rows += [(5, rows[5][1]), (200, None), (201, []), (202, [1.0] * 4), (203, [1.0] * 6),
             (204, [None] + [1.0] * 4), (205, [math.nan] * 5), (206, [math.inf] * 5)]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], DDL)
    got = cluster_vectors(frame, number=6, rounds=4, components=5)
    assert sorted(map(tuple, got.collect())) == plain(rows, 6, 4, 5)


def test_few_equal_or_no_vectors(spark):
    frame = lambda rows: spark.createDataFrame([(i, v, "x", 1) for i, v in rows], DDL)
    same = [(1, [0.5, -0.5]), (2, [0.5, -0.5]), (3, [0.5, -0.5])]
    got = cluster_vectors(frame(same), rounds=2, components=2).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in got] == [(0, 0, 0)] * 3
    assert cluster_vectors(frame(same), rounds=2).collect() == []
    far = cluster_vectors(frame([(1, [1e30, 0.0]), (None, [-1e30, 0.0])]), number=1, rounds=1, components=2)
    assert [(r.vec_id is None, r.distance) for r in far.orderBy("vec_id").collect()] == [
        (True, 1 << 54), (False, 1 << 54)]
