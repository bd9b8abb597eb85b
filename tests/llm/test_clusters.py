"""Clusters with gap heaps against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from diskfleet.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, distance string"


def plain(rows, count=16, rounds=3):
    """Cluster, distance and centroid digest of each kept row (id, vector), measuring everything every time."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:count]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for last in range(rounds + 1):
        nearest = [min(range(len(centroids)), key=lambda k: (far(v, centroids[k]), k)) for _, v in kept]
        if last < rounds:
            for k in range(len(centroids)):
                own = [v for (_, v), c in zip(kept, nearest) if c == k]
                centroids[k] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[k]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i is None, i or 0, c, far(v, centroids[c]), digests[c]) for (i, v), c in zip(kept, nearest))


def report(spark, rows):
    found = clusters.cluster_report(spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)).collect()
    totals = {}
    for r in found:
        totals[r.cluster] = totals.get(r.cluster, 0) + r.distance
    assert all((r.cluster_inertia, r.inertia) == (totals[r.cluster], sum(totals.values())) for r in found)
    return sorted((r.vec_id is None, r.vec_id or 0, r.cluster, r.distance, r.centroid_sha256) for r in found)


@pytest.fixture(scope="module")
def made():
    draw = random.Random(4)
    middles = [[draw.gauss(0, 0.3) for _ in range(64)] for _ in range(9)]
    rows = [(i, [x + draw.gauss(0, 0.15) for x in middles[i % 9]]) for i in range(900)]
    rows += [(1000 + i, [0.25] * 64) for i in range(300)]  # one vector for a quarter of all rows
    odd = [[1.0] * 63, [1.0] * 65, [], None, [None, *[0.5] * 63], [math.nan, *[0.5] * 63], [math.inf, *[0.5] * 63]]
    return rows + [(2000 + i, v) for i, v in enumerate(odd)] + [(7, rows[7][1]), (7, rows[8][1]), (None, rows[3][1]), (3000, [1000.0] * 64), (3001, [90_000.5] * 64)]


def test_clusters_equal_plain_k_means(spark, made):
    assert report(spark, made) == plain(made)


def test_few_rows_and_none(spark, made):
    for rows in (made[:1], made[:5], [made[0]] * 20):
        assert report(spark, rows) == plain(rows)
    assert report(spark, []) == []


def test_later_rounds_measure_few_vectors(spark):
    draw = random.Random(5)
    middles = [[draw.uniform(-1, 1) for _ in range(64)] for _ in range(4)]
    rows = [(i, [x + draw.gauss(0, 0.02) for x in middles[i % 4]]) for i in range(4000)]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found = clusters.cluster_vectors(table, clusters=4, rounds=6)
    assert found.measured[0] == 4000 and found.measured[-1] < 400, found.measured


def test_only_expired_gaps_are_measured():
    block = clusters.first_block(np.array([[0, 0], [10, 0], [4, 0]]), 2)
    assert sorted(clusters.reassign(block, np.array([[0, 0], [10, 0]]), [0.0, 0.0])) == [0, 1, 2]
    assert block.clusters.tolist() == [0, 1, 0]
    assert clusters.reassign(block, np.array([[1, 0], [8, 0]]), [3.0, 3.0]).tolist() == [2]
    assert block.clusters.tolist() == [0, 1, 0]
