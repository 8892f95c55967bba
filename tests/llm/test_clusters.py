"""Clusters against plain k-means.  All vectors are made up for the tests."""

import hashlib
import math

import numpy as np

from docfold.llm.clusters import Cells, cluster, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string, code int"


def plain_clusters(vectors, clusters, rounds, seed=2):
    order = sorted(range(len(vectors)), key=lambda k: hashlib.sha256(f"{seed}:{k}".encode()).hexdigest())
    centroids = vectors[order[:clusters]]
    for turn in range(rounds + 1):
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        found = distances.argmin(1)
        if turn < rounds:
            centroids = np.array([vectors[found == k].sum(0) // (found == k).sum() if (found == k).any() else c
                                  for k, c in enumerate(centroids)])
    return found, distances.min(1), centroids


def test_clusters_match_plain_k_means(spark):
    rng = np.random.default_rng(3)
    made = np.vstack([rng.normal(0, 0.3, (120, 6)), rng.normal(1, 0.1, (60, 6)), np.full((40, 6), 0.25), [[900.0] * 6]]).astype(np.float32)
    odd = [(None, "other"), ([1.0] * 5, "other"), ([1.0] * 5 + [None], "other"), ([math.nan] * 6, "other"), ([math.inf] * 6, "other"),
           ([1e30] * 6, "other"), ([], "other")]
    rows = [(k, v.tolist(), "own column", 1) for k, v in enumerate(made)] + [(1000 + k, v, s, 1) for k, (v, s) in enumerate(odd)]
    got = {r.vec_id: r for r in cluster(spark.createDataFrame(rows, SCHEMA).repartition(5), 7, 3, 6).collect()}
    whole = np.floor(made.astype(float) * 256).astype(np.int64)
    found, distance, centroids = plain_clusters(whole, 7, 3)
    assert sorted(got) == list(range(len(made)))
    for k in got:
        assert (got[k].cluster, got[k].distance, got[k].centroid) == (found[k], distance[k], centroids[found[k]].tolist())
        assert (got[k].cluster_inertia, got[k].inertia) == (distance[found == found[k]].sum(), distance.sum())


def test_bounds_never_hide_the_nearest_centroid():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-5, 6, (3000, 4))  # small numbers, so that many distances are equal
    centroids = rng.integers(-5, 6, (9, 4))
    cells = Cells(np.column_stack([vectors.min(0), vectors.max(0), vectors.mean(0), vectors.std(0)]))
    got = nearest(cells.code(vectors), vectors, centroids, cells.tables(centroids))
    assert (got == ((vectors[:, None] - centroids) ** 2).sum(2).argmin(1)).all()


def test_few_and_no_vectors(spark):
    rows = [(None, [0.5, 0.5], "", 0), (1, [0.5, 0.5], "", 0), (1, [-3.0, 0.0], "", 0)]
    made = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.distance for r in cluster(made, 5, 2, 2).collect()) == [0, 0, 0]
    assert cluster(made.where("false"), 5, 2, 2).count() == 0
