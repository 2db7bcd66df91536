"""Test the memory usage of one k-means step on points that distance bounds cannot prune."""

import tracemalloc

import numpy as np

from streetflux.operators.kmeans_bounds import cluster_sums, pack_balls
from tests import brute_force


def test_kmeans_step_does_not_copy_all_points():
    vectors = np.random.default_rng(3).normal(size=(40_000, 20))
    (packed,) = pack_balls(
        {
            "point_id": np.arange(len(vectors)),
            "weight": np.ones(len(vectors)),
            "vector": vectors,
        }
    )
    tracemalloc.start()
    try:
        sums = cluster_sums(
            **packed, variant=-1, centres=vectors[:4], earlier=vectors[:4] + 0.01
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < vectors.nbytes
    assert list(sums["weight"]) == list(
        np.bincount(brute_force.pairwise_distances(vectors, vectors[:4]).argmin(axis=1))
    )
