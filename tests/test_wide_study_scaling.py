"""Scaling tests for clustering high-dimensional data where most points are noise and the rest form many small clusters."""

import numpy as np
import pytest
from pytest import approx

from streetflux.operators import dbscan, scores
from streetflux.operators.blocks import Blocks
from streetflux.operators.dbscan import DbscanSetting
from streetflux.operators.kernels import Distances, iter_unpacked_rows
from streetflux.operators.points import ALL_FEATURES, without_feature
from tests import brute_force
from tests.test_distance_bounds import make_blobs
from tests.test_vector_operators import make_points

NUM_FEATURES = 12
SETTINGS = [
    DbscanSetting(0.3, 3),
    DbscanSetting(0.8, 6),
    *(DbscanSetting(0.5, 4, variant) for variant in range(NUM_FEATURES)),
]


def make_scattered_clusters(num_points: int) -> np.ndarray:
    """Generate small clusters in which each point may be an outlier along one feature."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(num_points // 6, NUM_FEATURES))[
        rng.integers(0, num_points // 6, num_points)
    ]
    vectors[
        np.arange(num_points), rng.integers(0, NUM_FEATURES, num_points)
    ] += rng.choice([0, 0, 0.45, 3], num_points)
    return vectors + rng.normal(0, 0.07, vectors.shape)


def test_distances_for_sparse_points_are_not_recomputed_per_variant(monkeypatch):
    points = {
        "vector": make_scattered_clusters(900),
        "weight": np.arange(900) % 2 + 1.0,
    }
    sizes = []
    original_squared = Distances.squared

    def spy_squared(*args) -> np.ndarray:
        sizes.append((squared := original_squared(*args)).size)
        return squared

    monkeypatch.setattr(Distances, "squared", spy_squared)
    setting_arrays = dbscan._SettingArrays(
        [setting._replace(min_samples=1_000) for setting in SETTINGS]
    )
    counts = setting_arrays.count(points, points)
    for (eps, _, variant), slot in zip(SETTINGS, setting_arrays.slot):
        is_neighbor = (
            brute_force.pairwise_distances(without_feature(points["vector"], variant))
            <= eps
        )
        assert list(counts[:, slot]) == list(is_neighbor @ points["weight"])
    assert sum(sizes) < 2.5 * 900**2


def test_dbscan_matches_brute_force_on_mixed_density_data(spark):
    vectors = np.vstack(
        [
            make_scattered_clusters(900),
            np.random.default_rng(6).normal(0, 0.12, (200, NUM_FEATURES)),
        ]
    )
    blocks = Blocks.pack(make_points(spark, vectors), *vectors.shape, block_points=150)
    rows = (
        dbscan.dbscan(blocks, SETTINGS, scout_from_blocks=1)
        .orderBy("point_id")
        .collect()
    )
    for i, (eps, min_samples, variant) in enumerate(SETTINGS):
        labels, is_core = brute_force.dbscan(
            without_feature(vectors, variant), eps, min_samples
        )
        assert [row.core[i] for row in rows] == list(is_core)
        assert list(
            np.unique([row.labels[i] for row in rows], return_inverse=True)[1] - 1
        ) == list(labels)


@pytest.mark.parametrize("variant", [ALL_FEATURES, 1])
def test_split_clusters_without_broadcast_centroids_emit_sums_only_for_nearby_points(
    spark, monkeypatch, variant
):
    (vectors, blob_labels), tile_dfs, original_map_part_pairs = (
        make_blobs(150, 8),
        [],
        scores.map_part_pairs,
    )
    labels = np.column_stack([np.arange(1_200) % 2, blob_labels])

    def spy_map_part_pairs(*args):
        tile_dfs.append(original_map_part_pairs(*args).localCheckpoint())
        return tile_dfs[-1]

    monkeypatch.setattr(scores, "map_part_pairs", spy_map_part_pairs)
    scorer = scores.Scores(
        make_points(spark, vectors, labels),
        3,
        [variant] * 2,
        400,
        max_broadcast_values=3 * 60,
    )
    rows = scorer.silhouettes().filter("labeling = 1").orderBy("point_id").collect()
    expected = brute_force.silhouettes(without_feature(vectors, variant), blob_labels)
    assert [row.silhouette for row in rows] == approx(expected, rel=1e-9)
    partials = [
        partial
        for partial in iter_unpacked_rows(tile_dfs[0].toArrow().to_batches())
        if partial["labeling"] == 1
    ]
    assert sum(len(partial["sums"]["total"]) for partial in partials) < 20 * len(
        vectors
    )
