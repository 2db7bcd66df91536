"""Tests for the shuffle, memory and compute costs of exact silhouettes as point, cluster and labeling counts grow."""

import tracemalloc

import numpy as np
import pytest
from pytest import approx

from streetflux.operators import distance_sums, kernels, scores
from streetflux.operators.kernels import concat, to_batch, to_rows, iter_unpacked_rows
from streetflux.operators.points import ALL_FEATURES, without_feature
from tests import brute_force
from tests.test_distance_bounds import (
    make_blobs,
    split_bounded_points,
    count_computed_distances,
)
from tests.test_vector_operators import make_points


def measure_shuffled_sums_per_point(
    spark, monkeypatch, vectors: np.ndarray, labels: np.ndarray, parts: int
) -> float:
    """Check the silhouette against brute force and return the number of partial sums shuffled per point."""
    tile_dfs = []
    original_map_part_pairs = scores.map_part_pairs

    def capture_tiles(*args):
        tile_dfs.append(original_map_part_pairs(*args).localCheckpoint())
        return tile_dfs[-1]

    monkeypatch.setattr(scores, "map_part_pairs", capture_tiles)
    scorer = scores.Scores(
        make_points(spark, vectors, labels), 3, tile_points=len(vectors) // parts
    )
    assert scorer.mean_silhouette().first().silhouette == approx(
        brute_force.compute_cluster_scores(vectors, labels)[1], rel=1e-9
    )
    return sum(
        len(row["sums"]["total"])
        for row in iter_unpacked_rows(tile_dfs[0].toArrow().to_batches())
    ) / len(vectors)


def test_cluster_emits_partial_sums_only_for_required_partitions(spark, monkeypatch):
    assert (
        measure_shuffled_sums_per_point(
            spark, monkeypatch, *make_blobs(12, 100), parts=4
        )
        < 4
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_OPEN_SUMS": 600}, {"_MAX_SHARING_GROUPS": 2, "_MAX_WAITING_SUMS": 50}],
    ids=["both directions at once", "directions apart", "groups measured alone"],
)
def test_mean_distances_are_exact_for_weighted_clusters_of_any_size(
    monkeypatch, limits
):
    (vectors, blob_labels), rng = make_blobs(7, 100), np.random.default_rng(3)
    bin_labels = np.unique(np.round(vectors[:, 0] * 8), return_inverse=True)[1]
    labels = np.column_stack(
        [
            blob_labels,
            np.minimum(blob_labels, 4),
            bin_labels,
            rng.integers(0, 9, 700),
            blob_labels % 3,
        ]
    )
    variants = [*[ALL_FEATURES] * 4, 1]
    summaries, first, second = split_bounded_points(vectors, labels, variants)
    first, second = (
        {**part, "weight": 2 * part["weight"], "sizes": 2.0 * part["sizes"]}
        for part in (first, second)
    )
    for name, value in limits.items():
        monkeypatch.setattr(distance_sums, name, value)
    tiles = [
        distance_sums.parcels_of_sums(variants, summaries, *tile)
        for tile in ([first], [second], [first, second])
    ]
    partial_sums = sorted(
        (row for tile in tiles for row in tile),
        key=lambda row: (row["home"], row["labeling"]),
    )
    actual = concat(
        list(map(to_rows, distance_sums.mean_distances(map(to_batch, partial_sums))))
    )
    for labeling, (variant, cluster_ids) in enumerate(zip(variants, labels.T)):
        is_member = cluster_ids[:, None] == np.unique(cluster_ids)
        totals = (
            2
            * brute_force.pairwise_distances(without_feature(vectors, variant))
            @ is_member
        )
        means = totals / (2 * is_member.sum(axis=0) - is_member)
        mask = actual["labeling"] == labeling
        assert sorted(ids := actual["point_id"][mask]) == list(range(700))
        assert actual["own_distance"][mask] == approx(means[is_member][ids], rel=1e-9)
        assert actual["other_distance"][mask] == approx(
            np.where(is_member, np.inf, means).min(axis=1)[ids], rel=1e-9
        )


def test_constant_columns_add_little_to_packed_size():
    sums = {
        "total": np.random.default_rng(0).random(5_000),
        "label": np.full(5_000, 7),
        "size": np.full(5_000, 9.0),
    }
    packed = to_batch({"sums": sums})
    (row,) = iter_unpacked_rows([packed])
    assert all(np.array_equal(row["sums"][name], sums[name]) for name in sums)
    assert packed.nbytes < 1.1 * sums["total"].nbytes


def test_small_clusters_do_not_require_distances_for_entire_chunks(monkeypatch):
    vectors, labels = make_blobs(100, 60)
    num_distances = count_computed_distances(
        monkeypatch, vectors, np.column_stack([labels] * 2), [ALL_FEATURES, 0]
    )
    assert num_distances < 0.2 * 2 * (len(vectors) / 2) ** 2


def test_sums_per_point_stay_bounded_with_many_partitions_and_no_pruning(
    spark, monkeypatch
):
    monkeypatch.setattr(kernels, "NEAR_PARTS", 2)
    vectors = np.random.default_rng(2).normal(size=(1_440, 3))
    assert (
        measure_shuffled_sums_per_point(
            spark, monkeypatch, vectors, np.arange(1_440) % 2, parts=16
        )
        < 11
    )


def test_tile_does_not_allocate_sums_for_pruned_clusters():
    vectors, labels = make_blobs(300, 40)
    summaries, first, second = split_bounded_points(
        vectors, labels[:, None], [ALL_FEATURES]
    )
    tracemalloc.start()
    try:
        partial_sums = list(
            distance_sums.parcels_of_sums([ALL_FEATURES], summaries, first, second)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(partial_sums) == 2 and peak < 300 * first["weight"].nbytes
