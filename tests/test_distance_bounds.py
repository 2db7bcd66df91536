"""Test that exact silhouette scoring computes and emits distance sums only for a point's candidate nearest clusters."""

import numpy as np
from pytest import approx

from streetflux.operators import distance_sums, scores
from streetflux.operators.kernels import (
    Distances,
    Rows,
    concat,
    take,
    to_batch,
    to_rows,
    iter_unpacked_rows,
)
from streetflux.operators.points import ALL_FEATURES, without_feature
from tests import brute_force
from tests.test_vector_operators import make_points


def make_blobs(num_clusters: int, cluster_size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(4)
    labels = np.arange(num_clusters * cluster_size) // cluster_size
    return (
        rng.uniform(-20, 20, (num_clusters, 3))[labels]
        + rng.normal(0, 0.3, (len(labels), 3)),
        labels,
    )


def split_bounded_points(
    vectors: np.ndarray, labels: np.ndarray, variants: list[int]
) -> tuple[list[Rows], Rows, Rows]:
    """Return cluster summaries for each column of ``labels`` and two partitions of points with distance bounds."""
    ids, summaries = np.arange(len(vectors)), []
    for variant, assignments in zip(variants, labels.T):
        clusters = [
            without_feature(vectors, variant)[assignments == label]
            for label in np.unique(assignments)
        ]
        centroids, variances = zip(
            *((cluster.mean(axis=0), cluster.var(axis=0).sum()) for cluster in clusters)
        )
        summaries.append(
            {
                "label": np.unique(assignments),
                "vector": np.array(centroids),
                "spread": np.array(variances),
            }
        )
    cluster_sizes = np.column_stack(
        [np.bincount(assignments)[assignments] for assignments in labels.T]
    )
    points = dict(
        point_id=ids,
        weight=np.ones(len(ids)),
        vector=vectors,
        labels=labels,
        sizes=cluster_sizes,
    )
    (bounded_points,) = distance_sums.with_bounds(variants, summaries, points)
    return (
        summaries,
        take(bounded_points, ids % 2 == 0),
        take(bounded_points, ids % 2 == 1),
    )


def test_tiles_emit_few_partial_sums_per_point_with_many_large_clusters(
    spark, monkeypatch
):
    (vectors, labels), tile_outputs, original_map_part_pairs = (
        make_blobs(12, 100),
        [],
        scores.map_part_pairs,
    )

    def spy_map_part_pairs(*args):
        tile_outputs.append(original_map_part_pairs(*args))
        return tile_outputs[-1]

    monkeypatch.setattr(scores, "map_part_pairs", spy_map_part_pairs)
    actual = (
        scores.Scores(make_points(spark, vectors, labels), 3, tile_points=400)
        .mean_silhouette()
        .first()
    )
    assert actual.silhouette == approx(
        brute_force.compute_cluster_scores(vectors, labels)[1], rel=1e-9
    )
    partials = list(iter_unpacked_rows(tile_outputs[0].toArrow().to_batches()))
    assert len(partials) == 3 * 3 and sum(
        len(partial["sums"]["total"]) for partial in partials
    ) < 3 * 2.5 * len(vectors)


def test_partial_sums_merge_incrementally_and_drop_clusters_pruned_by_any_tile(
    monkeypatch,
):
    def make_batch(labels: list[int]):
        common_fields = dict(
            point_id=7, weight=1.0, own=False, total=1.5, size=2.0, whole=6.0
        )
        return to_batch(
            {
                "home": 0,
                "labeling": 0,
                "sums": {"label": np.array(labels), **common_fields},
            }
        )

    monkeypatch.setattr(distance_sums, "_MAX_WAITING_SUMS", 2)
    (merged,) = map(
        to_rows,
        distance_sums.merge_partial_sums(map(make_batch, [[1, 2], [2], [2, 1]])),
    )
    assert [list(merged[name]) for name in ("label", "total", "size")] == [
        [2],
        [4.5],
        [6.0],
    ]


def count_computed_distances(
    monkeypatch, vectors: np.ndarray, labels: np.ndarray, variants: list[int]
) -> int:
    """Count the distances computed for the tile between the two partitions, and verify the sums for point 0."""
    (summaries, left, right), counts, original = (
        split_bounded_points(vectors, labels, variants),
        [],
        Distances.squared,
    )

    def spy_squared(*args) -> np.ndarray:
        counts.append((squared := original(*args)).size)
        return squared

    monkeypatch.setattr(Distances, "squared", spy_squared)
    partials = list(distance_sums.parcels_of_sums(variants, summaries, left, right))
    for labeling, variant in enumerate(variants):
        sums = concat(
            [partial["sums"] for partial in partials if partial["labeling"] == labeling]
        )
        sums = take(sums, sums["point_id"] == 0)
        distances = np.linalg.norm(
            without_feature(right["vector"] - vectors[0], variant), axis=1
        )
        assert len(sums["label"]) >= 2
        assert sums["total"] == approx(
            np.bincount(right["labels"][:, labeling], distances)[sums["label"]]
        )
    return sum(counts)


def test_distant_clusters_are_pruned_in_every_variant(monkeypatch):
    vectors, labels = make_blobs(12, 512)
    num_pairs = count_computed_distances(
        monkeypatch, vectors, np.column_stack([labels] * 3), [ALL_FEATURES, 0, 1]
    )
    assert num_pairs < 0.3 * 3 * (len(vectors) / 2) ** 2


def test_many_clusters_in_one_variant_do_not_recompute_distances_in_others(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(2_000, 3))
    ids = np.arange(2_000)
    monkeypatch.setattr(distance_sums, "MAX_OPEN_SUMS", 5_000)
    num_pairs = count_computed_distances(
        monkeypatch, vectors, ids[:, None] // [200, 1_000, 1_000], [ALL_FEATURES, 0, 1]
    )
    assert num_pairs == approx((2 + 1 + 1) * 1_000**2, rel=0.01)
