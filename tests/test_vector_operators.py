"""Tests for the distributed operators, with blocks, tiles and brackets small enough to exercise every multi-partition path."""

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from streetflux.operators import distance_sums
from streetflux.operators.blocks import Blocks, get_cell_block_ids
from streetflux.operators.components import connected_components
from streetflux.operators.dbscan import DbscanSetting, dbscan
from streetflux.operators.features import unpivot_columns, correlate, fit_features
from streetflux.operators.kernels import (
    Distances,
    concat,
    map_part_pairs,
    take,
    iter_unpacked_rows,
)
from streetflux.operators.kmeans import (
    FitConfig,
    ClusteringSpec,
    fit_kmeans,
    run_restarts,
)
from streetflux.operators.kmeans_bounds import cluster_sums, pack_balls
from streetflux.operators.medians import exact_medians
from streetflux.operators.neighbors import NeighborSearch, pairs_within
from streetflux.operators.points import (
    ALL_FEATURES,
    NOISE,
    deduplicate_points,
    rows_to_points,
    without_feature,
)
from streetflux.operators.scores import SamplingConfig, Scores
from tests import brute_force
from tests.support import assert_rows


def make_edge_case_vectors(num_rows: int = 900, seed: int = 0) -> np.ndarray:
    """Generate imbalanced blobs, a long thin chain, noise, an extreme outlier, and one vector repeated in a third of the rows."""
    rng = np.random.default_rng(seed)
    base_size = num_rows // 9
    chain = np.column_stack(
        [
            np.linspace(-8, 8, base_size),
            np.full(base_size, 5.0),
            rng.normal(0, 0.02, base_size),
        ]
    )
    groups = [
        rng.normal(0, 0.3, (3 * base_size, 3)),
        rng.normal((1.6, 0, 0), 0.15, (base_size, 3)),
        chain,
        rng.uniform(-4, 4, (base_size - 1, 3)),
        [[900.0, -900.0, 0.0]],
        np.tile([0.2, -0.9, 0.1], (3 * base_size, 1)),
    ]
    return rng.permutation(np.vstack(groups))


def make_points(spark, vectors: np.ndarray, labels: np.ndarray | None = None):
    columns = {"row_id": np.arange(len(vectors)), "vector": list(vectors)}
    if labels is None:
        return rows_to_points(spark.createDataFrame(pa.table(columns)))
    columns["labels"] = list(
        np.where(labels < 0, NOISE, labels).reshape(len(vectors), -1)
    )
    return rows_to_points(spark.createDataFrame(pa.table(columns)), "labels")


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    return make_edge_case_vectors()


@pytest.fixture(scope="module")
def blocks(spark, vectors) -> Blocks:
    return Blocks.pack(
        make_points(spark, vectors),
        *vectors.shape,
        block_points=25,
        min_region_blocks=1,
    )


def test_duplicate_vectors_are_split_across_bounded_blocks(blocks):
    sizes = [
        len(block["members"]["point_id"])
        for block in iter_unpacked_rows(blocks.frame.toArrow().to_batches())
    ]
    assert sum(sizes) == 900 and max(sizes) <= 60


@pytest.mark.parametrize("side", [40, 120])
def test_visits_per_block_stay_bounded_with_low_max_regions(spark, side):
    lattice = np.indices((side, side)).reshape(2, -1).T.astype(float)
    blocks = Blocks.pack(
        make_points(spark, lattice),
        *lattice.shape,
        block_points=25,
        min_region_blocks=1,
        max_regions=3,
    )
    visits_df = blocks.visit(
        lambda members, **_: {
            **members,
            "squared_reach": np.ones(len(members["vector"])),
        },
        lambda home, travellers, near: (
            (get_cell_block_ids(cell), travellers, distances <= 1)
            for cell, distances in near
        ),
        lambda block, visitors, **_: [
            {"block": block, "home": np.unique(visitors["home"])}
        ],
        "block BIGINT, home BIGINT",
    )
    visit_counts = [
        row["count"] for row in visits_df.distinct().groupBy("home").count().collect()
    ]
    assert (
        1 < blocks.layout.regions <= 6
        and len(visit_counts) > len(lattice) / 40
        and np.mean(visit_counts) < 8
    )
    assert pairs_within(blocks, 1.1).count() == 2 * side * (side - 1)


def test_radius_join_returns_each_pair_once(blocks, vectors):
    distances = brute_force.pairwise_distances(vectors)
    pairs = zip(*np.nonzero(np.triu(distances <= 0.3, 1)))
    assert_rows(
        pairs_within(blocks, 0.3),
        [(int(a), int(b), float(distances[a, b])) for a, b in pairs],
    )


def test_nearest_neighbors_are_exact_across_blocks(blocks, vectors):
    distances = (
        NeighborSearch(blocks, 30)
        .nearest()
        .orderBy("row_id", "neighbor_rank")
        .toArrow()["distance"]
        .to_numpy()
    )
    assert distances.reshape(-1, 30) == approx(
        np.sort(brute_force.pairwise_distances(vectors))[:, :30], abs=1e-12
    )


def test_sampled_query_points_have_exact_k_distances(blocks, vectors):
    fifth_neighbor_df = (
        NeighborSearch(blocks, 5).nearest(query_share=0.2).filter("neighbor_rank = 5")
    )
    k_distances = {row.row_id: row.distance for row in fifth_neighbor_df.collect()}
    assert 120 < len(k_distances) < 240
    assert list(k_distances.values()) == approx(
        list(np.sort(brute_force.pairwise_distances(vectors))[list(k_distances), 4])
    )


def test_tuned_search_approximates_target_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(2_000, 6))
    search = NeighborSearch(
        Blocks.pack(make_points(spark, vectors), *vectors.shape, block_points=50), 10
    )
    reach = search.reach_for(0.95, query_share=0.25)
    distances = (
        search.nearest(reach)
        .orderBy("row_id", "neighbor_rank")
        .toArrow()["distance"]
        .to_numpy()
        .reshape(-1, 10)
    )
    assert reach < 0.8
    assert (
        distances <= np.sort(brute_force.pairwise_distances(vectors))[:, [9]] + 1e-9
    ).mean() == approx(0.95, abs=0.015)


def expected_labels(vectors: np.ndarray, setting: DbscanSetting) -> tuple[list, list]:
    labels, is_core = brute_force.dbscan(vectors, setting.eps, setting.min_samples)
    min_core_ids = {
        label: np.flatnonzero(is_core & (labels == label))[0]
        for label in set(labels) - {-1}
    }
    return [min_core_ids.get(label, NOISE) for label in labels], list(is_core)


@pytest.mark.parametrize("scout_from_blocks", [0, 10_000], ids=["scouting", "direct"])
def test_dbscan_matches_brute_force(blocks, vectors, scout_from_blocks):
    settings = [
        DbscanSetting(eps, min_samples)
        for eps in (0.08, 0.2, 0.45, 1.5)
        for min_samples in (1, 3, 12, 400)
    ]
    result = dbscan(blocks, settings, scout_from_blocks).orderBy("point_id").toArrow()
    labels, is_core = (
        np.array(result[name].to_pylist()) for name in ("labels", "core")
    )
    for i, setting in enumerate(settings):
        assert (list(labels[:, i]), list(is_core[:, i])) == expected_labels(
            vectors, setting
        ), setting


@pytest.mark.parametrize("scout_from_blocks", [0, 10_000], ids=["scouting", "direct"])
def test_dbscan_feature_ablation_reuses_deduplicated_blocks(
    spark, vectors, scout_from_blocks
):
    settings = [
        DbscanSetting(eps, 6, variant)
        for variant in (0, ALL_FEATURES, 2, 1)
        for eps in (0.07, 0.2)
    ]
    blocks = Blocks.pack(
        deduplicate_points(make_points(spark, vectors)),
        *vectors.shape,
        block_points=40,
        min_region_blocks=1,
    )
    packed_count = sum(
        len(block["members"]["point_id"])
        for block in iter_unpacked_rows(blocks.frame.toArrow().to_batches())
    )
    rows = dbscan(blocks, settings, scout_from_blocks).collect()
    assert packed_count == len(rows) == 601
    for i, setting in enumerate(settings):
        labels, is_core = expected_labels(
            vectors[:, np.arange(3) != setting.variant], setting
        )
        assert all(
            (row.labels[i], row.core[i])
            == (labels[row.point_id], is_core[row.point_id])
            for row in rows
        )


@pytest.mark.parametrize(
    "max_local_edges", [0, 10_000], ids=["star steps", "one task per graph"]
)
def test_connected_components_on_shuffled_chain_and_star_graphs(spark, max_local_edges):
    chain = [int(node) for node in np.random.default_rng(1).permutation(100) - 50]
    edges = [(0, a, b) for a, b in zip(chain, chain[1:])] + [
        (0, 500, 501),
        (0, 501, 500),
        (0, 7, 7),
    ]
    edges += [(1, 40, node) for node in range(3, 90)]
    components_df = connected_components(
        spark.createDataFrame(edges, "g LONG, a LONG, b LONG"), ["g"], max_local_edges
    )
    expected = (
        [(0, node, -50) for node in range(-49, 50)]
        + [(0, 501, 500)]
        + [(1, node, 3) for node in range(4, 90)]
    )
    assert_rows(components_df, expected)


@pytest.mark.parametrize(
    "limits",
    [(100, 0), ()],
    ids=["many tiles, joined centres", "one tile, broadcast centres"],
)
def test_scores_for_multiple_labelings_match_brute_force(spark, vectors, limits):
    labelings = [
        brute_force.dbscan(vectors, 0.2, 6)[0],
        brute_force.dbscan(vectors, 0.15, 1)[0],
        np.arange(900) % 3,
        np.where(np.arange(900) < 10, -1, 0),
        np.arange(900),
        brute_force.dbscan(vectors[:, 1:], 0.2, 6)[0],
        np.arange(900) % 3,
        vectors[:, 0] > 0.5,
    ]
    variants = [*[ALL_FEATURES] * 5, 0, 2, 0]
    summary_df = Scores(
        make_points(spark, vectors, np.column_stack(labelings)), 3, variants, *limits
    ).summary()
    projected = [vectors[:, np.arange(3) != variant] for variant in variants]
    assert_rows(
        summary_df.select(
            "labeling",
            "n_clusters",
            "silhouette",
            "davies_bouldin",
            "calinski_harabasz",
        ),
        [
            (i, *brute_force.compute_cluster_scores(projected[i], labels * 1))
            for i, labels in enumerate(labelings)
        ],
    )


def test_each_partition_pair_is_processed_exactly_once(spark):
    def count_pairs(first, second=None):
        first_size = len(first["id"])
        yield {
            "pairs": (
                first_size * len(second["id"])
                if second
                else first_size * (first_size - 1) // 2
            )
        }

    tiles_df = map_part_pairs(spark.range(100), "id", 5, count_pairs, "pairs BIGINT")
    assert_rows(tiles_df.selectExpr("count(*)", "sum(pairs)"), [(15, 4_950)])


def test_tile_reuses_distances_across_variants_within_open_sums_limit(
    monkeypatch, vectors
):
    ids = np.arange(len(vectors))
    matrices = []
    original_squared = Distances.squared
    points = dict(
        point_id=ids,
        weight=ids % 2 + 1.0,
        vector=vectors,
        labels=ids[:, None] % [7, 2, 3, 4],
    )

    def spy_squared(*args) -> np.ndarray:
        matrices.append(original_squared(*args))
        return matrices[-1]

    def compute_totals() -> list[float]:
        partials = distance_sums.mutual_sums(
            [ALL_FEATURES, 0, 1, 2], take(points, ids < 400), take(points, ids >= 400)
        )
        sums = concat(
            [
                {name: partial[name] for name in ("point_id", "label", "total")}
                for partial in partials
            ]
        )
        return list(
            sums["total"][np.lexsort([sums["total"], sums["label"], sums["point_id"]])]
        )

    monkeypatch.setattr(Distances, "squared", spy_squared)
    single_pass_totals = compute_totals()
    assert sum(matrix.size for matrix in matrices) == 400 * 500
    monkeypatch.setattr(distance_sums, "MAX_OPEN_SUMS", 1_000)
    assert compute_totals() == approx(single_pass_totals)


def test_small_nested_clusters_are_not_split_across_panels(spark, vectors):
    ids = np.arange(len(vectors))
    labelings = np.column_stack([ids // 3, ids // 9, ids // 450])
    scores = Scores(
        make_points(spark, vectors, labelings), 3, [ALL_FEATURES] * 3, tile_points=100
    )
    _, split_clusters_df = scores._bundled(scores.points)
    assert split_clusters_df.count() == 2
    expected = [
        (i, brute_force.compute_cluster_scores(vectors, labels)[1])
        for i, labels in enumerate(labelings.T)
    ]
    assert_rows(scores.mean_silhouette().select("labeling", "silhouette"), expected)


def test_noise_is_scored_but_excluded_from_cluster_count(spark):
    points_df = make_points(
        spark, np.array([[0.0], [1], [4], [6], [20]]), np.array([0, 0, 1, 1, -1])
    )
    row = Scores(points_df, 1).summary().first()
    assert row.n_clusters == 2
    assert (row.silhouette, row.davies_bouldin, row.calinski_harabasz) == approx(
        (0.522987, 0.244444, 103.32), abs=1e-6
    )


def test_davies_bouldin_is_zero_for_coincident_centroids(spark):
    points_df = make_points(
        spark, np.array([[0.1], [0.5], [0.2], [0.4]]), np.array([0, 0, 1, 1])
    )
    assert Scores(points_df, 1).summary().first().davies_bouldin == 0


def test_sampled_silhouette_is_accurate_for_imbalanced_clusters(spark):
    vectors = make_edge_case_vectors(45_000, seed=3)
    labels = np.select(
        [np.arange(len(vectors)) < 2, vectors[:, 1] > 4.5, vectors[:, 0] > 3],
        [3, 2, 1],
        0,
    )
    scores = Scores(make_points(spark, vectors, labels), 3)
    estimate = (
        scores.mean_silhouette(SamplingConfig(queries=4_096, per_group=4_096))
        .first()
        .silhouette
    )
    assert estimate == approx(scores.mean_silhouette().first().silhouette, abs=0.02)


def test_kmeans_assigns_rare_vectors_to_separate_clusters(spark):
    vectors = np.repeat([[-1.0], [1.0], [0.9], [-0.8]], [5_000, 5_000, 1, 1], axis=0)
    model = fit_kmeans(make_points(spark, vectors), [ClusteringSpec(4)])[
        ClusteringSpec(4)
    ]
    assert model.means.ravel() == approx(
        [-1, 1, 0.9, -0.8]
    ) and model.inertia == approx(0, abs=1e-9)


@pytest.mark.parametrize("tolerance", [0.005, 0.05])
def test_restarts_converge_on_all_points_and_lowest_inertia_is_selected(
    spark, tolerance
):
    vectors = np.random.default_rng(5).normal(size=(6_000, 4))
    points_df = make_points(spark, vectors).repartition(2).cache()
    config = FitConfig(seed=7, tolerance=tolerance)
    runs = run_restarts(points_df, [ClusteringSpec(5)], config)
    for run in runs:
        labels = brute_force.pairwise_distances(vectors, run.split.anchors).argmin(
            axis=1
        )
        assert run.settled and run.split.means == approx(
            brute_force.means(vectors, labels)
        )
        assert run.split.inertia == approx(brute_force.inertia(vectors, labels))
        assert (
            brute_force.pairwise_distances(vectors, run.split.means).argmin(axis=1)
            != labels
        ).mean() <= tolerance
    assert len({run.split.inertia for run in runs}) == 10
    if tolerance > 0.01:
        best_model = fit_kmeans(
            points_df.repartition(3), [ClusteringSpec(2), ClusteringSpec(5)], config
        )[ClusteringSpec(5)]
        assert best_model.inertia == approx(
            min(run.split.inertia for run in runs), rel=1e-12
        )


@pytest.mark.parametrize("variant", [ALL_FEATURES, 0])
def test_cluster_sums_with_bounds_match_plain_lloyd_step(vectors, variant):
    ids = np.arange(len(vectors))[::-1]
    projected = without_feature(vectors, variant)
    weights = ids % 3 + 1.0
    rng = np.random.default_rng(variant + 1)
    (packed,) = pack_balls({"point_id": ids, "weight": weights, "vector": vectors})
    for drift in (0, 0.01, 0.3, 3):
        prev_centroids = without_feature(rng.normal(size=(5, 3)), variant)
        centroids = prev_centroids + without_feature(
            rng.normal(size=(5, 3)) * drift, variant
        )
        prev_labels, labels = (
            brute_force.pairwise_distances(projected, c).argmin(axis=1)
            for c in (prev_centroids, centroids)
        )
        sums = cluster_sums(
            **packed, variant=variant, centres=centroids, earlier=prev_centroids
        )
        assert list(sums["cluster"]) == sorted(set(labels))
        for i, mask in enumerate(labels == cluster for cluster in sums["cluster"]):
            offsets = projected[mask] - centroids[labels[mask]]
            assert (sums["first_id"][i], sums["moved"][i]) == (
                ids[mask].min(),
                weights[mask] @ (prev_labels != labels)[mask],
            )
            assert sums["squares"][i] == approx(
                weights[mask] @ (offsets**2).sum(axis=1)
            )
            assert sums["offset"][i] == approx(weights[mask] @ offsets)


def test_bounds_prune_most_distance_computations_on_clustered_points(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(12, 10))[rng.integers(0, 12, 8_000)] + rng.normal(
        0, 0.08, (8_000, 10)
    )
    runs = run_restarts(
        make_points(spark, vectors).coalesce(1),
        [ClusteringSpec(4), ClusteringSpec(4, variant=3)],
    )
    assert sum(run.measured for run in runs) < 0.5 * sum(
        run.steps for run in runs
    ) * 4 * len(vectors)


@pytest.mark.parametrize("rows", [30_000, 30_001])
def test_medians_are_exact_after_repeated_bracket_narrowing(spark, rows):
    rng = np.random.default_rng(rows)
    columns = {
        "smooth": rng.normal(size=rows),
        "skewed": rng.lognormal(sigma=9, size=rows),
        "two halves": np.where(
            np.arange(rows) % 2, rng.uniform(100, 200, rows), rng.uniform(0, 1, rows)
        ),
        "hot middle": np.where(np.arange(rows) % 3, rng.normal(size=rows), 0.01),
        "two values": np.arange(rows) % 2 * 1.0,
        "constant": np.full(rows, 0.1),
    }
    unpivoted_df = unpivot_columns(
        spark.createDataFrame(pa.table(columns)), list(columns)
    )
    medians = exact_medians(
        unpivoted_df, dict.fromkeys(range(len(columns)), rows), max_bracket_values=2
    )
    assert medians == dict(enumerate(map(np.median, columns.values())))


def test_features_impute_missing_values_and_handle_constant_and_null_columns(spark):
    rows = [
        (1.0, 1),
        (2.0, 2),
        (3.0, 3),
        (4.0, 4),
        (float("nan"), None),
        (float("inf"), None),
    ]
    df = spark.createDataFrame(rows, "x DOUBLE, n INT").selectExpr(
        "*",
        "0.1D AS same",
        "double(NULL) AS unknown",
        "true AS flag",
        "1L AS time_stamp",
    )
    feature_stats, row_count = fit_features(df)
    x, n, constant = feature_stats
    assert (row_count, x.median, n.median, constant.mean, constant.deviation) == (
        6,
        2.5,
        2.5,
        0.1,
        0,
    )
    assert x.deviation == approx(np.std([1, 2, 3, 4, 2.5, 2.5]))
    correlations_df = correlate(
        df, ["x", "n", "same", "unknown"], feature_stats
    ).filter("feature_a = 'x'")
    assert_rows(
        correlations_df.select("feature_b", "r"),
        [("x", 1.0), ("n", 1.0), ("same", None), ("unknown", None)],
    )


def test_distances_are_numerically_stable_far_from_origin():
    vectors = np.array(
        [[1e6, 1e6], [1e6, 1e6 + 0.5], [0.0, 0.0], [0.0, 0.1], [1e6, 1e6]]
    )
    assert np.sqrt(Distances(vectors, vectors).squared()) == approx(
        brute_force.pairwise_distances(vectors), rel=1e-10, abs=0
    )


def test_distances_are_numerically_stable_when_excluding_a_feature():
    vectors = np.array(
        [[1e6, 0.3, 1], [-7.7, 0.3, 1], [0.1, 0.3 + 1e-9, 1], [3.3, 5, 2], [1e6, 5, -2]]
    )
    distances = Distances(vectors, vectors)
    for variant in range(3):
        expected = brute_force.pairwise_distances(without_feature(vectors, variant))
        assert np.sqrt(distances.without(variant, distances.squared())) == approx(
            expected, rel=1e-10, abs=0
        )
