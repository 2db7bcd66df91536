"""Each feature variant of a large tile is processed by a separate task."""

import numpy as np

from streetflux.operators import kernels, scores
from streetflux.operators.points import ALL_FEATURES, without_feature
from tests import brute_force
from tests.support import assert_rows
from tests.test_vector_operators import make_points


def test_full_tiles_are_processed_with_one_variant_per_task(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(600, 3))
    labels = np.arange(600)[:, None] % [2, 3, 4]
    variants = [ALL_FEATURES, 0, 2]
    tile_dfs = []
    original_map_part_pairs = scores.map_part_pairs

    def capture_tiles(*args):
        tile_dfs.append(original_map_part_pairs(*args).localCheckpoint())
        return tile_dfs[-1]

    monkeypatch.setattr(scores, "map_part_pairs", capture_tiles)
    monkeypatch.setattr(kernels, "NEAR_PARTS", 2)
    actual_df = scores.Scores(
        make_points(spark, vectors, labels), 3, variants, tile_points=200
    ).mean_silhouette()
    expected = (
        brute_force.compute_cluster_scores(
            without_feature(vectors, variant), cluster_ids
        )[1]
        for variant, cluster_ids in zip(variants, labels.T)
    )
    assert_rows(actual_df.select("labeling", "silhouette"), enumerate(expected))
    labelings_per_task_df = (
        tile_dfs[0]
        .selectExpr("spark_partition_id() AS task", "labeling")
        .distinct()
        .groupBy("task")
        .count()
    )
    assert {row["count"] for row in labelings_per_task_df.collect()} == {1}
