"""Check clustering jobs that cannot be expressed in SQL against brute-force results and expected invariants."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx
from streetflux.operators.study import Study
from tests import brute_force
from tests.support import assert_rows, read_input_table, append_input_file


@pytest.fixture(scope="module")
def table(small_data) -> pd.DataFrame:
    return read_input_table(small_data, "study_rows").to_pandas()


@pytest.fixture(scope="module")
def scaled(table) -> pd.DataFrame:
    return brute_force.standardise_features(table)


def to_indexed_pandas(df, *index_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def assert_near_optimal_clustering(
    result: pd.DataFrame, scaled: pd.DataFrame, k: int = 4
) -> None:
    vectors = scaled.to_numpy()
    labels = result["cluster_id"].to_numpy()
    assert list(result.index) == list(scaled.index)
    assert list(dict.fromkeys(labels)) == list(range(k))
    centroid_distances = brute_force.pairwise_distances(
        vectors, brute_force.means(vectors, labels)
    )
    assert result["distance"].to_numpy() == approx(
        centroid_distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (result["distance"] ** 2).sum() <= 1.05 * brute_force.best_inertia(
        vectors, k
    ) + 1e-12


def expected_grid_row(vectors: np.ndarray, eps: float, min_samples: int) -> tuple:
    labels, is_core = brute_force.dbscan(vectors, eps, min_samples)
    num_clusters, *scores = brute_force.compute_cluster_scores(vectors, labels)
    return (
        eps,
        min_samples,
        num_clusters,
        int(is_core.sum()),
        int((labels < 0).sum()),
        *scores,
    )


def test_features_can_be_ranked_for_any_clustering_function(spark, table):
    def cluster_by_sign(vectors_df):
        return vectors_df.where("vector[1] < 2").selectExpr(
            "row_id", "int(vector[0] + vector[1] > 0) AS cluster_id"
        )

    def compute_silhouette(vectors: np.ndarray) -> float:
        return brute_force.compute_cluster_scores(
            vectors, np.where(vectors[:, 1] < 2, vectors.sum(axis=1) > 0, -1)
        )[1]

    features_pdf = table[["row_id", "lat", "current_speed"]]
    vectors = brute_force.standardise_features(features_pdf).to_numpy()
    feature_names = features_pdf.columns[1:]
    assert_rows(
        Study(spark.createDataFrame(features_pdf))
        .drop_one(cluster_by_sign)
        .select("feature", "base_silhouette", "silhouette_drop"),
        [
            (
                name,
                compute_silhouette(vectors),
                compute_silhouette(vectors * (feature_names != name)),
            )
            for name in feature_names
        ],
    )


@pytest.fixture(scope="module")
def large_data(table, tmp_path_factory) -> str:
    """Write enough jittered copies of the wide table to exceed the sample size of every estimate."""
    replicated_pdf = pd.concat([table] * (40_000 // len(table)), ignore_index=True)
    data_dir = tmp_path_factory.mktemp("large")
    speeds = np.random.default_rng(0).normal(replicated_pdf["current_speed"])
    append_input_file(
        data_dir,
        "study_rows",
        pa.table(
            replicated_pdf.assign(row_id=replicated_pdf.index, current_speed=speeds)
        ),
    )
    return str(data_dir)


def write_small_study(tmp_path, speeds: list, road_classes: list | None = None) -> str:
    columns = {
        "row_id": pa.array(range(-1, len(speeds) - 1), pa.int64()),
        "time_stamp": pa.array([None] * len(speeds), pa.int64()),
        "frc": pa.array(road_classes or [None] * len(speeds), pa.string()),
        "speed": pa.array(speeds, pa.float64()),
    }
    append_input_file(tmp_path, "study_rows", pa.table(columns))
    return str(tmp_path)
