"""Tests for Hilbert curve geometry and for nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from streetflux.llm import jobs, neighbours
from streetflux.llm.hilbert import hilbert_keys
from streetflux.llm.neighbours import CurveIndex, nearest_neighbours
from tests.support import assert_rows, read_input_table

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = [bytes(key) for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def compute_recall(result, vectors: np.ndarray, every: int) -> float:
    result_table = result.orderBy("query_id", "rank").toArrow()
    queries, ranks, ids, scores = (
        column.to_numpy().reshape(-1, 5) for column in result_table.columns
    )
    assert (
        list(queries[:, 0]) == list(range(0, len(vectors), every))
        and (ranks == np.arange(1, 6)).all()
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors[::every] @ unit_vectors.T
    similarities[np.arange(len(similarities)), queries[:, 0]] = -np.inf
    assert scores == approx(np.take_along_axis(similarities, ids, axis=1), abs=1e-14)
    assert (np.diff(scores) <= 0).all() and (np.diff(np.sort(ids)) > 0).all()
    return (scores >= np.sort(similarities)[:, [-5]] - 1e-12).mean()


def test_recall_on_sample_embeddings(spark, small_data):
    vectors = np.array(
        read_input_table(small_data, "embeddings")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(jobs.embedding_neighbours(spark, small_data), vectors, every=50)
        >= 0.9
    )


def test_recall_with_limited_probes_and_small_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TILE", 40)
    rng = np.random.default_rng(0)
    vectors = 3 + rng.normal(size=(4_000, 8)) @ rng.normal(size=(8, 48))
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    result = nearest_neighbours(
        embeddings_df,
        5,
        "vec_id % 4 = 0",
        index=CurveIndex(curves=8, probes=100, block_size=200),
    )
    assert 0.9 <= compute_recall(result, vectors, every=4) < 1


def test_breaks_ties_by_smallest_id_with_many_duplicate_vectors(spark):
    rows = [
        (vec_id, [1.0, 2.0] if vec_id % 3 else [-1.0, vec_id + 0.0])
        for vec_id in range(3_000)
    ]
    result = nearest_neighbours(
        spark.createDataFrame(rows, SCHEMA), 3, "vec_id IN (2, 2999)"
    )
    expected = [
        (2, 1, 1),
        (2, 2, 4),
        (2, 3, 5),
        (2999, 1, 1),
        (2999, 2, 2),
        (2999, 3, 4),
    ]
    assert_rows(result.drop("score"), expected)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1e300, 0.0]),
        (1, [0.0, 1e-300]),
        (1, [0.0, 1e-300]),
        (2, [-3.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, *enumerate(invalid_vectors, 10)], SCHEMA
    ).selectExpr("*", "1 AS vector", "2 AS rank")
    assert_rows(
        nearest_neighbours(embeddings_df, 5, "vec_id NOT IN (1, 2)"),
        [(0, 1, 1, 0.0), (0, 2, 2, -1.0)],
    )
    for no_neighbours_df in (
        embeddings_df.filter("vec_id = 0"),
        embeddings_df.limit(0),
    ):
        result = nearest_neighbours(no_neighbours_df, 5)
        assert result.isEmpty() and [dtype for _, dtype in result.dtypes] == [
            "bigint",
            "int",
            "bigint",
            "double",
        ]


def test_compares_only_vectors_of_same_dimension(spark):
    vectors = [
        [1.0, 0.0],
        [0.0, 2.0],
        [-1.0, 0.0],
        [3.0, 0.0, 4.0],
        [1.0, 0.0, 0.0],
        [5.0],
    ]
    result = nearest_neighbours(
        spark.createDataFrame(enumerate(vectors), SCHEMA), 5, "vec_id IN (0, 3, 5)"
    )
    assert_rows(result, [(0, 1, 1, 0.0), (0, 2, 2, -1.0), (3, 1, 4, 0.6)])
