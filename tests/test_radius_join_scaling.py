"""The per-point replication factor of a radius join does not grow with point density."""

import numpy as np
import pyarrow as pa

from streetflux.operators.blocks import Blocks
from streetflux.operators.kernels import iter_unpacked_rows
from streetflux.operators.neighbors import pairs_within
from streetflux.operators.study import Study
from tests import brute_force
from tests.support import assert_rows
from tests.test_vector_operators import make_points


def test_replication_factor_does_not_grow_with_density(spark, monkeypatch):
    shuffled_dfs, by_block = [], Blocks.by_block
    monkeypatch.setattr(
        Blocks,
        "by_block",
        lambda blocks, df: shuffled_dfs.append(df) or by_block(blocks, df),
    )

    def measure_replication_factor(num_rows: int) -> float:
        x, y = np.random.default_rng(0).random((2, num_rows))
        Study(
            spark.createDataFrame(
                pa.table({"row_id": np.arange(num_rows), "x": x, "y": y})
            )
        ).close_pairs(0.5)
        return (
            sum(
                len(row["visitors"]["home"])
                for row in iter_unpacked_rows(shuffled_dfs[-1].toArrow().to_batches())
            )
            / num_rows
        )

    assert measure_replication_factor(200_000) < 1.25 * measure_replication_factor(
        50_000
    )


def test_large_blocks_return_each_pair_within_radius_once(spark):
    vectors = np.random.default_rng(1).random((4_000, 2))
    vectors[::100] = vectors[0]
    blocks = Blocks.pack(
        make_points(spark, vectors), *vectors.shape, block_points=2_000
    )
    distances = brute_force.pairwise_distances(vectors)
    pairs = zip(*np.nonzero(np.triu(distances <= 0.02, 1)))
    assert_rows(
        pairs_within(blocks, 0.02),
        [(int(a), int(b), float(distances[a, b])) for a, b in pairs],
    )
