"""Near-duplicate points are adjacent within a tile, so few chunks need their distances recomputed."""

import numpy as np
import pytest
from pytest import approx

from streetflux.operators import distance_sums
from streetflux.operators.kernels import Distances, concat, take
from streetflux.operators.points import ALL_FEATURES
from tests import brute_force


@pytest.mark.parametrize(
    "measure", [distance_sums.mutual_sums, distance_sums.sums_to_groups]
)
def test_near_duplicate_distances_are_exact_with_few_chunk_pairs_recomputed(
    monkeypatch, measure
):
    rng = np.random.default_rng(0)
    ids = np.arange(6_144)
    recompute_calls = []
    original_recompute = Distances._recompute
    vectors = rng.normal(size=(400, 5))[rng.integers(0, 400, len(ids))] + rng.normal(
        0, 1e-7, (len(ids), 5)
    )
    points = dict(
        point_id=ids,
        weight=np.ones(len(ids)),
        vector=vectors,
        labels=np.zeros((len(ids), 1), np.int64),
    )

    def track_recompute(*args) -> None:
        recompute_calls.append(original_recompute(*args))

    monkeypatch.setattr(Distances, "_recompute", track_recompute)
    results = measure(
        [ALL_FEATURES], take(points, ids < 3_072), take(points, ids >= 3_072)
    )
    sums = concat(
        [{name: result[name] for name in ("point_id", "total")} for result in results]
    )
    totals = sums["total"][np.argsort(sums["point_id"])[:3_072]]
    assert totals == approx(
        brute_force.pairwise_distances(vectors[:3_072], vectors[3_072:]).sum(axis=1),
        rel=1e-12,
    )
    assert len(recompute_calls) < 3 * 12
