"""Greedy k-means++ seeding (Arthur and Vassilvitskii 2007) over all points, sharing scans across restarts.

Each new centre is the best of a few candidates, sampled in proportion to squared distance from the existing centres.
One scan both evaluates the candidates and samples the next round's candidates for each. Weighted sampling uses an
exponential variate derived from each point's ID, so tasks only emit their highest-priority points.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from streetflux.operators.frames import aggregate
from streetflux.operators.kernels import (
    Distances,
    Rows,
    concat,
    map_batches,
    take,
    to_rows,
)
from streetflux.operators.points import without_feature


@dataclass
class SeedingState:
    """State for selecting ``k`` initial centres for a feature ``variant``. ``random`` generates the sampling salts."""

    k: int
    variant: int
    random: np.random.Generator
    centres: list[np.ndarray] = field(default_factory=list)
    candidates: np.ndarray | None = None


def _draw_exponentials(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return a deterministic, exponentially distributed value for each salt and point."""
    bits = (hashes ^ salts[:, None]) * 0x9E3779B97F4A7C15
    bits = (bits ^ (bits >> 32)) * 0xD1342543DE82EF95
    return -np.log(((bits >> 12).view(np.int64) + 0.5) / 2**52)


def _evaluate_candidates(points: DataFrame, states: Sequence[SeedingState]) -> Rows:
    """Return the total ``cost`` with a candidate added and the sampled ``vector``, per restart, candidate and trial."""
    run_params = [
        (
            state.variant,
            state.centres,
            state.candidates,
            state.random.bit_generator.random_raw(2 + int(math.log(state.k))),
        )
        for state in states
    ]

    def score_and_sample(rows: Rows) -> Iterator[dict]:
        @lru_cache(1)
        def prepare_variant(variant: int) -> tuple[np.ndarray, Distances]:
            vectors = without_feature(rows["vector"], variant)
            return vectors, Distances(vectors[:0], vectors)

        parts = []
        for run_idx, (variant, centres, candidates, salts) in enumerate(run_params):
            vectors, distances = prepare_variant(variant)
            if candidates is None:
                costs, salts = rows["weight"][None], salts[:1]
            else:
                squared = distances.with_left(
                    np.vstack([candidates, *centres])
                ).squared()
                nearest_squared = squared[len(candidates) :].min(axis=0, initial=np.inf)
                costs = (
                    np.minimum(squared[: len(candidates)], nearest_squared)
                    * rows["weight"]
                )
            priorities = (
                costs[:, None] / _draw_exponentials(rows["hash"].view(np.uint64), salts)
            ).reshape(-1, len(vectors))
            candidate, trial = np.divmod(np.arange(len(priorities)), len(salts))
            group_keys = {
                "run": np.full(len(priorities), run_idx),
                "candidate": candidate,
                "trial": trial,
            }
            sampled_idx = priorities.argmax(axis=1)
            samples = {
                "speed": priorities[np.arange(len(priorities)), sampled_idx],
                "vector": vectors[sampled_idx],
            }
            parts.append(
                {**group_keys, "cost": costs.sum(axis=1)[candidate], **samples}
            )
        yield concat(parts)

    schema = "run BIGINT, candidate BIGINT, trial BIGINT, cost DOUBLE, speed DOUBLE, vector ARRAY<DOUBLE>"
    partials = map_batches(
        points.selectExpr("xxhash64(point_id) AS hash", "weight", "vector"),
        score_and_sample,
        schema,
    )
    # Cast to single precision so that summation order does not break ties between candidates of equal cost.
    results = aggregate(
        partials,
        ["run", "candidate", "trial"],
        cost="float(sum(cost))",
        vector="max_by(vector, speed)",
    )
    return to_rows(
        results.toArrow().sort_by([("candidate", "ascending"), ("trial", "ascending")])
    )


def seed_centres(points: DataFrame, states: Sequence[SeedingState]) -> None:
    """Populate each state's ``centres`` in place with ``k`` distinct points, or all of them if there are fewer."""
    while states and len((results := _evaluate_candidates(points, states))["run"]):
        pending_states = []
        for run_idx, state in enumerate(states):
            run_results = take(results, results["run"] == run_idx)
            best_idx = run_results["candidate"][run_results["cost"].argmin()]
            if state.candidates is not None:
                state.centres.append(state.candidates[best_idx])
            state.candidates = run_results["vector"][
                run_results["candidate"] == best_idx
            ]
            if len(state.centres) < state.k and run_results["cost"].min() > 0:
                pending_states.append(state)
        states = pending_states
