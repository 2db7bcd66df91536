"""K-means for multiple cluster counts, feature variants and restarts using shared scans of the data.

Each restart is seeded from the full dataset and runs Lloyd's algorithm on it until convergence. One scan updates the
centres of all restarts, and tasks emit only per-cluster sums. Each spec's result is independent of the others.
Points are packed into bounding balls, most of which ``kmeans_bounds`` assigns without checking individual points.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from streetflux.concurrency import run_concurrently
from streetflux.functions import sql
from streetflux.operators.frames import aggregate, deduplicate_by_max
from streetflux.operators.kernels import (
    Rows,
    concat,
    map_batches,
    map_packed,
    take,
    to_batch,
    to_rows,
)
from streetflux.operators.kmeans_bounds import (
    PACKED_SCHEMA,
    compute_closeness,
    cluster_sums,
    pack_balls,
)
from streetflux.operators.kmeans_seeding import SeedingState, seed_centres
from streetflux.operators.points import ALL_FEATURES, POINT_COLUMNS, without_feature
from streetflux.session import materialize

RESTARTS = 10
SEED = 42
TOLERANCE = 0.005
MAX_ITERATIONS = 300


class FitConfig(NamedTuple):
    """K-means fit settings. A restart converges when at most a ``tolerance`` fraction of rows change cluster."""

    seed: int = SEED
    tolerance: float = TOLERANCE
    restarts: int = RESTARTS


class ClusteringSpec(NamedTuple):
    """The cluster count ``k`` and feature variant to fit."""

    k: int
    variant: int = ALL_FEATURES


class Split(NamedTuple):
    """A clustering result. Points are assigned to the nearest row of ``anchors``; ``means`` are the cluster means.

    Clusters are ordered by their lowest point ID.
    """

    anchors: np.ndarray
    means: np.ndarray
    inertia: float


@dataclass
class Restart:
    """State of one k-means run: its next centres, latest result and distance computation count (``measured``)."""

    goal: ClusteringSpec
    centres: np.ndarray
    split: Split | None = None
    may_grow: bool = True
    settled: bool = False
    steps: int = 0
    measured: int = 0


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return compute_closeness(vectors, centres).argmax(axis=0)


def _cluster_sums(packed: DataFrame, active_runs: Sequence[Restart]) -> Rows:
    """Compute the lowest point ID and the sums for a Lloyd step, per restart and cluster, in one scan."""
    run_params = [
        (run.goal.variant, run.centres, run.split and run.split.anchors)
        for run in active_runs
    ]

    def compute_partial_sums(balls: Rows, members: Rows) -> Iterator[dict]:
        parts = (cluster_sums(balls, members, *params) for params in run_params)
        yield concat(
            [
                {"run": np.full(len(part["cluster"]), run_idx), **part}
                for run_idx, part in enumerate(parts)
            ]
        )

    schema = "run BIGINT, cluster BIGINT, first_id BIGINT, weight DOUBLE, moved DOUBLE, squares DOUBLE, measured BIGINT"
    sums = aggregate(
        map_packed(packed, compute_partial_sums, f"{schema}, offset ARRAY<DOUBLE>"),
        ["run", "cluster"],
        first_id="min(first_id)",
        **{name: f"sum({name})" for name in ("weight", "moved", "squares", "measured")},
        offset=sql.aggregate_elementwise(
            "sum", "offset", active_runs[0].centres.shape[1]
        ),
    )
    return to_rows(sums.toArrow())


def _lloyd_step(run: Restart, sums: Rows, tolerance: float) -> None:
    """Mark the restart as converged if its assignments are stable; otherwise update its result and centres."""
    run.steps, run.measured = run.steps + 1, run.measured + int(sums["measured"].sum())
    if run.split and sums["moved"].sum() <= tolerance * sums["weight"].sum():
        run.settled = True
        return
    sums = take(sums, np.argsort(sums["first_id"]))
    anchors = run.centres[sums["cluster"]]
    shifts = sums["offset"] / sums["weight"][:, None]
    inertia_reduction = sums["weight"] @ (shifts**2).sum(axis=1)
    run.split = Split(
        anchors,
        anchors + shifts,
        max(0.0, float(sums["squares"].sum() - inertia_reduction)),
    )
    run.centres = run.split.means


def _add_missing_centres(points: DataFrame, incomplete_runs: Sequence[Restart]) -> None:
    """Add a centre at the farthest point for each restart missing a cluster, unless all points lie on a centre."""
    run_params = [(run.goal.variant, run.centres) for run in incomplete_runs]

    def find_farthest_points(rows: Rows) -> Iterator[dict]:
        for run_idx, (variant, centres) in enumerate(run_params):
            vectors = without_feature(rows["vector"], variant)
            distances = np.linalg.norm(
                vectors - centres[_nearest(vectors, centres)], axis=1
            )
            idx = np.lexsort([rows["point_id"], distances])[-1:]
            yield {
                "run": run_idx,
                "gap": distances[idx],
                "point_id": rows["point_id"][idx],
                "vector": vectors[idx],
            }

    candidates = map_batches(
        points,
        find_farthest_points,
        "run BIGINT, gap DOUBLE, point_id BIGINT, vector ARRAY<DOUBLE>",
    )
    for farthest in deduplicate_by_max(
        candidates, ["run"], ["gap", "point_id"]
    ).collect():
        run = incomplete_runs[farthest.run]
        # A closer point is indistinguishable from its centre at the floating-point precision of ``_nearest``.
        run.may_grow = farthest.gap > 1e-6 * max(1.0, np.linalg.norm(farthest.vector))
        if run.may_grow:
            run.centres, run.split = np.vstack([run.centres, farthest.vector]), None


def run_restarts(
    points: DataFrame, specs: Sequence[ClusteringSpec], config: FitConfig = FitConfig()
) -> list[Restart]:
    """Run all restarts of each spec until convergence or ``MAX_ITERATIONS``. Return an empty list for empty input.

    ``points`` is scanned several times and should be materialized. A result has fewer than ``k`` clusters only if
    there are too few distinct vectors.
    """
    points = points.select(*POINT_COLUMNS)
    seeding_states = [
        SeedingState(
            k, variant, np.random.default_rng([config.seed, k, variant + 1, restart])
        )
        for k, variant in specs
        for restart in range(config.restarts)
    ]
    packed, _ = run_concurrently(
        points.sparkSession,
        lambda: materialize(map_batches(points, pack_balls, PACKED_SCHEMA)),
        lambda: seed_centres(points, seeding_states),
    )
    runs = [
        Restart(ClusteringSpec(state.k, state.variant), np.array(state.centres))
        for state in seeding_states
        if state.centres
    ]
    for _ in range(MAX_ITERATIONS):
        if not (active_runs := [run for run in runs if not run.settled]):
            break
        if incomplete_runs := [
            run for run in active_runs if run.may_grow and len(run.centres) < run.goal.k
        ]:
            _add_missing_centres(points, incomplete_runs)
        sums = _cluster_sums(packed, active_runs)
        for run_idx, run in enumerate(active_runs):
            _lloyd_step(run, take(sums, sums["run"] == run_idx), config.tolerance)
    return runs


def fit_kmeans(
    points: DataFrame, specs: Sequence[ClusteringSpec], config: FitConfig = FitConfig()
) -> dict[ClusteringSpec, Split]:
    """Return the lowest-inertia result from ``run_restarts`` for each spec."""
    runs_by_inertia_desc = sorted(
        run_restarts(points, specs, config), key=lambda run: -run.split.inertia
    )
    return {run.goal: run.split for run in runs_by_inertia_desc}


def with_labels(points: DataFrame, clusterings: Sequence[Split]) -> DataFrame:
    """Append each point's cluster ID in each of the ``clusterings`` to its ``labels``."""
    anchors = [clustering.anchors for clustering in clusterings]

    @arrow_udf("ARRAY<BIGINT>")
    def predict_labels(vector: pa.Array) -> pa.Array:
        values = to_rows(pa.table({"vector": vector}))["vector"]
        return to_batch(
            {
                "labels": np.column_stack(
                    [_nearest(values, centres) for centres in anchors]
                )
            }
        )["labels"]

    return points.withColumn("labels", F.concat("labels", predict_labels("vector")))


def with_clusters(
    vectors: DataFrame, anchors: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Replace ``vector`` with the ``cluster_id`` of its nearest anchor and its ``distance`` from that cluster's mean."""

    @arrow_udf("cluster_id INT, distance DOUBLE")
    def assign_clusters(vector: pa.Array) -> pa.Array:
        values = to_rows(pa.table({"vector": vector}))["vector"]
        # Subtract directly so that equal vectors always get the same cluster and exact ties go to the lowest ID.
        clusters = np.argmin(
            [np.linalg.norm(values - anchor, axis=1) for anchor in anchors], axis=0
        )
        distances = np.linalg.norm(values - means[clusters], axis=1)
        return to_batch(
            {"cluster_id": clusters.astype(np.int32), "distance": distances}
        ).to_struct_array()

    return (
        vectors.withColumn("assigned", assign_clusters("vector"))
        .select(*vectors.columns, "assigned.*")
        .drop("vector")
    )
