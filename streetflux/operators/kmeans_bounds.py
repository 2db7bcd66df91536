"""A Lloyd step that prunes distance computations by applying the two bounds of Hamerly (2010) to balls of points.

A ball's distance to its nearest centre plus its radius is an upper bound for its points. Its distance to the second
nearest minus its radius is a lower bound for all other centres. If the bounds do not overlap, the ball is assigned as
one weighted point. If the gap between them exceeds the latest centre drift, its assignment is also unchanged.
Bounds are derived from the ball alone, so no per-point, per-restart state is stored between iterations.
"""

from collections.abc import Iterator

import numpy as np

from streetflux.operators.kernels import Rows, runs, slices, take
from streetflux.operators.points import without_feature

PACKED_SCHEMA = "balls BINARY, members BINARY"

_MIN_BALL_POINTS = 8
# Stop splitting a ball once its radius is at most this fraction of the batch's RMS radius.
_TIGHTNESS_THRESHOLD = 0.1
_MAX_SPLITS = 32
# Allowance for rounding error in a distance, relative to the vector's norm.
_TOLERANCE = 1e-6
# Points are summed in chunks of this size so that their offsets fit in the CPU cache.
_SLAB_POINTS = 2_048


def _build_balls(members: Rows, starts: np.ndarray) -> tuple[Rows, np.ndarray]:
    """Return one ball per run of members, with per-axis sums of squares (``spread``), and the members' offsets."""
    sizes = np.diff(starts, append=len(members["weight"]))
    weights = members["weight"][:, None]
    ball_weights = np.add.reduceat(members["weight"], starts)
    ball_centres = (
        np.add.reduceat(members["vector"] * weights, starts) / ball_weights[:, None]
    )
    ball_centres[sizes == 1] = members["vector"][starts[sizes == 1]]
    offsets = members["vector"] - np.repeat(ball_centres, sizes, axis=0)
    balls = {
        "point_id": np.minimum.reduceat(members["point_id"], starts),
        "weight": ball_weights,
        "vector": ball_centres,
        "spread": np.add.reduceat(offsets**2 * weights, starts),
        "radius": np.sqrt(
            np.maximum.reduceat(np.einsum("ij,ij->i", offsets, offsets), starts)
        ),
        "size": sizes,
    }
    return balls, offsets


def pack_balls(members: Rows) -> Iterator[dict]:
    """Pack a batch of points into one ``PACKED_SCHEMA`` row, bisecting wide balls on their highest-variance axis."""
    balls, offsets = _build_balls(members, np.array([0]))
    max_radius = _TIGHTNESS_THRESHOLD * np.sqrt(
        balls["spread"].sum() / balls["weight"].sum()
    )
    for _ in range(_MAX_SPLITS):
        if not (
            needs_split := (balls["radius"] > max_radius)
            & (balls["size"] > _MIN_BALL_POINTS)
        ).any():
            break
        ball_ids = np.repeat(np.arange(len(needs_split)), balls["size"])
        is_above = (
            offsets[np.arange(len(ball_ids)), balls["spread"].argmax(axis=1)[ball_ids]]
            > 0
        )
        order, starts, _ = runs(2 * ball_ids + (is_above & needs_split[ball_ids]))
        balls, offsets = _build_balls(members := take(members, order), starts)
    yield {"balls": balls, "members": members}


def compute_closeness(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Score each (centre, vector) pair; the nearest centre scores highest. Ignores features that are 0 in all centres."""
    return centres @ vectors.T - (centres**2).sum(axis=1, keepdims=True) / 2


def _argmax_by_column(scores: np.ndarray) -> np.ndarray:
    """Compute ``argmax(axis=0)`` without NumPy's column-by-column iteration."""
    priorities = np.arange(len(scores), 0, -1, dtype=np.min_scalar_type(len(scores)))
    return len(scores) - ((scores == scores.max(axis=0)) * priorities[:, None]).max(
        axis=0
    ).astype(np.int64)


def _nearest_with_margin(
    vectors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centre and a lower bound on the distance margin to the second nearest."""
    scores = compute_closeness(vectors, centres)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    nearest = _argmax_by_column(scores), np.arange(len(vectors))
    upper = np.sqrt(np.maximum(squared_norms - 2 * scores[nearest], 0))
    scores[nearest] = -np.inf
    lower = np.sqrt(np.maximum(squared_norms - 2 * scores.max(axis=0), 0))
    return nearest[0], lower - upper - _TOLERANCE * (1 + np.sqrt(squared_norms))


def _assign_whole_balls(
    balls: Rows, variant: int, centres: np.ndarray, earlier: np.ndarray | None
) -> tuple[Rows, int]:
    """Return the index (``place``), ``cluster`` and ``moved`` flag of each ball that can be assigned as a whole.

    Also return the number of comparisons between a ball and a set of centres.
    """
    vectors = without_feature(balls["vector"], variant)
    labels, margin = _nearest_with_margin(vectors, centres)
    slack = margin - 2 * balls["radius"]
    moved = np.full(len(labels), earlier is None)
    recheck_idx = []
    if earlier is not None:
        drift = np.linalg.norm(centres - earlier, axis=1)
        recheck_idx = np.flatnonzero(
            (slack > 0) & (slack <= drift[labels] + drift.max())
        )
        prev_labels, prev_margin = _nearest_with_margin(vectors[recheck_idx], earlier)
        moved[recheck_idx], slack[recheck_idx] = (
            prev_labels != labels[recheck_idx],
            prev_margin - 2 * balls["radius"][recheck_idx],
        )
    ball_idx = np.flatnonzero(slack > 0)
    return {
        "place": ball_idx,
        "cluster": labels[ball_idx],
        "moved": moved[ball_idx],
    }, len(labels) + len(recheck_idx)


def _accumulate_sums(
    sums: Rows, items: Rows, vectors: np.ndarray, centres: np.ndarray, assignments: Rows
) -> None:
    """Add the assigned balls or points in ``items``, located at ``vectors``, to their cluster sums in place."""
    labels = assignments["cluster"]
    weights = items["weight"][assignments["place"]]
    offsets = vectors - centres.take(labels, axis=0)
    weight_matrix = np.zeros((len(centres), len(labels)))
    weight_matrix[labels, np.arange(len(labels))] = weights
    np.minimum.at(sums["first_id"], labels, items["point_id"][assignments["place"]])
    sums["weight"] += weight_matrix.sum(axis=1)
    sums["moved"] += weight_matrix @ assignments["moved"]
    sums["squares"] += weight_matrix @ np.einsum("ij,ij->i", offsets, offsets)
    sums["offset"] += weight_matrix @ offsets


def cluster_sums(
    balls: Rows,
    members: Rows,
    variant: int,
    centres: np.ndarray,
    earlier: np.ndarray | None,
) -> Rows:
    """Compute the Lloyd step sums per non-empty cluster, including the weight that ``moved`` since ``earlier``.

    The first row also holds the number of distance computations in ``measured``.
    """
    sums = {
        "cluster": np.arange(len(centres)),
        "first_id": np.full(len(centres), np.iinfo(np.int64).max),
        **{name: np.zeros(len(centres)) for name in ("weight", "moved", "squares")},
        "measured": np.zeros(len(centres), np.int64),
        "offset": np.zeros(centres.shape),
    }
    ball_assignments, num_checks = _assign_whole_balls(balls, variant, centres, earlier)
    vectors, spread = (
        without_feature(balls[name].take(ball_assignments["place"], 0), variant)
        for name in ("vector", "spread")
    )
    _accumulate_sums(sums, balls, vectors, centres, ball_assignments)
    sums["squares"] += np.bincount(
        ball_assignments["cluster"], spread @ np.ones(spread.shape[1]), len(centres)
    )

    is_unassigned = (
        np.bincount(ball_assignments["place"], minlength=len(balls["size"])) == 0
    )
    point_idx = np.flatnonzero(np.repeat(is_unassigned, balls["size"]))
    for chunk in slices(len(point_idx), _SLAB_POINTS):
        vectors = without_feature(
            members["vector"].take(point_idx[chunk], axis=0), variant
        )
        labels = _argmax_by_column(compute_closeness(vectors, centres))
        prev_labels = (
            -1
            if earlier is None
            else _argmax_by_column(compute_closeness(vectors, earlier))
        )
        _accumulate_sums(
            sums,
            members,
            vectors,
            centres,
            {
                "place": point_idx[chunk],
                "cluster": labels,
                "moved": labels != prev_labels,
            },
        )
    sums = take(sums, sums["weight"] > 0)
    sums["measured"][:1] = (
        num_checks + len(point_idx) * (1 if earlier is None else 2)
    ) * len(centres)
    return sums
