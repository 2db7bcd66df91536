"""Radius and k-nearest-neighbour self-joins on a point set, using Euclidean distance."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from streetflux.operators.blocks import (
    BLOCK_POINTS,
    Blocks,
    BoxMatch,
    Route,
    get_cell_block_ids,
    split_into_patches,
)
from streetflux.operators.frames import top_per_group
from streetflux.operators.kernels import (
    Rows,
    concat,
    count_true,
    iter_strip_distances,
    take,
)

_PAIRS = "row_id BIGINT, neighbor_id BIGINT, distance DOUBLE"
# Allows for floating-point differences between two computations of the same squared distance.
_TOLERANCE_FACTOR = 1 + 1e-9
_MIN_REACH = 0.1
# Target block count for a radius join, exceeded only if blocks would be too large for one task.
_JOIN_BLOCKS = 64
_MAX_JOIN_BLOCK_POINTS = 65_536


def choose_join_block_size(num_points: int) -> int:
    """Return the block size to use when running ``pairs_within`` on ``num_points`` points.

    Each point is replicated to every block within its search radius. Scaling the block size with the table keeps
    each block's spatial extent constant as density increases, so the replication factor stays the same.
    """
    return min(
        max(BLOCK_POINTS, math.ceil(num_points / _JOIN_BLOCKS)), _MAX_JOIN_BLOCK_POINTS
    )


def pairs_within(blocks: Blocks, eps: float) -> DataFrame:
    """Return each pair of points at most ``eps`` apart exactly once, with the lower id first."""

    def prepare_queries(members: Rows, **_) -> Rows:
        return {**members, "squared_reach": np.full(len(members["vector"]), eps**2)}

    def route_queries(
        source_block: int, queries: Rows, nearby_cells: Iterator[BoxMatch]
    ) -> Iterator[Route]:
        for cell, sq_dists in nearby_cells:
            yield [
                target for target in get_cell_block_ids(cell) if target >= source_block
            ], queries, sq_dists <= eps**2

    def search_block(block: int, visitors: Rows, members: Rows, **_) -> Iterator[dict]:
        for queries, patch in split_into_patches(visitors, members):
            for strip, sq_dists in iter_strip_distances(queries, patch):
                ids = queries["point_id"][strip]
                in_radius = sq_dists <= eps**2
                is_local = queries["home"][strip] == block
                in_radius[is_local] &= ids[is_local, None] < patch["point_id"]
                if len(matches := np.flatnonzero(in_radius)):
                    rows, columns = np.divmod(matches, in_radius.shape[1])
                    pair_ids = (ids[rows], patch["point_id"][columns])
                    distances = np.sqrt(sq_dists.take(matches))
                    yield {
                        "row_id": np.minimum(*pair_ids),
                        "neighbor_id": np.maximum(*pair_ids),
                        "distance": distances,
                    }

    return blocks.visit(prepare_queries, route_queries, search_block, _PAIRS)


def _find_nearest_in_block(
    queries: Rows, members: Rows, sq_dists: np.ndarray, k: int
) -> Rows:
    """Return up to ``k`` nearest block members within each query's distance bound."""
    in_bound = sq_dists <= queries["bound"][:, None] * _TOLERANCE_FACTOR
    if len(rows_over_k := np.flatnonzero(count_true(in_bound) > k)):
        in_bound[rows_over_k] = False
        in_bound[
            rows_over_k[:, None],
            np.argpartition(sq_dists[rows_over_k], k - 1, axis=1)[:, :k],
        ] = True
    rows, columns = np.divmod(np.flatnonzero(in_bound), in_bound.shape[1])
    return {
        "row_id": queries["point_id"][rows],
        "neighbor_id": members["point_id"][columns],
        "distance": np.linalg.norm(
            queries["vector"][rows] - members["vector"][columns], axis=1
        ),
        "reach": queries["reach"][rows],
    }


class NeighborSearch:
    """Finds the ``k`` nearest neighbours of each point, including the point itself.

    A point's own block gives an upper bound on its k-th distance, so an exact search only scans blocks within that
    bound. A ``reach`` below 1 scales the bound down, pruning the many barely overlapping blocks at a small cost in recall.
    """

    def __init__(self, blocks: Blocks, k: int):
        self._blocks = blocks
        self._k = k

    def _search(self, reach: float, query_share: float) -> DataFrame:
        """Return the ranked neighbours, each with the minimum ``reach`` needed to find it."""
        k = self._k

        def prepare_queries(block: int, members: Rows, **_) -> Rows:
            queries = take(
                members,
                np.random.default_rng(block).random(len(members["point_id"]))
                < query_share,
            )
            bound = np.full(len(queries["point_id"]), np.finfo(float).max / 2)
            if len(members["point_id"]) >= k:
                for rows, sq_dists in iter_strip_distances(queries, members):
                    bound[rows] = np.partition(sq_dists, k - 1, axis=1)[:, k - 1]
            return {**queries, "bound": bound, "squared_reach": bound * reach**2}

        def route_queries(
            source_block: int, queries: Rows, nearby_cells: Iterator[BoxMatch]
        ) -> Iterator[Route]:
            bound = queries["bound"]
            for cell, sq_dists in nearby_cells:
                if cell["first_block"] <= source_block <= cell["last_block"]:
                    yield [source_block], {
                        **queries,
                        "reach": np.zeros(len(bound)),
                    }, np.ones(len(bound), bool)
                required_reach = np.sqrt(
                    np.divide(
                        sq_dists,
                        bound,
                        out=np.full(len(bound), np.inf),
                        where=sq_dists < bound,
                    )
                )
                if (in_reach := required_reach <= reach).any():
                    yield get_cell_block_ids(cell, but=source_block), {
                        **queries,
                        "reach": required_reach,
                    }, in_reach

        def search_block(visitors: Rows, members: Rows, **_) -> Iterator[dict]:
            strips = iter_strip_distances(visitors, members)
            yield concat(
                [
                    _find_nearest_in_block(take(visitors, rows), members, sq_dists, k)
                    for rows, sq_dists in strips
                ]
            )

        candidates = self._blocks.visit(
            prepare_queries, route_queries, search_block, f"{_PAIRS}, reach DOUBLE"
        )
        return top_per_group(
            candidates,
            ["row_id"],
            ["distance", "reach", "neighbor_id"],
            k,
            "neighbor_rank",
        )

    def nearest(self, reach: float = 1.0, query_share: float = 1.0) -> DataFrame:
        """Return ``(row_id, neighbor_rank, neighbor_id, distance)`` for a sample of queries against all points."""
        return self._search(reach, query_share).select(
            "row_id", "neighbor_rank", "neighbor_id", "distance"
        )

    def reach_for(self, recall: float, query_share: float) -> float:
        """Estimate the reach needed for the target ``recall`` by running an exact search on a sample of queries."""
        quantile_row = (
            self._search(1.0, query_share)
            .selectExpr(f"coalesce(approx_percentile(reach, {recall}), 1D)")
            .first()
        )
        return max(quantile_row[0], _MIN_REACH)
