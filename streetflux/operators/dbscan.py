"""Exact DBSCAN (Ester et al. 1996) for many settings and variants at once, without materializing neighbour pairs.

1. Count each point's neighbours in its own block. Only points still below ``min_samples`` query other blocks.
2. Group each block's core points into *local clusters* (the ``piece`` column), identified by their minimum point id.
3. Query nearby blocks for links between local clusters, and from border points to local clusters. On large inputs a
   pre-pass (``scouting``) first runs a sample of these queries. It connects most neighbouring blocks, so the full
   search can skip every query that could not add a new connection.
4. Merge the local clusters into global clusters with connected components.

The cost of a dense region therefore scales with its points rather than its pairs. Settings that exclude a feature use
the same blocks as the others, and a point is sent to a block once for all settings under which it is in range. Within
a block, distances are computed in batches of members, and only unresolved points continue to the next batch.
A point with few neighbours never terminates early, so it is instead *prefiltered* once for all variants together.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.operators.blocks import (
    BLOCK_SCHEMA,
    Blocks,
    BoxMatch,
    Route,
    get_cell_block_ids,
    compute_bounding_box,
)
from streetflux.operators.components import connected_components
from streetflux.operators.frames import aggregate, lookup_join, with_row_index
from streetflux.operators.kernels import (
    Distances,
    Rows,
    concat,
    count_true,
    map_packed,
    runs,
    slices,
    get_strip_slices,
    take,
)
from streetflux.operators.points import (
    ALL_FEATURES,
    NOISE,
    POINT_SCHEMA,
    without_feature,
)
from streetflux.session import materialize

PREPASS_MIN_BLOCKS = 32
PREPASS_NEIGHBOR_BLOCKS = 4

# Sentinel for the largest local cluster of a block without core points. It sorts after every real id.
_NO_LOCAL_CLUSTER = 2**63 - 1
# Large enough to amortize the per-batch overhead, and small enough to fit in a CPU core's cache.
_DISTANCES_PER_BATCH = 40_000
# Smaller local clusters are searched together, since early termination would save less than it costs.
_MIN_SEPARATE_CLUSTER_SIZE = 32
# A point skips the prefilter if more than _MAX_PROBES_NEAR of about _PROBES sampled members are candidate neighbours.
_MAX_PROBES_NEAR, _PROBES = 3, 32
# Allows for floating-point differences between two computations of the same squared distance.
_TOLERANCE_FACTOR = 1 + 1e-9


class DbscanSetting(NamedTuple):
    """A point is core if at least ``min_samples`` rows, including its own, lie within ``eps`` in the ``variant``."""

    eps: float
    min_samples: int
    variant: int = ALL_FEATURES


def build_param_grid(
    eps_values: Sequence[float], min_samples_values: Sequence[int]
) -> list[DbscanSetting]:
    """Return a setting for every combination of ``eps`` and ``min_samples``."""
    return [
        DbscanSetting(eps, min_samples)
        for eps in eps_values
        for min_samples in min_samples_values
    ]


def _next_batch_size(pending: np.ndarray) -> int:
    """Return how many points to compare with the ``pending`` points in the next batch."""
    return max(1, _DISTANCES_PER_BATCH // len(pending))


class _SettingArrays:
    """DBSCAN settings as arrays. Settings with the same variant and radius share one neighbour count, or *slot*."""

    def __init__(self, settings: Sequence[DbscanSetting]):
        eps, self.min_samples, variants = map(np.array, zip(*settings))
        self.squared = eps.astype(float) ** 2
        self.variants, self.column = np.unique(variants, return_inverse=True)
        self.slots = sorted(set(zip(variants, self.squared)))
        self.slot = np.array(
            [self.slots.index(key) for key in zip(variants, self.squared)]
        )

    def reach(self, query_mask: np.ndarray) -> np.ndarray:
        """Return the largest squared radius selected by ``query_mask`` per point and variant, or -1 if none."""
        radii = np.where(query_mask, self.squared, -1.0)
        return np.column_stack(
            [
                radii[:, self.column == column].max(axis=1)
                for column in range(len(self.variants))
            ]
        )

    def each_variant(
        self, points: Rows, candidates: Rows, query_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, Distances]]:
        """Yield, per variant, the settings and points selected by ``query_mask`` and distances to ``candidates``."""
        active_settings = np.flatnonzero(query_mask.any(axis=0))
        for column in np.unique(self.column[active_settings]):
            settings = active_settings[self.column[active_settings] == column]
            query_idx = np.flatnonzero(query_mask[:, settings].any(axis=1))
            operands = points["vector"][query_idx], candidates["vector"]
            yield settings, query_idx, Distances(
                *(
                    without_feature(vectors, self.variants[column])
                    for vectors in operands
                )
            )

    def screen(self, points: Rows, candidates: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Return exact weighted neighbour counts per point and slot, and a mask of the dense points left uncounted.

        An excluded feature lies in one half of the features, so a neighbour pair must be in range in the other half.
        Two distances thus filter out most pairs for any number of variants, and only the rest are checked exactly.
        """
        left = points["vector"]
        right = candidates["vector"]
        counts = np.zeros((len(left), len(self.slots)))
        is_dense = np.ones(len(left), bool)
        if len(self.variants) == 1:
            return counts, is_dense
        variants, squared_radii = map(np.array, zip(*self.slots))
        limit = (
            np.where(variants == ALL_FEATURES, squared_radii / 2, squared_radii).max()
            * _TOLERANCE_FACTOR
        )
        halves = [
            Distances(left[:, offset::2], right[:, offset::2]) for offset in (0, 1)
        ]

        def passes_prefilter(*indexers: slice | np.ndarray) -> np.ndarray:
            return (halves[0].squared(*indexers) <= limit) | (
                halves[1].squared(*indexers) <= limit
            )

        probes = slice(None, None, max(1, len(right) // _PROBES))
        is_dense = count_true(passes_prefilter(slice(None), probes)) > _MAX_PROBES_NEAR
        sparse_idx = np.flatnonzero(~is_dense)
        feature_mask = np.not_equal.outer(np.arange(left.shape[1]), variants).astype(
            float
        )
        for strip in get_strip_slices({"vector": sparse_idx}, candidates):
            rows, columns = np.divmod(
                np.flatnonzero(passes_prefilter(sparse_idx[strip])), len(right)
            )
            rows = sparse_idx[strip][rows]
            pairs, slots = np.nonzero(
                (left[rows] - right[columns]) ** 2 @ feature_mask <= squared_radii
            )
            np.add.at(
                counts.ravel(),
                rows[pairs] * len(squared_radii) + slots,
                candidates["weight"][columns[pairs]],
            )
        return counts, is_dense

    def count(self, points: Rows, candidates: Rows) -> np.ndarray:
        """Return weighted neighbour counts per point and slot. Counting may stop once a point is known to be core.

        Query points from other blocks need counts only for the settings in their ``wanted`` column.
        """
        counts, is_dense = self.screen(points, candidates)
        query_mask = (
            points.get("wanted", np.ones((len(counts), len(self.slot)), bool))
            & is_dense[:, None]
        )
        for settings, query_idx, distances in self.each_variant(
            points, candidates, query_mask
        ):
            min_counts = (
                query_mask[np.ix_(query_idx, settings)] * self.min_samples[settings]
            )
            slots = self.slot[settings]
            pending = np.arange(len(query_idx))
            offset = 0
            while len(pending) and offset < len(candidates["weight"]):
                batch = slice(offset, offset + _next_batch_size(pending))
                squared_distances = distances.squared(pending, batch)
                rows = query_idx[pending]
                weights = candidates["weight"][batch]
                weighted_idx = np.flatnonzero(weights != 1)
                for slot in set(slots):
                    is_neighbor = squared_distances <= self.slots[slot][1]
                    counts[rows, slot] += count_true(is_neighbor) + is_neighbor[
                        :, weighted_idx
                    ] @ (weights[weighted_idx] - 1)
                pending = pending[
                    (counts[rows[:, None], slots] < min_counts[pending]).any(axis=1)
                ]
                offset = batch.stop
        return counts

    def is_core(self, counts: np.ndarray) -> np.ndarray:
        """Return whether the neighbour count reaches ``min_samples``, per point and setting."""
        return counts[:, self.slot] >= self.min_samples


def _to_queries(points: Rows, query_mask: np.ndarray) -> Rows:
    return {
        name: values for name, values in points.items() if name != "squared_reach"
    } | {"wanted": query_mask}


def _count_remote_neighbors(blocks: Blocks, radii: _SettingArrays) -> DataFrame:
    """Return ``(block, abroad)``: neighbour counts from other blocks for the points that are not core locally."""

    def select_queries(members: Rows, **_) -> Rows:
        query_mask = ~radii.is_core(radii.count(members, members))
        return take(
            {**members, "wanted": query_mask, "squared_reach": radii.reach(query_mask)},
            query_mask.any(axis=1),
        )

    def route_queries(
        source_block: int, queries: Rows, matches: Iterator[BoxMatch]
    ) -> Iterator[Route]:
        for cell, box_distances in matches:
            query_mask = queries["wanted"] & (
                box_distances[:, radii.column] <= radii.squared
            )
            yield get_cell_block_ids(cell, but=source_block), _to_queries(
                queries, query_mask
            ), query_mask.any(axis=1)

    def count_neighbors(visitors: Rows, members: Rows, **_) -> Iterator[dict]:
        counts = radii.count(visitors, members)
        yield take(
            {
                "block": visitors["home"],
                "point_id": visitors["point_id"],
                "counts": counts,
            },
            counts.any(axis=1),
        )

    partial_counts = blocks.visit(
        select_queries,
        route_queries,
        count_neighbors,
        "block BIGINT, point_id BIGINT, counts ARRAY<DOUBLE>",
        radii.variants,
    )
    totals = aggregate(
        partial_counts,
        ["block", "point_id"],
        counts=sql.aggregate_elementwise("sum", "counts", len(radii.slots)),
    )
    return aggregate(
        blocks.by_block(totals),
        ["block"],
        abroad="collect_list(struct(point_id, counts))",
    )


def _label_core_components(
    distances: Distances, is_core: np.ndarray, squared_radius: float
) -> np.ndarray:
    """Label each core point with the lowest index in its component of core points. Others keep their own index."""
    labels = np.arange(len(is_core))
    unvisited = np.flatnonzero(is_core)
    while len(unvisited):
        seed = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            batch_size = _next_batch_size(unvisited)
            is_neighbor = (
                distances.squared(frontier[:batch_size], unvisited) <= squared_radius
            ).any(axis=0)
            labels[unvisited[is_neighbor]] = seed
            frontier = np.concatenate([frontier[batch_size:], unvisited[is_neighbor]])
            unvisited = unvisited[~is_neighbor]
    return labels


def _pieces(blocks: Blocks, radii: _SettingArrays) -> Blocks:
    """Cluster each block locally, adding its largest local cluster per setting as ``main``.

    Bounding boxes shrink to cover only the core points. Members gain three columns per setting: ``core``, ``piece``
    (the local cluster id, or their own id if not core) and ``alone`` (not core and without neighbours).
    """

    def cluster_block(
        block: int, cell: int, members: Rows, abroad: Rows | None, **_
    ) -> Iterator[dict]:
        counts = radii.count(members, members)
        ids = members["point_id"]
        if abroad:
            counts[np.searchsorted(ids, abroad["point_id"])] += abroad["counts"]
        # A point that is core by its own weight skipped the remote count, so it may have neighbours in other blocks.
        is_core = radii.is_core(counts)
        is_isolated = ~is_core & (counts[:, radii.slot] == members["weight"][:, None])
        local_labels = np.tile(ids[:, None], is_core.shape[1])
        largest_cluster = np.full(is_core.shape[1], _NO_LOCAL_CLUSTER)
        core_idx = np.flatnonzero(is_core.any(axis=1))
        for column in np.unique(radii.column[is_core.any(axis=0)]):
            vectors = without_feature(
                members["vector"][core_idx], radii.variants[column]
            )
            distances = Distances(vectors, vectors)
            for setting in np.flatnonzero(
                is_core.any(axis=0) & (radii.column == column)
            ):
                root_idx = core_idx[
                    _label_core_components(
                        distances, is_core[core_idx, setting], radii.squared[setting]
                    )
                ]
                local_labels[core_idx, setting] = ids[root_idx]
                largest_cluster[setting] = ids[
                    np.bincount(root_idx, is_core[core_idx, setting]).argmax()
                ]
        yield {
            "block": block,
            "cell": cell,
            "members": {
                **members,
                "core": is_core,
                "piece": local_labels,
                "alone": is_isolated,
            },
            **compute_bounding_box(members["vector"][core_idx]),
            "main": largest_cluster[None],
        }

    with_remote_counts = blocks.joined_with(
        _count_remote_neighbors(blocks, radii), "left"
    )
    return replace(
        blocks,
        frame=materialize(
            map_packed(
                with_remote_counts, cluster_block, f"{BLOCK_SCHEMA}, main ARRAY<BIGINT>"
            )
        ),
    )


def _sample_routes(
    routes: Sequence[tuple], max_blocks: int, rng: np.random.Generator
) -> Iterator[tuple]:
    """Randomly sample up to ``max_blocks`` target blocks in total from ``(blocks, query_mask)`` routes."""
    offsets = np.cumsum([0, *(len(targets) for targets, _ in routes)])
    for sample_idx in rng.choice(
        offsets[-1], min(max_blocks, offsets[-1]), replace=False
    ):
        route_idx = np.searchsorted(offsets, sample_idx, "right") - 1
        targets, query_mask = routes[route_idx]
        yield [targets[sample_idx - offsets[route_idx]]], query_mask


def _find_neighbor_pairs(
    distances: Distances,
    squared_radius: float,
    query_idx: np.ndarray,
    nodes: np.ndarray,
    clusters: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and member index pairs, at least one for each node and local cluster in range of each other."""
    for member_idx in (
        cluster for cluster in clusters if len(cluster) >= _MIN_SEPARATE_CLUSTER_SIZE
    ):
        pending = query_idx
        while len(pending) and len(member_idx):
            batch_size = _next_batch_size(pending)
            matched = pending[
                (
                    distances.squared(pending, member_idx[:batch_size])
                    <= squared_radius
                ).any(axis=1)
            ]
            yield matched, np.full(len(matched), member_idx[0])
            pending = pending[
                np.bincount(nodes[matched], None, len(nodes))[nodes[pending]] == 0
            ]
            member_idx = member_idx[batch_size:]
    if small_clusters := [
        cluster for cluster in clusters if len(cluster) < _MIN_SEPARATE_CLUSTER_SIZE
    ]:
        member_idx = np.concatenate(small_clusters)
        for batch in slices(len(member_idx), _next_batch_size(query_idx)):
            is_neighbor = (
                distances.squared(query_idx, member_idx[batch]) <= squared_radius
            )
            rows, columns = np.divmod(np.flatnonzero(is_neighbor), is_neighbor.shape[1])
            yield query_idx[rows], member_idx[batch][columns]


def _find_block_links(
    radii: _SettingArrays, block: int, visitors: Rows, members: Rows, **_
) -> Iterator[dict]:
    """Yield distinct links, per setting, from incoming local clusters and non-core points to the block's clusters."""
    query_mask = visitors["wanted"] & members["core"].any(axis=0)
    links = []
    if query_mask.any():
        counts, is_dense = radii.screen(
            visitors, take(members, members["core"].any(axis=1))
        )
        query_mask &= is_dense[:, None] | (counts[:, radii.slot] > 0)
    for settings, variant_rows, distances in radii.each_variant(
        visitors, members, query_mask
    ):
        for setting in settings:
            core_idx = np.flatnonzero(members["core"][:, setting])
            local_labels = members["piece"][:, setting]
            order, starts, cluster_ids = runs(local_labels[core_idx])
            nodes = np.unique(
                visitors["piece"][variant_rows, setting], return_inverse=True
            )[1]
            query_idx = np.flatnonzero(query_mask[variant_rows, setting])
            clusters = np.split(core_idx[order], starts[1:])
            rows, member_idx = map(
                np.concatenate,
                zip(
                    *_find_neighbor_pairs(
                        distances, radii.squared[setting], query_idx, nodes, clusters
                    )
                ),
            )
            unique_idx = np.unique(
                nodes[rows] * len(cluster_ids)
                + cluster_ids.searchsorted(local_labels[member_idx]),
                return_index=True,
            )[1]
            source_idx = variant_rows[rows[unique_idx]]
            sources = {
                "node": visitors["piece"][source_idx, setting],
                "core": visitors["core"][source_idx, setting],
            }
            targets = {
                "setting": np.full(len(source_idx), setting),
                "piece": local_labels[member_idx[unique_idx]],
            }
            links.append({"home": visitors["home"][source_idx], **sources, **targets})
    if links:
        yield {"block": block, **concat(links)}


def _find_cluster_links(
    blocks: Blocks, radii: _SettingArrays, scouting: bool = False
) -> DataFrame:
    """Find links from a ``node`` (local cluster or non-core point) in block ``home`` to a ``piece`` in ``block``.

    Each block's ``root`` identifies the component that its largest local cluster is already known to belong to.
    Links implied by this are skipped. The pre-pass (``scouting``) samples its targets, so it skips most others too.
    """

    def select_queries(
        cell: int,
        members: Rows,
        main: np.ndarray,
        root: np.ndarray,
        cell_root: np.ndarray,
        **_,
    ) -> Rows:
        # Resolved points belong to their cell's root component. All other points run a full search, so resolved
        # points only need to find resolved points of other components, and only in one direction.
        is_resolved = members["core"] & (members["piece"] == main) & (root == cell_root)
        query_mask = members["core"] if scouting else ~members["alone"]
        origin = {
            "cell": np.full(len(query_mask), cell),
            "settled_in": np.where(is_resolved, root, _NO_LOCAL_CLUSTER),
        }
        return take(
            {
                **members,
                **origin,
                "wanted": query_mask,
                "squared_reach": radii.reach(query_mask),
            },
            query_mask.any(axis=1),
        )

    def route_queries(
        source_block: int, queries: Rows, matches: Iterator[BoxMatch]
    ) -> Iterator[Route]:
        cell = queries.pop("cell")[0]
        resolved_root = queries.pop("settled_in")
        routes = []
        for target_cell, box_distances in matches:
            needs_search = (resolved_root == _NO_LOCAL_CLUSTER) | (
                (target_cell["root"] != resolved_root)
                & (target_cell["cell"] > cell or scouting)
            )
            in_range = (box_distances[:, radii.column] <= radii.squared) & (
                target_cell["root"] != _NO_LOCAL_CLUSTER
            )
            if (query_mask := queries["wanted"] & needs_search & in_range).any():
                routes.append((get_cell_block_ids(target_cell), query_mask))
        for targets, query_mask in (
            _sample_routes(
                routes, PREPASS_NEIGHBOR_BLOCKS, np.random.default_rng(source_block)
            )
            if scouting
            else routes
        ):
            yield targets, _to_queries(queries, query_mask), query_mask.any(axis=1)

    schema = "block BIGINT, home BIGINT, node BIGINT, core BOOLEAN, setting BIGINT, piece BIGINT"
    min_root_expr = sql.aggregate_elementwise("min", "root", len(radii.squared))
    find_links = partial(_find_block_links, radii)
    return materialize(
        blocks.visit(
            select_queries,
            route_queries,
            find_links,
            schema,
            radii.variants,
            root=min_root_expr,
        )
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Return ``(setting, piece, root)`` for each local cluster connected to one with a smaller id."""
    edges = links.filter("core").selectExpr("setting", "node AS a", "piece AS b")
    return connected_components(edges, ["setting"]).withColumnRenamed("node", "piece")


def _with_known_roots(blocks: Blocks, roots: DataFrame | None) -> Blocks:
    """Add the ``root`` of each block's largest local cluster, and the minimum root in its cell as ``cell_root``.

    If ``roots`` is None, each local cluster is its own root.
    """
    largest_clusters = blocks.frame.selectExpr(
        "block", "cell", "posexplode(main) AS (place, piece)"
    )
    if roots is not None:
        joined = lookup_join(
            largest_clusters.selectExpr("*", "bigint(place) AS setting"),
            roots,
            ["setting", "piece"],
        )
        largest_clusters = joined.selectExpr(
            "block", "cell", "place", "coalesce(root, piece) AS piece"
        )
    # Each window partition holds only one small row per block in the cell.
    with_cell_min = largest_clusters.selectExpr(
        "*", "min(piece) OVER (PARTITION BY cell, place) AS lowest"
    )
    collect_expr = "sort_array(collect_list(struct(place, piece, lowest)))"
    block_roots = aggregate(
        blocks.by_block(with_cell_min),
        ["block"],
        root=f"{collect_expr}.piece",
        cell_root=f"{collect_expr}.lowest",
    )
    return replace(blocks, frame=materialize(blocks.joined_with(block_roots)))


def _apply_labels(members: Rows, renames: Rows | None, **_) -> Iterator[dict]:
    local_labels = members["piece"]
    labels = np.where(members["core"], local_labels, NOISE)
    if renames:
        order, starts, settings = runs(renames["setting"])
        for setting, rows in zip(settings, np.split(order, starts[1:])):
            nodes = renames["node"][rows]
            roots = renames["root"][rows]
            node_idx = np.minimum(
                np.searchsorted(nodes, local_labels[:, setting]), len(nodes) - 1
            )
            labels[:, setting] = np.where(
                nodes[node_idx] == local_labels[:, setting],
                roots[node_idx],
                labels[:, setting],
            )
    point_columns = {
        name: members[name] for name in ("point_id", "weight", "vector", "core")
    }
    yield {**point_columns, "labels": labels}


def dbscan(
    blocks: Blocks,
    settings: Sequence[DbscanSetting],
    scout_from_blocks: int = PREPASS_MIN_BLOCKS,
) -> DataFrame:
    """Run DBSCAN and return the points with ``core`` and ``labels`` arrays, each with one entry per setting.

    A cluster's label is its minimum core point id. A border point takes the minimum label among its core neighbours,
    and every other point is ``NOISE``.
    """
    radii = _SettingArrays(settings)
    clustered_blocks = _pieces(blocks, radii)
    unlinked_blocks = _with_known_roots(clustered_blocks, None)
    if blocks.layout.blocks < scout_from_blocks:
        links = _find_cluster_links(unlinked_blocks, radii)
    else:
        prepass_links = _find_cluster_links(unlinked_blocks, radii, scouting=True)
        links = prepass_links.unionByName(
            _find_cluster_links(
                _with_known_roots(clustered_blocks, _resolve_roots(prepass_links)),
                radii,
            )
        )
    endpoints = lookup_join(
        links, _resolve_roots(links), ["setting", "piece"]
    ).selectExpr(
        "setting",
        "coalesce(root, piece) AS root",
        "stack(2, home, node, block, piece) AS (block, node)",
    )
    min_roots = aggregate(endpoints, ["block", "setting", "node"], root="min(root)")
    collect_expr = "sort_array(collect_list(struct(setting, node, root)))"
    renames = aggregate(blocks.by_block(min_roots), ["block"], renames=collect_expr)
    joined = clustered_blocks.joined_with(renames, "left")
    return materialize(
        map_packed(
            joined,
            _apply_labels,
            f"{POINT_SCHEMA}, core ARRAY<BOOLEAN>, labels ARRAY<BIGINT>",
        )
    )


def with_cluster_roles(clustered: DataFrame) -> DataFrame:
    """Return the points of a single-setting run with their ``role`` and ``label``, which is NULL for noise."""
    role_expr = f"CASE WHEN core[0] THEN 'core' WHEN labels[0] <> {NOISE}L THEN 'border' ELSE 'noise' END"
    return clustered.selectExpr(
        "point_id",
        "vector",
        f"{role_expr} AS role",
        f"nullif(labels[0], {NOISE}L) AS label",
    )


def with_cluster_ids(clustered: DataFrame) -> DataFrame:
    """Return ``(vector, cluster_id, role)``, with clusters numbered from 0 by minimum core point id and noise as -1."""
    labeled = with_cluster_roles(clustered)
    cluster_ids = with_row_index(
        labeled.filter("label = point_id").select("label"), ["label"], "number"
    )
    return lookup_join(labeled, cluster_ids, ["label"]).selectExpr(
        "vector", "coalesce(number, -1) AS cluster_id", "role"
    )


def snap_to_grid(vectors: DataFrame, tolerance: float) -> DataFrame:
    """Quantize vectors to a grid fine enough that no distance changes by more than ``tolerance``.

    Near-duplicate vectors become equal and are later deduplicated, which bounds a region's point count by its volume.
    """
    step = f"({sql.double(tolerance)} / sqrt(size(vector)))"
    return vectors.selectExpr(
        "row_id", f"transform(vector, x -> rint(x / {step}) * {step} + 0D) AS vector"
    )
