"""Silhouette kernel: point-to-cluster distance sums for multiple labelings within one tile.

``variants`` gives the feature variant of each labeling. Each pairwise distance is computed once over all features, and
each variant subtracts the contribution of the feature it excludes.

A point needs only its own cluster and the nearest other cluster. Its mean distance to a cluster is bounded below by
its distance to the centroid and above by its root mean squared distance, derived from the centroid and the spread.
Clusters pruned by these bounds are neither computed nor emitted, which does not affect the result. If a centroid has
not been broadcast, its position is bounded using the cluster's members in the tile and their distances to it
(``gaps``).

A cluster involved in few pairs is computed individually, against only the points that need it. All other clusters
share one pass over the tile's blocks, which reuses each distance for every labeling and in both directions.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from streetflux.operators.kernels import (
    Distances,
    Rows,
    concat,
    iter_strip_distances,
    runs,
    slices,
    take,
    to_batch,
    to_rows,
    iter_unpacked_rows,
)
from streetflux.operators.points import ALL_FEATURES, without_feature

# Points per block, sized so that one block of distances fits in a core's cache.
_SLAB_POINTS = 256
# Maximum number of distance sums that a tile accumulates at a time for one side.
MAX_OPEN_SUMS = 2**24
# Buffered partial sums are flushed or merged once they exceed this count.
_MAX_WAITING_SUMS = 2**20
# Maximum number of clusters per side in the shared pass over a tile's blocks.
_MAX_SHARING_GROUPS = 1_024
# Per-point costs, in distance computations: adding a cluster to the shared pass, and gathering the point instead.
_SHARED_PASS_COST = 8
_GATHER_COST = 40
# Number of centroids compared in each scan of the query points.
_CENTRES_PER_BATCH = 16
# Allows for rounding error in centroids, and in bounds and gaps, which are transferred in single precision.
_TOLERANCE = 1e-6

PARTIAL_SUMS_SCHEMA = "home BIGINT, labeling BIGINT, sums BINARY"
MEANS_SCHEMA = "labeling BIGINT, point_id BIGINT, weight DOUBLE, own_distance DOUBLE, other_distance DOUBLE"


def with_bounds(
    variants: Sequence[int], outlines: Sequence[Rows], points: Rows
) -> Iterator[dict]:
    """Add ``bounds``: per labeling, the squared centroid distance beyond which other clusters can be pruned.

    ``outlines`` summarizes any number of clusters per labeling, sorted by label: their ``label``, centroid (``vector``)
    and mean squared distance to the centroid (``spread``).
    """
    bounds = np.full(points["labels"].shape, np.inf)
    for labeling, (variant, stats) in enumerate(zip(variants, outlines)):
        if len(stats["label"]):
            for rows, squared in iter_strip_distances(
                {"vector": without_feature(points["vector"], variant)}, stats
            ):
                squared += stats["spread"]
                squared[points["labels"][rows, labeling, None] == stats["label"]] = (
                    np.inf
                )
                bounds[rows, labeling] = squared.min(axis=1)
    yield {
        **points,
        "bounds": (bounds * (1 + _TOLERANCE) + _TOLERANCE**2).astype(np.float32),
    }


def prepared_part(
    variants: Sequence[int], outlines: Sequence[Rows], points: Rows
) -> Rows:
    """Sort the points by ID, add ``bounds``, and look up cluster ``sizes`` in ``outlines`` if they are missing."""
    (part,) = with_bounds(
        variants, outlines, take(points, np.argsort(points["point_id"]))
    )
    if "sizes" not in part:
        sizes = (
            stats["size"][np.searchsorted(stats["label"], own)]
            for stats, own in zip(outlines, part["labels"].T)
        )
        part["sizes"] = np.column_stack(list(sizes))
    return part


class _Group(NamedTuple):
    """Indices of the points on one side of a tile that form a cluster in one or more ``labelings`` of a variant."""

    variant: int
    members: np.ndarray
    labelings: list[int]


def _build_groups(variants: Sequence[int], points: Rows) -> list[_Group]:
    """Return all clusters, largest first, deduplicated by variant and members so that each is summed only once."""
    by_members = defaultdict(list)
    for labeling, (variant, labels) in enumerate(zip(variants, points["labels"].T)):
        order, starts, _ = runs(labels)
        for members in np.split(order.astype(np.int32), starts[1:]):
            by_members[variant, members.tobytes()].append(labeling)
    groups = (
        _Group(variant, np.frombuffer(members, np.int32), ids)
        for (variant, members), ids in by_members.items()
    )
    return sorted(groups, key=lambda group: -len(group.members))


class _DistanceSums:
    """Accumulates the ``total`` distance and local cluster ``size`` per query point, labeling and candidate cluster.

    Of the clusters fully contained in ``others``, only a point's own cluster and its nearest other cluster are emitted.
    All clusters count as fully contained unless ``others`` has their global ``sizes``. With ``outlines``, the output
    also has the global cluster size (``whole``) and the partition key of the query points (``home``).
    """

    def __init__(self, queries: Rows, others: Rows, outlines: Sequence[Rows]):
        self.asking = queries
        self.others = others
        self._outlines = outlines
        self.count = count = len(queries["weight"])
        self.sharing: list[tuple[_Group, np.ndarray]] = []
        self._found, self._waiting = defaultdict(list), 0
        self._nearest = defaultdict(
            lambda: (np.full(count, np.inf), np.full(count, -1, np.int32))
        )
        self._wholly_here: list[tuple] = []
        if outlines:
            self._from_centres = Distances(queries["vector"][:0], queries["vector"])
            self._bounds = queries["bounds"].T.copy()
            self._labels = queries["labels"].T.copy()

    def _whereabouts(
        self, group: _Group, labeling: int
    ) -> tuple[int, np.ndarray, float]:
        """Return a cluster's label, its estimated centroid, and an upper bound on the estimate's error."""
        members = group.members
        stats = self._outlines[labeling]
        label = self.others["labels"][members[0], labeling]
        if (idx := stats["label"].searchsorted(label)) < len(stats["label"]) and stats[
            "label"
        ][idx] == label:
            return label, stats["vector"][idx], 0.0
        size = (weights := self.others["weight"][members]).sum()
        is_complete = size == self.others["sizes"][members[0], labeling]
        margin = (
            0.0
            if is_complete
            else weights @ self.others["gaps"][members, labeling] / size
        )
        return (
            label,
            weights @ self.others["vector"][members] / size,
            margin * (1 + _TOLERANCE),
        )

    def _wanted(self, groups: Sequence[_Group]) -> Iterator[np.ndarray]:
        """For each labeling of each cluster, yield a mask of the query points that may need the cluster."""
        pairs = [(group, labeling) for group in groups for labeling in group.labelings]
        if not self._outlines:
            yield from [np.ones(self.count, bool)] * len(pairs)
            return
        for batch in slices(len(pairs), _CENTRES_PER_BATCH):
            labels, centroids, margins = zip(
                *(self._whereabouts(*pair) for pair in pairs[batch])
            )
            squared_distances = self._from_centres.with_left(
                np.array(centroids)
            ).squared()
            for (_, labeling), label, margin, squared in zip(
                pairs[batch], labels, margins, squared_distances
            ):
                bounds = (
                    (np.sqrt(self._bounds[labeling]) + margin) ** 2
                    if margin
                    else self._bounds[labeling]
                )
                yield (squared <= bounds) | (self._labels[labeling] == label)

    def _measured_alone(self, group: _Group, queries: np.ndarray) -> np.ndarray:
        sides = self.others["vector"][group.members], self.asking["vector"][queries]
        distances = Distances(
            *(without_feature(vectors, group.variant) for vectors in sides)
        )
        totals = np.zeros(len(queries))
        weights = self.others["weight"][group.members]
        for columns in slices(
            len(queries), _SLAB_POINTS**2 // min(len(weights), _SLAB_POINTS)
        ):
            for rows in slices(len(weights), _SLAB_POINTS):
                squared = distances.squared(rows, columns)
                totals[columns] += weights[rows] @ np.sqrt(squared, out=squared)
        return totals

    def sort_out(self, groups: Sequence[_Group]) -> Iterator[dict]:
        """Compute clusters with few pairs against only their query points, and defer the rest to the shared pass."""
        masks = self._wanted(groups)
        for group in groups:
            group_masks = np.array(list(islice(masks, len(group.labelings))))
            queries = np.flatnonzero(group_masks.any(axis=0))
            is_expensive = (
                len(queries) * (len(group.members) + _GATHER_COST)
                > _SHARED_PASS_COST * self.count
            )
            if is_expensive and len(self.sharing) < _MAX_SHARING_GROUPS:
                self.sharing.append((group, np.packbits(group_masks, axis=1)))
            elif len(queries):
                yield from self.keep(
                    group, group_masks, queries, self._measured_alone(group, queries)
                )
        if self._outlines:
            del self._from_centres, self._bounds, self._labels

    def askers(self) -> Iterator[np.ndarray]:
        """For each cluster in the shared pass, yield the indices of the query points that may need it."""
        return (
            np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(masks)))
            for _, masks in self.sharing
        )

    def members(self) -> Iterator[np.ndarray]:
        """Yield the member indices of each cluster in the shared pass."""
        return (group.members for group, _ in self.sharing)

    def keep(
        self, group: _Group, wanted: np.ndarray, queries: np.ndarray, totals: np.ndarray
    ) -> Iterator[dict]:
        """Buffer the query ``totals`` selected by each labeling's ``wanted`` mask, flushing if the buffer is full."""
        first = group.members[0]
        size = self.others["weight"][group.members].sum()
        for labeling, mask in zip(group.labelings, wanted[:, queries]):
            label = self.others["labels"][first, labeling]
            full_size = (
                self.others["sizes"][first, labeling]
                if "sizes" in self.others
                else size
            )
            if full_size == size:
                (means, nearest), is_own = (
                    self._nearest[labeling],
                    self.asking["labels"][queries, labeling] == label,
                )
                nearer = mask & ~is_own & (totals / size < means[queries])
                means[queries[nearer]], nearest[queries[nearer]] = totals[
                    nearer
                ] / size, len(self._wholly_here)
                self._wholly_here.append((label, size))
                mask = is_own
            if mask.any():
                self._found[labeling].append(
                    (queries[mask], totals[mask], label, size, full_size)
                )
                self._waiting += np.count_nonzero(mask)
        if self._waiting > _MAX_WAITING_SUMS:
            yield from self._pass_on()

    def _pass_on(self, *labelings: int) -> Iterator[dict]:
        for labeling in labelings or list(self._found):
            queries, totals, *metadata = zip(*self._found.pop(labeling))
            label, size, full_size = (
                np.concatenate(list(map(np.full, map(len, queries), col)))
                for col in metadata
            )
            query_idx = np.concatenate(queries)
            yield {
                "labeling": labeling,
                "label": label,
                "point_id": self.asking["point_id"][query_idx],
                "weight": self.asking["weight"][query_idx],
                "own": self.asking["labels"][query_idx, labeling] == label,
                "total": np.concatenate(totals),
                "size": size,
                **(
                    {"whole": full_size, "home": self.asking["home"][0]}
                    if self._outlines
                    else {}
                ),
            }
        self._waiting = 0

    def finish(self) -> Iterator[dict]:
        """Flush all remaining sums."""
        if self._wholly_here:
            labels, sizes = map(np.array, zip(*self._wholly_here))
            for labeling, (means, nearest) in self._nearest.items():
                i = nearest[queries := np.flatnonzero(nearest >= 0)]
                self._found[labeling].append(
                    (queries, means[queries] * sizes[i], labels[i], sizes[i], sizes[i])
                )
                yield from self._pass_on(labeling)
        yield from self._pass_on()


def _order_by_membership(points: Rows, *subsets: Iterable[np.ndarray]) -> np.ndarray:
    """Return the indices that appear in any subset, ordered so that points in the same subsets are adjacent.

    Near-duplicates with the same membership are also adjacent. Their distances have to be recomputed, and this order
    confines that work to a few block pairs.
    """
    keys = [np.zeros(count := len(points["weight"]), np.uint16)]
    for bit, indices in enumerate(
        indices for collection in subsets for indices in collection
    ):
        if bit == 16 * len(keys):
            keys.append(np.zeros(count, np.uint16))
        keys[-1][indices] |= 0x8000 >> bit % 16
    order = np.lexsort([points["vector"].sum(axis=1), *keys[::-1]])
    return order[np.any(keys, axis=0)[order]]


def _member_patterns(
    membership: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``groups`` present in a block's membership bitmap, their distinct masks, and each one's mask index."""
    present = groups[membership[groups].any(axis=1)]
    bits = membership[present]
    _, first_idx, pattern_idx = np.unique(
        bits.view(f"V{bits.shape[1]}")[:, 0], return_index=True, return_inverse=True
    )
    return present, np.unpackbits(bits[first_idx], axis=1), pattern_idx


class _SharedPass:
    """Running sums for the shared clusters, in the given point order. Only blocks that query a cluster get storage."""

    def __init__(self, sums: _DistanceSums, members: np.ndarray, query_idx: np.ndarray):
        self._sums = sums
        self._weights = [
            sums.others["weight"][members[block]]
            for block in slices(len(members), _SLAB_POINTS)
        ]
        member_pos = np.full(len(sums.others["weight"]), -1)
        self._asker_place = np.full(sums.count, -1)
        member_pos[members], self._asker_place[query_idx] = np.arange(
            len(members)
        ), np.arange(len(query_idx))
        membership = np.zeros(
            (len(self._weights), len(sums.sharing), _SLAB_POINTS // 8), np.uint8
        )
        is_queried = np.zeros(
            (len(sums.sharing), len(slices(len(query_idx), _SLAB_POINTS))), bool
        )
        for group, (group_members, queries) in enumerate(
            zip(sums.members(), self._askers())
        ):
            is_member = np.zeros((len(membership), _SLAB_POINTS), bool)
            is_member.ravel()[member_pos[group_members]] = True
            membership[:, group] = np.packbits(is_member, axis=1)
            is_queried[group, self._asker_place[queries] // _SLAB_POINTS] = True
        variants = np.array([group.variant for group, _ in sums.sharing])
        self._patterns = {
            variant: [
                _member_patterns(block, np.flatnonzero(variants == variant))
                for block in membership
            ]
            for variant in set(variants)
        }
        self.needed = (
            membership.any(axis=2).astype(np.float32) @ is_queried.astype(np.float32)
            > 0
        )
        self.size = np.count_nonzero(is_queried) * _SLAB_POINTS
        # Slot 0 is scratch space for sums that no query needs.
        self._slots = np.cumsum(is_queried).reshape(is_queried.shape) * is_queried

    def _askers(self) -> Iterator[np.ndarray]:
        return (
            queries[self._asker_place[queries] >= 0] for queries in self._sums.askers()
        )

    @cached_property
    def _totals(self) -> np.ndarray:
        return np.zeros((self.size // _SLAB_POINTS + 1, _SLAB_POINTS))

    def add(
        self, member_block: int, query_block: int, apart: np.ndarray, variant: int
    ) -> None:
        """Accumulate a variant's distances (``apart``) from a block of members to a block of query points."""
        if variant in self._patterns:
            present, patterns, pattern_idx = self._patterns[variant][member_block]
            totals = (patterns[:, : len(apart)] * self._weights[member_block]) @ apart
            if len(present) == 1:
                self._totals[
                    self._slots[present[0], query_block], : apart.shape[1]
                ] += totals[0]
            else:
                self._totals[
                    self._slots[present, query_block], : apart.shape[1]
                ] += totals[pattern_idx]

    def finish(self) -> Iterator[dict]:
        """Record the accumulated totals in the ``_DistanceSums`` and yield any sums that it flushes."""
        for slots, (group, masks), queries in zip(
            self._slots, self._sums.sharing, self._askers()
        ):
            block, offset = np.divmod(self._asker_place[queries], _SLAB_POINTS)
            totals = self._totals[slots[block], offset]
            yield from self._sums.keep(
                group, np.unpackbits(masks, axis=1).view(bool), queries, totals
            )


def _iter_variant_distances(
    left: np.ndarray, right: np.ndarray, variants: Sequence[int], pair_mask: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray, int]]:
    """Yield both block indices, their distances and the variant, for each variant and block pair in ``pair_mask``."""
    blocks = slices(max(pair_mask.shape) * _SLAB_POINTS, _SLAB_POINTS)
    # Process the all-features variant last, because its square roots overwrite the squared distances in place.
    distinct_variants = sorted(set(variants), reverse=True)
    if distinct_variants == [ALL_FEATURES]:
        # Features that are constant across the tile, such as an excluded one, do not affect any distance.
        is_varying = (left != right[0]).any(axis=0) | (right != right[0]).any(axis=0)
        left = left.compress(is_varying, axis=1)
        right = right.compress(is_varying, axis=1)
    distances = Distances(left, right)
    for i, j in np.argwhere(pair_mask).tolist():
        squared = distances.squared(blocks[i], blocks[j])
        for variant in distinct_variants:
            variant_squared = distances.without(variant, squared, blocks[i], blocks[j])
            yield i, j, np.sqrt(variant_squared, out=variant_squared), variant


def _compute_one_way_sums(
    variants: Sequence[int], sums: _DistanceSums
) -> Iterator[dict]:
    """Compute the remaining sums in one direction, chunking the query points according to ``MAX_OPEN_SUMS``."""
    members = _order_by_membership(sums.others, sums.members())
    query_idx = _order_by_membership(sums.asking, sums.askers())
    for chunk in slices(
        len(query_idx), max(_SLAB_POINTS, MAX_OPEN_SUMS // max(1, len(sums.sharing)))
    ):
        shared = _SharedPass(sums, members, query_idx[chunk])
        others = sums.others["vector"]
        queries = sums.asking["vector"]
        for result in _iter_variant_distances(
            others[members], queries[query_idx[chunk]], variants, shared.needed
        ):
            shared.add(*result)
        yield from shared.finish()
    yield from sums.finish()


def sums_to_groups(
    variants: Sequence[int], queries: Rows, others: Rows, outlines: Sequence[Rows] = ()
) -> Iterator[dict]:
    """Yield the distance sums from ``queries`` to the clusters in ``others``, as described in ``_DistanceSums``."""
    sums = _DistanceSums(queries, others, outlines)
    yield from sums.sort_out(_build_groups(variants, others))
    yield from _compute_one_way_sums(variants, sums)


def mutual_sums(
    variants: Sequence[int],
    first: Rows,
    second: Rows | None = None,
    outlines: Sequence[Rows] = (),
) -> Iterator[dict]:
    """Yield ``sums_to_groups`` in both directions between two point sets, or within one, computing each pair once.

    The directions are computed separately only if one side has so many clusters that its sums exceed ``MAX_OPEN_SUMS``.
    """
    left = _DistanceSums(second or first, first, outlines)
    right = _DistanceSums(first, second, outlines) if second else left
    reverse = {left: right, right: left}
    for sums in reverse:
        yield from sums.sort_out(_build_groups(variants, sums.others))
    order = {
        sums: _order_by_membership(sums.others, sums.members(), rev.askers())
        for sums, rev in reverse.items()
    }
    shared = {
        sums: _SharedPass(sums, order[sums], order[rev])
        for sums, rev in reverse.items()
    }
    if any(side.size > MAX_OPEN_SUMS for side in shared.values()):
        for sums in reverse:
            yield from _compute_one_way_sums(variants, sums)
        return
    left_mask = shared[left].needed
    right_mask = shared[right].needed.T
    if not second:
        left_mask = np.triu(left_mask)
        right_mask = np.triu(right_mask, 1)
    if left.sharing or right.sharing:
        vectors = (sums.others["vector"][order[sums]] for sums in (left, right))
        for i, j, distances, variant in _iter_variant_distances(
            *vectors, variants, left_mask | right_mask
        ):
            if left_mask[i, j]:
                shared[left].add(i, j, distances, variant)
            if right_mask[i, j]:
                shared[right].add(j, i, distances.T, variant)
    for sums, side in shared.items():
        yield from side.finish()
        yield from sums.finish()


def _compute_partial_sums(
    sum_fn: Callable,
    variants: Sequence[int],
    only: Sequence[int],
    outlines: Sequence[Rows],
    *parts: Rows,
) -> Iterator[dict]:
    """Run ``sum_fn`` once per variant, since each variant prunes different pairs and needs its own point order."""
    for variant in only or sorted(set(variants)):
        labelings = np.flatnonzero(np.equal(variants, variant))
        columns = labelings if len(labelings) < len(variants) else slice(None)
        sides = [
            {
                **part,
                **{
                    name: part[name][:, columns]
                    for name in ("labels", "sizes", "bounds", "gaps")
                    if name in part
                },
                "vector": without_feature(part["vector"], variant),
                "home": np.full(len(part["weight"]), part["point_id"].min()),
            }
            for part in parts
        ]
        for sums in sum_fn(
            [ALL_FEATURES] * len(labelings),
            *sides,
            outlines=[outlines[n] for n in labelings],
        ):
            if len(sums["total"]):
                yield {
                    "home": sums.pop("home"),
                    "labeling": labelings[sums.pop("labeling")],
                    "sums": sums,
                }


def parcels_of_sums(
    variants: Sequence[int],
    outlines: Sequence[Rows],
    *parts: Rows,
    only: Sequence[int] = (),
) -> Iterator[dict]:
    """Yield the ``mutual_sums`` of one or two point partitions as ``PARTIAL_SUMS_SCHEMA`` records.

    The points must have the bounds added by ``with_bounds``. Pass ``only`` to compute a subset of the variants.
    """
    return _compute_partial_sums(mutual_sums, variants, only, outlines, *parts)


def parcels_from_afar(
    variants: Sequence[int],
    outlines: Sequence[Rows],
    part: Rows,
    others: Iterable[Rows],
    only: Sequence[int] = (),
) -> Iterator[dict]:
    """Yield the partial sums from one partition to many ``others``, pre-aggregated before the shuffle."""
    buffer: dict[int, dict] = {}
    for other in others:
        for partial in _compute_partial_sums(
            sums_to_groups, variants, only, outlines, part, other
        ):
            if previous := buffer.get(partial["labeling"]):
                partial["sums"] = _reduce_sums([previous["sums"], partial["sums"]])
            buffer[partial["labeling"]] = partial
            if (
                sum(len(record["sums"]["total"]) for record in buffer.values())
                > MAX_OPEN_SUMS // 2
            ):
                yield from buffer.values()
                buffer = {}
    yield from buffer.values()


def _reduce_sums(partials: Sequence[Rows]) -> Rows:
    sums = concat(partials)
    order = np.lexsort([sums["point_id"], sums["label"]])
    ids = sums["point_id"][order]
    labels = sums["label"][order]
    starts = np.flatnonzero(
        np.r_[True, (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1])]
    )
    return take(sums, order[starts]) | {
        name: np.add.reduceat(sums[name][order], starts) for name in ("total", "size")
    }


def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial sums into totals over complete clusters. The input must be sorted by ``home`` and ``labeling``."""
    for (_, labeling), partials in groupby(
        iter_unpacked_rows(batches), itemgetter("home", "labeling")
    ):
        buffer, pending_count = [], 0
        for partial in partials:
            buffer.append(partial["sums"])
            pending_count += len(partial["sums"]["total"])
            # Merge incrementally so that memory scales with the result size, not the number of contributing tiles.
            if pending_count > min(len(buffer[0]["total"]), _MAX_WAITING_SUMS):
                buffer, pending_count = [_reduce_sums(buffer)], 0
        sums = _reduce_sums(buffer)
        # Due to rounding, a cluster right on a bound may be pruned in only some tiles. Drop it: it is not the nearest.
        is_complete = sums.pop("whole") == sums["size"]
        yield to_batch({"labeling": labeling, **take(sums, is_complete)})


def mean_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each point's mean distance to its own cluster and to the nearest other cluster, in ``MEANS_SCHEMA``.

    The partial sums must be sorted by ``home`` and ``labeling``, which groups all of a point's sums for a labeling.
    """
    for sums in map(to_rows, merge_partial_sums(batches)):
        order, starts, _ = runs(sums["point_id"])
        sums = take(sums, order)
        is_own = sums["own"]
        row_counts = sums["size"] - sums["own"]
        means = np.divide(
            sums["total"],
            row_counts,
            out=np.full(len(is_own), np.nan),
            where=row_counts > 0,
        )
        batch = to_batch(
            {name: sums[name][starts] for name in ("labeling", "point_id", "weight")}
        )
        for name, mask in (("own_distance", is_own), ("other_distance", ~is_own)):
            min_means = np.fmin.reduceat(np.where(mask, means, np.nan), starts)
            batch = batch.append_column(
                name, pa.array(min_means, mask=np.isnan(min_means))
            )
        yield batch
