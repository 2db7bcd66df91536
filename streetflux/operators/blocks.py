"""Spatial blocking: range partitioning of vectors, and a spatial join that compares only nearby blocks.

A bounded sample partitions the space into *regions*, as in Spark's range partitioner. Each region is then split into
*cells* in a separate task, using its own sample, so cells stay small as the data grows. A cell's points are packed
into *blocks* of bounded size; only an unsplittable cell, such as one repeated vector, has multiple blocks.

A search runs in three steps. Each block processes its own members and sends the unresolved ones, as *queries*, to the
regions within their search radius. Each region routes them to the blocks of its cells in range. An equi-join on the
block id then lets a kernel compare each chunk of queries (the ``visitors`` column) with the members of one block.

One search can serve several variants: bounding-box distances are then computed per variant, excluding its axis.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.operators.cuts import SINGLE_LEAF_TREE, find_leaves, plan_tree
from streetflux.operators.frames import aggregate
from streetflux.operators.kernels import (
    Kernel,
    Rows,
    concat,
    map_batches,
    map_packed,
    runs,
    take,
    to_batch,
    to_rows,
    iter_unpacked_rows,
)
from streetflux.operators.points import ALL_FEATURES, POINT_COLUMNS
from streetflux.session import materialize

BLOCK_POINTS = 768
MIN_REGION_BLOCKS = 128
# Caps the data planned on the driver and broadcast. Beyond this limit regions grow, but cell size stays the same.
MAX_REGIONS = 2**15
_SAMPLES_PER_PART = 32
_BLOCKS_PER_TASK = 64
_MAX_BUFFERED_CHUNKS = 512
# A block or cell id is its region id times this value, plus its index within the region.
_IDS_PER_REGION = 2**40

# ``members`` stores the points as packed arrays, so Spark can transfer them without per-value conversion.
BLOCK_SCHEMA = (
    "block BIGINT, cell BIGINT, members BINARY, low ARRAY<DOUBLE>, high ARRAY<DOUBLE>"
)

# Target block ids, query rows, and a mask selecting the rows to send.
Route = tuple[Iterable[int], Rows, np.ndarray]
# A cell or region, and each query's squared distance to its bounding box (per variant if there are several).
BoxMatch = tuple[Rows, np.ndarray]


class BlockLayout(NamedTuple):
    """The expected block and region counts, and the number of tasks that process them."""

    blocks: int
    regions: int
    tasks: int

    def in_regions(
        self,
        parcels: DataFrame,
        region_metadata: DataFrame,
        func: Callable[[Iterator[dict]], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Stream the rows of ``parcels`` through ``func``, each with its region's metadata (``guide``), if any.

        A join would copy the metadata into every row. Instead, each region's rows are bucketed by ``salt``, and one
        copy of its metadata is sorted to the start of each bucket.
        """
        n_buckets = math.ceil(self.tasks / self.regions)
        replicated = region_metadata.selectExpr(
            "region", "guide", f"explode(sequence(0L, {n_buckets - 1})) AS lane"
        )
        rows = parcels.selectExpr("*", f"pmod(salt, {n_buckets}) AS lane").unionByName(
            replicated, allowMissingColumns=True
        )
        partitioned = rows.repartitionById(
            self.tasks, ((rows.region * n_buckets + rows.lane) % self.tasks).cast("int")
        )

        def attach_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            current_metadata = {}
            for row in iter_unpacked_rows(batches):
                if row["guide"] is not None:
                    current_metadata = {row["region"]: row["guide"]}
                else:
                    yield {**row, "guide": current_metadata.get(row["region"])}

        ordered = partitioned.sortWithinPartitions("region", rows.guide.isNull())
        return ordered.mapInArrow(
            lambda batches: map(to_batch, func(attach_metadata(batches))), schema
        )


def _sample(points: DataFrame, partition_size: float) -> DataFrame:
    """Sample enough points to plan partitions of ``partition_size``, deduplicated by vector with a ``weight`` count."""
    sampled = points.filter(
        f"{sql.uniform('point_id', seed=1)} <= {_SAMPLES_PER_PART / partition_size}D"
    )
    return aggregate(sampled, ["vector"], point_id="min(point_id)", weight="count(*)")


def _plan_sample_tree(sample: Rows, partition_size: float) -> Rows:
    sample = take(sample, np.argsort(sample["point_id"]))
    return plan_tree(
        sample["vector"], sample["weight"], min(_SAMPLES_PER_PART, partition_size)
    )


def _plan_regions(points: DataFrame, n_points: int, region_points: int) -> Rows:
    """Build a partition tree whose leaves are the regions, each identified by its ``first_part``."""
    return (
        _plan_sample_tree(
            to_rows(_sample(points, region_points).toArrow()), region_points
        )
        if n_points > region_points
        else SINGLE_LEAF_TREE
    )


def _split_by(keys: np.ndarray, rows: Rows) -> Iterator[tuple[int, Rows]]:
    order, starts, distinct_keys = runs(keys)
    return (
        (key, take(rows, indices))
        for key, indices in zip(distinct_keys, np.split(order, starts[1:]))
    )


def _split_chunks_by_block(parcels: Iterator[dict]) -> Iterator[dict]:
    for chunk in parcels:
        tree = chunk["guide"] or SINGLE_LEAF_TREE
        points = chunk["points"]
        leaves = find_leaves(tree, points["vector"])
        points["cell"] = chunk["region"] * _IDS_PER_REGION + tree["first_part"][leaves]
        for block, members in _split_by(
            points["cell"] + points.pop("salt") % tree["parts"][leaves], points
        ):
            yield {"block": block, "cell": members.pop("cell")[0], "members": members}


def _pack_block(parcels: pa.Table) -> pa.Table:
    first, *_ = chunks = list(
        iter_unpacked_rows(parcels.drop_columns("task").to_batches())
    )
    members = concat([chunk["members"] for chunk in chunks])
    members = take(members, np.argsort(members["point_id"]))
    return pa.table(
        to_batch(
            {**first, "members": members, **compute_bounding_box(members["vector"])}
        )
    )


def _bundled(routed_queries: Iterable[tuple[int, Rows]]) -> Iterator[dict]:
    """Buffer a task's queries by target block and flush them in chunks of bounded size."""
    buffers: dict[int, list[Rows]] = {}
    for target, queries in routed_queries:
        buffers.setdefault(target, []).append(queries)
        if sum(len(chunk["home"]) for chunk in buffers[target]) >= BLOCK_POINTS:
            yield {"block": target, "visitors": concat(buffers.pop(target))}
        elif len(buffers) > _MAX_BUFFERED_CHUNKS:
            oldest = next(iter(buffers))
            yield {"block": oldest, "visitors": concat(buffers.pop(oldest))}
    for target, chunks in buffers.items():
        yield {"block": target, "visitors": concat(chunks)}


@dataclass(frozen=True)
class Blocks:
    """Points packed into ``BLOCK_SCHEMA`` rows, with the layout metadata used to plan searches."""

    frame: DataFrame
    layout: BlockLayout
    dimensions: int

    @classmethod
    def pack(
        cls,
        points: DataFrame,
        n_points: int,
        dimensions: int,
        block_points: int = BLOCK_POINTS,
        min_region_blocks: int = MIN_REGION_BLOCKS,
        max_regions: int = MAX_REGIONS,
    ) -> "Blocks":
        """Partition at most ``n_points`` points into compact blocks of about ``block_points`` each."""
        sc = points.sparkSession.sparkContext
        n_blocks = math.ceil(max(n_points, 1) / block_points)
        region_blocks = math.ceil(
            max(min_region_blocks, math.sqrt(n_blocks), n_blocks / max_regions)
        )
        tree = sc.broadcast(
            _plan_regions(points, n_points, region_blocks * block_points)
        )
        n_regions = int(tree.value["parts"].sum())
        n_tasks = max(
            min(n_blocks, sc.defaultParallelism), math.ceil(n_blocks / _BLOCKS_PER_TASK)
        )
        layout = BlockLayout(n_blocks, n_regions, n_tasks)

        def split_by_region(rows: Rows) -> Iterator[dict]:
            for region, chunk in _split_by(
                tree.value["first_part"][find_leaves(tree.value, rows["vector"])], rows
            ):
                yield {"region": region, "salt": chunk["salt"][0], "points": chunk}

        def to_region_chunks(df: DataFrame) -> DataFrame:
            salted = df.selectExpr(*POINT_COLUMNS, "xxhash64(point_id) AS salt")
            return map_batches(
                salted, split_by_region, "region BIGINT, salt BIGINT, points BINARY"
            )

        def plan_cells(parcels: pa.Table) -> pa.Table:
            sample = concat(
                [chunk["points"] for chunk in iter_unpacked_rows(parcels.to_batches())]
            )
            return pa.table(
                to_batch(
                    {
                        "region": parcels["region"][0].as_py(),
                        "guide": _plan_sample_tree(sample, block_points),
                    }
                )
            )

        samples = to_region_chunks(_sample(points, block_points)).groupBy("region")
        cell_trees = samples.applyInArrow(plan_cells, "region BIGINT, guide BINARY")
        schema = "block BIGINT, cell BIGINT, members BINARY"
        block_chunks = layout.in_regions(
            to_region_chunks(points), cell_trees, _split_chunks_by_block, schema
        )
        # Blocks with nearby ids are spatially close, so colocate them in the same task.
        position_expr = f"block DIV {_IDS_PER_REGION} * {n_blocks} DIV {n_regions} + block % {_IDS_PER_REGION}"
        assigned = block_chunks.selectExpr(
            "*",
            f"int(({position_expr}) * {n_tasks} DIV {n_blocks} % {n_tasks}) AS task",
        )
        packed = (
            assigned.repartitionById(n_tasks, "task")
            .groupBy("task", "block")
            .applyInArrow(_pack_block, BLOCK_SCHEMA)
        )
        return cls(materialize(packed), layout, dimensions)

    def _boxes(self, *key: str, **extra_aggs: str) -> DataFrame:
        """Compute the bounding box of the blocks, plus ``extra_aggs``, grouped by region and ``key``."""
        box_aggs = {
            "low": sql.aggregate_elementwise("min", "low", self.dimensions),
            "high": sql.aggregate_elementwise("max", "high", self.dimensions),
        }
        return aggregate(
            self.frame,
            [f"cell DIV {_IDS_PER_REGION} AS region", *key],
            **box_aggs,
            **extra_aggs,
        )

    def visit(
        self,
        select_queries: Callable[..., Rows],
        route_queries: Callable[[int, Rows, Iterator[BoxMatch]], Iterable[Route]],
        kernel: Kernel,
        schema: str,
        variants: int | Sequence[int] = ALL_FEATURES,
        **cell_aggs: str,
    ) -> DataFrame:
        """Run a spatial search. ``select_queries`` and ``kernel`` receive a block's columns as keyword arguments.

        ``select_queries`` returns a block's query points, each with a ``vector`` and a squared search radius
        (``squared_reach``). In every region within range of a query, ``route_queries(source_block, queries,
        nearby_cells)`` routes the queries to nearby cells, which include the ``cell_aggs`` aggregates of their blocks.
        ``kernel`` then receives each chunk of queries as ``visitors``, along with the target block. Each query's
        ``home`` is its source block id.

        If ``variants`` is a list, search radii and bounding-box distances have one column per variant.
        """
        axis_mask = np.not_equal.outer(np.arange(self.dimensions), variants).astype(
            float
        )
        regions = self.frame.sparkSession.sparkContext.broadcast(
            to_rows(self._boxes().toArrow())
        )
        cells = self._boxes(
            "cell", first_block="min(block)", last_block="max(block)", **cell_aggs
        )
        region_cells = aggregate(
            cells,
            ["region"],
            guide=f"sort_array(collect_list(struct({', '.join(cells.columns[1:])})))",
        )

        def route_to_regions(**block_row) -> Iterator[dict]:
            queries = select_queries(**block_row)
            for region, sq_distances in _find_boxes_in_range(
                regions.value, queries, axis_mask
            ):
                queries_in_range = take(
                    queries, _in_any_variant(sq_distances <= queries["squared_reach"])
                )
                yield {
                    "region": region["region"],
                    "salt": block_row["block"],
                    "travellers": queries_in_range,
                }

        def route_to_blocks(chunks: Iterator[dict]) -> Iterator[tuple[int, Rows]]:
            for chunk in chunks:
                source_block = chunk["salt"]
                queries = chunk["travellers"]
                nearby_cells = _find_boxes_in_range(chunk["guide"], queries, axis_mask)
                for targets, rows, mask in route_queries(
                    source_block, queries, nearby_cells
                ):
                    if mask.any():
                        routed_queries = {
                            **take(rows, mask),
                            "home": np.full(mask.sum(), source_block),
                        }
                        yield from ((int(target), routed_queries) for target in targets)

        region_queries = map_packed(
            self.frame,
            route_to_regions,
            "region BIGINT, salt BIGINT, travellers BINARY",
        )
        block_queries = self.layout.in_regions(
            region_queries,
            region_cells,
            lambda rows: _bundled(route_to_blocks(rows)),
            "block BIGINT, visitors BINARY",
        )
        return map_packed(
            self.joined_with(self.by_block(block_queries)), kernel, schema
        )

    def by_block(self, df: DataFrame) -> DataFrame:
        """Partition rows for ``joined_with``.

        Inputs with few blocks are small but compute-heavy, and adaptive query execution (AQE) would coalesce them
        into too few tasks, so the shuffle partition count is pinned when it is modest. All other cases are left to
        AQE, so that it can split the skewed partition of a heavily queried block.
        """
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_small = (
            1 < self.layout.blocks <= cores * _BLOCKS_PER_TASK
            and partitions <= 4 * cores
        )
        return df.repartition(partitions, "block") if is_small else df

    def joined_with(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Sort-merge join the blocks with ``df`` on the block id.

        Size estimates are unreliable for packed rows, so a broadcast join is avoided.
        """
        return self.frame.hint("merge").join(df, "block", how)


def compute_bounding_box(vectors: np.ndarray) -> Rows:
    """Return the bounding box of ``vectors`` as one row. Empty input gives a box infinitely far from every point."""
    return {
        "low": vectors.min(axis=0, initial=np.inf)[None],
        "high": vectors.max(axis=0, initial=-np.inf)[None],
    }


def _in_any_variant(mask: np.ndarray) -> np.ndarray:
    """Return whether each row is true in any variant column. A 1-D mask is returned unchanged."""
    return mask.any(axis=1) if mask.ndim > 1 else mask


def _squared_box_distance(
    low: np.ndarray, high: np.ndarray, boxes: Rows, axis_mask: np.ndarray
) -> np.ndarray:
    return (
        np.maximum(np.maximum(boxes["low"] - high, low - boxes["high"]), 0) ** 2
        @ axis_mask
    )


def _find_boxes_in_range(
    boxes: Rows, queries: Rows, axis_mask: np.ndarray
) -> Iterator[BoxMatch]:
    """Yield each box in range of any query along the ``axis_mask`` axes, with every query's squared distance to it."""
    vectors = queries["vector"]
    sq_radii = queries["squared_reach"]
    if not len(vectors):
        return
    boxes = take(boxes, boxes["low"][:, 0] <= boxes["high"][:, 0])
    is_candidate = _squared_box_distance(
        *compute_bounding_box(vectors).values(), boxes, axis_mask
    ) <= sq_radii.max(axis=0)
    for box_idx in np.flatnonzero(_in_any_variant(is_candidate)):
        box = take(boxes, box_idx)
        if (
            (sq_distances := _squared_box_distance(vectors, vectors, box, axis_mask))
            <= sq_radii
        ).any():
            yield box, sq_distances


def split_into_patches(queries: Rows, members: Rows) -> Iterator[tuple[Rows, Rows]]:
    """Split a block of any size into compact patches of about ``BLOCK_POINTS``, each with the queries in range."""
    sample = members["vector"][:: BLOCK_POINTS // _SAMPLES_PER_PART]
    vectors = queries["vector"]
    tree = plan_tree(sample, np.ones(len(sample), np.int64), _SAMPLES_PER_PART)
    for _, patch in _split_by(find_leaves(tree, members["vector"]), members):
        sq_distances = _squared_box_distance(
            vectors,
            vectors,
            compute_bounding_box(patch["vector"]),
            np.ones(vectors.shape[1]),
        )
        if (in_range := sq_distances <= queries["squared_reach"]).any():
            yield take(queries, in_range), patch


def get_cell_block_ids(cell: Rows, but: int | None = None) -> np.ndarray:
    """Return the ids of a cell's blocks, excluding the id ``but`` if given."""
    block_ids = np.arange(cell["first_block"], cell["last_block"] + 1)
    return block_ids if but is None else block_ids[block_ids != but]
