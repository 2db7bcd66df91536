"""Utilities for running NumPy kernels on Spark's Arrow batches.

A kernel receives rows as a dict of equal-length arrays, with array columns represented as matrices. It yields dicts
of columns in output schema order, with all integers as BIGINT.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from streetflux.operators.points import ALL_FEATURES, without_feature
from streetflux.session import materialize

Rows = dict[str, np.ndarray]
Kernel = Callable[..., Iterable[dict]]

CACHED_DISTANCES = 80_000
# A difference below this fraction of its operands has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-5
# Partitions whose indices differ by less than this are treated as near.
NEAR_PARTS = 16
# Batches at least this large are compressed per column, which saves more space than Spark's block compression.
_COMPRESSION_THRESHOLD_BYTES = 2**14


def to_rows(batch: pa.RecordBatch | pa.Table) -> Rows:
    """Convert Arrow columns to NumPy arrays. Array columns must not be ragged."""
    rows = {}
    for name, column in zip(batch.column_names, batch.columns):
        values = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if pa.types.is_list(values.type):
            rows[name] = (
                values.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(values), -1 if len(values) else 0)
            )
        else:
            rows[name] = values.to_numpy(zero_copy_only=False)
    return rows


def _to_column(value, length: int) -> pa.Array:
    if isinstance(value, dict):
        batch = to_batch(value)
        sink = pa.BufferOutputStream()
        codec = (
            "zstd"
            if batch.get_total_buffer_size() >= _COMPRESSION_THRESHOLD_BYTES
            else None
        )
        options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return pa.array([sink.getvalue().to_pybytes()], pa.binary())
    if np.ndim(value) == 2:
        offsets = np.arange(length + 1, dtype=np.int32) * value.shape[1]
        return pa.ListArray.from_arrays(offsets, pa.array(value.ravel()))
    return pa.array(value if np.ndim(value) else np.full(length, value))


def to_batch(columns: dict) -> pa.RecordBatch:
    """Convert columns to an Arrow batch, repeating scalars and serializing nested ``Rows`` to one BINARY value."""
    length = next(
        (len(value) for value in columns.values() if isinstance(value, np.ndarray)), 1
    )
    return pa.record_batch(
        {name: _to_column(value, length) for name, value in columns.items()}
    )


def take(rows: Rows, indexer: np.ndarray | slice) -> Rows:
    """Select rows by boolean mask, index array or slice."""
    return {name: values[indexer] for name, values in rows.items()}


def concat(parts: Sequence[Rows]) -> Rows:
    """Concatenate ``Rows`` that have the same columns."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _to_kernel_argument(cell: pa.Scalar):
    if cell.is_valid and isinstance(cell, pa.BinaryScalar):
        return to_rows(pa.ipc.open_stream(cell.as_buffer()).read_next_batch())
    if not cell.is_valid or not pa.types.is_list(cell.type):
        return cell.as_py()
    if pa.types.is_struct(cell.type.value_type):
        return to_rows(pa.RecordBatch.from_struct_array(cell.values))
    return cell.values.to_numpy(zero_copy_only=False)


def iter_unpacked_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting packed BINARY values and arrays of structs to ``Rows``."""
    for batch in batches:
        for cells in zip(*batch.columns):
            yield dict(zip(batch.column_names, map(_to_kernel_argument, cells)))


def map_packed(frame: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to each row from ``iter_unpacked_rows``, passing its columns as keyword arguments."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_unpacked_rows(batches):
            yield from map(to_batch, kernel(**row))

    return frame.mapInArrow(apply_kernel, schema)


def map_batches(frame: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to each batch of rows."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(to_batch, kernel(to_rows(batch)))

    return frame.mapInArrow(apply_kernel, schema)


def map_tiles(
    queries: DataFrame,
    others: DataFrame,
    join_keys: Sequence[str],
    id_expr: str,
    shape: tuple[float, float, float],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Cogroup ``queries`` and ``others`` on integer ``join_keys`` in tiles, and reduce each tile with ``kernel``.

    ``shape`` gives the bucket counts for the keys, ``queries`` and ``others``; the last two are hashed on ``id_expr``.
    Each combination of buckets is one task. Matching pairs are never materialized as rows.
    """
    key_buckets, query_buckets, other_buckets = (
        max(1, math.ceil(parts)) for parts in shape
    )
    task_expr = f"int((pmod({' + '.join(join_keys) or 0}, {key_buckets}) * {query_buckets} + strip) * {other_buckets} + panel) AS task"

    def replicate_and_group(
        frame: DataFrame,
        bucket_col: str,
        parts: int,
        replica_col: str,
        num_replicas: int,
    ):
        # Assign new attribute IDs: Spark prunes the right side of a cogroup incorrectly if both sides share them.
        replicated = frame.toDF(*frame.columns).selectExpr(
            "*",
            f"pmod(xxhash64({id_expr}), {parts}) AS {bucket_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        )
        return (
            replicated.selectExpr("*", task_expr)
            .repartitionById(key_buckets * query_buckets * other_buckets, "task")
            .groupBy("task", *join_keys)
        )

    def apply_kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return pa.table({})
        return pa.Table.from_batches(
            map(to_batch, kernel(to_rows(left), to_rows(right)))
        )

    grouped_queries = replicate_and_group(
        queries, "strip", query_buckets, "panel", other_buckets
    )
    return grouped_queries.cogroup(
        replicate_and_group(others, "panel", other_buckets, "strip", query_buckets)
    ).applyInArrow(apply_kernel, schema)


def map_part_pairs(
    rows: DataFrame,
    order: str,
    parts: int,
    kernel: Kernel,
    schema: str,
    prepare: Callable[[Rows], Rows] = dict,
    from_afar: Kernel | None = None,
    shares: Sequence[dict] = ({},),
) -> DataFrame:
    """Range-partition ``rows`` into ``parts`` by the unique ``order``, then apply ``kernel`` to each partition alone
    and to each unordered pair of partitions. Results are streamed as the kernel yields them.

    Each partition is passed through ``prepare`` and materialized once. Tasks read it directly, so no copy is shuffled.

    If ``from_afar`` is given, ``kernel`` handles only near pairs. ``from_afar`` receives a partition and an iterator
    of far ones, and yields results for that partition only. This bounds its result count for any number of partitions.

    Each pairing runs once per entry in ``shares``, in separate tasks. Kernels receive the entry as keyword arguments.
    """
    near_threshold = NEAR_PARTS if from_afar else parts

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            partition_rows = to_rows(pa.Table.from_batches(buffered))
            yield to_batch(
                {"part": partition_rows.pop("part")[0], "rows": prepare(partition_rows)}
            )

    partitioned = rows.repartitionByRange(parts, expr(order)).selectExpr(
        "*", "bigint(spark_partition_id()) AS part"
    )
    packed = materialize(
        partitioned.mapInArrow(pack_partition, "part BIGINT, rows BINARY")
    )
    other_partitions = (
        packed.coalesce(near_threshold)
        .toDF("other", "other_rows")
        .hint("shuffle_replicate_nl")
    )
    replicated = reduce(
        DataFrame.union,
        (packed.selectExpr("*", f"{n} AS share") for n in range(len(shares))),
    )
    tiles = other_partitions.crossJoin(replicated).selectExpr(
        "*", f"abs(other - part) >= {near_threshold} AS is_far"
    )

    def apply_kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, share_idx, is_far), group in groupby(
            iter_unpacked_rows(batches), itemgetter("part", "share", "is_far")
        ):
            if is_far:
                first = next(group)
                others = (tile["other_rows"] for tile in chain([first], group))
                yield from map(
                    to_batch, from_afar(first["rows"], others, **shares[share_idx])
                )
            else:
                for tile in group:
                    other_args = (
                        [tile["other_rows"]] if tile["other"] != tile["part"] else []
                    )
                    yield from map(
                        to_batch, kernel(tile["rows"], *other_args, **shares[share_idx])
                    )

    return tiles.filter("is_far OR other >= part").mapInArrow(apply_kernels, schema)


class Distances:
    """Pairwise squared distances between two vector sets, accurate to about ten digits and exactly 0 for equal vectors.

    Uses a single matrix product, then directly recomputes the few entries affected by catastrophic cancellation.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self._right = right
        self._origin = right[len(right) // 2]
        b = right - self._origin
        self._b = np.column_stack([b, np.ones(len(b)), np.einsum("ij,ij->i", b, b)])
        self._set_left(left)

    def _set_left(self, left: np.ndarray) -> None:
        a = left - self._origin
        squared_norms = np.einsum("ij,ij->i", a, a)
        self._left, self._a = left, np.column_stack(
            [-2 * a, squared_norms, np.ones(len(a))]
        )
        self._unreliable = _CANCELLATION_THRESHOLD * squared_norms

    def with_left(self, left: np.ndarray) -> "Distances":
        """Return a copy with new ``left`` vectors, reusing the precomputed right side."""
        other = copy(self)
        other._set_left(left)
        return other

    def _recompute(
        self,
        squared: np.ndarray,
        i: np.ndarray,
        j: np.ndarray,
        indexers: tuple,
        variant: int,
    ) -> None:
        left = self._left[indexers[0]]
        right = self._right[indexers[1]]
        for chunk in slices(len(i), CACHED_DISTANCES):
            diffs = without_feature(left[i[chunk]] - right[j[chunk]], variant)
            squared[i[chunk], j[chunk]] = np.einsum("ij,ij->i", diffs, diffs)

    def squared(
        self,
        rows: slice | np.ndarray = slice(None),
        columns: slice | np.ndarray = slice(None),
    ) -> np.ndarray:
        """Return the squared distance matrix between the left vectors at ``rows`` and the right ones at ``columns``."""
        squared = self._a[rows] @ self._b[columns].T
        thresholds = self._unreliable[rows]
        # The global minimum takes a third of the time of per-row minima and usually rules out any recomputation.
        if squared.size and squared.min() < thresholds.max():
            candidate_rows = np.flatnonzero(squared.min(axis=1) < thresholds)
            i, j = np.divmod(
                np.flatnonzero(
                    squared[candidate_rows] < thresholds[candidate_rows, None]
                ),
                squared.shape[1],
            )
            self._recompute(
                squared, candidate_rows[i], j, (rows, columns), ALL_FEATURES
            )
        return squared

    def without(
        self,
        variant: int,
        squared: np.ndarray,
        rows: slice = slice(None),
        columns: slice = slice(None),
    ) -> np.ndarray:
        """Return the ``squared`` distances excluding feature ``variant``. Cost is independent of the feature count."""
        if variant == ALL_FEATURES:
            return squared
        a = self._a[rows, variant] / -2
        b = self._b[columns, variant]
        reduced = np.column_stack([a * a, -2 * a, np.ones(len(a))]) @ np.stack(
            [np.ones(len(b)), b, b * b]
        )
        np.subtract(squared, reduced, out=reduced)
        row_thresholds = self._unreliable[rows]
        col_thresholds = _CANCELLATION_THRESHOLD * b * b
        if len(
            candidate_rows := np.flatnonzero(
                reduced.min(axis=1) < row_thresholds + col_thresholds.max()
            )
        ):
            i, j = np.divmod(
                np.flatnonzero(
                    reduced[candidate_rows]
                    < row_thresholds[candidate_rows, None] + col_thresholds
                ),
                len(b),
            )
            self._recompute(reduced, candidate_rows[i], j, (rows, columns), variant)
        return reduced


def get_strip_slices(left: Rows, right: Rows) -> list[slice]:
    """Return slices of ``left`` small enough for their distances to ``right`` to fit in the CPU cache."""
    return slices(len(left["vector"]), max(1, CACHED_DISTANCES // len(right["vector"])))


def iter_strip_distances(left: Rows, right: Rows) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each cache-sized slice of ``left`` with its squared distances to ``right``."""
    distances = Distances(left["vector"], right["vector"])
    for rows in get_strip_slices(left, right):
        yield rows, distances.squared(rows)


def count_true(matrix: np.ndarray) -> np.ndarray:
    """Count the true entries in each row."""
    return np.bitwise_count(np.packbits(matrix, axis=1)).sum(axis=1, dtype=np.int64)


def slices(length: int, step: int) -> list[slice]:
    """Split ``range(length)`` into consecutive slices of at most ``step`` elements."""
    return [slice(start, start + step) for start in range(0, length, step)]


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``values``, the start of each sorted run of equal values, and the distinct values."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return order, starts, distinct
