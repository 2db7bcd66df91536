"""Sharded map-reduce over small fixed-size entries, one per word of a corpus.

As Spark rows, these entries would be several times the size of the corpus. Instead, entries with the same destination
are packed into one binary cell, byte-transposed so that their ids and offsets compress very well. Each batch is split
into at most ``FAN_OUT`` cells. With more shards than that, each cell targets a range of shards, and an extra shuffle
merges and re-splits the cells, so they stay large regardless of corpus size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetflux.llm.arrays import mix64
from streetflux.llm.corpus import map_large_rows, split_batches

# Target text size per shard. Prose averages one word per six bytes; the worst case is one per two.
SHARD_TEXT_BYTES = 2 * 2**20
FAN_OUT = 1_024
_SHARDS_PER_TASK = 4
_MAX_TASKS = 200_000
_LOAD_ENTRIES = 2**20

# ``shard`` is the first shard in a cell's range. For multi-shard ranges, each entry is suffixed with its own shard id.
_CELL_SCHEMA = "shard BIGINT, lane BIGINT, cell BINARY"
_SHARD_DTYPE = np.dtype(np.uint32)


def _pack_cells(
    entry_bytes: np.ndarray, shard: np.ndarray, span: int, lane: int
) -> pa.RecordBatch:
    """Pack entries into one cell per range of ``span`` shards."""
    if span > 1:
        entry_bytes = np.hstack(
            [entry_bytes, shard.astype(_SHARD_DTYPE)[:, None].view(np.uint8)]
        )
    range_ids = shard // span
    order = np.argsort((range_ids - range_ids.min()).astype(np.uint16), kind="stable")
    range_starts, entry_bytes = range_ids[order].astype(
        np.int64
    ) * span, entry_bytes.take(order, axis=0)
    split_idx = np.flatnonzero(range_starts[1:] != range_starts[:-1]) + 1
    cells = pa.array(
        [part.T.tobytes() for part in np.split(entry_bytes, split_idx)], pa.binary()
    )
    return pa.record_batch(
        {
            "shard": range_starts[np.r_[0, split_idx]],
            "lane": np.full(len(cells), lane),
            "cell": cells,
        }
    )


def _unpack_cells(cells: Iterable[bytes], width: int) -> Iterator[np.ndarray]:
    """Unpack cells into bounded chunks, with one row of ``width`` bytes per entry."""
    parts, num_entries = [], 0
    for cell in cells:
        parts.append(np.frombuffer(cell, np.uint8).reshape(width, -1).T.tobytes())
        num_entries += len(cell) // width
        if num_entries >= _LOAD_ENTRIES:
            yield np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)
            parts, num_entries = [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)


def _iter_shard_groups(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Group a partition by shard range and lane, yielding each group's lane and chunks of entries."""
    rows = (
        row
        for batch in split_batches(batches, "cell")
        for row in zip(*(c.to_pylist() for c in batch.columns))
    )
    for (_, lane), group in groupby(rows, itemgetter(0, 1)):
        yield lane, _unpack_cells(map(itemgetter(2), group), width)


def _split_cells(
    width: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Preserve the lane so that routing does not depend on the order in which a task reads the cells.
    for lane, chunks in _iter_shard_groups(batches, width + _SHARD_DTYPE.itemsize):
        for chunk in chunks:
            yield _pack_cells(
                chunk[:, :width],
                chunk[:, width:].copy().view(_SHARD_DTYPE)[:, 0],
                span,
                lane,
            )


def _shuffle_cells(
    cells: DataFrame, span: int, num_shards: int, num_tasks: int
) -> DataFrame:
    """Repartition cells by shard range, using ``lane`` as a salt to spread each range over its share of the tasks."""
    num_lanes = math.ceil(num_tasks * span / num_shards) if span > 1 else 1
    salted = cells.selectExpr("shard", f"pmod(lane, {num_lanes}) AS lane", "cell")
    with_task_id = salted.selectExpr(
        "*", f"int((shard DIV {span} * {num_lanes} + lane) % {num_tasks}) AS task"
    )
    return (
        with_task_id.repartitionById(num_tasks, "task")
        .drop("task")
        .sortWithinPartitions("shard", "lane")
    )


def plan_shuffle_spans(num_shards: int) -> list[int]:
    """Return the number of shards a cell covers at each shuffle stage."""
    spans = [1]
    while spans[0] * FAN_OUT < num_shards:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def reduce_in_shards(
    docs: DataFrame,
    n_bytes: int,
    entry: np.dtype,
    map_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    reduce_fn: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
    schema: str,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Map batches of ``docs`` to entries, shuffle them by shard key, and reduce each shard.

    ``map_fn`` returns records of dtype ``entry`` and a hash for each, used as its shard key. ``reduce_fn`` receives one
    shard's entries in bounded chunks. If it keeps one entry per key, its memory use is unaffected by key skew.
    The number of shards is derived from ``n_bytes``, the total text size.
    """
    num_shards = max(
        math.ceil(n_bytes / shard_text_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    num_tasks = min(
        max(
            num_shards // _SHARDS_PER_TASK,
            docs.sparkSession.sparkContext.defaultParallelism,
        ),
        _MAX_TASKS,
    )
    first_span, *remaining_spans = plan_shuffle_spans(num_shards)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            entries, shard_keys = map_fn(batch)
            if len(entries):
                lane = int(
                    mix64(batch["doc_id"].to_numpy()[:1].view(np.uint64))[0] >> 1
                ) * (first_span > 1)
                yield _pack_cells(
                    entries.view(np.uint8).reshape(len(entries), -1),
                    shard_keys % num_shards,
                    first_span,
                    lane,
                )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in _iter_shard_groups(batches, entry.itemsize):
            yield from reduce_fn(chunk.view(entry)[:, 0] for chunk in chunks)

    # Entries may depend on which documents share a batch, so sort the input to keep task retries deterministic.
    cells = _shuffle_cells(
        map_large_rows(
            docs.sortWithinPartitions("doc_id"), map_partition, _CELL_SCHEMA
        ),
        first_span,
        num_shards,
        num_tasks,
    )
    for span in remaining_spans:
        repacked = map_large_rows(
            cells, partial(_split_cells, entry.itemsize, span), _CELL_SCHEMA
        )
        cells = _shuffle_cells(repacked, span, num_shards, num_tasks)
    return map_large_rows(cells, reduce_partition, schema)
