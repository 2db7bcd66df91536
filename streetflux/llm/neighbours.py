"""Approximate cosine nearest neighbours using shifted space-filling curves (Liao, Lopez and Leutenegger 2001).

A single range-partitioned sort orders all vectors along several Hilbert curves. Each query is compared with the
vectors in a window around its key on each curve, and the top candidates from all windows are merged by exact cosine
similarity. The window radius is calibrated on the data: a brute-force search finds the true neighbours of a bounded
sample of queries, and the radius is chosen to meet the target recall on that sample.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetflux.llm.arrays import flatten_list_array
from streetflux.llm.corpus import materialize
from streetflux.llm.hilbert import Curve
from streetflux.operators.frames import (
    aggregate,
    lookup_join,
    with_running_total,
    top_per_group,
)
from streetflux.operators.kernels import slices

log = logging.getLogger(__name__)

_PAIR_SCHEMA = "query BIGINT, entry BIGINT, score DOUBLE"
_QUERIES_PER_TILE = 512
_PAIR_BATCH_SIZE = 4_096
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CurveIndex:
    """Settings for an index of ``curves`` orderings, each over a projection of the vectors onto ``axes`` directions.

    The window radius is at least ``min_reach`` vectors, and grows to meet ``target_recall`` on a sample of up to
    ``probes`` queries. A task compares one block of ``block_size`` consecutive vectors at a time.
    """

    curves: int = 32
    axes: int = 16
    target_recall: float = 0.97
    probes: int = 256
    min_reach: int = 16
    block_size: int = 2048
    seed: int = 0


def _normalise_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return L2-normalised vectors as float64 rows. Prescaling by a power of two avoids overflow when squaring."""
    vectors = flatten_list_array(column)[0].reshape(len(column), -1).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(
    queries: pa.Table, entries: pa.Table, count: int, mask: np.ndarray | bool = True
) -> pa.Table:
    """Return the ``count`` nearest entries allowed by ``mask`` for each query.

    Scores are recomputed per pair so that they do not depend on the tiling.
    """
    query_vectors = _normalise_vectors(queries["vector"])
    entry_vectors = _normalise_vectors(entries["vector"])
    entry_ids = entries["entry"].to_numpy()
    approx_scores = np.where(mask, query_vectors @ entry_vectors.T, -np.inf)
    kth = -min(count, len(entry_vectors))
    row, column = np.nonzero(
        (
            approx_scores
            >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - _TOLERANCE
        )
        & mask
    )
    scores = np.empty(len(row))
    for pairs in slices(len(row), _PAIR_BATCH_SIZE):
        scores[pairs] = np.clip(
            (query_vectors[row[pairs]] * entry_vectors[column[pairs]]).sum(axis=1),
            -1,
            1,
        )
    top_indices = np.lexsort([entry_ids[column], -scores, row])[
        np.arange(len(row)) - np.searchsorted(row, row) < count
    ]
    return pa.table(
        {
            "query": queries["query"].take(row),
            "entry": entry_ids[column],
            "score": scores,
        }
    ).take(top_indices)


def _filter_valid_vectors(vectors: DataFrame, column: str, is_query: str) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"{column} AS vector",
        f"({is_query}) IS TRUE AS is_query",
    )
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    return rows.where(f"vec_id IS NOT NULL AND {is_valid}")


def _generate_curves(entries: DataFrame, index: CurveIndex) -> list[Curve]:
    """Generate random curves centred on the mean of the normalised entries and scaled to their standard deviation."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _normalise_vectors(batch["vector"]).sum(axis=0)
            yield pa.record_batch(
                {
                    "axis": np.arange(len(sums)),
                    "sum": sums,
                    "n": np.full(len(sums), len(batch)),
                }
            )

    sums = entries.select("vector").mapInArrow(
        compute_partial_sums, "axis BIGINT, sum DOUBLE, n BIGINT"
    )
    mean = np.array(
        [
            mean
            for _, mean in sorted(
                aggregate(sums, ["axis"], mean="sum(sum) / sum(n)").collect()
            )
        ]
    )
    stddev = math.sqrt(max(1 - mean @ mean, _TOLERANCE) / len(mean))
    rng = np.random.default_rng(index.seed)
    return [Curve.draw(mean, stddev, index.axes, rng) for _ in range(index.curves)]


def _compute_curve_positions(entries: DataFrame, index: CurveIndex) -> DataFrame:
    """Return ``(entry, is_query, curve, position)``, with consecutive positions for adjacent keys on each curve."""
    curves = _generate_curves(entries, index)

    def add_curve_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _normalise_vectors(batch["vector"])
            rows = batch.drop_columns("vector")
            for curve_id, curve in enumerate(curves):
                keys = curve.keys(unit_vectors)
                buffers = [None, pa.py_buffer(keys.tobytes())]
                key_column = pa.Array.from_buffers(
                    pa.binary(keys.shape[1]), len(keys), buffers
                )
                curve_rows = rows.append_column("curve", pa.repeat(curve_id, len(keys)))
                yield curve_rows.append_column("key", key_column.cast(pa.binary()))

    schema = "entry BIGINT, is_query BOOLEAN, curve BIGINT, key BINARY"
    keyed = entries.select("entry", "is_query", "vector").mapInArrow(
        add_curve_keys, schema
    )
    return materialize(
        with_running_total(keyed, ["curve", "key", "entry"], "1", "position").drop(
            "key"
        )
    )


def _estimate_window_radius(
    entries: DataFrame, positions: DataFrame, count: int, index: CurveIndex
) -> int:
    """Estimate the window radius at which sampled queries meet the target recall across all curves combined."""
    queries = entries.where("is_query").selectExpr(
        "xxhash64(entry) AS draw", "entry AS query", "vector"
    )
    sample_queries = queries.orderBy("draw").limit(index.probes).toArrow()

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest(sample_queries, pa.table(batch), count).to_batches()

    candidates = entries.select("entry", "vector").mapInArrow(
        brute_force_search, _PAIR_SCHEMA
    )
    ground_truth = (
        top_per_group(candidates, ["query"], ["score DESC", "entry"], count, "rank")
        .where("query <> entry")
        .toPandas()
    )
    if ground_truth.empty:
        return count
    in_ground_truth = positions.entry.isin(
        np.union1d(ground_truth["query"], ground_truth["entry"]).tolist()
    )
    entry_positions = (
        positions.where(in_ground_truth)
        .toArrow()
        .to_pandas()
        .pivot(index="entry", columns="curve", values="position")
    )
    required_radii = np.abs(
        entry_positions.loc[ground_truth["query"]].to_numpy()
        - entry_positions.loc[ground_truth["entry"]].to_numpy()
    ).min(axis=1)
    radius = max(
        int(np.quantile(required_radii, index.target_recall, method="higher")),
        index.min_reach,
        count,
    )
    log.info(
        "windows reach %d vectors; recall on %d probes is %.3f",
        radius,
        len(sample_queries),
        np.mean(required_radii <= radius),
    )
    return radius


def _search_windows(
    entries: DataFrame, positions: DataFrame, reach: int, count: int, block_size: int
) -> DataFrame:
    """Return each query's top matches in every block that overlaps its window of radius ``reach``.

    Blocks with many queries are replicated, using ``lane`` as the salt key.
    """
    vectors = entries.select("entry", "vector").hint("merge")
    block_keys = ["curve", "block"]
    blocks_expr = f"sequence(greatest(position - {reach}, 0) DIV {block_size}, (position + {reach}) DIV {block_size})"
    query_blocks = positions.where("is_query").selectExpr(
        "*", f"explode({blocks_expr}) AS block"
    )
    salt_counts = aggregate(
        query_blocks, block_keys, lanes=f"ceil(count(*) / {_QUERIES_PER_TILE})"
    )
    entry_blocks = positions.selectExpr("*", f"position DIV {block_size} AS block")

    def group_by_tile(block_rows: DataFrame, salt_expr: str, id_column: str):
        # Collect tile assignments first, so the join shuffles each vector once instead of once per curve.
        assignments = block_rows.join(salt_counts, block_keys).selectExpr(
            "*", f"{salt_expr} AS lane"
        )
        assignments = aggregate(
            assignments,
            ["entry"],
            routes="collect_list(struct(curve, block, lane, position))",
        )
        tile_rows = assignments.join(vectors, "entry").selectExpr(
            f"entry AS {id_column}", "vector AS vector", "inline(routes)"
        )
        return tile_rows.groupBy(*block_keys, "lane")

    def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(queries) and len(block)):
            return pa.table({})
        in_window = (
            np.abs(
                queries["position"].to_numpy()[:, None] - block["position"].to_numpy()
            )
            <= reach
        )
        return _nearest(queries, block, count, in_window)

    query_tiles = group_by_tile(query_blocks, "pmod(xxhash64(entry), lanes)", "query")
    return query_tiles.cogroup(
        group_by_tile(entry_blocks, "explode(sequence(0, lanes - 1))", "entry")
    ).applyInArrow(search_block, _PAIR_SCHEMA)


def _search(rows: DataFrame, k: int, index: CurveIndex) -> DataFrame:
    """Return the top candidates as ``(query_id, vec_id, score)``.

    ``rows`` must contain valid vectors of a single dimension, including at least one query.
    """
    entries = materialize(
        aggregate(rows, ["vector"], entry="min(vec_id)", is_query="bool_or(is_query)")
    )
    members = materialize(
        lookup_join(rows, entries.select("vector", "entry"), ["vector"])
        .drop("vector")
        .distinct()
    )

    # Use k + 1 throughout, because each query also matches itself and self-matches are only dropped at the end.
    positions = _compute_curve_positions(entries, index)
    radius = _estimate_window_radius(entries, positions, k + 1, index)
    pairs = _search_windows(
        entries, positions, radius, k + 1, index.block_size
    ).distinct()
    pairs = top_per_group(pairs, ["query"], ["score DESC", "entry"], k + 1, "place")
    lowest_ids = top_per_group(members, ["entry"], ["vec_id"], k + 1, "copy").select(
        "entry", "vec_id"
    )
    pairs = lookup_join(pairs, lowest_ids, ["entry"])
    entry_matches = aggregate(
        pairs, ["query AS entry"], found="collect_list(struct(vec_id, score))"
    )

    query_matches = lookup_join(
        members.where("is_query"), entry_matches, ["entry"]
    ).selectExpr("vec_id AS query_id", "inline(found)")
    return query_matches.where("vec_id <> query_id")


def nearest_neighbours(
    vectors: DataFrame,
    k: int,
    is_query: str = "true",
    column: str = "embedding",
    index: CurveIndex = CurveIndex(),
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each row matching ``is_query``, excluding the row itself.

    Returns ``(query_id, rank, vec_id, score)``. ``score`` is the exact cosine similarity in double precision, and ties
    go to the smaller ``vec_id``. Cosine similarity is undefined across dimensions, so vectors of each dimension are
    indexed and searched separately. If fewer than ``k`` other rows share a query's dimension, all are returned.

    Rows with identical vectors share a single index entry. Rows are ignored if their id is NULL or their vector is
    NULL, zero, or contains a NULL or non-finite value. An id with several vectors is scored by the nearest one.
    """
    rows = _filter_valid_vectors(vectors, column, is_query)
    dimensions = aggregate(
        rows,
        ["size(vector) AS length"],
        is_searched="bool_or(is_query) AND count(*) > 1",
    )
    subsets = [
        rows.where(f"size(vector) = {dimension}")
        for dimension, _ in dimensions.where("is_searched").collect()
    ]
    empty_result = rows.selectExpr("vec_id AS query_id", "vec_id", "0D AS score").limit(
        0
    )
    candidates = reduce(
        DataFrame.unionByName,
        (_search(subset, k, index) for subset in subsets),
        empty_result,
    )
    best_scores = aggregate(candidates, ["query_id", "vec_id"], score="max(score)")
    ranked = top_per_group(
        best_scores, ["query_id"], ["score DESC", "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
