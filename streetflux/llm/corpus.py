"""Utilities for processing a document table without shuffling its text column."""

import logging
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr

from streetflux.operators.frames import aggregate, lookup_join
from streetflux.session import fresh_folder
from streetflux.sources import filesystem

log = logging.getLogger(__name__)

# Python cannot decode invalid UTF-8, so invalid bytes are replaced with U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, '')) AS text"
DOC_ID_EXPR = "bigint(doc_id) AS doc_id"
# Used when a document's id is NULL or conflicting. Fallback ids start at 2**62, so they sort after the input ids.
FALLBACK_ID_EXPR = (
    f"shiftrightunsigned(xxhash64(bigint(doc_id), text IS NULL, text), 2) + {2**62}"
)
MAX_BROADCAST_IDS = 2_000_000
BATCH_BYTES = 2**20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as compressed Parquet and read it back, so the result survives executor loss."""
    path = fresh_folder(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the URI that tasks use to open a shared path with Arrow (local or mounted directory, HDFS, S3 or GCS)."""
    return re.sub(r"^s3[an]:", "s3:", filesystem.uri(spark, path))


class IdSet:
    """A set of ``key`` values, including NULL, for filtering DataFrames.

    ``rows`` is read more than once and should be materialized. Up to ``max_broadcast`` ids are broadcast; larger sets
    use a sort-merge join, which shuffles both sides.
    """

    def __init__(
        self,
        rows: DataFrame,
        max_broadcast: int = MAX_BROADCAST_IDS,
        key: str = "doc_id",
    ):
        ids, self._key = rows.select(key).toDF(key), key
        total_count, non_null_count = ids.select(count("*"), count(key)).first()
        self._ids = (
            broadcast(ids) if total_count <= max_broadcast else ids.hint("merge")
        )
        self._has_null = total_count > non_null_count

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        # Avoid null-safe equality where possible: a plain equi-join holds the ids in a third of the memory.
        join_condition = (
            rows[self._key].eqNullSafe(self._ids[self._key])
            if self._has_null
            else self._key
        )
        return rows.join(self._ids, join_condition, how)

    def inside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return self._joined(rows, "left_semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set."""
        return self._joined(rows, "left_anti")


def ensure_unique_doc_ids(docs: DataFrame) -> DataFrame:
    """Make ``doc_id`` unique and non-null without losing any text.

    Rows with the same id and text are deduplicated, keeping the one whose JSON sorts last. When different texts share
    an id, the one that sorts last keeps it. The others, and texts with a NULL id, get an id from ``FALLBACK_ID_EXPR``,
    and a warning is logged. Only the affected rows are shuffled.
    """
    invalid_id_counts = (
        docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
    )
    if invalid_id_counts.isEmpty():
        return docs
    invalid_ids = IdSet(materialize(invalid_id_counts))
    affected_rows = invalid_ids.inside(docs).selectExpr(
        "doc_id", "text", "struct(*) AS row"
    )
    deduped = materialize(
        aggregate(affected_rows, ["doc_id", "text"], row="max_by(row, to_json(row))")
    )
    id_owners = aggregate(
        deduped.filter("doc_id IS NOT NULL"),
        ["doc_id"],
        owner=f"max_by({FALLBACK_ID_EXPR}, struct(text))",
    )
    if fallback_count := deduped.count() - id_owners.count():
        log.warning(
            "%d texts have no doc_id to themselves and go on under the id %s",
            fallback_count,
            FALLBACK_ID_EXPR,
        )
    unique_id = expr(f"if(owner = {FALLBACK_ID_EXPR}, doc_id, {FALLBACK_ID_EXPR})")
    resolved = lookup_join(deduped, id_owners, ["doc_id"]).select(
        col("row").withField("doc_id", unique_id).alias("row")
    )
    return invalid_ids.outside(docs).unionByName(resolved.select("row.*"))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]


def map_large_rows(
    df: DataFrame, func: Callable[[Iterator], Iterable], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size limit suited to document-sized rows.

    Batches are copied several times on the way to Python, so at Spark's default size they use hundreds of megabytes of
    off-heap memory. Because evaluation is lazy, the limit is lowered for the whole session, unless it is already set.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Workers are reused, and their allocators would otherwise retain this task's peak memory during later jobs.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def _value_lengths(column: pa.Array) -> pa.Array:
    if pa.types.is_integer(column.type):
        return column
    return (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the size of ``column`` in each, excluding the first row, is at most ``limit``.

    Size is measured in bytes for strings and binary, in elements for lists, and as the sum of the values for integers.
    """
    for batch in batches:
        cumulative_sizes = np.cumsum(
            _value_lengths(batch[column]).fill_null(0).to_numpy() + 1, dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(cumulative_sizes // limit)) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *split_points, len(batch)])
            if end > start
        )
