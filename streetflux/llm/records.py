"""Store token ids as length-delimited binary records, with a separate offset index for random access.

``<path>/records`` holds the data files, whose names sort in record order. All numbers are little-endian::

    record  = length u64 | masked CRC-32 of the length u32 | payload | masked CRC-32 of the payload u32 | end marker
    payload = doc_id i64 | has doc_id u8 | bytes per token id u8 | 2 zero bytes | token ids

``<path>/index`` is a Parquet table with one row per record, and is written last. Files go through Spark's own writer,
so failed or retried tasks leave no orphan files. The writer appends the end marker to each record; readers find record
boundaries from the length prefixes.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64
from tokenizers import Tokenizer

from streetflux.llm.corpus import (
    DOC_ID_EXPR,
    TEXT,
    arrow_uri,
    map_large_rows,
    split_batches,
    materialize,
)
from streetflux.llm.tokens import build_text_encoder
from streetflux.llm.vocabularies import TEXT_BYTES_PER_CALL, packed
from streetflux.operators.frames import with_running_total
from streetflux.sources import filesystem

# Maximum file size, excluding the file's last record.
FILE_BYTES = 16 * 2**20
END_MARK = b"\x1eEND"
INDEX_SCHEMA = "file STRING, offset BIGINT, n_bytes BIGINT, doc_id BIGINT, n_tokens BIGINT, start BIGINT"

_HEAD = "<QI"
_PAYLOAD_HEAD = "<q?B2x"
_TAIL = "<I4s"
_HEAD_BYTES, _PAYLOAD_HEAD_BYTES, _TAIL_BYTES = map(
    struct.calcsize, (_HEAD, _PAYLOAD_HEAD, _TAIL)
)
# Standard CRC masking constant. Masking keeps a checksum reliable when the data contains embedded checksums.
_MASK_DELTA = 0xA282EAD8
_TASK_TEXT_BYTES = 48 * 2**20
_MAX_TASKS = 200_000
# Reading through a gap up to this size is cheaper than issuing another request.
_MAX_READ_GAP_BYTES = 8 * 2**10


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_crc(data: bytes | memoryview) -> int:
    """Return the CRC-32 of ``data``, rotated right by 15 bits and offset by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) % 2**32


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Encode a token sequence as a record, excluding the end marker."""
    payload = (
        struct.pack(_PAYLOAD_HEAD, doc_id or 0, doc_id is not None, token_ids.itemsize)
        + token_ids.tobytes()
    )
    header = struct.pack(
        _HEAD, len(payload), masked_crc(len(payload).to_bytes(8, "little"))
    )
    return header + payload + masked_crc(payload).to_bytes(4, "little")


def decode_record(
    data: memoryview, location: str
) -> tuple[int, int | None, np.ndarray]:
    """Return the size, ``doc_id`` and token ids of the first record in ``data``. ``location`` is used in errors."""
    length, length_crc = (
        struct.unpack_from(_HEAD, data) if len(data) >= _HEAD_BYTES else (0, None)
    )
    if length_crc != masked_crc(data[:8]) or (
        size := _HEAD_BYTES + length + _TAIL_BYTES
    ) > len(data):
        raise CorruptRecordError(
            f"the record at {location} has a damaged length or is cut short"
        )
    payload = data[_HEAD_BYTES : _HEAD_BYTES + length]
    if struct.unpack_from(_TAIL, data, _HEAD_BYTES + length) != (
        masked_crc(payload),
        END_MARK,
    ):
        raise CorruptRecordError(
            f"the record at {location} does not match its checksum"
        )
    doc_id, has_doc_id, bytes_per_id = struct.unpack_from(_PAYLOAD_HEAD, payload)
    return (
        size,
        doc_id if has_doc_id else None,
        np.frombuffer(payload, f"<u{bytes_per_id}", offset=_PAYLOAD_HEAD_BYTES),
    )


def _iter_records(
    file: str, data: memoryview
) -> Iterator[tuple[str, int, int, int | None, np.ndarray]]:
    offset = 0
    while offset < len(data):
        size, doc_id, token_ids = decode_record(
            data[offset:], f"byte {offset} of {file}"
        )
        yield file, offset, size, doc_id, token_ids
        offset += size


def read_records_at(
    read_at: Callable[[int, int], bytes],
    file: str,
    offsets: Sequence[int],
    sizes: Sequence[int],
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the ``doc_id`` and token ids of the records at ascending ``offsets``.

    Reads of nearby records are coalesced into a single ``read_at(size, offset)`` call.
    """
    gaps = np.diff(offsets) - sizes[:-1]
    for start, end in pairwise(
        [0, *np.flatnonzero(gaps > _MAX_READ_GAP_BYTES) + 1, len(offsets)]
    ):
        base = offsets[start]
        data = read_at(offsets[end - 1] + sizes[end - 1] - base, base)
        for offset, size in zip(offsets[start:end], sizes[start:end]):
            # Slicing copies the bytes, so the token ids do not keep the whole read buffer in memory.
            yield decode_record(
                memoryview(data[offset - base : offset - base + size]),
                f"byte {offset} of {file}",
            )[1:]


def _build_record_columns(
    doc_ids: Iterable[int | None], sequences: list[np.ndarray], with_ids: bool = True
) -> dict[str, pa.Array]:
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "n_tokens": pa.array(map(len, sequences), pa.int64()),
    }
    return columns | (
        {
            "ids": pa.array(
                [token_ids.astype("<u4").tobytes() for token_ids in sequences]
            )
        }
        if with_ids
        else {}
    )


@dataclass(frozen=True)
class TokenRecords:
    """Reader for the records and index at ``path``. Returns ``ids`` as little-endian unsigned 32-bit integers.

    Every record is validated on read; a corrupt record raises ``CorruptRecordError``.
    """

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Load the index (``INDEX_SCHEMA``): each record's location and its global token offset, ``start``."""
        filesystem.require_path(self.spark, f"{self.path}/index/_SUCCESS")
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def scan(self, with_ids: bool = True) -> DataFrame:
        """Return ``(file, offset, n_bytes, doc_id, n_tokens, ids)`` for all records, without using the index."""

        def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file, content in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                records = _iter_records(file.as_py(), memoryview(content.as_buffer()))
                for _, chunk in groupby(records, lambda record: record[1] // 2**20):
                    files, offsets, sizes, doc_ids, sequences = map(list, zip(*chunk))
                    locations = {"file": files, "offset": offsets, "n_bytes": sizes}
                    yield pa.record_batch(
                        locations | _build_record_columns(doc_ids, sequences, with_ids)
                    )

        files = self.spark.read.load(
            f"{self.path}/records", format="binaryFile", recursiveFileLookup=True
        )
        schema = INDEX_SCHEMA.removesuffix(", start BIGINT") + ", ids BINARY" * with_ids
        return map_large_rows(
            files.selectExpr("substring_index(path, '/', -2) AS file", "content"),
            parse_files,
            schema,
        )

    def fetch(self, entries: DataFrame) -> DataFrame:
        """Return ``(start, doc_id, n_tokens, ids)`` for the given ``index`` rows in order, decoding only those records.

        Spark's readers cannot seek, so tasks open the files through Arrow (local and mounted paths, HDFS, S3, GCS).
        Reads of nearby records are coalesced into one request, about a megabyte of records at a time.
        """
        records_uri = arrow_uri(self.spark, f"{self.path}/records")

        def fetch_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(records_uri)
            for batch in split_batches(batches, "n_bytes"):
                locations = zip(
                    *(
                        batch[name].to_pylist()
                        for name in ("file", "offset", "n_bytes")
                    ),
                    range(len(batch)),
                )
                records = [None] * len(batch)
                for file, file_locations in groupby(sorted(locations), itemgetter(0)):
                    _, offsets, sizes, row_indices = zip(*file_locations)
                    with fs.open_input_file(f"{root}/{file}") as source:
                        for row_idx, record in zip(
                            row_indices,
                            read_records_at(source.read_at, file, offsets, sizes),
                        ):
                            records[row_idx] = record
                doc_ids, sequences = map(list, zip(*records))
                yield pa.record_batch(
                    {
                        "start": batch["start"],
                        **_build_record_columns(doc_ids, sequences),
                    }
                )

        schema = "start BIGINT, doc_id BIGINT, n_tokens BIGINT, ids BINARY"
        return entries.select("file", "offset", "n_bytes", "start").mapInArrow(
            fetch_records, schema
        )

    def read(self, seed: int | None = None, run_tokens: int = 1) -> DataFrame:
        """Fetch all records in write order, or in shuffled order if ``seed`` is set. Only the index is shuffled.

        Records that start in the same run of ``run_tokens`` tokens stay together. A full shuffle costs one request per
        record, so runs of tens of thousands of tokens are much cheaper on an object store.
        """
        if run_tokens < 1:
            raise ValueError("a run must have at least one id")
        index = self.index()
        run_id = expr(f"start DIV {run_tokens}")
        sort_keys = (
            [col("start")]
            if seed is None
            else [xxhash64(lit(seed), run_id), col("start")]
        )
        num_tasks = _estimate_num_tasks(index, "n_bytes", 4 * FILE_BYTES)
        return self.fetch(
            index.repartitionByRange(num_tasks, *sort_keys).sortWithinPartitions(
                *sort_keys
            )
        )


def _estimate_num_tasks(df: DataFrame, size_expr: str, bytes_per_task: int) -> int:
    """Return a task count that targets ``bytes_per_task``, with smaller tasks if needed to use all cores."""
    total_bytes = df.selectExpr(f"coalesce(sum({size_expr}), 1)").first()[0]
    min_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / TEXT_BYTES_PER_CALL),
    )
    return min(max(math.ceil(total_bytes / bytes_per_task), min_tasks), _MAX_TASKS)


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    eos_id: int,
    file_bytes: int = FILE_BYTES,
) -> TokenRecords:
    """Write one record per ``(doc_id, text)`` row to the new directory ``path``, in ascending ``doc_id`` order.

    Each record holds the token ids from the tokenizer defined by ``tokenizer_json``, followed by ``eos_id``. NULL or
    empty text produces only ``eos_id``. Rows with a NULL ``doc_id`` come first. Rows with duplicate ids each get a
    record, ordered by text hash. Empty input produces an empty index, and other columns are ignored. A text is never
    split across records and needs about 30 bytes of task memory per character.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr(DOC_ID_EXPR, TEXT)
    token_dtype = np.min_scalar_type(
        max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    ).newbyteorder("<")
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_text_encoder(tokenizer_bc.value)
        eos_bytes = packed([eos_id])
        partition_id = TaskContext.get().partitionId()
        bytes_written = 0
        for batch in split_batches(batches, limit=TEXT_BYTES_PER_CALL):
            rows = []
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"])
            ):
                record = encode_record(
                    doc_id,
                    np.frombuffer(encoded + eos_bytes, np.uint32).astype(token_dtype),
                )
                rows.append(
                    (
                        f"{partition_id:06d}_{bytes_written // file_bytes:06d}",
                        bytes_written,
                        record,
                    )
                )
                bytes_written += len(record) + len(END_MARK)
            yield pa.record_batch(list(zip(*rows)), ["shard", "position", "record"])

    sort_keys = col("doc_id"), xxhash64("text")
    overhead_bytes = _HEAD_BYTES + _PAYLOAD_HEAD_BYTES + _TAIL_BYTES
    num_tasks = _estimate_num_tasks(
        docs, f"octet_length(text) + {overhead_bytes}", _TASK_TEXT_BYTES
    )
    sorted_docs = docs.repartitionByRange(num_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    records = map_large_rows(
        sorted_docs, encode_batches, "shard STRING, position BIGINT, record BINARY"
    )
    # Casting to string preserves the bytes, and the text writer does not validate them.
    lines = records.sortWithinPartitions("shard", "position").selectExpr(
        "shard", "string(record)"
    )
    lines.write.partitionBy("shard").text(
        f"{path}/records", compression="none", lineSep=END_MARK.decode()
    )

    dataset = TokenRecords(spark, path)
    entries = with_running_total(
        materialize(dataset.scan(with_ids=False)),
        ["file", "offset"],
        "n_tokens",
        "total",
    )
    entries.selectExpr("* EXCEPT (total)", "total - n_tokens AS start").write.parquet(
        f"{path}/index"
    )
    return dataset
