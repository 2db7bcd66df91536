"""Cost-balanced packing of tokenized documents into training sequences.

Attention does not cross document boundaries, so the cost of an ``n``-token segment has a linear and a quadratic term
in ``n``, and two full sequences can differ widely in compute time. Segments are therefore assigned longest first, each
to the lowest-cost sequence with enough free space. The data is hash-partitioned into groups of bounded size, which are
packed independently. Each group is a random sample of the corpus, so all groups produce similar sequences.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from streetflux.llm.corpus import (
    DOC_ID_EXPR,
    TEXT,
    map_large_rows,
    ensure_unique_doc_ids,
    split_batches,
    total_text_bytes,
)
from streetflux.llm.tokens import build_text_encoder
from streetflux.llm.vocabularies import TEXT_BYTES_PER_CALL, packed
from streetflux.operators.frames import aggregate

# Bytes of text per group. A token covers at least one byte, and a group wastes less than one sequence on padding.
GROUP_TEXT_BYTES = 2**23

# Per-document overhead, added to the text size when sizing groups.
_ROW_BYTES = 64
_MAX_TASKS = 200_000
_PIECE_SCHEMA = """doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT,
    sequence_id BIGINT, offset BIGINT, cost DOUBLE"""


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a segment, in units of one token's dense-layer cost. Defaults assume a hidden size of 2,048."""

    linear: float = 1.0
    quadratic: float = 1 / (6 * 2048)

    def __call__(self, length: int | np.ndarray) -> float | np.ndarray:
        return self.linear * length + self.quadratic * length * length


class Placement(NamedTuple):
    """An assignment of ``length`` tokens of an item, beginning at ``start``, to ``offset`` in a sequence."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


def assign(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> Iterator[Placement]:
    """Pack items into the minimum number of sequences, longest first, each into the lowest-cost sequence it fits.

    An item that fits nowhere is split: it fills the sequence with the most free space, and the remainder is requeued.
    Ties go to the earlier item and the earlier sequence.
    """
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapq.heapify(pending)
    cost_heap = [
        (0.0, sequence, capacity) for sequence in range(-(-sum(lengths) // capacity))
    ]
    # Max-heap by free space. Holds sequences that were too full for an item until a short enough item comes up.
    space_heap = []
    while pending:
        neg_length, item, start = heapq.heappop(pending)
        length = -neg_length
        while space_heap and -space_heap[0][0] >= length:
            heapq.heappush(cost_heap, heapq.heappop(space_heap)[1])
        while cost_heap and cost_heap[0][2] < length:
            too_full = heapq.heappop(cost_heap)
            heapq.heappush(space_heap, (-too_full[2], too_full))
        total_cost, sequence, free_space = (
            heapq.heappop(cost_heap) if cost_heap else heapq.heappop(space_heap)[1]
        )
        n_placed = min(length, free_space)
        yield Placement(item, start, n_placed, sequence, capacity - free_space)
        if n_placed < free_space:
            heapq.heappush(
                cost_heap,
                (total_cost + cost(n_placed), sequence, free_space - n_placed),
            )
        if n_placed < length:
            heapq.heappush(pending, (n_placed - length, item, start + n_placed))


def _tokenize_into_chunks(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize documents into chunks of at most ``capacity`` tokens, so very long documents spread across groups."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_text_encoder(broadcast_vocabulary.value)
        end_bytes = packed([end_id])
        for batch in split_batches(batches, limit=TEXT_BYTES_PER_CALL):
            rows = []
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"])
            ):
                ids = np.frombuffer(encoded + end_bytes, np.uint32).astype(id_dtype)
                for start in range(0, len(ids), capacity):
                    rows.append(
                        (
                            doc_id,
                            start,
                            len(ids),
                            ids[start : start + capacity].tobytes(),
                        )
                    )
            yield pa.record_batch(
                list(zip(*rows)), ["doc_id", "start", "doc_tokens", "ids"]
            )

    schema = "doc_id BIGINT, start BIGINT, doc_tokens BIGINT, ids BINARY"
    return map_large_rows(docs.selectExpr(DOC_ID_EXPR, TEXT), tokenize, schema)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = 4096,
    cost: AttentionCost = AttentionCost(),
    group_text_bytes: int = GROUP_TEXT_BYTES,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset, cost)`` for each document segment.

    ``vocabulary`` is the tokenizer serialized as JSON. Each document's tokens are followed by ``end_id``, so a NULL or
    empty text yields only that token. Every token belongs to exactly one segment, and ``ids`` stores a segment's token
    ids as little-endian unsigned 32-bit integers. A sequence's segments are contiguous from offset 0. Sequence ids are
    unique but not consecutive, and do not depend on input partitioning. Document ids are handled by
    ``ensure_unique_doc_ids``. Each text is tokenized in full regardless of length, using about 30 bytes of task memory
    per character.
    """
    docs = ensure_unique_doc_ids(docs.selectExpr(DOC_ID_EXPR, "text"))
    id_dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(vocabulary).get_vocab().values())
    )
    n_groups = max(
        1,
        math.ceil(
            (total_text_bytes(docs) + _ROW_BYTES * docs.count()) / group_text_bytes
        ),
    )

    def pack_group(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        ids = [np.frombuffer(cell, id_dtype) for cell in chunks["ids"].to_pylist()]
        placements = list(assign(list(map(len, ids)), capacity, cost))
        item, start, length, sequence, offset = np.array(placements).T
        return pa.table(
            {
                "doc_id": chunks["doc_id"].take(item),
                "start": chunks["start"].to_numpy()[item] + start,
                "length": length,
                "ids": [
                    ids[p.item][p.start : p.start + p.length].astype("<u4").tobytes()
                    for p in placements
                ],
                "doc_tokens": chunks["doc_tokens"].take(item),
                "sequence_id": sequence * n_groups + chunks["group"][0].as_py(),
                "offset": offset,
                "cost": cost(length.astype(float)),
            }
        )

    chunks = _tokenize_into_chunks(docs, vocabulary, end_id, capacity, id_dtype)
    keyed_chunks = chunks.selectExpr(
        "*", f"pmod(xxhash64(doc_id, start), {n_groups}) AS group"
    )
    return (
        keyed_chunks.repartition(min(n_groups, _MAX_TASKS), "group")
        .groupBy("group")
        .applyInArrow(pack_group, _PIECE_SCHEMA)
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate segments into one ``(sequence_id, n_tokens, lengths, ids)`` row per sequence.

    ``lengths`` lists the segment lengths for the attention mask. ``ids`` is padded to ``capacity``, unless
    ``n_tokens`` is a power of two and therefore already a usable length.
    """
    sequences = aggregate(
        segments,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="array_sort(collect_list(struct(offset, length, ids)))",
    )
    ids_expr = "aggregate(parts.ids, X'', (before, part) -> concat(before, part))"
    n_bytes_expr = f"int(4 * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    padded_expr = (
        f"rpad({ids_expr}, {n_bytes_expr}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    )
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "parts.length AS lengths", f"{padded_expr} AS ids"
    )
