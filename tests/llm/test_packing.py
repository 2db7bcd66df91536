"""Tests for sequence packing: each token appears exactly once, padding is low and attention cost is balanced."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from streetflux.llm import jobs, vocabularies
from streetflux.llm.packing import (
    AttentionCost,
    assemble_sequences,
    assign,
    pack_documents,
)
from streetflux.llm.tokens import build_text_encoder
from streetflux.llm.vocabularies import packed, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    normalise_generated_ids,
    tokenizer_file,
    make_dirty_documents,
)
from tests.support import assert_rows, assert_same_table, read_input_table


def encode_texts(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.PACKING_VOCABULARY))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def check_contiguous_totals(
    pieces: list, group_col: str, position_col: str
) -> dict[int, int]:
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert piece[position_col] == totals[piece[group_col]] and piece.length > 0
        totals[piece[group_col]] += piece.length
    return totals


@pytest.mark.parametrize("name", [jobs.PACKING_VOCABULARY, jobs.BYTE_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, name):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [*map(chr, range(256)), *" " * 60, *"İΣJ\u030c\u0301中😀"]
    fragments += ["'s", "'S", "Word", "<|endoftext|>", "<|ENDOFTEXT|>"]
    encode = build_text_encoder(read_vocabulary(name))
    monkeypatch.setattr(vocabularies, "MAX_REMEMBERED_BYTES", 50_000)
    for length in range(60):
        texts = ["".join(rng.choices(fragments, k=length)) for _ in range(70)]
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert encode(pa.array(texts)) == [
            packed(encoding.ids) for encoding in expected
        ]


def test_assigns_longest_items_first_to_lowest_cost_sequence_with_capacity():
    placements = list(assign([2, 6, 3, 4, 3, 2], 10, AttentionCost(1, 1)))
    assert [(p.item, p.sequence) for p in placements] == [
        (1, 0),
        (3, 1),
        (2, 1),
        (4, 1),
        (0, 0),
        (5, 0),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_placements_match_brute_force_search(seed):
    lengths = Random(seed).choices(range(1, 65), k=150)
    cost = AttentionCost(1, 1)
    sequences = range(-(-sum(lengths) // 64))
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    expected = []
    seq_lengths, seq_costs = Counter(), Counter()
    while pending:
        pending.sort()
        neg_length, item, start = pending.pop(0)
        seq_id = min(
            sequences,
            key=lambda s: (max(seq_lengths[s] - neg_length, 64), seq_costs[s], s),
        )
        piece_length = min(-neg_length, 64 - seq_lengths[seq_id])
        expected.append((item, start, piece_length, seq_id, seq_lengths[seq_id]))
        seq_lengths[seq_id], seq_costs[seq_id] = seq_lengths[
            seq_id
        ] + piece_length, seq_costs[seq_id] + cost(piece_length)
        pending += [(neg_length + piece_length, item, start + piece_length)] * (
            piece_length < -neg_length
        )
    assert list(assign(lengths, 64, cost)) == expected


def test_splits_item_when_no_sequence_has_enough_capacity():
    placements = list(assign([7, 7, 6], 10, AttentionCost()))
    assert placements == [
        (0, 0, 7, 0, 0),
        (1, 0, 7, 1, 0),
        (2, 0, 3, 0, 7),
        (2, 3, 3, 1, 7),
    ]


def test_balances_costs_better_than_sequential_packing():
    lengths = Random(0).choices(range(1, 1_500), k=3_000)
    cost = AttentionCost()
    seq_costs = Counter()
    for placement in assign(lengths, 4_096, cost):
        seq_costs[placement.sequence] += cost(placement.length)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 4_096))
    baseline_costs = np.bincount(boundaries[:-1] // 4_096, cost(np.diff(boundaries)))[
        :-1
    ]
    assert np.std(list(seq_costs.values())) < baseline_costs.std() / 2


def test_pieces_cover_every_token_once_and_are_independent_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 40, seed % 40 * 3) for seed in range(120)),
    ]
    options = {
        "vocabulary": read_vocabulary(jobs.PACKING_VOCABULARY),
        "capacity": 128,
        "group_text_bytes": 100_000,
    }
    result = pack_documents(make_documents(spark, texts), end_id=2, **options)
    pieces = result.collect()
    expected = encode_texts(texts)
    assert check_contiguous_totals(pieces, "doc_id", "start") == dict(
        enumerate(map(len, expected))
    )
    assert all(
        piece.ids == packed(expected[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    seq_lengths = check_contiguous_totals(pieces, "sequence_id", "offset").values()
    assert (
        max(seq_lengths) == 128 and 128 * len(seq_lengths) - sum(seq_lengths) < 4 * 128
    )
    assert_same_table(
        pack_documents(make_documents(spark, texts, partitions=2), end_id=2, **options),
        result,
    )


def test_packed_piece_checksums_on_sample_documents(spark, tiny_data):
    docs = read_input_table(tiny_data, "documents")
    pieces = jobs.packed_pieces(spark, tiny_data).collect()
    expected = dict(
        zip(docs["doc_id"].to_pylist(), encode_texts(docs["text"].to_pylist()))
    )
    assert check_contiguous_totals(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(packed(ids[piece.start :][: piece.length])),
            len(ids),
        )
    seq_lengths = check_contiguous_totals(pieces, "sequence_id", "offset").values()
    assert max(seq_lengths) <= 4_096 and len(seq_lengths) == -(
        -sum(seq_lengths) // 4_096
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [
        (0, 2, 1, packed([7])),
        (0, 0, 2, packed([5, 6])),
        (1, 0, 2, packed([8, 9])),
    ]
    pieces = spark.createDataFrame(
        rows, "sequence_id BIGINT, offset BIGINT, length BIGINT, ids BINARY"
    )
    expected = [(0, 3, [2, 1], packed([5, 6, 7, 1, 1, 1])), (1, 2, [2], packed([8, 9]))]
    assert_rows(assemble_sequences(pieces, pad_id=1, capacity=6), expected)


def test_handles_duplicate_ids_column_name_collisions_and_empty_input(spark):
    docs = make_dirty_documents(spark, "ids", "start", "group")
    lengths = map(len, encode_texts([generate_text(1, 80), "b", None, "a", "c"]))
    pieces = normalise_generated_ids(jobs.pack_for_training(docs))
    assert_rows(pieces.select("doc_id", "length"), zip((1, 2, 3, 0, 0), lengths))
    assert jobs.pack_for_training(docs.limit(0)).isEmpty()
