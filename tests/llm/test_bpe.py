"""Test the merge automaton against reference BPE merging, and the codec against the ``tokenizers`` library."""

import hashlib
import sys
from collections import Counter
from itertools import pairwise, product
from random import Random

import pytest
from tokenizers import Tokenizer

from streetflux.llm import jobs
from streetflux.llm.bpe import BytePairCodec
from streetflux.llm.merge_automaton import compile_merges
from streetflux.llm.vocabularies import read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    tokenizer_file,
    make_dirty_documents,
)
from tests.support import assert_rows, read_input_table


def apply_reference_merges(
    tokens: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    for left, right, merged_id in merges:
        result = []
        for token in tokens:
            result = (
                [*result[:-1], merged_id]
                if result[-1:] == [left] and token == right
                else [*result, token]
            )
        tokens = result
    return tokens


@pytest.mark.parametrize("seed", range(8))
def test_automaton_matches_reference_merges(seed):
    rng = Random(seed)
    labels = [b"\0", b"\1"]
    merges = []
    sample = rng.choices([0, 1], [2, 1], k=400)
    for merged_id in range(2, 20):
        left, right = rng.choice(Counter(pairwise(sample)).most_common(3))[0]
        labels.append(labels[left] + labels[right])
        merges.append((left, right, merged_id))
        sample = apply_reference_merges(sample, merges[-1:])
    automaton = compile_merges(labels, merges)
    for word in product([0, 1], repeat=10):
        assert automaton.encode(bytes(word)) == apply_reference_merges(
            list(word), merges
        )
    for first, second in product(range(len(labels)), repeat=2):
        is_canonical = apply_reference_merges(
            list(labels[first] + labels[second]), merges
        ) == [first, second]
        assert automaton.has_arc(first, second) == is_canonical


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(read_vocabulary(jobs.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(jobs.BYTE_VOCABULARY))


def test_edge_case_texts_match_library_encoding_and_round_trip(spark, codec, library):
    rng = Random(0)
    fragments = [
        *" \n\t\r\x1c\x85\u00a0\u3000aZé1²½.!'中😀",
        "  ",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|endof",
        "=====",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    texts += [
        "".join(f"{chr(code_point)}'s" for code_point in rng.sample(code_points, 200))
        for _ in range(100)
    ] + EDGE_CASE_TEXTS
    encoded = codec.encode(make_documents(spark, texts))
    actual = collect_by_id(encoded)
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [actual[doc_id].ids for doc_id in range(len(texts))] == [
        encoding.ids for encoding in expected
    ]
    assert_rows(
        codec.decode(encoded),
        [(doc_id, text or "") for doc_id, text in enumerate(texts)],
    )


def test_decoding_arbitrary_ids_matches_library(spark, codec, library):
    id_sequences = [
        [Random(seed).randrange(300), 158, 50_256, 60_000, 464] for seed in range(50)
    ]
    rows = [*enumerate(id_sequences), (-1, None), (-2, [None, -5, 464])]
    decoded = codec.decode(spark.createDataFrame(rows, "doc_id BIGINT, ids ARRAY<INT>"))
    expected = enumerate(library.decode_batch(id_sequences, skip_special_tokens=False))
    assert_rows(decoded, [*expected, (-1, ""), (-2, "The")])


def test_token_digests_match_library(spark, tiny_data, library):
    def compute_digests(doc: dict) -> tuple:
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), doc["text"]
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        )

    assert_rows(
        jobs.token_digests(spark, tiny_data),
        map(compute_digests, read_input_table(tiny_data, "documents").to_pylist()),
    )


def test_encodes_every_row_regardless_of_id_and_extra_columns(spark, codec):
    docs = make_dirty_documents(spark, "ids")
    assert_rows(
        codec.round_trip(docs).drop("ids"),
        [(row.doc_id, row.text or "") for row in docs.collect()],
    )
    assert codec.round_trip(docs.limit(0)).isEmpty()


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(read_vocabulary(jobs.PACKING_VOCABULARY))
    with pytest.raises(ValueError, match="before its parts"):
        compile_merges([b"a", b"aa", b"aaa"], [(1, 0, 2), (0, 0, 1)])
