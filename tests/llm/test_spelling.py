"""Test spelling variant detection against a brute-force all-pairs reference. All words are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from streetflux.llm import jobs
from streetflux.llm.sorted_scan import find_one_edit_pairs
from streetflux.llm.spelling import (
    group_variants,
    build_candidate_buckets,
    extract_words,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, make_dirty_documents
from tests.llm.definitions import is_one_edit, variants
from tests.support import assert_rows, read_input_table


def _make_words_df(spark, words):
    return spark.createDataFrame(
        [(word,) for word in words], "word STRING"
    ).repartition(3)


def _encode_padded_words(words: list[str], width: int) -> np.ndarray:
    return np.array([list(word.ljust(width + 1, "\0").encode()) for word in words])


@pytest.mark.parametrize("width", [1, 2, 5])
def test_scan_finds_exactly_the_one_edit_pairs_in_each_bucket(width):
    rng = Random(width)
    candidates = [*product("abc", repeat=width), *product("abc", repeat=width + 1)]
    buckets = [
        sorted({"".join(rng.choice(candidates)) for _ in range(size)})
        for size in (1, 2, 300, 9, 40)
    ]
    words = sum(buckets, [])
    offsets = np.cumsum([0, *map(len, buckets)])
    query_indices, word_indices, _ = find_one_edit_pairs(
        _encode_padded_words(words, width), offsets
    )
    bucket_pairs = (
        pair
        for start, end in zip(offsets, offsets[1:])
        for pair in product(range(start, end), repeat=2)
    )
    expected = [
        (i, j)
        for i, j in bucket_pairs
        if len(words[i]) == width and is_one_edit(words[i], words[j])
    ]
    assert sorted(zip(query_indices, word_indices)) == expected


def test_scan_computes_one_row_per_prefix_and_skips_pruned_subtrees():
    rng = Random(0)
    words = sorted({"".join(rng.choices("abcd", k=6)) for _ in range(150)})
    prefixes = {word[:length] for word in words for length in range(1, 7)}

    def is_viable_prefix(prefix: str, query: str) -> bool:
        return any(
            prefix == query[:length] or is_one_edit(prefix, query[:length])
            for length in range(7)
        )

    *_, rows_computed = find_one_edit_pairs(
        _encode_padded_words(words, 6), np.array([0, len(words)])
    )
    assert rows_computed == sum(
        is_viable_prefix(prefix[:-1], query) for query in words for prefix in prefixes
    )


@pytest.mark.parametrize("list_words", [3, 4_096])
def test_variants_match_reference_regardless_of_bucket_size(spark, list_words):
    rng = Random(1)
    vocabulary = sorted(
        {"".join(rng.choices("aaabé😀", k=rng.randint(1, 7))) for _ in range(900)}
    )
    words = [
        word
        for word in vocabulary
        for _ in range(rng.choice([1, 1, 2, 2, 4, 8, 17, 40]))
    ]
    actual = group_variants(
        _make_words_df(spark, words),
        min_length=1,
        min_count=1,
        dominance=2,
        list_words=list_words,
    )
    expected = variants(words, 1, 1, 2)
    assert any(form and form != root for _, form, root, *_ in expected)
    assert_rows(actual, expected)


def test_common_prefix_does_not_create_oversized_bucket(spark):
    vocabulary_df = spark.range(10_000, 20_000).selectExpr(
        "concat('samebeginning', id) AS word", "2L AS n"
    )
    assert (
        build_candidate_buckets(vocabulary_df, 200)
        .selectExpr("max(size(entries))")
        .first()[0]
        <= 200
    )


def test_canonical_form_requires_tenfold_count_and_ties_break_alphabetically(spark):
    counts = {
        "recieve": 2,
        "reciave": 20,
        "recieva": 20,
        "receave": 200,
        "receive": 1_999,
        "receivee": 1,
        "short": 9,
    }
    words = [None, "", *(word for word, count in counts.items() for _ in range(count))]
    expected = [
        ("recieve", "reciave", "receave", 2, 2, 20),
        ("reciave", "receave", "receave", 20, 2, 200),
        ("recieva", None, "recieva", 20, 1, None),
        ("receave", None, "receave", 200, 2, None),
        ("receive", None, "receive", 1_999, 1, None),
    ]
    assert_rows(
        group_variants(
            _make_words_df(spark, words).selectExpr("*", "0 AS n", "'mine' AS form")
        ),
        expected,
    )


def test_extract_words_matches_whole_letter_runs_and_lowercases_only_ascii(spark):
    docs = make_documents(
        spark, ["ÉCOLIERS, Straßen×x short łabcdefgł abc1defghijk", None]
    )
    assert_rows(
        extract_words(docs).select("word"),
        [("Écoliers",), ("straßen×x",), ("abcdefg",), ("defghijk",)],
    )


def test_handles_edge_case_texts_long_words_duplicates_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "b" * 3_000, "b" * 3_001, "b" * 3_000]
    expected = variants(["a" * 100_000, *texts[-3:]], min_count=1, dominance=2)
    assert_rows(
        group_variants(
            extract_words(make_documents(spark, texts)), min_count=1, dominance=2
        ),
        expected,
    )
    dirty_docs = make_dirty_documents(spark, "word", "run")
    words = [word for row in dirty_docs.collect() for word in (row.text or "").split()]
    assert_rows(group_variants(extract_words(dirty_docs)), variants(words))
    assert group_variants(extract_words(make_documents(spark, []))).count() == 0
    with pytest.raises(ValueError):
        group_variants(_make_words_df(spark, []), dominance=1)


def test_spelling_variants_job_processes_all_documents(spark, tiny_data):
    tokens = re.findall(
        "[A-Za-zÀ-ÿ]+",
        " ".join(
            read_input_table(tiny_data, "documents")["text"].drop_null().to_pylist()
        ),
    )
    assert_rows(
        jobs.spelling_variants(spark, tiny_data),
        variants(token.encode().lower().decode() for token in tokens),
    )
