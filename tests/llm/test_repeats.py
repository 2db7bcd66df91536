"""Tests for line and passage deduplication against a reference scan that tracks every unit seen."""

import re
from collections import Counter
from random import Random

import pytest

from streetflux.llm import shards
from streetflux.llm.repeats import DedupUnits, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    normalise_generated_ids,
    make_dirty_documents,
)
from tests.support import assert_rows


def expected_deduplicated_words(
    texts: list[str | None], units: DedupUnits
) -> list[list[str]]:
    seen, deduplicated = set(), []
    split_lines = re.compile(rf"(?:\n[^\S\n]*){{{units.line_breaks},}}").split
    line_counts = Counter(
        tuple(line.lower().split())
        for text in texts
        for line in split_lines(text or "")
    )
    for text in (text or "" for text in texts):
        words, spans, start = text.split(), set(), 0
        for line in split_lines(text):
            length = len(line.split())
            if (
                length >= units.min_words
                or line_counts[tuple(line.lower().split())] >= units.common_count
            ):
                spans.add((start, start + length))
            start += length
        if window_size := units.passage_words:
            spans |= {
                (span_start, span_start + window_size)
                for span_start in range(len(words) - window_size + 1)
            }
        lowercase_words, removed_positions = text.lower().split(), set()
        for span_start, span_end in sorted(spans):
            if tuple(lowercase_words[span_start:span_end]) in seen:
                removed_positions.update(range(span_start, span_end))
            seen.add(tuple(lowercase_words[span_start:span_end]))
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


@pytest.mark.parametrize(
    "units", [DedupUnits(), DedupUnits(1, 5, 12), DedupUnits(2, 3, None)], ids=str
)
def test_keeps_only_first_occurrence_of_each_unit(spark, monkeypatch, units):
    monkeypatch.setattr(shards, "_LOAD_ENTRIES", 30)
    rng = Random(1)
    shared = [generate_text(size, size) for size in (2, 19, 20, 49, 50, 51, 130)]
    fragments = (
        rng.choice([generate_text(seed, 25), *shared, shared[5].upper()])
        for seed in range(1_000, 9_999)
    )
    texts = [
        "".join(next(fragments) + rng.choice([" ", "\n", " \n\n"]) for _ in range(5))
        for _ in range(60)
    ]
    texts += EDGE_CASE_TEXTS
    results = collect_by_id(
        remove_repeats(make_documents(spark, texts), units, shard_text_bytes=20_000)
    )
    for doc_id, (text, expected) in enumerate(
        zip(texts, expected_deduplicated_words(texts, units))
    ):
        row, remaining_text = results[doc_id], text
        for start, end in reversed(row.removed):
            remaining_text = remaining_text[:start] + remaining_text[end:]
        assert row.text == remaining_text and (remaining_text or "").split() == expected
        assert row.n_removed_chars == len(text or "") - len(remaining_text or "")


@pytest.mark.parametrize(
    "sizes", [[30], [1] * 30, [3, 12, 2, 13]], ids=["together", "apart", "mixed"]
)
def test_min_words_keeps_incidental_duplicates_but_removes_short_boilerplate(
    spark, sizes
):
    # Synthetic lines, each mapped to the number of documents it appears in.
    boilerplate = {
        "Menu": 30,
        "All rights reserved.": 10,
        "Sign up for our letter": 2,
        generate_text(99, 19): 2,
    }
    incidental = {"Thank you.": 9, "And so it went.": 2}

    def build_text(doc_id: int, line_counts: dict[str, int]) -> str:
        return "\n".join(
            [
                *(line for line, count in line_counts.items() if doc_id < count),
                f"body{doc_id}",
            ]
        )

    rows = (
        (doc_id, build_text(doc_id, boilerplate | incidental)) for doc_id in range(30)
    )
    partitioned_rows = [
        (partition_id, *next(rows))
        for partition_id, size in enumerate(sizes)
        for _ in range(size)
    ]
    docs = spark.createDataFrame(
        partitioned_rows, "part INT, doc_id BIGINT, text STRING"
    ).repartitionById(len(sizes), "part")
    expected = [
        (0, build_text(0, boilerplate | incidental)),
        *((doc_id, build_text(doc_id, incidental)) for doc_id in range(1, 30)),
    ]
    assert_rows(
        remove_repeats(docs, DedupUnits(min_words=5)).select("doc_id", "text"), expected
    )


def test_removes_duplicate_single_word_lines_by_default(spark):
    result = remove_repeats(
        make_documents(spark, ["Thanks.\nfirst", "second\nthanks."])
    )
    assert_rows(result.select("doc_id", "text"), [(0, "Thanks.\nfirst"), (1, "second")])


def test_removal_preserves_surrounding_line_and_word_boundaries(spark):
    line = generate_text(1, 20)
    passage = generate_text(2, 60)
    texts = [
        f"{line}\n{passage}",
        f"a\n{line}\nb",
        f"😀 {passage} b",
        f"c {passage}\nd",
        f" {line}\n",
        f"a {line} b",
    ]
    results = collect_by_id(remove_repeats(make_documents(spark, texts)))
    assert [results[doc_id].text for doc_id in range(6)] == [
        texts[0],
        "a\nb",
        "😀 b",
        "c\nd",
        "",
        texts[5],
    ]
    assert results[2].removed == [(2, 3 + len(passage))]


def test_orders_by_rank_before_doc_id_with_nulls_last(spark):
    docs = make_documents(spark, [generate_text(1, 30)] * 4)
    result = remove_repeats(
        docs, rank="CASE doc_id WHEN 0 THEN NULL WHEN 1 THEN 5 ELSE -2 END"
    )
    assert_rows(result.filter("text <> ''").select("doc_id"), [(2,)])


def test_handles_duplicate_ids_and_column_name_collisions(spark):
    docs = make_dirty_documents(spark, "removed", "runs", "others", "rank")
    result = remove_repeats(
        docs.unionByName(
            docs.filter("doc_id = 1").withColumn("doc_id", docs.doc_id + 8)
        )
    )
    expected = [
        (1, generate_text(1, 80)),
        (2, "b"),
        (3, None),
        (9, ""),
        (0, "a"),
        (0, "c"),
    ]
    assert_rows(normalise_generated_ids(result).select("doc_id", "text"), expected)
    assert_rows(result.select("runs", "others", "rank").distinct(), [("mine",) * 3])


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()
