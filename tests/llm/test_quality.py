"""Tests for text counts against a reference implementation, and for perplexity bands on labelled and synthetic texts."""

import math
import re
import string
import zlib
from collections import Counter
from random import Random
from statistics import median

import pytest

from streetflux.llm import jobs
from streetflux.llm.quality import (
    PerplexityBands,
    evaluate_quality,
    compute_text_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    normalise_generated_ids,
    make_dirty_documents,
)
from tests.llm.test_kneser_ney import ORDER, ReferenceKneserNeyModel
from tests.support import assert_rows, read_input_table


def expected_quality_counts(text: str) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_duplicate_lines = sum(
        bool(word_pattern.search(line)) and line in lines[:index]
        for index, line in enumerate(lines)
    )
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_duplicate_lines,
        n_repeated_words,
        failed,
    )


def test_text_counts_match_reference(spark, tiny_data):
    text_at_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \nA\na\r",
        "<a|b>\x1cc\x85d",
        text_at_threshold,
        text_at_threshold[:-3],
    ]
    texts += read_input_table(tiny_data, "documents")["text"].to_pylist()
    expected = [
        (doc_id, *expected_quality_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(compute_text_counts(make_documents(spark, texts)), expected)


def test_verdicts_agree_with_quality_labels(spark, small_data):
    results = collect_by_id(jobs.quality_verdicts(spark, small_data))
    verdicts = {0: [], 1: []}
    for label in read_input_table(small_data, "labels").to_pylist():
        if not results[label["doc_id"]].base_failed:
            verdicts[label["quality"]].append(results[label["doc_id"]].kept)
    assert sum(verdicts[1]) >= 0.99 * len(verdicts[1]) and sum(
        verdicts[0]
    ) <= 0.15 * len(verdicts[0])
    assert not any(row.kept and row.base_failed for row in results.values())


def test_perplexity_bands_and_verdicts_match_reference_model(spark):
    texts = [
        f"{generate_text(seed, 12 + seed)} {generate_text(seed, seed % 4, 'bb')}"
        for seed in range(60)
    ]
    texts += ["too short", "#a " * 12]
    training_texts = [
        text
        for text in texts
        if not expected_quality_counts(text)[-1] and "#" not in text
    ]
    fold_ids = {text: zlib.crc32(text.encode()) % 2 for text in texts}
    folds = [
        [text for text in training_texts if fold_ids[text] == fold_id]
        for fold_id in (0, 1)
    ]
    models = [
        ReferenceKneserNeyModel(other_fold, modified=True)
        for other_fold in reversed(folds)
    ]
    entropy = {text: models[fold_ids[text]].entropy(text) for text in texts}

    def compute_median_deviation(
        samples: list[str], centre: float, length: int
    ) -> float:
        bucket_distances = {
            text: abs(len(text).bit_length() - length.bit_length()) for text in samples
        }
        nearest = [
            text
            for text in samples
            if bucket_distances[text] <= sorted(bucket_distances.values())[:8][-1]
        ]
        return median(
            round(abs(entropy[text] - centre) * math.sqrt(len(text)), 2)
            for text in nearest
        )

    results = collect_by_id(
        evaluate_quality(
            make_documents(spark, texts),
            "'aa'",
            ORDER,
            PerplexityBands(1, 2, min_texts=8),
        )
    )
    for doc_id, text in enumerate(texts):
        centre = median(round(entropy[sample], 3) for sample in folds[fold_ids[text]])
        sides = (
            [
                sample
                for sample in folds[fold_ids[text]]
                if (entropy[sample] > centre) == above
            ]
            for above in (False, True)
        )
        spread = max(
            1.4826
            * min(compute_median_deviation(side, centre, len(text)) for side in sides)
            / math.sqrt(len(text)),
            0.05,
        )
        bounds = centre - spread, centre + 2 * spread
        assert results[doc_id][-3:] == pytest.approx(
            [2**bits for bits in (entropy[text], *bounds)], rel=1e-4
        )
        assert results[doc_id].kept == (
            text in training_texts and bounds[0] <= entropy[text] <= bounds[1]
        )
    assert 20 < sum(row.kept for row in results.values()) < 60


def test_applies_upper_and_lower_perplexity_bounds_per_language(spark):
    rng = Random(0)
    boilerplate = "pleasesubscribetoournewsletter"
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(500)
    )
    formulaic = " ".join(word + boilerplate for word in generate_text(1, 500).split())
    outliers = [
        (gibberish, "aa"),
        (generate_text(2, 500, "bb"), "aa"),
        (formulaic, "aa"),
        (generate_text(3, 50, "cc"), None),
    ]
    clean = [
        (f"{generate_text(seed, 400, lang)} {boilerplate}", lang)
        for seed in range(10, 70)
        for lang in ("aa", "bb")
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate([*outliers, *clean])]
    results = collect_by_id(
        evaluate_quality(
            spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
        )
    )
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {0, 1, 2}
    assert all(
        results[doc_id].perplexity > results[doc_id].max_perplexity for doc_id in (0, 1)
    )
    assert (
        results[2].perplexity < results[2].min_perplexity
        and results[3].perplexity is None
    )


@pytest.mark.parametrize(
    "n_short", [400, 10], ids=["among many short texts", "outnumbering them"]
)
def test_rejects_short_low_quality_texts_and_keeps_short_prose(spark, n_short):
    # The gibberish and spam are synthetic test data.
    rng, sizes = Random(0), range(10, 31)
    gibberish = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(size))
        for size in sizes
    ]
    spam = [
        " ".join(
            word + rng.choice("#*$%&") for word in generate_text(size, size).split()
        )
        for size in sizes
    ]
    short_texts = [
        generate_text(1_000 + seed, sizes[seed % len(sizes)]) for seed in range(n_short)
    ]
    low_quality_texts = gibberish + spam
    long_texts = [generate_text(2_000 + seed, 200) for seed in range(300)]
    results = collect_by_id(
        evaluate_quality(
            make_documents(spark, [*low_quality_texts, *short_texts, *long_texts]),
            language="'aa'",
        )
    )
    assert not any(row.base_failed for row in results.values())
    assert {doc_id for doc_id, row in results.items() if not row.kept} == set(
        range(len(low_quality_texts))
    )


def test_handles_duplicate_ids_column_name_collisions_and_empty_input(spark):
    docs = make_dirty_documents(spark, "kept", "model", "language", "n_words")
    expected = [
        (1, 80, True),
        (2, 1, False),
        (3, 0, False),
        (0, 1, False),
        (0, 1, False),
    ]
    assert_rows(
        normalise_generated_ids(evaluate_quality(docs)).select(
            "doc_id", "n_words", "kept"
        ),
        expected,
    )
    assert evaluate_quality(docs.limit(0)).isEmpty()
