"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import math
import zlib
from statistics import mean, pvariance

from pytest import approx

from streetflux.llm import jobs
from streetflux.llm.language import drop_unidentified, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    make_dirty_documents,
)
from tests.llm.test_kneser_ney import ReferenceKneserNeyModel
from tests.support import assert_rows, read_input_table

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def predict_languages(
    spark, labelled: list[tuple[str, str]], unlabelled: list[str | None]
) -> list:
    rows = [*((text, None) for text in unlabelled), *labelled]
    predictions = collect_by_id(
        identify_languages(
            spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], SCHEMA)
        )
    )
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    return [predictions[doc_id] for doc_id in range(len(unlabelled))]


def test_accuracy_on_held_out_documents(spark, small_data):
    predictions = collect_by_id(jobs.language_predictions(spark, small_data))
    docs = read_input_table(small_data, "documents").to_pylist()
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.99 * len(held_out)
    assert sum(row.rejected for row in predictions.values()) <= 0.005 * len(docs)


def test_rejects_unknown_languages_and_texts_without_letters(spark):
    labelled = [
        (generate_text(seed, 150, language), language)
        for seed in range(15)
        for language in ("aa", "bb")
    ]
    known = [
        generate_text(90, 12).upper(),
        generate_text(91, 30_000, "bb"),
        generate_text(92, 40, "bb") + " 12345 !!! 😀",
    ]
    unknown = [generate_text(93, 80, "cc"), "совсем другой язык", "xqzj wvvk pfft jjjx"]
    predictions = predict_languages(
        spark, labelled, [*known, *unknown, "12 34!", *EDGE_CASE_TEXTS]
    )
    assert [(row.lang_pred, row.rejected) for row in predictions[:3]] == [
        ("aa", False),
        ("bb", False),
        ("bb", False),
    ]
    assert all(
        row.rejected and row.lang_pred in ("aa", "bb") for row in predictions[3:6]
    )
    assert {(row.lang_pred, row.score, row.rejected) for row in predictions[6:10]} == {
        ("und", 0.0, True)
    }


def test_breaks_ties_by_language_name(spark):
    (row,) = predict_languages(
        spark,
        [(generate_text(1, 500), "second"), (generate_text(1, 500), "first")],
        [generate_text(2, 50)],
    )
    assert (row.lang_pred, row.rejected) == ("first", False)


def test_predictions_and_scores_match_reference_model(spark):
    labelled = [
        (generate_text(seed, 40, language), language)
        for seed in range(6)
        for language in ("aa", "bb")
    ]
    texts = [
        f"{generate_text(n, n, 'cc')} {generate_text(n, 20 - n, language)}"
        for n in range(1, 20, 2)
        for language in ("aa", "bb")
    ]
    padded_texts = {
        lang: [f" {text} " for text, label in labelled if label == lang]
        for lang in ("aa", "bb")
    }
    models = {
        lang: ReferenceKneserNeyModel(samples, modified=False)
        for lang, samples in padded_texts.items()
    }
    expected = []
    for text in texts:
        entropy, lang = min(
            (model.entropy(f" {text} "), lang) for lang, model in models.items()
        )
        in_class, out_of_class = (
            [
                models[lang].entropy(f" {sample} ")
                for sample, label in labelled
                if (label == lang) == same_lang
            ]
            for same_lang in (1, 0)
        )
        gap = max(mean(out_of_class) - mean(in_class), 2)
        variance = max((pvariance(in_class) + pvariance(out_of_class)) / 2, 1 / 16)
        score = 1 / (
            1 + math.exp(gap / variance * (entropy - mean(in_class) - gap / 2)) / 99
        )
        expected.append(
            (lang, approx(score, abs=1e-4), score < 0.5, approx(entropy, rel=1e-6))
        )
    assert [row[1:] for row in predict_languages(spark, labelled, texts)] == expected
    assert len({row[::2] for row in expected}) == 4


def test_unlabelled_corpus_predicts_undetermined_and_keeps_texts_with_letters(
    spark, caplog
):
    predictions = predict_languages(spark, [], [generate_text(1, 20), "12", None])
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("und", False),
        ("und", True),
        ("und", True),
    ]
    assert "no text has a language label" in caplog.text
    assert predict_languages(spark, [], []) == []


def test_handles_duplicate_ids_and_column_name_collisions(spark):
    filtered_df = drop_unidentified(
        make_dirty_documents(spark, "label", "model", "rejected"),
        label="if(doc_id = 1, lang, NULL)",
    )
    assert_rows(filtered_df.select("doc_id", "rejected"), [(1, "mine")])
