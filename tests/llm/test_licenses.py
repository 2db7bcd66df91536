"""Tests for licence scanning against a brute-force search and on slightly modified notices."""

import re
from random import Random

import pyarrow as pa
import pytest
from pytest import approx

from streetflux.llm import jobs
from streetflux.llm.license_templates import TEMPLATES, Template
from streetflux.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_dirty_documents,
)
from tests.support import assert_rows, append_input_file

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def expected_mentions(text: str) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )
    mentions = [
        (position, label)
        for name, label in LICENSE_LABELS.items()
        for position in range(len(words))
        if words[position : position + name.count(" ") + 1] == name.split()
    ]
    positions = [position for position, _ in mentions]
    labels = sorted({label for _, label in mentions})
    return (
        len(words),
        len(mentions),
        min(positions, default=None),
        max(positions, default=None),
        ",".join(labels),
    )


def test_mentions_match_brute_force_search(spark, tmp_path):
    rng = Random(0)
    words = [
        "GNU General",
        "public",
        "Public License",
        "LICENSE",
        "licenses",
        "Apache",
        "cc",
        "BY",
        "mit",
        "MİT",
        "é",
    ]
    fragments = [
        word + separator
        for word in words
        for separator in (" ", " ", "-", "_\n", "\u00a0", "")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "mit",
        "license",
        *("".join(rng.choices(fragments, k=size % 60)) for size in range(400)),
    ]
    append_input_file(
        tmp_path, "documents", pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    report = jobs.license_report(spark, str(tmp_path))
    expected = [
        (doc_id, *expected_mentions(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert_rows(report.drop("labels", "score"), expected)
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in report.collect()
    )


def test_every_template_matches_its_own_text(spark):
    results = collect_by_id(
        scan_licenses(
            make_documents(
                spark, [f"é, {template.text.upper()}." for template in TEMPLATES]
            )
        )
    )
    for doc_id, template in enumerate(TEMPLATES):
        assert (template.label, 1.0) in {
            (match.label, match.score) for match in results[doc_id].matches
        }


def test_fuzzy_match_requires_key_phrases(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    notice += "associated documentation files"
    modified_notice = "# " + notice.replace("any person", "each natural person")
    texts = [
        modified_notice,
        notice.replace("free of", "for a"),
        notice[:44] + " to park here on Sundays and holidays only",
    ]
    results = collect_by_id(scan_licenses(make_documents(spark, texts)))
    assert results[0].matches == [("mit", False, 0, 2, approx(19 / 20))]
    assert results[1].matches == results[2].matches == []


def test_scans_every_row_regardless_of_id_and_extra_columns(spark):
    docs = make_dirty_documents(spark, "matches", "n_words")
    assert_rows(
        scan_licenses(docs).drop("matches"),
        [(1, 80), (1, 80), (2, 1), (2, 1), (None, 1), (3, 0)],
    )
    assert scan_licenses(docs.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(docs, [Template("vague", "no braces at all")])
