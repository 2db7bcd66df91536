"""End-to-end tests for the five pipeline stages on synthetic and dirty documents. The email address is fictitious."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from streetflux.llm.vocabularies import packed
from tests.llm.corpora import replace_random_words, generate_text, make_dirty_documents
from tests.llm.test_packing import encode_texts
from tests.support import append_input_file


def read_stage_tables(output_dir) -> list[pa.Table]:
    return [pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES[:-1]]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(99, 70)
    email = "jane.doe@example.org"
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(20)} | {
        20: f"{generate_text(20, 99)} {passage}"
    }
    rejected = {30: "совсем другой язык", 31: None}
    duplicates = {32: clean[0], 33: replace_random_words(clean[1], 2, 0)}
    to_modify = {
        34: f"{generate_text(34, 99)} {passage} {generate_text(35, 99)}",
        36: f"{generate_text(36, 99)} {email}",
    }
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": None if n in rejected else "aa",
            "source": "s",
            "n_chars": len(text or ""),
        }
        for n, text in (clean | rejected | duplicates | to_modify).items()
    ]
    append_input_file(tmp_path, "documents", pa.Table.from_pylist(rows))
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("doc_id", "start")
        .collect()
    )

    tables = read_stage_tables(tmp_path / "out")
    assert all(
        table.schema.equals(pa.Table.from_pylist(rows).schema) for table in tables
    )
    assert all(
        row["n_chars"] == len(row["text"])
        for table in tables
        for row in table.to_pylist()
    )
    identified, deduplicated, repeats_removed, redacted = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()} for table in tables
    )
    assert (
        identified == clean | duplicates | to_modify
        and deduplicated == clean | to_modify
    )
    assert repeats_removed == deduplicated | {
        34: f"{generate_text(34, 99)} {generate_text(35, 99)}"
    }
    assert (
        redacted | {36: repeats_removed[36]} == repeats_removed
        and email not in redacted[36]
    )
    final_ids = encode_texts([redacted[doc_id] for doc_id in sorted(redacted)])
    assert b"".join(piece.ids for piece in pieces) == b"".join(map(packed, final_ids))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_extra_columns_with_colliding_names(spark, name, stage):
    colliding_cols = (
        "removed",
        "n_removed_chars",
        "n_pii",
        "pii_kinds",
        "row",
        "class_id",
        "rejected",
        "a.b",
    )
    docs = make_dirty_documents(spark, *colliding_cols)
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes and {row[3:] for row in result.collect()} == {
        ("mine",) * len(colliding_cols)
    }


def test_packing_ignores_extra_columns_with_colliding_names(spark):
    pieces = corpus_pipeline.pack(
        spark,
        make_dirty_documents(spark, "ids", "length", "group", "offset", "a.b"),
        "",
    )
    expected = map(packed, encode_texts([generate_text(1, 80), "a", "b", "c", None]))
    assert sorted(piece.ids for piece in pieces.collect()) == sorted(expected)


def test_packs_unlabelled_corpus_with_long_text_without_truncation(spark, tmp_path):
    texts = [generate_text(0, 150_000), generate_text(1, 30)]
    unlabelled = pa.table(
        {"doc_id": [0, 1], "text": texts, "lang": pa.nulls(2, pa.string())}
    )
    append_input_file(tmp_path, "documents", unlabelled)
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    )
    assert b"".join(piece.ids for piece in pieces) == b"".join(
        map(packed, encode_texts(texts))
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_dirty_documents(spark).limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
