"""Tests for binary token records against the tokenizers library and a reference reader based on the format spec."""

import struct
import zlib
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streetflux.llm import jobs
from streetflux.llm.records import (
    END_MARK,
    CorruptRecordError,
    TokenRecords,
    encode_record,
    read_records_at,
    decode_record,
    write_token_records,
)
from streetflux.llm.tokens import build_text_encoder
from streetflux.llm.vocabularies import packed, read_vocabulary
from tests import support
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_dirty_documents,
)
from tests.support import assert_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "before  <|endoftext|> after",
    END_MARK.decode() * 3,
    *(generate_text(seed, 150) for seed in range(40)),
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return read_vocabulary(jobs.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(vocabulary):
    return build_text_encoder(vocabulary)


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory) -> TokenRecords:
    path = tmp_path_factory.mktemp("records") / "with space and ü"
    return write_token_records(
        make_documents(spark, TEXTS), str(path), vocabulary, 0, file_bytes=4_000
    )


def _parse_records(path: str) -> list[tuple[str, int, int, list[int]]]:
    def compute_masked_crc(data: bytes) -> bytes:
        bits = f"{zlib.crc32(data):032b}"
        return struct.pack(
            "<I", (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) & 0xFFFFFFFF
        )

    records = []
    for file in sorted(Path(path, "records").glob("*/part-*")):
        with file.open("rb") as source:
            while length := source.read(8):
                offset = source.tell() - 8
                assert source.read(4) == compute_masked_crc(length)
                payload = source.read(int.from_bytes(length, "little"))
                assert (
                    source.read(8) == compute_masked_crc(payload) + END_MARK
                    and payload[8:12] == b"\1\2\0\0"
                )
                doc_id, *ids = struct.unpack(f"<q4x{len(payload) // 2 - 6}H", payload)
                records.append((f"{file.parent.name}/{file.name}", offset, doc_id, ids))
    return records


_TEXT_FRAGMENTS = [
    *" \n\t\r.,!'s1é×ß\u00a0\u2028\u3000\x85\x1c\u180e中😀",
    "  ",
    "word",
    "'ll",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=2,
        max_size=5,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encode, ids_of, texts):
    assert encode(pa.array(texts)[1:]) == [packed(ids_of(text)) for text in texts[1:]]


def test_writes_all_documents_in_order_with_matching_index(written, ids_of):
    records = _parse_records(written.path)
    assert [record[2:] for record in records] == [
        (doc_id, [*ids_of(text), 0]) for doc_id, text in enumerate(TEXTS)
    ]
    assert (
        len({record[0] for record in records}) > 5
        and max(record[1] for record in records) < 4_000
    )
    starts = accumulate((len(record[3]) for record in records), initial=0)
    expected = [
        (*record[:3], len(record[3]), start) for record, start in zip(records, starts)
    ]
    assert_rows(
        written.index().select("file", "offset", "doc_id", "n_tokens", "start"),
        expected,
    )
    assert_rows(
        written.scan().select("doc_id", "ids"),
        [(record[2], packed(record[3])) for record in records],
    )


def test_seeded_read_shuffles_all_records_deterministically(written, ids_of):
    unshuffled, seed_1, seed_1_rerun, seed_2 = (
        written.read(seed).select("doc_id", "ids").collect() for seed in (None, 1, 1, 2)
    )
    assert unshuffled == [
        (doc_id, packed([*ids_of(text), 0])) for doc_id, text in enumerate(TEXTS)
    ]
    assert (
        sorted(seed_1) == sorted(seed_2) == unshuffled
        and unshuffled != seed_1 == seed_1_rerun != seed_2
    )


def test_shuffle_keeps_record_runs_contiguous(written):
    unshuffled = written.read().collect()
    shuffled = written.read(seed=1, run_tokens=1_000).collect()
    runs = [list(run) for _, run in groupby(shuffled, lambda row: row.start // 1_000)]
    assert (
        len(runs) == len({row.start // 1_000 for row in unshuffled}) < len(unshuffled)
    )
    assert [row for run in sorted(runs) for row in run] == unshuffled != shuffled
    with pytest.raises(ValueError):
        written.read(seed=1, run_tokens=0)


@pytest.mark.parametrize(
    "wanted, requests",
    [(range(500), 1), ([7], 1), ([3, 3, 4, 20], 1), ([0, 1, 250, 499], 3)],
)
def test_coalesces_reads_of_nearby_records(wanted, requests):
    records = [
        encode_record(doc_id, np.arange(doc_id, dtype="<u2")) + END_MARK
        for doc_id in range(500)
    ]
    content = b"".join(records)
    offsets = [0, *accumulate(map(len, records))]
    request_sizes = []

    def read_at(size: int, offset: int) -> bytes:
        request_sizes.append(size)
        return content[offset : offset + size]

    sizes = [len(records[n]) for n in wanted]
    result = read_records_at(read_at, "file", [offsets[n] for n in wanted], sizes)
    assert [(doc_id, list(ids)) for doc_id, ids in result] == [
        (n, list(range(n))) for n in wanted
    ]
    assert len(request_sizes) == requests and sum(request_sizes) < sum(sizes) + 1_000


def test_detects_corruption_or_truncation_at_any_byte():
    record = encode_record(7, np.arange(5, dtype="<u2")) + END_MARK
    assert decode_record(memoryview(record), "here")[:2] == (len(record), 7)
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_record(memoryview(corrupted), "here")


def test_fetch_reads_only_requested_records(spark, vocabulary, tmp_path):
    records = write_token_records(
        make_documents(spark, ["one", "two"]), f"{tmp_path}/new", vocabulary, 0
    )
    (file,) = tmp_path.glob("new/records/*/part-*")
    # Simulate corruption by overwriting the first record's length field.
    file.write_bytes(b"\xff" + file.read_bytes()[1:])
    assert records.fetch(records.index().filter("doc_id = 1")).first().doc_id == 1
    with pytest.raises(Exception, match="byte 0 of .* has a damaged length"):
        records.read().collect()


def test_writes_every_row_regardless_of_doc_id_and_supports_large_token_ids(
    spark, vocabulary, ids_of, tmp_path
):
    docs = make_dirty_documents(spark, "shard", "record", "position")
    rows = (
        write_token_records(docs, f"{tmp_path}/new", vocabulary, 70_000)
        .read()
        .collect()
    )
    assert [row.doc_id for row in rows] == [None, 1, 1, 2, 2, 3]
    assert sorted(row.ids for row in rows) == sorted(
        packed([*ids_of(row.text), 70_000]) for row in docs.collect()
    )


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, vocabulary, tmp_path
):
    assert (
        write_token_records(make_documents(spark, []), f"{tmp_path}/new", vocabulary, 0)
        .read()
        .count()
        == 0
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_records(
            make_documents(spark, ["a"]), f"{tmp_path}/new", vocabulary, 0
        )
    with pytest.raises(FileNotFoundError):
        TokenRecords(spark, f"{tmp_path}/unfinished").read()


def test_job_digests_match_reference_tokenizer(spark, small_data, ids_of):
    docs = sorted(
        support.read_input_table(small_data, "documents").to_pylist(),
        key=lambda doc: doc["doc_id"],
    )
    encoded_docs = [[*ids_of(doc["text"]), 0] for doc in docs]
    docs_with_offsets = zip(
        docs, accumulate(map(len, encoded_docs), initial=0), encoded_docs
    )
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(packed(ids)))
        for doc, start, ids in docs_with_offsets
    ]
    assert_rows(jobs.token_record_digests(spark, small_data), expected)
