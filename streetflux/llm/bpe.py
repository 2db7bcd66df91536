"""Byte-level BPE encoding and decoding of documents using a compiled ``merge_automaton``. Requires no shuffle."""

import json
import re
import sys
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from streetflux.llm.arrays import lengths_to_offsets, flatten_list_array, to_list_array
from streetflux.llm.corpus import DOC_ID_EXPR, TEXT, map_large_rows, split_batches
from streetflux.llm.merge_automaton import Automaton, compile_merges
from streetflux.llm.vocabularies import (
    TEXT_BYTES_PER_CALL,
    WordCache,
    bytes_to_code_points,
    packed,
)
from streetflux.llm.words import code_points

# Byte-level pre-tokenization pattern; L, N and S are placeholders for letters, numbers and whitespace.
_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Words never cross a chunk boundary, so whole chunks can be cached.
_CHUNK = r"[{S}]*+[^{S}]+|[{S}]+"
# A cache miss runs the automaton in Python, so use a larger cache than usual.
_CACHE_BYTES = 32 * 2**20


def _character_class(name: str) -> str:
    """Return the ranges of a Unicode class as ``tokenizers`` defines it; regex engines differ in Unicode version."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    class_filter = normalizers.Replace(Regex(f"[^{name}]+"), "")
    planes = (
        class_filter.normalize_str(all_chars[start : start + 2**16])
        for start in range(0, len(all_chars), 2**16)
    )
    members = code_points("".join(planes))
    runs = np.split(members, np.flatnonzero(np.diff(members) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


def _require_plain_byte_level(spec: dict) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE vocabularies can be compiled")


@cache
def _compile(vocabulary: str) -> dict:
    """Compile tokenizer JSON into an automaton and split patterns, as built-in types any executor can deserialize."""
    spec = json.loads(vocabulary)
    _require_plain_byte_level(spec)
    ids = spec["model"]["vocab"]
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    byte_decoder = {
        code_point: byte for byte, code_point in bytes_to_code_points().items()
    }
    token_bytes = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in ids.items()
        if token not in special_tokens
    }
    token_bytes |= {
        token_id: token.encode() for token, token_id in special_tokens.items()
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    classes = {
        "L": _character_class(r"\p{L}"),
        "N": _character_class(r"\p{N}"),
        "S": _character_class(r"\s"),
    }
    return {
        "automaton": tuple(
            compile_merges(
                [
                    token_bytes.get(token_id, b"")
                    for token_id in range(max(token_bytes) + 1)
                ],
                merges,
            )
        ),
        "specials": special_tokens,
        "word": _WORD.format(**classes),
        "chunk": _CHUNK.format(**classes),
    }


def _encode_batches(
    batches: Iterator[pa.RecordBatch], tables: dict
) -> Iterator[pa.RecordBatch]:
    encode_bytes = Automaton(*tables["automaton"]).encode
    special_tokens = tables["specials"]
    find_words = re.compile(tables["word"]).findall
    find_chunks = re.compile(tables["chunk"]).findall
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    )

    def split_text(text: str) -> list[str]:
        parts = special_pattern.split(text)
        return list(
            chain.from_iterable(
                [part] if index % 2 else find_chunks(part)
                for index, part in enumerate(parts)
            )
        )

    def encode_words(words: pa.StringArray) -> list[bytes]:
        return [
            packed(
                [special_tokens[word]]
                if word in special_tokens
                else encode_bytes(word.encode())
            )
            for word in words.to_pylist()
        ]

    def encode_chunks(chunks: pa.StringArray) -> pa.BinaryArray:
        return word_cache.of_lists(
            [
                [chunk] if chunk in special_tokens else find_words(chunk)
                for chunk in chunks.to_pylist()
            ]
        )

    word_cache, chunk_cache = (
        WordCache(encode, _CACHE_BYTES) for encode in (encode_words, encode_chunks)
    )
    for batch in split_batches(batches, limit=TEXT_BYTES_PER_CALL):
        rows = chunk_cache.of_lists(
            list(map(split_text, batch["text"].to_pylist()))
        ).to_pylist()
        ids = to_list_array(
            np.frombuffer(b"".join(rows), np.int32),
            lengths_to_offsets([len(row) // 4 for row in rows]),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _decode_batches(
    batches: Iterator[pa.RecordBatch], tables: dict
) -> Iterator[pa.RecordBatch]:
    vocab_bytes = pa.array([*Automaton(*tables["automaton"]).labels, b""], pa.binary())
    for batch in split_batches(batches, "ids"):
        ids, offsets = flatten_list_array(batch["ids"])
        token_bytes = vocab_bytes.take(
            np.minimum(ids.astype(np.uint32), len(vocab_bytes) - 1)
        )
        doc_bytes = pc.binary_join(to_list_array(token_bytes, offsets), b"").to_pylist()
        yield batch.append_column(
            "text",
            pa.array([row.decode(errors="replace") for row in doc_bytes], pa.string()),
        )


class BytePairCodec:
    """BPE codec that matches the ``tokenizers`` library for the JSON string ``vocabulary``, adding no extra tokens.

    Special tokens are recognised when encoding and preserved when decoding. Each input row produces one output row,
    regardless of its ``doc_id``. Each text is loaded in full, using about 50 bytes of task memory per character.
    """

    def __init__(self, vocabulary: str):
        self._tables = _compile(vocabulary)

    def _sent_with(self, df: DataFrame) -> Broadcast:
        return df.sparkSession.sparkContext.broadcast(self._tables)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``(doc_id, text)`` rows as ``(doc_id, ids)``. A NULL or empty text yields an empty array."""
        tables = self._sent_with(docs)
        schema = "doc_id BIGINT, ids ARRAY<INT>"
        return map_large_rows(
            docs.selectExpr(DOC_ID_EXPR, TEXT),
            lambda batches: _encode_batches(batches, tables.value),
            schema,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``(doc_id, ids)`` rows to ``(doc_id, text)``.

        NULL and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        tables = self._sent_with(encoded_df)

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.drop_columns("ids")
                for batch in _decode_batches(batches, tables.value)
            )

        ids_df = encoded_df.selectExpr(
            DOC_ID_EXPR, "array_compact(cast(ids AS ARRAY<INT>)) AS ids"
        )
        return map_large_rows(ids_df, decode_partition, "doc_id BIGINT, text STRING")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and then decode in a single pass, returning ``(doc_id, ids, text)``."""
        tables = self._sent_with(docs)
        return map_large_rows(
            docs.selectExpr(DOC_ID_EXPR, TEXT),
            lambda batches: _decode_batches(
                _encode_batches(batches, tables.value), tables.value
            ),
            "doc_id BIGINT, ids ARRAY<INT>, text STRING",
        )
