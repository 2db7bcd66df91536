"""Encode texts with the ``tokenizers`` library, caching token ids per word where that gives identical results."""

import json
from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from streetflux.llm.arrays import to_list_array
from streetflux.llm.vocabularies import WordCache, bytes_to_code_points, packed

Encoder = Callable[[pa.StringArray], list[bytes]]

# The most common word pattern is Latin-1 letters with trailing punctuation, which Unicode normalization preserves.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = '!"#$%&()*+,-./:;?'
_WHITESPACE = " \t\n\r"
# Chunks vary by case and leading space, so they need a larger cache than normalized words.
_CHUNK_CACHE_BYTES = 24 * 2**20

# Normalizer and pre-tokenizer configs for tokenizers that lowercase text and drop whitespace.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Pre-tokenizer config for tokenizers that preserve every byte.
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}


def _build_full_text_encoder(tokenizer: Tokenizer) -> Encoder:
    return lambda texts: [
        packed(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts.to_pylist()
    ]


def _build_word_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder for strings that the normalizer would not change and the pre-tokenizer would not split."""
    tokenize = tokenizer.model.tokenize
    alphabet = bytes_to_code_points()

    def encode(words: pa.StringArray) -> list[bytes]:
        byte_level_words = (
            word.decode("latin-1").translate(alphabet)
            for word in words.cast(pa.binary()).to_pylist()
        )
        return [
            packed([token.id for token in tokenize(word)]) for word in byte_level_words
        ]

    return encode


def _build_normalized_word_encoder(tokenizer: Tokenizer) -> Encoder:
    stem_cache = WordCache(_build_word_encoder(tokenizer))
    remainder_cache = WordCache(_build_full_text_encoder(tokenizer))

    def encode_words(words: pa.StringArray) -> pa.BinaryArray:
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        suffix = pc.utf8_ltrim(words, _LETTERS)
        is_simple = pc.and_(
            pc.equal(pc.ascii_rtrim(suffix, _PUNCTUATION), ""),
            pc.not_equal(letters, ""),
        )
        stem = pc.if_else(is_simple, pc.utf8_lower(letters), "")
        remainder = pc.if_else(is_simple, suffix, words)
        return pc.binary_join_element_wise(
            stem_cache.of_words(stem), remainder_cache.of_words(remainder), b""
        )

    word_cache = WordCache(encode_words)
    return lambda texts: word_cache.of_lists(
        pc.ascii_split_whitespace(texts)
    ).to_pylist()


def _build_suffix_mask(characters: str) -> np.ndarray:
    """Build a byte-pair lookup table of whether UTF-8 text ending in that pair may end in one of ``characters``."""
    table = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, characters):
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


def _build_byte_chunk_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that splits texts into chunks and caches the token ids of each chunk.

    Texts are split at letter-to-punctuation and non-whitespace-to-whitespace boundaries, which no token spans.
    """
    ends_in_letter = _build_suffix_mask(_LETTERS)
    ends_in_space = _build_suffix_mask(
        "".join(filter(str.isspace, map(chr, range(2**16)))) + "\u180e"
    )
    is_punctuation = _build_suffix_mask(_PUNCTUATION)[0]
    is_whitespace = _build_suffix_mask(_WHITESPACE)[0]
    encode_words = _build_word_encoder(tokenizer)
    encode_texts = _build_full_text_encoder(tokenizer)

    def encode_chunks(chunks: pa.StringArray) -> list[bytes]:
        word_mask = pc.is_in(pc.utf8_rtrim(chunks, _LETTERS), pa.array(["", " "]))
        word_ids = iter(encode_words(chunks.filter(word_mask)))
        other_ids = iter(encode_texts(chunks.filter(pc.invert(word_mask))))
        return [
            next(word_ids if is_word else other_ids)
            for is_word in word_mask.to_pylist()
        ]

    chunk_cache = WordCache(encode_chunks, _CHUNK_CACHE_BYTES)

    def encode(texts: pa.StringArray) -> list[bytes]:
        text_offsets = np.frombuffer(
            texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
        )
        data = texts.buffers()[2][text_offsets[0] : text_offsets[-1]]
        text_offsets = text_offsets - text_offsets[0]
        raw_bytes = np.frombuffer(data, np.uint8)
        positions = np.flatnonzero((is_punctuation | is_whitespace)[raw_bytes[2:]]) + 2
        prev_bytes = (raw_bytes[positions - 2], raw_bytes[positions - 1])
        is_boundary = np.zeros(len(raw_bytes) + 1, bool)
        is_boundary[positions] = np.where(
            is_punctuation[raw_bytes[positions]],
            ends_in_letter[prev_bytes],
            ~ends_in_space[prev_bytes],
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data
        )
        return chunk_cache.of_lists(
            to_list_array(chunks, np.searchsorted(chunk_offsets, text_offsets))
        ).to_pylist()

    return encode


def _supports_chunking(config: dict) -> bool:
    """Return whether the model is deterministic and no added token can look like a word or span a chunk boundary."""
    return not config["model"].get("dropout") and not any(
        set(token["content"]) <= set(_LETTERS)
        or any(
            character in _PUNCTUATION or character.isspace()
            for character in token["content"]
        )
        or any(token[option] for option in ("single_word", "lstrip", "rstrip"))
        for token in config["added_tokens"]
    )


def build_text_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder from ``tokenizer_json`` that maps non-NULL texts to ``packed`` ids, adding no special tokens.

    The two common kinds of byte-level tokenizer can be applied word by word, which is many times faster. They are
    detected from their config; any other tokenizer falls back to encoding full texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        _supports_chunking(config)
        and not normalizer
        and pre_tokenizer == _BYTE_LEVEL_PRE_TOKENIZER
    ):
        return _build_byte_chunk_encoder(tokenizer)
    if _supports_chunking(config) and (
        normalizer.get("normalizers"),
        pre_tokenizer.get("pretokenizers"),
    ) == (_LOWERCASE_NORMALIZERS, _WORD_PRE_TOKENIZERS):
        return _build_normalized_word_encoder(tokenizer)
    return _build_full_text_encoder(tokenizer)
