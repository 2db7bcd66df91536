"""Shared tokenization utilities: vocabulary file loading, the byte-level alphabet, and a per-word token id cache."""

import os
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_REMEMBERED_BYTES = 8 * 2**20
# Every lookup scans the whole cache, so pass about this much text per call to amortize the cost.
TEXT_BYTES_PER_CALL = 2 * 2**20


def read_vocabulary(name: str, directory: str | None = None) -> str:
    """Read a tokenizer JSON file from ``directory`` (default ``$TOKENIZER_DIR``). Executors need no access to it."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("pass the folder of the tokenizer files or set TOKENIZER_DIR")
    return Path(directory, name).read_text(encoding="utf-8")


def bytes_to_code_points() -> dict[int, int]:
    """Map each byte to its code point in byte-level vocabularies: itself if visible, otherwise one from U+0100 up."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + index for index, byte in enumerate(invisible_bytes)
    }


def packed(ids: Iterable[int]) -> bytes:
    """Serialize token ids as unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class WordCache:
    """Cache of ``packed`` token ids for frequently and recently used words, backed by two Arrow arrays.

    Each distinct cache miss is passed to ``encode`` once. Excluding words from the latest call, the cache holds at
    most ``max_bytes`` (default ``MAX_REMEMBERED_BYTES``).
    """

    def __init__(
        self,
        encode: Callable[[pa.StringArray], pa.BinaryArray | list[bytes]],
        max_bytes: int | None = None,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.empty(0, np.int32)

    def _forget_rarer_half(self) -> None:
        """Evict the least frequently used half, and halve the remaining counts so that stale entries age out."""
        top_idx = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._words, self._ids, self._uses = (
            self._words.take(top_idx),
            self._ids.take(top_idx),
            self._uses[top_idx] // 2,
        )

    def of_words(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of each word, preserving NULLs."""
        while self._words.nbytes + self._ids.nbytes > (
            self._max_bytes or MAX_REMEMBERED_BYTES
        ):
            self._forget_rarer_half()
        dict_encoded = words.dictionary_encode()
        dict_idx = pc.index_in(self._words, value_set=dict_encoded.dictionary)
        cache_idx = np.full(len(dict_encoded.dictionary), -1)
        cache_idx[dict_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_idx.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[misses], new_words = len(self._words) + np.arange(
                len(misses)
            ), dict_encoded.dictionary.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, pa.array(self._encode(new_words), pa.binary())]
            )
            self._words, self._uses = pa.concat_arrays(
                [self._words, new_words]
            ), np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_idx] += 1
        return self._ids.take(cache_idx).take(dict_encoded.indices)

    def of_lists(self, word_lists: pa.ListArray | list[list[str]]) -> pa.BinaryArray:
        """Return the concatenated token ids of each word list."""
        word_lists = pa.array(word_lists, pa.list_(pa.string()))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, self.of_words(word_lists.values)
            ),
            b"",
        )
