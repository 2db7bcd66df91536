"""Represent a batch of texts as arrays of word hashes, so that any word n-gram can be hashed in constant time."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from streetflux.llm.arrays import lengths_to_offsets, mix64, concat_ranges

# An alphabet maps a character to a positive symbol code, or to 0 if it is a word separator.
Alphabet = Callable[[str], int]

# Two odd multipliers, for two independent digests of the same words.
FIRST_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95


def ignoring_case(character: str) -> int:
    """Return a case-insensitive symbol code, treating Unicode whitespace as a word separator."""
    return 0 if character.isspace() else ord(character.lower()[0]) + 1


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Offsets count code points, with a newline appended to each text."""

    points: np.ndarray
    text_offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], alphabet: Alphabet = ignoring_case) -> "Words":
        """Split ``texts`` into words and hash them. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""
        codes = code_points("\n".join(texts) + "\n")
        distinct_codes = np.flatnonzero(np.bincount(codes))
        symbol_table = np.zeros(distinct_codes[-1] + 1, np.uint64)
        symbol_table[distinct_codes] = mix64(
            np.array([alphabet(chr(code)) for code in distinct_codes], np.uint64)
        )
        symbols = symbol_table[codes]
        boundaries = np.flatnonzero(np.diff(symbols != 0, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]

        # A word's hash is the sum of its symbols, each multiplied by a random per-position factor. Separators add 0.
        strides = np.diff(starts, prepend=0, append=len(codes))
        factors = mix64(~np.arange(strides.max(), dtype=np.uint64)) | 1
        symbols *= factors[concat_ranges(np.zeros_like(strides), strides)]
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        hashes = mix64(np.add.reduceat(symbols, starts))
        return cls(
            codes,
            text_offsets,
            hashes,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word in ``word_idx``."""
        return np.searchsorted(self.bounds, word_idx, side="right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within one text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def digests(
        self, start_idx: np.ndarray, length: np.ndarray | int, base: int = FIRST_BASE
    ) -> np.ndarray:
        """Return a 64-bit polynomial hash of each span of ``length`` words beginning at ``start_idx``."""
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, len(self.hashes)), out=prefix_sums[1:])
        return mix64(
            (prefix_sums[start_idx + length] - prefix_sums[start_idx])
            * _powers(pow(base, -1, 2**64), len(self.hashes))[start_idx]
        )
