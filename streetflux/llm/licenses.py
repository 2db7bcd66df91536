"""Licence scanning with a positional index of rare words.

Each template is indexed by the key-phrase words with the highest IDF in the corpus. Texts are searched for those
words only. Each hit implies a candidate start position, and candidates supported by all of a template's postings are
then verified. Key phrases are mandatory, so the choice of indexed words does not affect recall.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from streetflux.llm.arrays import to_list_array
from streetflux.llm.corpus import DOC_ID_EXPR, TEXT, map_large_rows, split_batches
from streetflux.llm.license_templates import TEMPLATES, Template
from streetflux.llm.words import Words
from streetflux.operators.frames import aggregate

_POSTINGS_PER_TEMPLATE = 2
_MATCHES_TYPE = "ARRAY<STRUCT<label: STRING, base: BOOLEAN, word: BIGINT, start: BIGINT, score: DOUBLE>>"


def _normalise_char(character: str) -> int:
    """Return the code point, lowercasing only A-Z and mapping non-alphanumeric ASCII to 0 (a word separator)."""
    if character.isascii():
        return ord(character.lower()) if character.isalnum() else 0
    return ord(character)


def _find_in_vocabulary(
    vocabulary: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the words found in ``vocabulary`` and their vocabulary indices."""
    term_ids = (
        pc.index_in(words.hashes, value_set=pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    positions = np.flatnonzero(term_ids >= 0)
    return positions, term_ids[positions]


@dataclass(frozen=True)
class _Pattern:
    """A template compiled to word hashes, with the positions of each key phrase."""

    template: Template
    hashes: np.ndarray
    phrases: list[range]

    @classmethod
    def of(cls, template: Template) -> "_Pattern":
        parts = Words.of(re.split("[{}]", template.text), _normalise_char)
        phrases = list(map(range, parts.bounds[1::2], parts.bounds[2::2]))
        if not (phrases and all(phrases)):
            raise ValueError(
                f"a template of {template.label} needs key phrases with words in them"
            )
        return cls(template, parts.hashes, phrases)

    def verify(self, words: Words, starts: np.ndarray, slop: int) -> np.ndarray:
        """Return the fraction of template words matched within ``slop`` positions, or 0 if a key phrase is missing."""
        anchor = self.phrases[0]
        text_idx = words.text_of(
            np.clip(starts + anchor.start, 0, len(words.hashes) - 1)
        )
        text_start = words.bounds[text_idx]
        text_end = words.bounds[text_idx + 1]

        def matches_at(positions: Sequence[int], shift: int) -> np.ndarray:
            word_idx = starts + shift + np.array(positions)[:, None]
            is_equal = (
                words.hashes.take(word_idx, mode="clip") == self.hashes[positions, None]
            )
            return (is_equal & (text_start <= word_idx) & (word_idx < text_end)).all(
                axis=0
            )

        def matches_within_slop(positions: Sequence[int]) -> np.ndarray:
            return np.any(
                [matches_at(positions, shift) for shift in range(-slop, slop + 1)],
                axis=0,
            )

        has_all_phrases = np.all(
            [matches_at(anchor, 0), *map(matches_within_slop, self.phrases[1:])], axis=0
        )
        return has_all_phrases * np.mean(
            [matches_within_slop([pos]) for pos in range(len(self.hashes))], axis=0
        )


def _document_frequencies(texts: DataFrame, vocab: np.ndarray) -> dict[int, int]:
    """Count the texts containing each licence word (fewer means higher IDF). Collects at most one row per word."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocab), np.int64)
        for batch in split_batches(batches):
            words = Words.of(batch["text"].to_pylist(), _normalise_char)
            positions, term_ids = _find_in_vocabulary(vocab, words)
            np.add.at(
                doc_freqs,
                np.unique(words.text_of(positions) * len(vocab) + term_ids)
                % len(vocab),
                1,
            )
        yield pa.record_batch(
            {"entry": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial = map_large_rows(
        texts.select("text"), count_partition, "entry BIGINT, holders BIGINT"
    )
    return {
        vocab[term_id]: freq
        for term_id, freq in aggregate(partial, ["entry"], n="sum(holders)").collect()
    }


class _RareWordIndex:
    """A positional index of the rarest words in each pattern's anchor (its first key phrase)."""

    def __init__(self, patterns: Sequence[_Pattern], doc_freqs: dict[int, int]):
        self.postings = [
            (pattern, self._rarest(pattern, doc_freqs)) for pattern in patterns
        ]
        self.words = np.unique(
            np.concatenate(
                [pattern.hashes[positions] for pattern, positions in self.postings]
            )
        )

    @staticmethod
    def _rarest(pattern: _Pattern, doc_freqs: dict[int, int]) -> list[int]:
        by_idf = sorted(
            pattern.phrases[0], key=lambda pos: doc_freqs.get(pattern.hashes[pos], 0)
        )
        return by_idf[:_POSTINGS_PER_TEMPLATE]

    def candidates(self, words: Words) -> Iterator[tuple[_Pattern, np.ndarray]]:
        """Yield patterns with their candidate start positions, found by intersecting the hits for their postings."""
        positions, term_ids = _find_in_vocabulary(self.words, words)
        hit_hashes = self.words[term_ids]
        for pattern, offsets in self.postings:
            starts_per_posting = (
                positions[hit_hashes == pattern.hashes[offset]] - offset
                for offset in offsets
            )
            if len(starts := reduce(np.intersect1d, starts_per_posting)):
                yield pattern, starts


def _match_templates(
    words: Words, index: _RareWordIndex, slop: int, min_score: float
) -> pa.ListArray:
    matches = []
    for pattern, starts in index.candidates(words):
        scores = pattern.verify(words, starts, slop)
        accepted = (scores > 0) & (scores >= min_score)
        positions = starts[accepted] + pattern.phrases[0].start
        matches += [
            (pos, pattern.template, score)
            for pos, score in zip(positions.tolist(), scores[accepted].tolist())
        ]
    matches.sort()
    positions = np.array([pos for pos, _, _ in matches], np.int64)
    text_idx = words.text_of(positions)
    columns = {
        "label": pa.array([template.label for _, template, _ in matches], pa.string()),
        "base": pa.array([template.base for _, template, _ in matches], pa.bool_()),
        "word": positions - words.bounds[text_idx],
        "start": words.starts[positions] - words.text_offsets[text_idx],
        "score": pa.array([score for _, _, score in matches], pa.float64()),
    }
    return to_list_array(
        pa.record_batch(columns).to_struct_array(),
        np.searchsorted(positions, words.bounds),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    slop: int = 2,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``(doc_id, n_words, matches)`` for each row, with all template matches ordered by position in the text.

    Each match has the template's ``label`` and ``base``, the ``word`` index and code point offset (``start``) of its
    first key phrase, and a ``score``: the fraction of template words found within ``slop`` words of their expected
    position. A NULL or empty text has no words and no matches. The texts are scanned twice and never shuffled. Each
    text is loaded in full, using about 50 bytes of task memory per character.
    """
    texts = docs.selectExpr(DOC_ID_EXPR, TEXT)
    patterns = list(map(_Pattern.of, templates))
    vocabulary = np.unique(np.concatenate([pattern.hashes for pattern in patterns]))
    index = _RareWordIndex(patterns, _document_frequencies(texts, vocabulary))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"].to_pylist(), _normalise_char)
            matches = _match_templates(words, index, slop, min_score)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": words.counts, "matches": matches}
            )

    return map_large_rows(
        texts, scan_partition, f"doc_id BIGINT, n_words BIGINT, matches {_MATCHES_TYPE}"
    )
