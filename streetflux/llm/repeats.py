"""Substring deduplication by hashing lines or paragraphs.

Units are normalised, hashed and grouped by digest across the corpus. The first occurrence in rank order is kept and
the rest are removed. A passage pasted into the middle of a line shares no complete line with its source, so every
sliding window of ``passage_words`` words is also treated as a unit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetflux.llm.arrays import distinct, flatten_list_array, mix64
from streetflux.llm.corpus import (
    DOC_ID_EXPR,
    TEXT,
    IdSet,
    map_large_rows,
    ensure_unique_doc_ids,
    split_batches,
    materialize,
    total_text_bytes,
)
from streetflux.llm.shards import SHARD_TEXT_BYTES, reduce_in_shards
from streetflux.llm.words import SECOND_BASE, Words
from streetflux.operators.frames import aggregate

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"

# An occurrence spans ``length`` words from word index ``first`` in its document. ``lost`` marks a known duplicate.
# ``rare`` marks a short unit that has not yet been seen ``common_count`` times.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("digest", "u8"),
        ("rank", "i8"),
        ("doc_id", "i8"),
        ("first", "i4"),
        ("length", "i4"),
        ("lost", "?"),
        ("rare", "?"),
    ]
)


@dataclass(frozen=True)
class DedupUnits:
    """Defines the units of text to deduplicate. Matching ignores case and whitespace differences between words.

    Units are delimited by ``line_breaks`` or more newlines: 1 for lines, 2 for paragraphs. Every non-blank unit is
    compared, and every occurrence after the first is a duplicate. Short units can repeat by chance, so those with
    fewer than ``min_words`` words are deduplicated only if they occur at least ``common_count`` times in the corpus.
    Set ``passage_words=None`` to compare only whole lines or paragraphs.
    """

    line_breaks: int = 1
    min_words: int = 1
    passage_words: int | None = 50
    common_count: int = 10

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and word count of every unit."""
        word_after_newline = np.searchsorted(
            words.starts, np.flatnonzero(words.points == ord("\n"))
        )
        boundaries = np.union1d(
            np.flatnonzero(np.bincount(word_after_newline) >= self.line_breaks),
            words.bounds,
        )
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        keep_mask = lengths != self.passage_words
        lines = words.text_of(starts[keep_mask]), starts[keep_mask], lengths[keep_mask]
        if not self.passage_words:
            return lines
        text_idx, starts = words.windows(self.passage_words)
        return tuple(
            map(
                np.concatenate,
                zip(
                    lines, (text_idx, starts, np.full(len(starts), self.passage_words))
                ),
            )
        )


def _mark_duplicates(
    occurrences: np.ndarray, common_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of duplicate and still-rare occurrences.

    Within each digest, all but the first occurrence by rank, document and position are duplicates. Rare units are
    exempt, so all their occurrences (fewer than ``common_count``) carry over to the next count.
    """
    _, unit_ids = distinct(occurrences["digest"])
    counts = np.bincount(unit_ids)
    is_rare = (counts < common_count) & (
        np.bincount(unit_ids[occurrences["rare"]], minlength=len(counts)) == counts
    )
    candidate_idx = np.flatnonzero(((counts > 1) & ~is_rare)[unit_ids])
    sort_keys = [
        occurrences[name][candidate_idx] for name in ("first", "doc_id", "rank")
    ]
    sorted_idx = candidate_idx[np.lexsort([*sort_keys, unit_ids[candidate_idx]])]
    is_duplicate = np.zeros(len(occurrences), bool)
    is_duplicate[sorted_idx[1:]] = unit_ids[sorted_idx[1:]] == unit_ids[sorted_idx[:-1]]
    return is_duplicate, is_rare[unit_ids]


def _merge_intervals(
    starts: np.ndarray, lengths: np.ndarray, touching: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping word intervals, and adjacent ones too if ``touching`` is set.

    Returns the index of the first interval in each merged group, and the group's total length.
    """
    order = np.argsort(starts, kind="stable")
    sorted_starts = starts[order]
    max_ends = np.maximum.accumulate((starts + lengths)[order])
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = sorted_starts[1:] >= max_ends[:-1] + touching
    return (
        order[is_group_start],
        max_ends[np.roll(is_group_start, -1)] - sorted_starts[is_group_start],
    )


def _extract_occurrences(
    batch: pa.RecordBatch, units: DedupUnits
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate within a batch. Return the remaining occurrences and merged duplicate intervals, with shard keys."""
    words = Words.of(batch["text"].to_pylist())
    text_idx, starts, lengths = units.of(words)
    occurrences = np.zeros(len(starts), _OCCURRENCE_DTYPE)
    occurrences["digest"], occurrences["first"], occurrences["length"] = (
        words.digests(starts, lengths),
        starts - words.bounds[text_idx],
        lengths,
    )
    occurrences["rank"], occurrences["doc_id"] = (
        batch["rank"].to_numpy()[text_idx],
        batch["doc_id"].to_numpy()[text_idx],
    )
    occurrences["rare"] = (lengths < units.min_words) & (lengths != units.passage_words)
    # Shard by a second digest. Units are only compared within a shard, so false matches stay rare at any scale.
    shard_keys = words.digests(starts, lengths, SECOND_BASE)

    is_duplicate, occurrences["rare"] = _mark_duplicates(
        occurrences, units.common_count
    )
    emit_mask = ~is_duplicate
    duplicate_idx = np.flatnonzero(is_duplicate)
    first_idx, merged_lengths = _merge_intervals(
        starts[duplicate_idx], lengths[duplicate_idx], touching=False
    )
    merged_idx = duplicate_idx[first_idx]
    (
        occurrences["length"][merged_idx],
        occurrences["lost"][merged_idx],
        emit_mask[merged_idx],
    ) = (merged_lengths, True, True)
    shard_keys[merged_idx] = mix64(occurrences["doc_id"][merged_idx].astype(np.uint64))
    return occurrences.compress(emit_mask), shard_keys[emit_mask]


def _to_record_batch(duplicates: np.ndarray) -> pa.RecordBatch:
    """Build one row per occurrence, packing its first word index and length into the 64-bit ``run`` column."""
    duplicates = duplicates.take(np.argsort(duplicates["doc_id"], kind="stable"))
    runs = (
        np.column_stack([duplicates["first"], duplicates["length"]])
        .view(np.int64)
        .ravel()
    )
    return pa.record_batch({"doc_id": duplicates["doc_id"].copy(), "run": runs})


def _find_duplicate_occurrences(
    chunks: Iterator[np.ndarray], common_count: int
) -> Iterator[pa.RecordBatch]:
    retained = np.empty(0, _OCCURRENCE_DTYPE)
    for chunk in chunks:
        candidates = np.concatenate([retained, chunk.compress(~chunk["lost"])])
        is_duplicate, candidates["rare"] = _mark_duplicates(candidates, common_count)
        retained = candidates.compress(~is_duplicate)
        yield _to_record_batch(
            np.concatenate(
                [chunk.compress(chunk["lost"]), candidates.compress(is_duplicate)]
            )
        )


def _to_char_spans(words: Words, text_idx: int, runs: np.ndarray) -> Iterator[dict]:
    """Convert word runs to character spans to remove, keeping the whitespace on the side with more newlines."""
    word_slice = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
    text_start = words.text_offsets[text_idx]
    text_end = words.text_offsets[text_idx + 1] - 1
    gap_starts = np.r_[text_start, words.ends[word_slice]]
    gap_ends = np.r_[words.starts[word_slice], text_end]

    def count_newlines(gap_idx: int) -> int:
        return np.count_nonzero(
            words.points[gap_starts[gap_idx] : gap_ends[gap_idx]] == ord("\n")
        )

    first_idx, merged_lengths = _merge_intervals(runs[0::2], runs[1::2], touching=True)
    for left_gap, right_gap in zip(
        runs[0::2][first_idx], runs[0::2][first_idx] + merged_lengths
    ):
        start = gap_starts[left_gap]
        end = gap_ends[right_gap]
        if left_gap > 0 and right_gap < len(gap_starts) - 1:
            keep_left = count_newlines(left_gap) >= count_newlines(right_gap)
            start, end = (
                (gap_ends[left_gap], end)
                if keep_left
                else (start, gap_starts[right_gap])
            )
        yield {"start": int(start - text_start), "end": int(end - text_start)}


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in split_batches(batches):
        texts, (runs, bounds) = batch["text"].to_pylist(), flatten_list_array(
            batch["runs"]
        )
        words = Words.of(texts)
        runs_per_text = np.split(runs.view(np.int32), 2 * bounds[1:-1])
        spans = [
            list(_to_char_spans(words, text_idx, text_runs))
            for text_idx, text_runs in enumerate(runs_per_text)
        ]
        deduped_texts = []
        for text, removed in zip(texts, spans):
            boundaries = [
                0,
                *(offset for span in removed for offset in span.values()),
                len(text),
            ]
            deduped_texts.append(
                "".join(
                    text[start:end]
                    for start, end in zip(boundaries[0::2], boundaries[1::2])
                )
            )
        columns = {
            "doc_id": batch["doc_id"],
            "text": deduped_texts,
            "removed": pa.array(spans, spans_type),
        }
        yield pa.record_batch({**columns, "others": batch["others"]})


def remove_repeats(
    docs: DataFrame,
    units: DedupUnits = DedupUnits(),
    rank: str = "0",
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Remove duplicate units from ``text``, keeping the first occurrence of each across ``docs``.

    Occurrences are ordered by the integer SQL expression ``rank`` (nulls last), then ``doc_id``, then position, so
    duplicates within a document are also removed. Adds or overwrites the columns ``removed`` (half-open spans, in code
    points of the original text) and ``n_removed_chars``. Documents are kept even if all their text is removed. Texts
    without duplicates, including NULL, are returned unchanged. Ids are handled as in ``ensure_unique_doc_ids``.
    Each text is processed in full and needs about 50 bytes of task memory per character.
    """
    docs = ensure_unique_doc_ids(docs)
    ranked = docs.selectExpr(
        DOC_ID_EXPR, TEXT, f"coalesce(bigint({rank}), {2**63 - 1}) AS rank"
    )
    duplicates = reduce_in_shards(
        ranked,
        total_text_bytes(docs),
        _OCCURRENCE_DTYPE,
        lambda batch: _extract_occurrences(batch, units),
        lambda chunks: _find_duplicate_occurrences(chunks, units.common_count),
        "doc_id BIGINT, run BIGINT",
        shard_text_bytes,
    )
    runs = materialize(aggregate(duplicates, ["doc_id"], runs="collect_list(run)"))

    docs = docs.drop("removed", "n_removed_chars")
    affected_ids = IdSet(runs)
    passthrough_expr = "struct(* EXCEPT (text)) AS others"
    unchanged_docs = affected_ids.outside(docs).selectExpr(
        DOC_ID_EXPR,
        "text",
        f"cast(array() AS {SPANS_TYPE}) AS removed",
        passthrough_expr,
    )
    affected_docs = (
        affected_ids.inside(docs)
        .selectExpr(DOC_ID_EXPR, TEXT, passthrough_expr)
        .join(runs.hint("merge"), "doc_id")
    )
    result = unchanged_docs.unionByName(
        map_large_rows(affected_docs, _remove_spans, unchanged_docs.schema.toNullable())
    )
    n_removed_expr = (
        "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start)"
    )
    return result.selectExpr(
        "others.*", "text", "removed", f"{n_removed_expr} AS n_removed_chars"
    )
