"""TF-IDF vectors of word shingles, for documents that share enough shingles to be near-duplicate candidates."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetflux.llm.arrays import distinct, mix64, concat_ranges
from streetflux.llm.corpus import IdSet, map_large_rows, split_batches, materialize
from streetflux.llm.shards import SHARD_TEXT_BYTES, reduce_in_shards
from streetflux.llm.words import Words
from streetflux.operators.frames import aggregate, with_columns_no_pushdown, lookup_join

# Floating-point tolerance for comparing weight sums, so a similarity exactly at the threshold is included.
TOLERANCE = 1e-9

# A shingle's document frequency within a batch (``holders``), and its document if that frequency is 1. An entry with
# ``holders == 0`` is an excess count instead: its key is the number of shingles unique to its document, minus the
# maximum that a near duplicate could have.
_ENTRY_DTYPE = np.dtype([("key", "i8"), ("holders", "i8"), ("doc_id", "i8")])


def _extract_shingles(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and term frequency of each text's distinct shingles.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    words = Words.of(batch["text"].to_pylist())
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    row_idx = np.repeat(np.arange(len(counts)), counts)
    digests = words.digests(
        concat_ranges(words.bounds[:-1], counts),
        np.minimum(words.counts, width)[row_idx],
    )
    first_idx, inverse = distinct(digests + row_idx.astype(np.uint64))
    return row_idx[first_idx], digests[first_idx].view(np.int64), np.bincount(inverse)


def _build_entries(
    batch: pa.RecordBatch, width: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    row_idx, shingles, term_freqs = _extract_shingles(batch, width)
    first_idx, inverse = distinct(shingles)
    doc_freqs = np.bincount(inverse)
    doc_ids = batch["doc_id"].to_numpy()
    # Unshared shingles have the highest IDF, so their fraction of the weight is at least their fraction of this sum.
    max_unshared = (1 - threshold + TOLERANCE) * np.bincount(
        row_idx, 1 + np.log(term_freqs), len(batch)
    )
    excess = np.bincount(
        row_idx[first_idx[doc_freqs == 1]], minlength=len(batch)
    ) - max_unshared.astype(np.int64)

    entries = np.zeros(len(first_idx) + len(batch), _ENTRY_DTYPE)
    entries["key"], entries["doc_id"] = (
        np.r_[shingles[first_idx], excess],
        np.r_[doc_ids[row_idx[first_idx]], doc_ids],
    )
    entries["holders"][: len(first_idx)] = doc_freqs
    return entries, mix64(np.r_[shingles[first_idx], doc_ids].view(np.uint64))


def _count_document_frequencies(
    loads: Iterator[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each shared shingle and the excess counts of each document.

    A document's excess is decremented for each of its shingles that turns out to be shared with another batch.
    """

    def build_batch(
        is_tally: bool, keys: np.ndarray, amounts: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"is_tally": np.full(len(keys), is_tally), "key": keys, "amount": amounts}
        )

    merged = np.empty(0, _ENTRY_DTYPE)
    for chunk in loads:
        excess = chunk.compress(chunk["holders"] == 0)
        entries = np.concatenate([merged, chunk.compress(chunk["holders"])])
        first_idx, inverse = distinct(entries["key"])
        merged = entries.take(first_idx)
        merged["holders"] = np.bincount(inverse, entries["holders"])
        is_newly_shared = (entries["holders"] == 1) & (merged["holders"][inverse] > 1)
        doc_ids, shared_counts = np.unique(
            entries["doc_id"][is_newly_shared], return_counts=True
        )
        yield build_batch(
            True, np.r_[excess["doc_id"], doc_ids], np.r_[excess["key"], -shared_counts]
        )
    shared_entries = merged.compress(merged["holders"] > 1)
    yield build_batch(
        False, shared_entries["key"].copy(), shared_entries["holders"].copy()
    )


def compute_weighted_shingles(
    texts: DataFrame,
    n_bytes: int,
    width: int,
    threshold: float,
    idf_expr: Callable[[str], str],
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Return ``(doc_id, shingles, weights, n_shared, rarity)`` for texts that could reach ``threshold`` similarity.

    Each weight is ``1 + ln tf`` times the SQL expression ``idf_expr(df)``, which must be non-increasing in ``df``, the
    shingle's exact document frequency in ``texts``. A large near-duplicate cluster lowers the IDF of the shingles it
    shares, so a few edits could push its members below the threshold. To prevent this, each ``df`` is floored at the
    geometric mean over its text. ``rarity`` is the reciprocal of that mean.

    The first ``n_shared`` shingles also occur in other texts. A text is pruned only if they make up less than
    ``threshold`` of its total weight, which guarantees that its weighted Jaccard similarity to every other text is
    below the threshold.
    """
    counts = reduce_in_shards(
        texts,
        n_bytes,
        _ENTRY_DTYPE,
        lambda batch: _build_entries(batch, width, threshold),
        _count_document_frequencies,
        "is_tally BOOLEAN, key BIGINT, amount BIGINT",
        shard_text_bytes,
    )
    counts = materialize(counts)
    excess_counts = aggregate(
        counts.filter("is_tally"), ["key AS doc_id"], excess="sum(amount)"
    )
    candidate_ids = IdSet(materialize(excess_counts.filter("excess <= 0")))

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_idx, shingles, term_freqs = _extract_shingles(batch, width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].to_numpy()[row_idx],
                    "shingle": shingles,
                    "tf": term_freqs,
                }
            )

    terms = map_large_rows(
        candidate_ids.inside(texts),
        explode_shingles,
        "doc_id BIGINT, shingle BIGINT, tf BIGINT",
    )
    doc_freqs = counts.filter("NOT is_tally").selectExpr(
        "key AS shingle", "amount AS df"
    )
    terms_by_doc = aggregate(
        lookup_join(terms, doc_freqs, ["shingle"]),
        ["doc_id"],
        terms="sort_array(collect_list(struct(coalesce(df, 1) AS df, shingle, tf)), false)",
    )
    geometric_mean_expr = (
        "exp(aggregate(terms.df, 0D, (sum, df) -> sum + ln(df)) / size(terms))"
    )
    return with_columns_no_pushdown(
        terms_by_doc, typical_df=geometric_mean_expr
    ).selectExpr(
        "doc_id",
        "terms.shingle AS shingles",
        f"transform(terms, term -> (1 + ln(term.tf)) * {idf_expr('greatest(term.df, typical_df)')}) AS weights",
        "size(filter(terms.df, df -> df > 1)) AS n_shared",
        "1 / typical_df AS rarity",
    )
