"""Detect spelling variants: rare words at edit distance 1 from a much more frequent word.

The vocabulary is split into sorted buckets of bounded size, which ``sorted_scan`` searches. Words in a bucket share a
prefix (``head``) and a suffix (``tail``) around an infix (``rest``) of ``width`` or ``width + 1`` characters. A single
edit leaves one half of the infix unchanged, so oversized buckets are recursively split both by first half and by
second half. This preserves every matching pair, and pairs are aggregated within the task that finds them.
"""

import math
from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.llm.arrays import lengths_to_offsets
from streetflux.llm.corpus import (
    DOC_ID_EXPR,
    map_large_rows,
    split_batches,
    materialize,
)
from streetflux.llm.sorted_scan import find_one_edit_pairs
from streetflux.llm.words import code_points
from streetflux.operators.frames import aggregate, lookup_join

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
MIN_FREQUENCY_RATIO = 10
MAX_BUCKET_WORDS = 4_096

_BUCKET_KEY = ["width", "head", "tail"]
_WORDS_PER_SCAN = 2**16
_MATCHES_SCHEMA = "word STRING, n_near BIGINT, best STRING, best_n BIGINT"


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` ``letters``, with A-Z lowercased.

    NULL and empty texts produce no words. Every row is processed, regardless of its ``doc_id``.
    """
    pattern = sql.text(f"(?<![{letters}])[{letters}]{{{min_length},}}+")
    raw_words = docs.selectExpr(
        DOC_ID_EXPR, f"explode(regexp_extract_all(text, {pattern}, 0)) AS run"
    )
    return raw_words.selectExpr(
        "doc_id", f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}') AS word"
    )


def _split_entries(entries: DataFrame) -> DataFrame:
    """Emit two rows per entry: one moves the first half of ``rest`` to ``head``, the other the second to ``tail``."""
    first_len = "int(width DIV 2)"
    second_len = "int(width - width DIV 2)"
    stack_expr = f"""stack(2,
        {second_len}, concat(head, left(rest, {first_len})), tail, substring(rest, {first_len} + 1),
        {first_len}, head, concat(right(rest, {second_len}), tail), left(rest, length(rest) - {second_len}))"""
    return entries.selectExpr(f"{stack_expr} AS (width, head, tail, rest)", "n")


def build_candidate_buckets(
    vocabulary: DataFrame, list_words: int = MAX_BUCKET_WORDS
) -> DataFrame:
    """Group ``(word, n)`` rows into ``(width, head, tail, entries)`` buckets that may hold a pair at edit distance 1.

    A bucket has at most ``list_words`` entries ``(rest, n)``, except at width 1, where the alphabet bounds its size.
    """
    widths_expr = "explode(array(length(word), length(word) - 1)) AS width"
    unsplit = vocabulary.selectExpr(
        widths_expr, "'' AS head", "'' AS tail", "word AS rest", "n"
    )
    finalized = [unsplit.filter("width = 1")]
    entries = _split_entries(unsplit.filter("width > 1"))
    while True:
        oversized = materialize(
            aggregate(entries, _BUCKET_KEY, size="count(*)").filter(
                f"width > 1 AND size > {list_words}"
            )
        )
        if oversized.isEmpty():
            break
        flagged = materialize(lookup_join(entries, oversized, _BUCKET_KEY))
        finalized.append(flagged.filter("size IS NULL").drop("size"))
        entries = _split_entries(flagged.filter("size IS NOT NULL"))
    entries = reduce(DataFrame.unionByName, finalized, entries).repartition(
        *_BUCKET_KEY
    )
    buckets = aggregate(
        entries,
        _BUCKET_KEY,
        entries="sort_array(collect_list(struct(rest, n)))",
        shortest="min(length(rest))",
    )
    return buckets.filter("size(entries) > 1 AND shortest = width").drop("shortest")


def _summarize_matches(buckets: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return the match count and the most frequent match for each word that has a match in these buckets."""
    infixes, counts = buckets["entries"].flatten().flatten()
    sizes = buckets["entries"].value_lengths().to_numpy()
    counts = counts.to_numpy()
    prefixes, suffixes = (
        buckets[name].take(np.repeat(np.arange(len(buckets)), sizes))
        for name in ("head", "tail")
    )
    lengths = pc.utf8_length(infixes).to_numpy()
    chars = np.zeros((len(infixes), width + 1), np.uint32)
    chars[np.arange(width + 1) < lengths[:, None]] = (
        code_points("".join(infixes.to_pylist())) + 1
    )
    query, word, _ = find_one_edit_pairs(chars, lengths_to_offsets(sizes))

    # An insertion can match in several buckets. Count it only where the infixes contain the words' first difference.
    should_count = (chars[query, :-1] != chars[word, :-1]).any(axis=1) | (
        pc.binary_length(suffixes).to_numpy()[query] == 0
    )
    should_count &= (lengths[word] > width) | (query < word)
    source = np.r_[query[should_count], word[should_count]]
    neighbor = np.r_[word[should_count], query[should_count]]
    words = pc.binary_join_element_wise(prefixes, infixes, suffixes, "")
    order = np.lexsort([pc.rank(words).to_numpy()[neighbor], -counts[neighbor], source])
    matched, first_idx, n_near = np.unique(
        source[order], return_index=True, return_counts=True
    )
    best = neighbor[order[first_idx]]
    return pa.record_batch(
        [words.take(matched), n_near, words.take(best), counts[best]],
        sql.column_names(_MATCHES_SCHEMA),
    )


def _scan_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "entries", _WORDS_PER_SCAN):
        for width in batch["width"].unique().to_pylist():
            yield _summarize_matches(
                batch.filter(pc.equal(batch["width"], width)), width
            )


def _resolve_roots(forms: DataFrame, dominance: float) -> DataFrame:
    """Return ``(word, root)`` for each word that has a ``form``, using pointer jumping.

    Counts grow by at least a factor of ``dominance`` at each link, which bounds the chain length.
    """
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    max_ratio = forms.selectExpr("coalesce(max(form_n) / min(n), 1)").first()[0]
    for _ in range(
        math.ceil(math.log2(max(1, math.ceil(math.log(max_ratio, dominance)))))
    ):
        next_hops = roots.selectExpr("word AS root", "root AS onward")
        roots = materialize(
            lookup_join(roots, next_hops, ["root"]).selectExpr(
                "word", "coalesce(onward, root) AS root"
            )
        )
    return roots


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = MIN_FREQUENCY_RATIO,
    list_words: int = MAX_BUCKET_WORDS,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` per vocabulary word, given one row per ``word`` occurrence.

    The vocabulary contains words of at least ``min_length`` code points that occur ``n >= min_count`` times. Two words
    are neighbors if they differ by one inserted, deleted or substituted code point; ``n_near`` is the neighbor count.
    A word's ``form`` is its most frequent neighbor (ties go to the first in code-point order), provided it occurs
    ``form_n >= dominance * n`` times; otherwise both are NULL. ``root`` is the end of the word's chain of forms.

    NULL and empty words and all other columns are ignored, and empty input produces no rows. Words are compared in
    full regardless of length; a task needs about 30 bytes of memory per character in the bucket it searches.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle")
    words = occurrences.selectExpr("make_valid_utf8(word) AS word").filter(
        f"length(word) >= {max(min_length, 1)}"
    )
    vocabulary = materialize(
        aggregate(words, ["word"], n="count(*)").filter(f"n >= {min_count}")
    )
    matches = map_large_rows(
        build_candidate_buckets(vocabulary, list_words), _scan_buckets, _MATCHES_SCHEMA
    )
    word_stats = aggregate(
        vocabulary.unionByName(matches, allowMissingColumns=True),
        ["word"],
        n="max(n)",
        n_near="coalesce(sum(n_near), 0)",
        best="min_by(best, struct(-best_n, best)) FILTER (WHERE best IS NOT NULL)",
        best_n="max(best_n)",
    )
    form_expr, form_n_expr = (
        f"if(best_n >= {dominance} * n, {name}, NULL)" for name in ("best", "best_n")
    )
    forms = materialize(
        word_stats.selectExpr(
            "word", f"{form_expr} AS form", "n", "n_near", f"{form_n_expr} AS form_n"
        )
    )
    return forms.join(_resolve_roots(forms, dominance), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
