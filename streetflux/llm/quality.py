"""Quality filtering: length and repetition heuristics, followed by per-language perplexity bands."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.llm.arrays import distinct
from streetflux.llm.corpus import (
    DOC_ID_EXPR,
    TEXT,
    IdSet,
    map_large_rows,
    ensure_unique_doc_ids,
    split_batches,
    materialize,
)
from streetflux.llm.hash_arrays import ShardingConfig
from streetflux.llm.kneser_ney import LanguageModels
from streetflux.llm.language import UNDETERMINED
from streetflux.llm.words import Words
from streetflux.operators.frames import aggregate, lookup_join

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_TRUSTED_SYMBOLS_PER_WORD = 0.1

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
# Cap the reported bounds so they stay finite for very short texts.
_MAX_BITS = 64


@dataclass(frozen=True)
class PerplexityBands:
    """Allowed log-perplexity range, in robust standard deviations ``below`` and ``above`` the language's median.

    Unlike a quantile cutoff, a band drops nothing from a clean corpus. An unusual name or number has more effect on a
    short text, so the deviation is estimated per language and power-of-two length bucket. A bucket with fewer than
    ``min_texts`` texts on one side of the median is pooled with the nearest buckets. ``min_spread`` is the minimum
    deviation in bits per character; it stops the band from collapsing for a language with few or near-identical texts.
    """

    below: float = 8.0
    above: float = 20.0
    min_texts: int = 50
    min_spread: float = 0.05


def _case_sensitive_char_code(character: str) -> int:
    return 0 if character in WHITE_SPACE else ord(character) + 1


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _find_repeated_words(words: Words) -> np.ndarray:
    """Return the indices of words covered by an n-gram that occurs more than once in the same text."""
    text_idx, starts = words.windows(REPEAT_WINDOW)
    _, ngram_ids = distinct(
        words.digests(starts, REPEAT_WINDOW) + text_idx.astype(np.uint64)
    )
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return np.flatnonzero(is_repeated)


def _compute_batch_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        words = Words.of(texts, _case_sensitive_char_code)
        symbol_offsets = np.flatnonzero(
            np.logical_or.reduce([words.points == ord(symbol) for symbol in SYMBOLS])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "word_chars": np.diff(
                    np.r_[0, np.cumsum(words.ends - words.starts)][words.bounds]
                ),
                "n_symbols": np.diff(
                    np.searchsorted(symbol_offsets, words.text_offsets)
                ),
                "n_dup_lines": list(map(_count_duplicate_lines, texts)),
                "n_repeat_words": np.diff(
                    np.searchsorted(_find_repeated_words(words), words.bounds)
                ),
            }
        )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS`` and ``base_failed`` (too few words or too much repetition) for each row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated 5-gram. All counts are zero for NULL or empty text.
    """
    schema = ", ".join(f"{name} BIGINT" for name in ("doc_id", *COUNT_COLUMNS))
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return map_large_rows(
        docs.selectExpr(DOC_ID_EXPR, TEXT), _compute_batch_counts, schema
    ).selectExpr("*", f"{failed_expr} AS base_failed")


def _estimate_scales(
    trusted: DataFrame, length_buckets: DataFrame, min_texts: int
) -> DataFrame:
    """Return ``(model, length_class, scale)`` per bucket. The deviation for ``n`` characters is ``scale / sqrt(n)``.

    The scale is estimated separately on each side of the median and the smaller one is used, so low-quality texts that
    dominate one side of a bucket cannot widen their own band.
    """
    keys = ["model", "side", "length_class"]
    with_side = trusted.selectExpr("*", "entropy > centre AS side")
    targets = length_buckets.selectExpr("model", "length_class AS target")
    closer_count_expr = """sum(n_texts) OVER (PARTITION BY model, side, target ORDER BY abs(length_class - target)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    bucket_pairs = aggregate(with_side, keys, n_texts="count(*)").join(targets, "model")
    selected_pairs = bucket_pairs.selectExpr(
        "*", f"coalesce({closer_count_expr}, 0) < {min_texts} AS needed"
    ).filter("needed")
    pooled = lookup_join(
        with_side, aggregate(selected_pairs, keys, targets="collect_list(target)"), keys
    ).selectExpr(
        "model",
        "side",
        "explode(targets) AS length_class",
        "abs(entropy - centre) * sqrt(n_scored) AS deviation",
    )
    mad_by_side = aggregate(pooled, keys, deviation="median(round(deviation, 2))")
    return aggregate(
        mad_by_side,
        ["model", "length_class"],
        scale=f"{_MAD_SCALE_FACTOR}D * min(deviation)",
    )


def _add_entropy_bounds(
    entropies: DataFrame, trusted: DataFrame, bands: PerplexityBands
) -> DataFrame:
    """Return each text's entropy with ``lowest`` and ``highest`` bounds estimated from the ``trusted`` entropies.

    Exact medians are computed on rounded values, so the aggregation state does not grow with the corpus.
    """
    medians = materialize(
        aggregate(trusted, ["model"], centre="median(round(entropy, 3))")
    )
    entropies, trusted = (
        lookup_join(df, medians, ["model"]).selectExpr(
            "*", "floor(log2(n_scored)) AS length_class"
        )
        for df in (entropies, trusted)
    )
    scales = materialize(
        _estimate_scales(
            trusted,
            entropies.select("model", "length_class").distinct(),
            bands.min_texts,
        )
    )
    spread_expr = f"greatest(scale / sqrt(n_scored), {sql.double(bands.min_spread)})"
    return lookup_join(entropies, scales, ["model", "length_class"]).selectExpr(
        "doc_id",
        "entropy",
        f"centre - {sql.double(bands.below)} * {spread_expr} AS lowest",
        f"centre + {sql.double(bands.above)} * {spread_expr} AS highest",
    )


def evaluate_quality(
    docs: DataFrame,
    language: str = "lang",
    order: int = 5,
    bands: PerplexityBands = PerplexityBands(),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return ``compute_text_counts`` output plus ``kept``, ``perplexity``, ``min_perplexity`` and ``max_perplexity``.

    Modified Kneser-Ney character n-gram models are trained per value of the SQL expression ``language`` (including
    NULL) on all trusted documents: those that pass the count checks and have a low symbol-to-word ratio. A model is
    biased towards its training data, so texts are hashed into two folds and each is scored by the other fold's model.
    A document is kept if it passes the count checks and its per-character perplexity is within the band (inclusive).
    Boilerplate falls below the band; gibberish and symbol-heavy spam fall above it.

    NULL or empty texts have no perplexity and are not kept. If a language has too few documents to fit a model and a
    band, only the count checks apply. Ids are handled as in ``ensure_unique_doc_ids``. Each text is processed in full
    and needs about 50 bytes of task memory per character.
    """
    docs = ensure_unique_doc_ids(
        docs.selectExpr(
            DOC_ID_EXPR,
            "text",
            f"coalesce(string({language}), '{UNDETERMINED}') AS language",
        )
    )
    counts = materialize(compute_text_counts(docs))
    untrusted_ids = IdSet(
        counts.filter(
            f"base_failed OR n_symbols > {MAX_TRUSTED_SYMBOLS_PER_WORD} * n_words"
        )
    )

    def with_model_key(fold_offset: int) -> DataFrame:
        return docs.selectExpr(
            "doc_id",
            f"concat(language, '/', (crc32(text) + {fold_offset}) % 2) AS model",
            TEXT,
        ).dropna()

    models = LanguageModels(
        untrusted_ids.outside(with_model_key(0)), order, True, sharding
    )
    entropies = materialize(models.own_entropies(with_model_key(1)))
    return counts.join(
        _add_entropy_bounds(entropies, untrusted_ids.outside(entropies), bands),
        "doc_id",
        "left",
    ).selectExpr(
        *counts.columns,
        "NOT base_failed AND (entropy BETWEEN lowest AND highest) IS NOT FALSE AS kept",
        "pow(2, entropy) AS perplexity",
        "pow(2, if(lowest < 0, 0, lowest)) AS min_perplexity",
        f"pow(2, if(highest > {_MAX_BITS}, {_MAX_BITS}, highest)) AS max_perplexity",
    )
