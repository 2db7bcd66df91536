"""Character n-gram language models with Kneser-Ney smoothing (Chen and Goodman 1998), trained in Spark.

For a context ``h``, where ``h'`` is that context without its first character,

    P(c | h) = (kept(hc) + reserved(h) * P(c | h')) / total(h)

where ``kept`` is the discounted count and ``reserved`` is the total discount mass for context ``h``. An unseen context
backs off to ``P(c | h')``. The highest order uses raw counts, and lower orders use continuation counts (the number of
distinct characters preceding an n-gram). The base distribution is uniform over all code points. Digits are normalised
to 0, since numbers and ids would fill a model with n-grams that carry no information about the language.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.llm.arrays import lengths_to_offsets, distinct, mix64
from streetflux.llm.corpus import map_large_rows, split_batches, materialize
from streetflux.llm.hash_arrays import ArrayReader, HashArrays, ShardingConfig
from streetflux.llm.words import FIRST_BASE, code_points
from streetflux.operators.frames import aggregate, lookup_join

_START = "\x02"
_UNIFORM_PROBABILITY = 1 / (sys.maxunicode + 1)
_VALUES = ("kept", "reserved", "total")
_ENTROPY_SCHEMA = "doc_id BIGINT, model STRING, n_scored BIGINT, entropy DOUBLE"


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of code points."""
    keys = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        keys *= FIRST_BASE
        keys += column
    return mix64(keys).view(np.int64)


class _NGrams:
    """The distinct n-grams in a batch of non-empty texts, with the index of the n-gram ending at each character."""

    def __init__(self, texts: Sequence[str], order: int):
        # The padding character must not occur in a text, and NumPy strings treat NUL as a terminator.
        cleaned = (
            text.replace(_START, "\ufffd").replace("\0", "\ufffd") for text in texts
        )
        points = code_points("".join(_START * (order - 1) + text for text in cleaned))
        windows = sliding_window_view(
            np.where(points - ord("0") < 10, ord("0"), points), order
        )
        valid_idx = np.flatnonzero(windows[:, -1] != ord(_START))
        first_idx, self.numbers = distinct(_hash_ngrams(windows)[valid_idx])
        self.matrix = windows[valid_idx[first_idx]]
        self.lengths = np.array([len(text) for text in texts])

    @property
    def strings(self) -> pa.Array:
        """The distinct n-grams as strings."""
        return pa.array(
            np.ascontiguousarray(self.matrix).view(f"<U{self.matrix.shape[1]}").ravel(),
            pa.string(),
        )

    @cached_property
    def _lookups(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The hash keys, context hash keys and suffix indices of the distinct n-grams, for each order from 1 up."""
        lookups, ngrams = [], self.matrix
        while ngrams.shape[1]:
            first_idx, suffix_idx = distinct(_hash_ngrams(ngrams[:, 1:]))
            lookups.append(
                (_hash_ngrams(ngrams), _hash_ngrams(ngrams[:, :-1]), suffix_idx)
            )
            ngrams = ngrams[first_idx, 1:]
        return lookups[::-1]

    def entropies(self, reader: ArrayReader, model: str) -> np.ndarray:
        """Return each text's entropy in bits per character, looking up all orders in one pass over the model shards."""
        keys = [hashes for *key_arrays, _ in self._lookups for hashes in key_arrays]
        values = iter(
            np.split(
                reader.look_up(model, np.concatenate(keys)),
                np.cumsum(list(map(len, keys))),
            )
        )
        probs = np.array([_UNIFORM_PROBABILITY])
        for *_, suffix_idx in self._lookups:
            (discounted, _, _), (_, backoff_mass, total), probs = (
                next(values).T,
                next(values).T,
                probs[suffix_idx],
            )
            np.divide(
                discounted + backoff_mass * probs, total, out=probs, where=total > 0
            )
        return (
            np.add.reduceat(
                -np.log2(probs)[self.numbers], lengths_to_offsets(self.lengths)[:-1]
            )
            / self.lengths
        )


def _batch_by_model(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[tuple[str, pa.RecordBatch, _NGrams]]:
    """Split rows with non-empty text into small per-model batches, yielding ``(model, batch, ngrams)``."""
    for batch in batches:
        for model in pc.unique(batch["model"]):
            model_rows = batch.filter(
                pc.and_(
                    pc.equal(batch["model"], model), pc.not_equal(batch["text"], "")
                )
            )
            for sub_batch in split_batches([model_rows]):
                yield model.as_py(), sub_batch, _NGrams(
                    sub_batch["text"].to_pylist(), order
                )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return ``(model, gram, count)`` for n-grams of all orders."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model, _, ngrams in _batch_by_model(batches, order):
            counts = np.bincount(ngrams.numbers)
            yield pa.record_batch(
                {
                    "model": pa.repeat(model, len(counts)),
                    "gram": ngrams.strings,
                    "count": counts,
                }
            )

    partial = map_large_rows(
        texts.select("model", "text"),
        count_partition,
        "model STRING, gram STRING, count BIGINT",
    )
    raw_counts = materialize(aggregate(partial, ["model", "gram"], count="sum(count)"))
    suffixes = sql.array(f"right(gram, {length})" for length in range(2, order + 1))
    ngram_types = raw_counts.selectExpr(
        "model", f"explode({suffixes}) AS longer"
    ).distinct()
    return raw_counts.unionByName(
        aggregate(ngram_types, ["model", "substr(longer, 2) AS gram"], count="count(*)")
    )


def _discount(count: int) -> str:
    """Build the SQL discount for n-grams seen ``count`` times, falling back to ``count / 2`` if data is too sparse."""
    estimate = f"{count} - {count + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{count + 1}, n{count})"
    return f"if({estimate} > 0 AND {estimate} < {count}, {estimate}, {count} / 2)"


def _add_ngram_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.utf8_length(batch["gram"]).to_numpy()
        for length in np.unique(lengths):
            sub_batch = batch.filter(lengths == length)
            ngrams = code_points("".join(sub_batch["gram"].to_pylist())).reshape(
                len(sub_batch), length
            )
            yield sub_batch.drop_columns("gram").append_column(
                "key", pa.array(_hash_ngrams(ngrams))
            )


class LanguageModels:
    """One language model per ``model`` value, trained on the full text of ``(model, text)`` rows (both non-NULL).

    ``modified`` enables modified Kneser-Ney, which uses three discounts per order instead of one (for counts of 1, 2
    and 3+). Models are not pruned. Regardless of size, they are stored as shards of sorted hash arrays, at 20 bytes
    per n-gram and context, which the scoring tasks read directly. ``names`` lists the models.
    """

    def __init__(
        self,
        texts: DataFrame,
        order: int,
        modified: bool,
        sharding: ShardingConfig = ShardingConfig(),
    ):
        if order < 2:
            raise ValueError("Kneser-Ney smoothing needs an order of at least 2")
        counts = _count_ngrams(texts, order).selectExpr("*", "length(gram) AS length")
        count_freqs = aggregate(
            counts,
            ["model", "length"],
            **{f"n{k}": f"count_if(count = {k})" for k in "1234"},
        )
        discounts = sql.array(
            _discount(count if modified else 1) for count in (1, 2, 3)
        )
        joined = lookup_join(
            counts,
            count_freqs.selectExpr("model", "length", f"{discounts} AS steps"),
            ["model", "length"],
        )
        stacked = joined.selectExpr(
            "*", "steps[int(least(count, 3)) - 1] AS discount"
        ).selectExpr(
            "model",
            """stack(2, gram, count - discount, 0D, 0L, left(gram, length - 1), 0D, discount, count)
            AS (gram, kept, reserved, total)""",
        )
        self.order = order
        stats = materialize(
            aggregate(
                stacked,
                ["model", "gram"],
                **{name: f"float(sum({name}))" for name in _VALUES},
            )
        )
        entries = stats.mapInArrow(
            _add_ngram_keys,
            "model STRING, kept FLOAT, reserved FLOAT, total FLOAT, key BIGINT",
        )
        sizes = dict(stats.groupBy("model").count().collect())
        self.names = sorted(sizes)
        self._arrays = HashArrays.write(
            entries.withColumnRenamed("model", "name"), sizes, sharding
        )

    def own_entropies(self, texts: DataFrame) -> DataFrame:
        """Return ``(doc_id, model, n_scored, entropy)``, scoring each text in bits per character under its row's model.

        Document ids must be unique. Empty texts and texts whose model was never trained produce no rows.
        """
        return self._entropies(
            texts.select("doc_id", "model", "text"), every_model=False
        )

    def all_entropies(self, texts: DataFrame) -> DataFrame:
        """Like ``own_entropies``, but score each text under every model, returning one row per pair."""
        return self._entropies(
            texts.selectExpr("doc_id", "'' AS model", "text"), every_model=True
        )

    def _entropies(self, texts: DataFrame, every_model: bool) -> DataFrame:
        arrays, order = self._arrays, self.order

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reader = ArrayReader(arrays)
            for batch_model, batch, ngrams in _batch_by_model(batches, order):
                for model in (
                    arrays.shards
                    if every_model
                    else arrays.shards.keys() & {batch_model}
                ):
                    cols = {
                        "doc_id": batch["doc_id"],
                        "model": pa.repeat(model, len(batch)),
                        "n_scored": ngrams.lengths,
                    }
                    yield pa.record_batch(
                        {**cols, "entropy": ngrams.entropies(reader, model)}
                    )

        return map_large_rows(texts, score_partition, _ENTROPY_SCHEMA)
