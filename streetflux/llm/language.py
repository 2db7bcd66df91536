"""Language identification using interpolated Kneser-Ney character models, with calibrated rejection."""

import logging
import math

from pyspark.sql import DataFrame

from streetflux.functions import sql
from streetflux.llm.corpus import (
    DOC_ID_EXPR,
    TEXT,
    IdSet,
    ensure_unique_doc_ids,
    materialize,
)
from streetflux.llm.hash_arrays import ShardingConfig
from streetflux.llm.kneser_ney import LanguageModels
from streetflux.operators.frames import aggregate, lookup_join

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Lower bounds, in bits per character, on the entropy gap between in-language and out-of-language text and on their
# standard deviation. They only apply when the labelled data is insufficient: a single language, or very few documents.
_MIN_GAP = 2.0
_MIN_SPREAD = 0.25
_HAS_LETTER = r"text RLIKE r'\p{L}'"


def _normalise_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop texts with no letters, lowercase the rest, and collapse runs of digits, symbols and whitespace to spaces."""
    text_expr = r"lower(regexp_replace(concat(' ', text, ' '), r'[^\p{L}\p{M} ][^\p{L}\p{M}]*| [^\p{L}\p{M}]+', ' '))"
    docs_with_letters = docs.selectExpr("doc_id", TEXT, *extra_cols).filter(_HAS_LETTER)
    return docs_with_letters.selectExpr("* EXCEPT (text)", f"{text_expr} AS text")


def _fit_calibration(entropies: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a linear function per language that maps entropy to the log odds that a text is in that language.

    This is the one-vs-rest linear discriminant over the labelled texts. Texts in the other labelled languages serve
    as a proxy for languages that have no model.
    """
    in_lang = "if(model = label, entropy, NULL)"
    out_of_lang = "if(model <> label, entropy, NULL)"
    moments = aggregate(
        entropies.join(labels, "doc_id"),
        ["model"],
        native=f"avg({in_lang})",
        gap=f"greatest(avg({out_of_lang}) - avg({in_lang}), {_MIN_GAP}D)",
        variance=f"greatest((var_pop({in_lang}) + coalesce(var_pop({out_of_lang}), 0)) / 2, {_MIN_SPREAD**2}D)",
    )
    return moments.selectExpr(
        "model", "native + gap / 2 AS midpoint", "gap / variance AS slope"
    )


def identify_languages(
    docs: DataFrame,
    label: str = "lang",
    order: int = 3,
    unknown_lang_prior: float = 0.01,
    min_score: float = 0.5,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, rejected, entropy)`` for each document, predicted from its text alone.

    The models and calibration are trained on all documents for which the SQL expression ``label`` is not NULL.
    ``lang_pred`` is the language with the lowest ``entropy`` in bits per character, with ties broken by name.
    ``score`` is the probability that the text is in that language, where ``unknown_lang_prior`` is the assumed fraction
    of texts in languages not seen in training. A document is ``rejected`` if its score is below ``min_score``.

    Texts that are NULL or have no letters are rejected as ``und`` with score 0. If there are no labels, the remaining
    texts are also ``und`` with score 0 but are not rejected, and a warning is logged. Ids are handled by
    ``ensure_unique_doc_ids``. Each text is loaded in full, using about 50 bytes of task memory per character.
    """
    docs = ensure_unique_doc_ids(
        docs.selectExpr(DOC_ID_EXPR, "text", f"string({label}) AS label")
    )
    labelled = docs.filter("label IS NOT NULL")
    models = LanguageModels(
        _normalise_texts(labelled, "label AS model"), order, False, sharding
    )
    if not models.names:
        log.warning(
            "no text has a language label, so only texts without a letter are rejected"
        )
        fallback_cols = {
            "lang_pred": sql.text(UNDETERMINED),
            "score": "0D",
            "rejected": f"({_HAS_LETTER}) IS NOT TRUE",
        }
        return docs.selectExpr(
            "doc_id", *sql.aliased(fallback_cols), "double(NULL) AS entropy"
        )
    entropies = materialize(models.all_entropies(_normalise_texts(docs)))

    best_models = aggregate(
        entropies, ["doc_id"], best="min(struct(entropy, model))"
    ).select("doc_id", "best.*")
    calibrated = lookup_join(
        best_models,
        _fit_calibration(entropies, labelled.select("doc_id", "label")),
        ["model"],
    )
    log_odds = f"slope * (midpoint - entropy) + {sql.double(math.log(1 / unknown_lang_prior - 1))}"
    score = f"coalesce(1 / (1 + exp(-({log_odds}))), 0D)"
    return (
        docs.select("doc_id")
        .join(calibrated, "doc_id", "left")
        .selectExpr(
            "doc_id",
            f"coalesce(model, '{UNDETERMINED}') AS lang_pred",
            f"{score} AS score",
            f"{score} < {sql.double(min_score)} AS rejected",
            "entropy",
        )
    )


def drop_unidentified(docs: DataFrame, **options) -> DataFrame:
    """Drop the documents rejected by ``identify_languages``, leaving all columns unchanged."""
    docs = ensure_unique_doc_ids(docs)
    return IdSet(
        materialize(identify_languages(docs, **options).filter("rejected"))
    ).outside(docs)
