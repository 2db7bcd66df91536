"""Five-stage pipeline from raw documents to training sequences. Each stage writes a Parquet table.

A stage is a function of ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns, regardless
of their names. Every stage returns an empty table for empty input and loads each text in full, using up to 50 bytes
of task memory per character. All stages except ``pii`` deduplicate rows by id and text, and assign an unused id to
any text that lacks a unique one (``corpus.ensure_unique_doc_ids``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from streetflux.functions import sql
from streetflux.llm.jobs import pack_for_training, get_pseudonym_key
from streetflux.llm.language import drop_unidentified
from streetflux.llm.near_duplicates import drop_near_duplicates
from streetflux.llm.pseudonyms import pseudonymise
from streetflux.llm.repeats import remove_repeats
from streetflux.sources.output import OutputDirectory
from streetflux.sources.tables import read_table


def _apply_text_transform(docs: DataFrame, transform) -> DataFrame:
    """Apply ``transform`` to the text of ``docs`` and recompute ``n_chars``. Other columns are unchanged."""
    df = transform(
        docs.select(
            "doc_id",
            "text",
            struct(*map(sql.quoted, docs.drop("text").columns)).alias("row"),
        )
    )
    updated_columns = {"text": df.text, "n_chars": length(df.text).cast("long")}
    return df.select(
        *(updated_columns.get(name, df.row[name]).alias(name) for name in docs.columns)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in ``docs`` or contain no letters.

    NULL and empty texts are dropped. A NULL ``lang`` only means unlabelled; if there are no labels, every text
    containing a letter is kept. Ties between languages are broken alphabetically.
    """
    return drop_unidentified(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    NULL and empty texts are duplicates of each other. The similarity threshold is inclusive.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, keeping the first occurrence. Documents are kept even if left empty.

    Occurrences are ordered by id, then by position in the text. A NULL text stays NULL.
    """
    return _apply_text_transform(docs, remove_repeats)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. All rows are kept, including duplicates, and a NULL text stays NULL."""
    return _apply_text_transform(
        docs, lambda df: pseudonymise(df, get_pseudonym_key(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position in a sequence.

    A NULL or empty text yields only the end token. Chunks of equal length are ordered by id. Other columns are ignored.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeats),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing to ``output_dir`` (default: the shared output directory)."""
    output = OutputDirectory(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs
