"""Jobs that run each operator with its production settings on its full input table in ``data_dir``."""

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from streetflux.llm.bpe import BytePairCodec
from streetflux.llm.conversations import ConversationRepair
from streetflux.llm.language import identify_languages
from streetflux.llm.licenses import scan_licenses
from streetflux.llm.main_text import extract_main_text
from streetflux.llm.near_duplicates import find_duplicate_classes
from streetflux.llm.neighbours import nearest_neighbours
from streetflux.llm.packing import pack_documents
from streetflux.llm.pseudonyms import pseudonymise
from streetflux.llm.quality import evaluate_quality
from streetflux.llm.records import write_token_records
from streetflux.llm.repeats import remove_repeats
from streetflux.llm.spelling import group_variants, extract_words
from streetflux.llm.vocabularies import read_vocabulary
from streetflux.sources.output import OutputDirectory
from streetflux.sources.tables import read_table

log = logging.getLogger(__name__)

BYTE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
END_OF_RECORD = 0
SEQUENCE_TOKENS = 4096
NEIGHBOURS = 5
IS_QUERY = "vec_id % 50 = 0"
IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"

# Spark redacts the value of any config key containing "secret" when it displays its configuration.
KEY_SETTING = "spark.streetflux.pseudonyms.secret"
KEY_VARIABLE = "STREETFLUX_PSEUDONYM_KEY"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the Spark config ``KEY_SETTING``, falling back to the environment variable ``KEY_VARIABLE``.

    There is no default key. If neither is set, a random key is generated for the session, so its pseudonyms do not
    match those of any other run and cannot be reversed after the session ends.
    """
    if not (key := spark.conf.get(KEY_SETTING, None) or os.environ.get(KEY_VARIABLE)):
        log.warning(
            "%s is not set, so pseudonyms are made with a random key that ends with this session",
            KEY_SETTING,
        )
        spark.conf.set(KEY_SETTING, key := secrets.token_hex(32))
    return key


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return the document chunks with their token ids."""
    return pack_documents(
        docs,
        read_vocabulary(PACKING_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus, and return each document with its removed spans."""
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its perplexity, and whether it passes the quality filter."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec(read_vocabulary(BYTE_VOCABULARY, tokenizer_dir))
    return codec.round_trip(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(ids, ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's mentions of the four base licences, all its licence labels, and its top match score."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "*", "filter(matches, match -> match.base) AS mentions"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(array_sort(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each row whose id is divisible by 50."""
    return nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), NEIGHBOURS, IS_QUERY
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data (PII) in each document with pseudonyms."""
    return pseudonymise(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_pseudonym_key(spark),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as held out."""
    preds = identify_languages(
        read_table(spark, data_dir, "documents"), label=f"if({IS_HELD_OUT}, NULL, lang)"
    )
    return preds.selectExpr("doc_id", f"{IS_HELD_OUT} AS held_out", "* EXCEPT (doc_id)")


def token_record_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as indexed binary records, then read back each record's offset and checksum.

    Records are written to ``token_records`` in the output directory, which must not already contain any records.
    """
    docs = read_table(spark, data_dir, "documents")
    vocabulary = read_vocabulary(BYTE_VOCABULARY, tokenizer_dir)
    records = write_token_records(
        docs,
        OutputDirectory(spark, output_dir).path("token_records"),
        vocabulary,
        END_OF_RECORD,
    )
    return records.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long, recurring word in the documents to its much more frequent canonical spelling."""
    return group_variants(extract_words(read_table(spark, data_dir, "documents")))


def conversation_repairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the structurally repaired conversations, and return a report of each one's errors and edits."""
    repair = ConversationRepair(read_table(spark, data_dir, "conversations"))
    OutputDirectory(spark, output_dir).write(
        "repaired_conversations", repair.repaired()
    )
    return repair.report()
