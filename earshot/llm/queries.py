"""Predefined queries that run the operators on a directory's `documents` and `labels` tables.

Each query takes (spark, data_dir) and processes the whole table. Token ids are reported as
checksums. The classifiers exclude one fold of the documents from training and flag it as
`held_out`, so accuracy can be measured from the result.

The SQL constants are equivalent reference queries in DuckDB's dialect and are not meant to scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, lpad, sha2

from earshot.llm import byte_bpe
from earshot.llm.corpus import in_fold, read_documents, read_labels
from earshot.llm.digests import ids_crc32
from earshot.llm.exact_dedup import mark_exact_duplicates
from earshot.llm.language_id import fit_prototypes, identify_language
from earshot.llm.licenses import scan_licenses
from earshot.llm.packing import pack_pieces
from earshot.llm.quality_classifier import fit_quality_network, score_quality
from earshot.llm.quality_rules import (
    apply_quality_rules,
    fit_log_ratios,
    select_trusted_documents,
)
from earshot.llm.simhash import find_near_duplicate_groups
from earshot.llm.stages import (
    SEQUENCE_TOKENS,
    resolve_tokenizer_path,
    build_training_pieces,
)
from earshot.llm.token_store import TokenStore
from earshot.llm.tokenizing import Vocabulary
from earshot.llm.toxicity import fit_toxicity, score_toxicity
from earshot.storage.scratch import resolve_output_location

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of 1,024 tokens and return the position of each piece."""
    pieces = build_training_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store and return each stored document's span and checksum."""
    vocabulary = Vocabulary(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    store = TokenStore(spark, resolve_output_location(spark, output))
    store.write(read_documents(spark, data_dir), vocabulary)
    checksum = ids_crc32("token_ids").alias("ids_crc32")
    return store.read().select("doc_id", "start", "n_tokens", checksum)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exact duplicates, marking the document with the largest id in each group as kept."""
    marked_df = mark_exact_duplicates(read_documents(spark, data_dir), keep="largest")
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each text with the multilingual byte-level vocabulary, then decode the token ids."""
    ranks = byte_bpe.read_ranks(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return byte_bpe.round_trip(read_documents(spark, data_dir), ranks).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences named or quoted in each document, with their positions."""
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    return scanned_df.select("doc_id", "license", "dice", "licenses", "matches")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using those labelled high quality as reference."""
    docs = read_documents(spark, data_dir)
    log_ratios = fit_log_ratios(
        select_trusted_documents(docs, read_labels(spark, data_dir)), docs
    )
    return apply_quality_rules(docs, log_ratios).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network fitted on three of four folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    network = fit_quality_network(docs, read_labels(spark, data_dir).filter(~held_out))
    return _select_predictions(score_quality(docs, network), held_out, threshold=0.7)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with prototypes fitted on two of three folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions_df = identify_language(docs, fit_prototypes(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier fitted on four of five folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_labels(spark, data_dir).filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, threshold=0.5)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
