"""Corpus pipeline stages, each a function of (spark, docs, data_dir).

Every stage except the last filters `docs` and preserves all input columns, regardless of their
names. Each stage fits its models on its own input rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from earshot.llm.corpus import read_labels
from earshot.llm.exact_dedup import drop_exact_duplicates
from earshot.llm.language_id import UNDETERMINED, fit_prototypes, identify_language
from earshot.llm.packing import tokenize_into_pieces, pack_pieces
from earshot.llm.quality_rules import (
    apply_quality_rules,
    fit_log_ratios,
    select_trusted_documents,
)
from earshot.llm.simhash import drop_near_duplicates
from earshot.llm.tokenizing import Vocabulary

SEQUENCE_TOKENS = 1024


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Documents labelled good in `data_dir` form the trusted reference set. If there are none, only
    the length and repetition rules apply. Duplicate rows are either all kept or all dropped.
    """
    log_ratios = fit_log_ratios(
        select_trusted_documents(docs, read_labels(spark, data_dir)), docs
    )
    return _unnest_other_columns(
        apply_quality_rules(_nest_other_columns(docs), log_ratios).filter("kept")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str, min_score: float = 0.15
) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages in the `lang` column.

    A row's own `lang` may be null or wrong. If no row has one, all texts with a letter are kept.
    """
    prototypes = fit_prototypes(docs)
    if not prototypes.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return _unnest_other_columns(
        identify_language(_nest_other_columns(docs), prototypes).filter(is_known)
    )


def keep_one_exact_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id, even among identical rows."""
    return drop_exact_duplicates(docs, keep="largest")


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster, linked by Hamming distance <= 3."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document piece, with its `token_ids` and position in a packed sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each text, append end token id 2, and split it into pieces that fit a sequence."""
    vocabulary = Vocabulary(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2
    )
    return tokenize_into_pieces(docs, vocabulary, SEQUENCE_TOKENS)


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Nest the columns other than `text` in a struct so output columns cannot overwrite them."""
    return docs.select(struct("*").withField("text", lit("")).alias("row"), "text")


def _unnest_other_columns(df: DataFrame) -> DataFrame:
    return df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
