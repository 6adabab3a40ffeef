"""Rule-based quality filtering using text metrics and a trusted-to-raw likelihood ratio.

The likelihood ratio follows Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023). Texts are tokenized into runs of word characters and runs of punctuation.
Unigrams and bigrams are hashed into buckets, and separate multinomials are fitted on all trusted
and all raw documents. Instead of resampling, one fixed threshold is applied to every document.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from earshot.llm.arrays import (
    HASH_MULTIPLIER,
    to_byte_strings,
    factorize_keys,
    to_raw_bytes,
    find_run_starts,
    split_words,
)
from earshot.llm.tasks import sum_over_texts, with_text_columns
from earshot.operators.sieve import split_by_bloom_filter

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
_SPACES_AND_CONTINUATIONS = _SPACES + bytes(range(0x80, 0xC0))

_SPACE, _PUNCTUATION, _WORD = range(3)
_BYTE_CLASSES = np.full(256, _WORD, np.uint8)
_BYTE_CLASSES[list(_SPACES)] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, log_ratio double"
)


@dataclass(frozen=True)
class Thresholds:
    """Quality thresholds a document must meet. `min_log_ratio` is in nats per n-gram.

    Its default allows for high-quality text that is underrepresented in the trusted documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.5


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_broadcast_ids: int = 1_000_000
) -> DataFrame:
    """Return (doc_id, text) for all documents with `quality` 1 in `labels`.

    Uses a broadcast join for up to `max_broadcast_ids` ids. Above that, trusted texts are shuffled.
    """
    texts_df = docs.select("doc_id", "text")
    trusted_ids_df = labels.filter("quality = 1").select("doc_id")
    if trusted_ids_df.count() <= max_broadcast_ids:
        return texts_df.join(broadcast(trusted_ids_df), "doc_id", "left_semi")
    candidates_df, _ = split_by_bloom_filter(texts_df, trusted_ids_df, "doc_id")
    return candidates_df.join(trusted_ids_df, "doc_id", "left_semi")


def fit_log_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    bucket_bits: int = 16,
    smoothing: float = 4.0,
) -> np.ndarray:
    """Compute log(p_trusted / p_raw) for each of the 2 ** `bucket_bits` buckets, using all rows.

    `smoothing` is added to trusted counts and a proportional amount to raw counts, so sparse
    buckets stay near 0. If either input has no text, all log ratios are 0.
    """
    n_buckets = 1 << bucket_bits

    def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            hash_ngrams(batch["text"], bucket_bits)[1], minlength=n_buckets
        )

    trusted_counts = sum_over_texts(trusted_df.select("text"), count_ngrams, n_buckets)
    raw_counts = sum_over_texts(raw_df.select("text"), count_ngrams, n_buckets)
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(n_buckets)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing))


def apply_quality_rules(
    docs: DataFrame, log_ratios: np.ndarray, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each text. Words are split on ASCII whitespace.

    - `n_words` and `word_chars`: the number of words and their total length in code points;
    - `n_symbols`: characters in `#*$%&|<>`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in a trigram that occurs more than once in the text;
    - `log_ratio`: the mean of `log_ratios` over the text's n-grams;
    - `base_failed`: too few words, or too many repeated words;
    - `kept`: not `base_failed`, and `log_ratio` is at least the threshold.

    A text with no words has 0 for every metric and therefore fails.
    """
    bucket_bits = len(log_ratios).bit_length() - 1

    def compute_metrics(texts: pa.Array) -> list:
        doc_indices, word_ids, vocabulary = split_words(texts)
        is_repeated = _flag_repeated_trigram_words(
            doc_indices, word_ids, len(vocabulary)
        )
        ngram_doc_indices, buckets = hash_ngrams(texts, bucket_bits)
        ngram_counts = np.bincount(ngram_doc_indices, minlength=len(texts))
        byte_strings = to_byte_strings(texts)
        return [
            np.bincount(doc_indices, minlength=len(texts)),
            [
                len(text.translate(None, _SPACES_AND_CONTINUATIONS))
                for text in byte_strings
            ],
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in byte_strings],
            [_count_duplicate_lines(text) for text in byte_strings],
            np.bincount(doc_indices[is_repeated], minlength=len(texts)),
            np.bincount(ngram_doc_indices, log_ratios[buckets], len(texts))
            / np.maximum(ngram_counts, 1),
        ]

    n_words = col("n_words")
    too_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    return with_text_columns(
        docs.drop("base_failed", "kept"), compute_metrics, _METRICS_SCHEMA
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= thresholds.min_log_ratio),
        }
    )


def hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash bucket of every unigram and bigram."""
    data, offsets = to_raw_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[find_run_starts(byte_classes)] = is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1])

    # Polynomial hash of each run: sum its bytes weighted by powers of an odd multiplier.
    lengths = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(lengths.max(initial=0), HASH_MULTIPLIER))
    positions_in_run = np.arange(len(data)) - np.repeat(starts, lengths)
    is_token = byte_classes[starts] != _SPACE
    token_hashes = np.add.reduceat(powers.take(positions_in_run) * data, starts)[
        is_token
    ]
    token_hashes = (token_hashes ^ token_hashes >> 32) * HASH_MULTIPLIER

    token_counts = np.diff(np.searchsorted(starts[is_token], offsets))
    doc_indices = np.repeat(np.arange(len(texts)), token_counts)
    is_same_doc = doc_indices[:-1] == doc_indices[1:]
    bigram_hashes = (((token_hashes[:-1] >> 7) + token_hashes[1:]) * HASH_MULTIPLIER)[
        is_same_doc
    ]
    buckets = np.concatenate([token_hashes, bigram_hashes]) >> (64 - bucket_bits)
    return np.concatenate([doc_indices, doc_indices[1:][is_same_doc]]), buckets.view(
        np.int64
    )


def _flag_repeated_trigram_words(
    doc_indices: np.ndarray, word_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Flag words in trigrams that repeat within their document. Matching is exact, not hashed."""
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    bigram_keys = (
        doc_indices[starts] * vocab_size + word_ids[starts]
    ) * vocab_size + word_ids[starts + 1]
    trigram_ids, _ = factorize_keys(
        factorize_keys(bigram_keys)[0] * vocab_size + word_ids[starts + 2]
    )
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return is_repeated


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
