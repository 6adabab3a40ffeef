"""Linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (ACL 2012). Each feature is a binary n-gram
indicator scaled by the n-gram's log-count ratio between toxic and non-toxic texts. Logistic
regression on these features regularises n-grams with strong naive Bayes evidence less heavily.

Words are lower-cased, stripped of leading and trailing punctuation, and padded with spaces.
N-grams never cross word boundaries, and each whole word also counts as an n-gram. N-grams are
identified by 64-bit hashes. Counting and fitting both run on the cluster.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, from_json, lit, log, struct, to_json, when
from pyspark.sql.types import StructType

from earshot.llm.arrays import (
    HASH_MULTIPLIER,
    count_distinct,
    factorize_keys,
    expand_ranges,
    to_padded_code_points,
    find_run_starts,
    split_words,
)
from earshot.llm.corpus import sample_labelled_documents, sanitized_text
from earshot.llm.tasks import slice_batches, with_text_columns
from earshot.storage.scratch import materialize

NGRAM_SIZES = (3, 4, 5, 6)


@dataclass(frozen=True)
class TrainingConfig:
    """Training uses at most `max_rows` untruncated labelled documents and `max_features` n-grams.

    An n-gram qualifies if the G statistic of its per-class counts is at least `min_evidence`.
    """

    max_rows: int = 20_000
    max_features: int = 50_000
    min_evidence: float = 12.0
    smoothing: float = 1.0
    penalty: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram hashes, their weights (coefficient times log-count ratio), and the intercept."""

    ngrams: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        text_idx, feature_idx, _ = extract_distinct_ngrams(texts, self.ngrams)
        log_odds = self.intercept + np.bincount(
            text_idx, self.weights[feature_idx], len(texts)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a classifier for the binary column `label_col` of `labels` on deduplicated texts.

    If a class is missing or no n-gram qualifies, the model predicts the smoothed positive rate.
    """
    sample = sample_labelled_documents(docs, labels, label_col, config.max_rows)
    sample = materialize(
        sample.select(sanitized_text().alias("text"), "label").distinct(), "labelled"
    )
    class_counts = dict(sample.groupBy("label").count().collect())
    n_toxic = class_counts.get(1, 0)
    n_clean = class_counts.get(0, 0)
    prior = ToxicityModel(
        np.zeros(0, np.int64), np.zeros(0), np.log((n_toxic + 1) / (n_clean + 1))
    )
    if not n_toxic or not n_clean:
        return prior
    ngrams, ratios = _compute_log_count_ratios(
        sample, n_toxic / (n_toxic + n_clean), config
    )
    if not len(ngrams):
        return prior

    # Standardising the features would undo the log-count ratio scaling.
    regression = LogisticRegression(
        regParam=config.penalty / (n_toxic + n_clean),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = regression.fit(
        materialize(_build_scaled_features(sample, ngrams, ratios), "features")
    )
    return ToxicityModel(ngrams, model.coefficients.toArray() * ratios, model.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability of label 1. Texts without words use only the intercept."""
    return with_text_columns(
        docs, lambda texts: [model.probabilities(texts)], "score double"
    )


def extract_distinct_ngrams(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text, n-gram) pairs as two index arrays, plus the n-gram hashes.

    If `vocabulary` is given, other n-grams are ignored. Each distinct word is processed only once.
    """
    text_idx, word_idx, raw_words = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(raw_words), string.punctuation
    ).dictionary_encode()
    word_idx = normalized.indices.to_numpy()[word_idx]
    ngram_word_idx, hashes = _hash_word_ngrams(normalized.dictionary)
    if vocabulary is None:
        feature_idx, vocabulary = factorize_keys(hashes)
    else:
        feature_idx = pc.index_in(hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        ngram_word_idx = ngram_word_idx[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]

    feature_idx = feature_idx[np.argsort(ngram_word_idx, kind="stable")]
    counts = np.bincount(ngram_word_idx, minlength=len(normalized.dictionary))
    text_word_pairs, _ = count_distinct(
        (text_idx << 32 | word_idx)[counts[word_idx] > 0]
    )
    text_idx = text_word_pairs >> 32
    word_idx = text_word_pairs & 0xFFFFFFFF
    pair_idx, positions = expand_ranges(
        (np.cumsum(counts) - counts)[word_idx], counts[word_idx]
    )
    text_ngram_pairs, _ = count_distinct(
        text_idx[pair_idx] << 32 | feature_idx[positions]
    )
    return text_ngram_pairs >> 32, text_ngram_pairs & 0xFFFFFFFF, vocabulary


def _hash_word_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and polynomial hash of every n-gram in `words`."""
    code_points, word_idx = to_padded_code_points(words)
    code_points = (code_points + np.uint64(1)) * HASH_MULTIPLIER
    code_points ^= code_points >> 29
    starts = find_run_starts(word_idx)
    offsets = np.arange(len(code_points)) - starts[word_idx]
    powers = np.cumprod(
        np.full(max(offsets.max(initial=0) + 1, *NGRAM_SIZES), HASH_MULTIPLIER)
    )

    ngram_word_idx = [word_idx[starts]]
    hashes = [np.add.reduceat(code_points * powers[offsets], starts)]
    rolling_hashes = code_points * powers[0]
    for size in range(2, max(NGRAM_SIZES) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] + code_points[size - 1 :] * powers[size - 1]
        )
        if size in NGRAM_SIZES:
            is_within_word = word_idx[: len(rolling_hashes)] == word_idx[size - 1 :]
            ngram_word_idx.append(word_idx[size - 1 :][is_within_word])
            hashes.append(rolling_hashes[is_within_word])
    return np.concatenate(ngram_word_idx), np.concatenate(hashes).view(np.int64)


def _compute_log_count_ratios(
    sample: DataFrame, toxic_rate: float, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top n-grams by G statistic and return their hashes and log-count ratios."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            text_idx, feature_idx, ngrams = extract_distinct_ngrams(batch["text"])
            labels = batch["label"].to_numpy()[text_idx]
            counts = np.bincount(2 * feature_idx + labels, minlength=2 * len(ngrams))
            yield pa.record_batch(
                [ngrams, counts[0::2], counts[1::2]], ["ngram", "clean", "toxic"]
            )

    def g_test_term(observed: Column, class_rate: float) -> Column:
        expected = (col("toxic") + col("clean")) * class_rate
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    toxic, clean = col("toxic"), col("clean")
    g_statistic = g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate)
    ratio = log(toxic / toxic_rate + config.smoothing) - log(
        clean / (1 - toxic_rate) + config.smoothing
    )
    top_ngrams = (
        sample.mapInArrow(count_ngrams, "ngram bigint, clean bigint, toxic bigint")
        .groupBy("ngram")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select("ngram", g_statistic.alias("evidence"), ratio.alias("ratio"))
        .filter(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "ngram")
        .limit(config.max_features)
        .toArrow()
    )
    return top_ngrams["ngram"].to_numpy(), top_ngrams["ratio"].to_numpy()


def _build_scaled_features(
    sample: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return (label, features), with each text's n-gram log-count ratios as a sparse vector."""

    def to_sparse_arrays(texts: pa.Array) -> list[pa.Array]:
        text_idx, feature_idx, _ = extract_distinct_ngrams(texts, ngrams)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, part)
            for part in (feature_idx, ratios[feature_idx])
        ]

    # Spark SQL has no sparse vector constructor, so round-trip the VectorUDT struct through JSON.
    vector_struct = struct(
        lit(0).alias("type"), lit(len(ngrams)).alias("size"), "indices", "values"
    )
    parsed = from_json(
        to_json(struct(vector_struct.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    df = with_text_columns(
        sample, to_sparse_arrays, "indices array<int>, values array<double>"
    )
    return df.select("label", parsed["features"].alias("features"))
