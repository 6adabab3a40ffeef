"""Language identification with hyperdimensional profiles.

Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter has a
fixed random vector of +1 and -1. A trigram's vector is the element-wise product (binding) of its
letter vectors, each rotated by its position. A text's profile is the sum (bundle) of its trigram
vectors, and a language's prototype is the sum of its text profiles. Texts are classified by the
prototype with the highest cosine similarity.

Each trigram is weighted by the rounded square root of its count in a text, so that a single
repeated word cannot dominate the profile.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from earshot.llm.arrays import count_distinct, to_padded_code_points, find_run_starts
from earshot.llm.tasks import sum_over_texts, with_text_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_SLICE_BYTES = 256 << 10
_TRIGRAMS_PER_STEP = 128


@dataclass(frozen=True)
class Prototypes:
    """The fitted languages in ascending order, with one unit vector per language."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(
    docs: DataFrame, label_col: str = "lang", dimensions: int = 2048
) -> Prototypes:
    """Fit one prototype per non-null label, skipping labels whose texts contain no letters."""
    labelled_docs = docs.select("text", col(label_col).alias("language")).filter(
        "language IS NOT NULL"
    )
    language_rows = labelled_docs.select("language").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_col} has more than {MAX_LANGUAGES} different values."
        )
    languages = sorted(language for (language,) in language_rows)

    def sum_profiles_by_language(batch: pa.RecordBatch) -> np.ndarray:
        label_ids = pc.index_in(batch["language"], pa.array(languages)).to_numpy()
        return (
            build_trigram_profiles(batch["text"], label_ids, len(languages), dimensions)
            .astype(np.int64)
            .ravel()
        )

    sums = sum_over_texts(
        labelled_docs, sum_profiles_by_language, len(languages) * dimensions
    )
    sums = sums.reshape(len(languages), dimensions).astype(np.float64)
    fitted_idx = np.flatnonzero(sums.any(axis=1))
    vectors = sums[fitted_idx] / np.linalg.norm(sums[fitted_idx], axis=1, keepdims=True)
    return Prototypes([languages[i] for i in fitted_idx], vectors)


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add `lang_pred`, the nearest language, and `score`, its cosine similarity clipped to [0, 1].

    Ties go to the language that sorts first. The result is `und` with score 0 if the text has no
    letters or no languages were fitted.
    """
    labels = np.array([*prototypes.languages, UNDETERMINED], object)
    dimensions = prototypes.vectors.shape[1]

    def predict_batch(texts: pa.Array) -> list[np.ndarray]:
        best_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if prototypes.languages:
            profiles = build_trigram_profiles(
                texts, np.arange(len(texts)), len(texts), dimensions
            ).astype(float)
            norms = np.linalg.norm(profiles, axis=1)
            is_nonzero = norms > 0
            similarities = (
                profiles[is_nonzero] @ prototypes.vectors.T / norms[is_nonzero, None]
            )
            best_idx[is_nonzero], scores[is_nonzero] = similarities.argmax(
                axis=1
            ), similarities.max(axis=1)
        return [labels[best_idx], scores.clip(0, 1)]

    return with_text_columns(
        docs, predict_batch, "lang_pred string, score double", _SLICE_BYTES
    )


def letter_vector(letter: str, dimensions: int) -> np.ndarray:
    """Derive a +1/-1 vector from the letter's hash, so any script works without a lookup table."""
    digest = np.frombuffer(
        hashlib.shake_128(letter.encode()).digest(-(-dimensions // 8)), np.uint8
    )
    return np.unpackbits(digest, count=dimensions).view(np.int8) * 2 - 1


def build_trigram_profiles(
    texts: pa.Array, profile_idx: np.ndarray, num_profiles: int, dimensions: int
) -> np.ndarray:
    """Build `num_profiles` profiles, adding the trigrams of text `i` to profile `profile_idx[i]`."""
    alphabet, letter_ids, text_idx = _encode_letters(texts)
    radix = len(alphabet)
    trigrams = (letter_ids[:-2] * radix + letter_ids[1:-1]) * radix + letter_ids[2:]
    keys = (trigrams * len(texts) + text_idx[2:])[text_idx[:-2] == text_idx[2:]]
    keys, counts = count_distinct(keys)
    trigrams, text_idx = np.divmod(keys, len(texts))
    rows = profile_idx[text_idx]
    weights = np.rint(np.sqrt(counts))

    third = np.array([letter_vector(letter, dimensions) for letter in alphabet])
    first = np.roll(third, 2, axis=1)
    second = np.roll(third, 1, axis=1)
    run_offsets = np.append(find_run_starts(trigrams), len(trigrams))
    profiles = np.zeros((num_profiles, dimensions), np.float32)
    # Compute each distinct trigram's vector once, then add it to its profiles with a matrix product.
    for start in range(0, len(run_offsets) - 1, _TRIGRAMS_PER_STEP):
        offsets = run_offsets[start : start + _TRIGRAMS_PER_STEP + 1]
        codes = trigrams[offsets[:-1]]
        chunk = slice(offsets[0], offsets[-1])
        trigram_vectors = (
            first[codes // radix**2]
            * second[codes // radix % radix]
            * third[codes % radix]
        )
        flat_idx = rows[chunk] * len(codes) + np.repeat(
            np.arange(len(codes)), np.diff(offsets)
        )
        weight_matrix = np.bincount(
            flat_idx, weights[chunk], num_profiles * len(codes)
        ).reshape(num_profiles, -1)
        profiles += weight_matrix.astype(np.float32) @ trigram_vectors.astype(
            np.float32
        )
    return profiles


def _encode_letters(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Encode lowercased texts, with a single space at each end and for each run of non-letters.

    Returns the alphabet (space first), and each character's alphabet index and text index.
    """
    code_points, text_idx = to_padded_code_points(pc.utf8_lower(texts))
    distinct_points = np.flatnonzero(np.bincount(code_points))
    letter_points = [
        point for point in distinct_points.tolist() if chr(point).isalpha()
    ]
    fits_32_bits = (len(letter_points) + 1) ** 3 * len(texts) < 2**31
    id_lookup = np.zeros(
        distinct_points[-1] + 1, np.int32 if fits_32_bits else np.int64
    )
    id_lookup[letter_points] = np.arange(1, len(letter_points) + 1)
    letter_ids = id_lookup.take(code_points)
    keep_mask = np.append(
        True,
        ((letter_ids[1:] | letter_ids[:-1]) != 0) | (text_idx[1:] != text_idx[:-1]),
    )
    return [" ", *map(chr, letter_points)], letter_ids[keep_mask], text_idx[keep_mask]
