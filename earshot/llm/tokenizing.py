"""Tokenization using a Hugging Face `tokenizer.json` file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from earshot.llm.arrays import to_byte_strings, from_raw_bytes
from earshot.llm.lexicon import (
    PLAIN_LETTERS,
    SLICE_BYTES,
    Lexicon,
    find_safe_split_points,
)
from earshot.llm.tasks import PerWorker, limit_arrow_batch_size, with_text_columns

# Tokenizer steps, in `tokenizer.json` format, that are safe for fragment encoding. Splitting steps
# split at least wherever the lexicon does, and local steps use no context across a split point.
_SPLITTING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
_LOCAL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    {"type": "Lowercase"},
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_CONTEXT_FLAGS = ("lstrip", "rstrip", "single_word")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its encoding options. The file only needs to exist on the driver.

    No special tokens are added, except `end_id` after each document. As in the library, a special
    token that appears literally in a text gets its special id, unless `specials_as_text` is set.
    """

    path: str
    end_id: int | None = None
    specials_as_text: bool = False

    def on_workers(self, spark: SparkSession) -> PerWorker:
        """Return a per-worker `Lexicon` for this vocabulary, for use inside tasks."""
        limit_arrow_batch_size(spark)
        definition = Path(self.path).read_text(encoding="utf-8")
        use_fragments = _supports_fragment_encoding(json.loads(definition))
        return PerWorker(
            spark, _build_lexicon, definition, self.specials_as_text, use_fragments
        )


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `token_ids` column for the full text. Null and empty texts get only the end id."""
    lexicon = vocabulary.on_workers(docs.sparkSession)
    end_id = vocabulary.end_id
    return with_text_columns(
        docs,
        lambda texts: [lexicon.get().encode(texts, end_id)],
        "token_ids array<int>",
        SLICE_BYTES,
    )


def _supports_fragment_encoding(definition: dict) -> bool:
    """Return whether encoding fragments is known to give the same ids as encoding whole texts."""

    def get_steps(section: str, sequence_key: str) -> list[dict]:
        step = definition.get(section)
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, supported_steps: list[dict]) -> bool:
        return any(step | settings == step for settings in supported_steps)

    def is_fragment_safe(token: dict) -> bool:
        content = token["content"]
        has_split_point = find_safe_split_points(
            np.frombuffer(content.encode(), np.uint8)
        ).size
        is_wordlike = content.isalpha() or any(map(str.isspace, content))
        return not (
            has_split_point or is_wordlike or any(map(token.get, _CONTEXT_FLAGS))
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    other_steps = get_steps("normalizer", "normalizers") + pre_tokenizers[1:]
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in pre_tokenizers[:1])
        and all(matches_any(step, _LOCAL_STEPS) for step in other_steps)
        and all(map(is_fragment_safe, definition.get("added_tokens", [])))
    )


def _build_lexicon(definition: str, specials_as_text: bool, cut: bool) -> Lexicon:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = specials_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return Lexicon(
        _FragmentEncoder(tokenizer) if cut else partial(_encode_texts, tokenizer), cut
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    decoded = [text.decode() for text in to_byte_strings(texts)]
    encoded = tokenizer.encode(decoded, is_pretokenized=True, add_special_tokens=False)
    offsets = np.searchsorted(encoded.word_ids, np.arange(len(texts) + 1))
    return from_raw_bytes(np.array(encoded.ids, np.int32), 4 * offsets)


class _FragmentEncoder:
    """Encode fragments, passing single plain words directly to the tokenizer's model.

    Normalization and pre-tokenization take two thirds of the library's runtime, but for such words
    they reduce to a per-character mapping, which is precomputed as a translation table.
    """

    def __init__(self, tokenizer: Tokenizer):
        def preprocess(text: str) -> str:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return "".join(
                word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            )

        self._tokenizer = tokenizer
        self._spelling = {ord(letter): preprocess(letter) for letter in PLAIN_LETTERS}
        self._spelling[ord(" ")] = preprocess(" a").removesuffix("a")

    def __call__(self, fragments: pa.Array) -> pa.Array:
        texts = fragments.cast(pa.large_string())
        is_word = pc.match_substring_regex(texts, f"^ ?[{PLAIN_LETTERS}]+$")
        is_word = is_word.to_numpy(zero_copy_only=False)
        encoded_words = self._encode_words(fragments.filter(is_word))
        encoded_others = _encode_texts(self._tokenizer, fragments.filter(~is_word))
        indices = (
            np.where(
                is_word, is_word.cumsum(), len(encoded_words) + (~is_word).cumsum()
            )
            - 1
        )
        return pa.concat_arrays([encoded_words, encoded_others]).take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        tokenize_word = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in (
            b"\n".join(to_byte_strings(words))
            .decode()
            .translate(self._spelling)
            .split()
        ):
            ids += [token.id for token in tokenize_word(word)]
            offsets.append(len(ids))
        return from_raw_bytes(np.array(ids, np.int32), 4 * np.array(offsets))
