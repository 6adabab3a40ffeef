"""Byte-level BPE that applies merges to many words in one batch.

The distinct words of a batch are concatenated into a single linked list of tokens. An inverted
index maps each mergeable pair to its positions. Merges are applied in rank order, and each one
updates only its own positions and their two neighbours.

Each worker encodes the uncached words in its own partitions, so no text is shuffled.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from earshot.llm.arrays import (
    to_byte_strings,
    from_raw_bytes,
    to_raw_bytes,
    slice_by_weight,
)
from earshot.llm.digests import sha256_of_lists
from earshot.llm.lexicon import SLICE_BYTES, Lexicon
from earshot.llm.tasks import PerWorker, limit_arrow_batch_size, with_text_columns

# GPT-2 pre-tokenization: contractions, then letters, digits or symbols with an optional leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16.0. The regex module recognizes them, but
# tiktoken 0.14 does not, and splits them like unassigned code points.
_NEWER_UNICODE_CHARACTERS = re.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_NONCHARACTER = "\uffff"

_WORD_END = -1
_IDS_PER_SLICE = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file. Ranks are also the token ids."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add `token_ids` by encoding each match of `pattern` in the text independently.

    There are no special tokens. Null or empty text produces no ids. When overlapping pairs have
    the same rank, the leftmost is merged first. Letter and number classes follow Unicode 16.0.
    """
    lexicon = _create_worker_lexicon(docs, ranks, pattern)
    return with_text_columns(
        docs,
        lambda texts: [lexicon.get().encode(texts)],
        "token_ids array<int>",
        SLICE_BYTES,
    )


def decode(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    The output is binary because an id list may end mid-character. Null lists and null ids
    produce no bytes. An out-of-vocabulary id fails the job.
    """
    limit_arrow_batch_size(encoded_df.sparkSession)
    decode_table = PerWorker(encoded_df.sparkSession, _build_decode_table, ranks)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_id_lists(id_lists, decode_table.get())

    return encoded_df.withColumn("decoded", decode_ids("token_ids"))


def round_trip(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in one Python worker, adding `n_tokens`, `ids_sha256` and `decoded`."""
    lexicon = _create_worker_lexicon(docs, ranks, pattern)
    decode_table = PerWorker(docs.sparkSession, _build_decode_table, ranks)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = lexicon.get().encode(texts)
        return [
            _get_list_lengths(ids),
            sha256_of_lists(ids),
            _decode_id_lists(ids, decode_table.get()),
        ]

    schema = "n_tokens bigint, ids_sha256 string, decoded binary"
    return with_text_columns(docs, encode_and_decode, schema, SLICE_BYTES)


class BpeMerger:
    """Applies the merges implied by a rank table: token pairs whose concatenation is a token."""

    def __init__(self, ranks: dict[bytes, int]):
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._merges = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }

    def apply(self, words: list[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each word after applying all merges."""
        tokens = [_WORD_END]
        for word in words:
            tokens += map(self._byte_ids.__getitem__, word)
            tokens.append(_WORD_END)
        next_pos = array("q", range(1, len(tokens) + 1))
        self._merge_all(tokens, next_pos)

        ids, position = [], 1
        while position < len(tokens):
            if tokens[position] == _WORD_END:
                yield ids
                ids = []
            else:
                ids.append(tokens[position])
            position = next_pos[position]

    def _merge_all(self, tokens: list[int], next_pos: array) -> None:
        prev_pos = array("q", range(-1, len(tokens) - 1))
        get_pair_rank = self._merges.get
        # Pairs that merge into the same token share a rank, so the index is keyed by rank. An entry
        # is valid only while it matches `rank_at`, which avoids having to delete stale entries.
        positions_by_rank: dict[int, list[int]] = {}
        rank_at: list[int | None] = [None] * len(tokens)
        rank_heap: list[int] = []

        def index_pair(position: int) -> None:
            rank = rank_at[position] = get_pair_rank(
                (tokens[position], tokens[next_pos[position]])
            )
            if rank in positions_by_rank:
                positions_by_rank[rank].append(position)
            elif rank is not None:
                positions_by_rank[rank] = [position]
                heappush(rank_heap, rank)

        for position in range(len(tokens) - 1):
            index_pair(position)

        active_ranks: set[int] = set()
        while rank_heap:
            rank = rank_heap[0]
            positions = positions_by_rank[rank]
            if rank not in active_ranks:
                active_ranks.add(rank)
                positions.sort(reverse=True)
            elif not positions:
                active_ranks.remove(rank)
                del positions_by_rank[heappop(rank_heap)]
            # A merge can create a pair with a lower rank, which then takes priority.
            while positions and rank_heap[0] == rank:
                position = positions.pop()
                if rank_at[position] == rank:
                    right_pos = next_pos[position]
                    tokens[position], rank_at[right_pos] = rank, None
                    next_pos[position] = next_pos[right_pos]
                    prev_pos[next_pos[right_pos]] = position
                    index_pair(prev_pos[position])
                    index_pair(position)


def _create_worker_lexicon(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str
) -> PerWorker:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return PerWorker(docs.sparkSession, _build_lexicon, ranks, pattern)


def _build_lexicon(ranks: dict[bytes, int], pattern: str) -> Lexicon:
    merger = BpeMerger(ranks)
    splitter = regex.compile(pattern)

    def pre_tokenize(text: str) -> list[bytes]:
        masked = (
            text
            if text.isascii()
            else _NEWER_UNICODE_CHARACTERS.sub(_NONCHARACTER, text)
        )
        return [
            text[match.start() : match.end()].encode()
            for match in splitter.finditer(masked)
        ]

    def encode_fragments(fragments: pa.Array) -> pa.Array:
        word_lists = [
            pre_tokenize(fragment.decode()) for fragment in to_byte_strings(fragments)
        ]
        distinct_words = {word for words in word_lists for word in words}
        # A word in the vocabulary maps directly to its id, even if no merges would produce it.
        ids_by_word = {
            word: array("i", [ranks[word]]) for word in distinct_words if word in ranks
        }
        words_to_merge = list(distinct_words - ids_by_word.keys())
        ids_by_word.update(
            zip(
                words_to_merge,
                (array("i", ids) for ids in merger.apply(words_to_merge)),
            )
        )
        return pa.array(
            [b"".join(map(ids_by_word.get, words)) for words in word_lists],
            pa.large_binary(),
        )

    return Lexicon(encode_fragments, cut=pattern == SPLIT_PATTERN)


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
    )


def _decode_id_lists(id_lists: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    lengths = _get_list_lengths(id_lists)
    decoded_chunks = []
    for chunk in slice_by_weight(lengths, _IDS_PER_SLICE):
        data, offsets = to_raw_bytes(decode_table.take(id_lists[chunk].flatten()))
        decoded_chunks.append(
            from_raw_bytes(data, offsets[np.append(0, np.cumsum(lengths[chunk]))])
        )
    return (
        pa.chunked_array(decoded_chunks, pa.large_binary())
        .combine_chunks()
        .cast(pa.binary())
    )


def _get_list_lengths(id_lists: pa.ListArray) -> np.ndarray:
    return id_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
