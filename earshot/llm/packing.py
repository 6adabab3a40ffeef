"""Sequence packing for training documents using best-two-fit bin packing.

Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991). A bin is filled with
the longest pieces that fit. Its shortest piece is then swapped for two unpacked pieces if that
leaves less unused space. As in the paper, both must be longer than a sixth of a bin, which reserves
the shortest pieces for gaps that nothing else can fill.

The algorithm depends only on lengths, which have at most `capacity` distinct values. It therefore
runs once on the corpus-wide histogram, and each piece is assigned a slot by its rank among pieces
of equal length. No space is wasted at partition boundaries, and partitioning doesn't affect results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from earshot.llm.arrays import expand_ranges
from earshot.llm.corpus import sanitized_text
from earshot.llm.digests import crc32_of_lists
from earshot.llm.lexicon import SLICE_BYTES
from earshot.llm.tasks import slice_batches
from earshot.llm.tokenizing import Vocabulary
from earshot.sources.literal import create_literal_dataframe
from earshot.storage.scratch import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, token_ids array<int>"
_MIN_ROWS_PER_SALT_BUCKET = 256
_MAX_SALT_BUCKETS = 1 << 17
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_bin",
    "first_bin",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize the texts into rows of (doc_id, piece, start, length, ids_crc32, token_ids).

    Only documents longer than `capacity` are split. The first piece holds the remainder, so the
    others are full. `ids_crc32` lets a loader verify a piece. A null or empty text yields only the
    end token, or no piece if the vocabulary has no `end_id`. Other columns are dropped.
    """
    lexicon = vocabulary.on_workers(docs.sparkSession)
    end_id = vocabulary.end_id

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            yield _build_pieces_batch(
                batch["doc_id"], lexicon.get().encode(batch["text"], end_id), capacity
            )

    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )
    return texts_df.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _build_pieces_batch(
    doc_ids: pa.Array, id_lists: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = id_lists.value_lengths().to_numpy().astype(np.int64)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices, piece_indices = expand_ranges(
        np.zeros_like(piece_counts), piece_counts
    )
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    token_ids = pa.ListArray.from_arrays(offsets, id_lists.flatten())
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": crc32_of_lists(token_ids),
            "token_ids": token_ids,
        }
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, key_columns: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a `sequence_id`, contiguous from 0, and an `offset` in that sequence.

    Each `length` must be from 1 to `capacity`. Pieces of equal length are distributed by a hash of
    `key_columns` to mix the documents; rows with duplicate or null keys each get their own slot.
    All columns are materialized and shuffled once, so drop any that aren't needed downstream.
    """
    materialized_df = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            col("length").cast("bigint").alias("length"),
            xxhash64(*key_columns).alias("draw"),
            monotonically_increasing_id().alias("row_no"),
        ),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}."
        )

    slots_df = create_literal_dataframe(
        pieces.sparkSession,
        _build_slots(pack_best_two_fit(histogram, capacity)),
        dict.fromkeys(_SLOT_COLUMNS, "bigint"),
    )
    return (
        _rank_within_length(materialized_df, histogram)
        .join(broadcast(slots_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
            "first_offset + (rank - first_rank) % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its pieces' `doc_ids` and `offsets`."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "flatten(parts.token_ids) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def pack_best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Pack a length histogram, returning (piece lengths, bin count) for each bin pattern.

    A pattern is repeated until too few pieces of one of its lengths remain, so the number of
    patterns depends on `capacity` rather than on the number of pieces.
    """
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    patterns = []
    while remaining_counts.any():
        pattern = _fill_greedily(remaining_counts, capacity)
        while len(pattern) > 1 and _try_replace_shortest(
            pattern, remaining_counts, capacity
        ):
            pattern.sort(reverse=True)
        lengths, counts_per_bin = np.unique(pattern, return_counts=True)
        repeats = int((remaining_counts[lengths] // counts_per_bin).min())
        remaining_counts[lengths] -= repeats * counts_per_bin
        patterns.append((pattern, 1 + repeats))
    return patterns


def _fill_greedily(remaining_counts: np.ndarray, capacity: int) -> list[int]:
    pattern, free_space = [], capacity
    while (
        candidate_lengths := np.flatnonzero(remaining_counts[: free_space + 1])
    ).size:
        length = int(candidate_lengths[-1])
        count = min(free_space // length, int(remaining_counts[length]))
        pattern += [length] * count
        remaining_counts[length] -= count
        free_space -= count * length
    return pattern


def _try_replace_shortest(
    pattern: list[int], remaining_counts: np.ndarray, capacity: int
) -> bool:
    """Replace the bin's last piece with the best unpacked pair if that leaves less unused space."""
    shortest = pattern[-1]
    free_space = capacity - sum(pattern) + shortest
    min_length = capacity // 6 + 1
    lengths = (
        min_length + np.flatnonzero(remaining_counts[min_length:free_space])
    ).tolist()
    best, low, high = [shortest], 0, len(lengths) - 1
    while low < high or (low == high and remaining_counts[lengths[low]] > 1):
        pair = [lengths[high], lengths[low]]
        if sum(pair) > free_space:
            high -= 1
            continue
        # On ties, prefer the most balanced pair to save short pieces for later gaps.
        if sum(pair) > shortest and sum(pair) >= sum(best):
            best = pair
        low += 1
    remaining_counts[shortest] += 1
    np.subtract.at(remaining_counts, best, 1)
    pattern[-1:] = best
    return len(best) == 2


def _build_slots(patterns: list[tuple[list[int], int]]) -> list[tuple[int, ...]]:
    """Return the rank range for each length in each bin pattern, as rows of `_SLOT_COLUMNS`."""
    slots, next_rank, first_bin = [], Counter(), 0
    for pattern, bin_count in patterns:
        offset = 0
        for length, per_bin in Counter(pattern).items():
            end_rank = next_rank[length] + per_bin * bin_count
            slots.append(
                (length, next_rank[length], end_rank, per_bin, first_bin, offset)
            )
            next_rank[length] = end_rank
            offset += per_bin * length
        first_bin += bin_count
    return slots


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign each piece a 0-based `rank` among pieces of the same length.

    To avoid skew, each length is salted into buckets (`lane`) in proportion to its frequency. The
    broadcast bucket table has at most `_MAX_SALT_BUCKETS` rows plus one per length.
    """
    rows_per_bucket = max(
        _MIN_ROWS_PER_SALT_BUCKET, -(-sum(histogram.values()) // _MAX_SALT_BUCKETS)
    )
    bucket_counts_df = create_literal_dataframe(
        pieces.sparkSession,
        [(length, -(-count // rows_per_bucket)) for length, count in histogram.items()],
        {"length": "bigint", "lanes": "bigint"},
    )
    salted_df = pieces.join(broadcast(bucket_counts_df), "length").withColumn(
        "lane", pmod("draw", "lanes")
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", (cumulative_count - col("count")).alias("lane_start"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw", "row_no")
    )
    return (
        salted_df.withColumn("in_lane", rank_in_bucket - 1)
        .join(broadcast(bucket_offsets_df), ["length", "lane"])
        .selectExpr("piece", "length", "lane_start + in_lane AS rank")
    )
