"""Test that packing preserves all tokens, respects sequence capacity and wastes little space."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import queries, stages
from earshot.llm.packing import (
    assemble_sequences,
    pack_best_two_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from earshot.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    token_ids_crc32,
    documents,
    reference_token_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import largest_partition_share, make_df, rows
from tests.support import settings as session_settings


def split_into_chunks(text: str | None) -> list[tuple[int, list[int]]]:
    ids = [*reference_token_ids("byte_bpe_50k.json", text), 2]
    stops = range(len(ids), 0, -1024)[::-1]
    return [(max(stop - 1024, 0), ids[max(stop - 1024, 0) : stop]) for stop in stops]


def count_sequences(packed_pieces: list, capacity: int) -> int:
    """Return the sequence count, asserting that sequences are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in packed_pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(unpacked.pop(unpacked.index(length)))
        while len(current_bin) > 1:
            free_space = capacity - sum(current_bin[:-1])
            pairs = combinations(
                [length for length in unpacked if 6 * length > capacity], 2
            )
            pairs = [
                pair for pair in pairs if current_bin[-1] < sum(pair) <= free_space
            ]
            if not pairs:
                break
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = Counter([*unpacked, current_bin[-1]]) - Counter(pair)
            unpacked = sorted(remaining.elements(), reverse=True)
            current_bin = sorted([*current_bin[:-1], *pair], reverse=True)
        bins.append(current_bin)
    return bins


def test_best_two_fit_uses_fewer_bins_than_greedy_packing():
    # Greedy packing alone produces [5, 4], [4, 3, 2] and [2].
    assert pack_best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_histogram_packing_matches_per_piece_reference(lengths):
    patterns = pack_best_two_fit(Counter(lengths), 30)
    bins = [pattern for pattern, count in patterns for _ in range(count)]
    assert bins == reference_bin_packing(lengths, 30)


def test_packing_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(2)
    histogram = {length: rng.randrange(10**9 // length) for length in range(1, 1025)}
    patterns = pack_best_two_fit(histogram, 1024)
    n_tokens = sum(length * count for length, count in histogram.items())
    assert sum(sum(pattern) * count for pattern, count in patterns) == n_tokens
    assert (
        len(patterns) < 4 * 1024
        and sum(count for _, count in patterns) < 1.001 * n_tokens / 1024
    )


def test_splits_only_long_documents_with_remainder_in_first_piece(spark):
    ids = reference_token_ids("byte_bpe_50k.json", " a b c d e f g h")
    texts = [(size, " a b c d e f g h"[: 2 * size]) for size in (0, 3, 4, 5, 8)] + [
        (9, None)
    ]
    without_end_id = Vocabulary(stages.resolve_tokenizer_path("byte_bpe_50k.json"))
    assert rows(
        tokenize_into_pieces(documents(spark, texts), without_end_id, 4).drop(
            "ids_crc32"
        )
    ) == [
        (3, 0, 0, 3, ids[:3]),
        (4, 0, 0, 4, ids[:4]),
        (5, 0, 0, 1, ids[:1]),
        (5, 1, 1, 4, ids[1:5]),
        (8, 0, 0, 4, ids[:4]),
        (8, 1, 4, 4, ids[4:]),
    ]


def test_edge_case_rows_round_trip_through_sequences(spark):
    packed = stages.pack_for_training(
        spark, with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), ""
    )
    count_sequences(packed.collect(), 1024)
    actual = [
        (doc_id, ids[start:stop])
        for _, ids, doc_ids, offsets in assemble_sequences(packed).collect()
        for doc_id, start, stop in zip(doc_ids, offsets, [*offsets[1:], None])
    ]
    assert rows(actual) == rows(
        (doc_id, ids)
        for doc_id, text in EDGE_CASE_ROWS
        for _, ids in split_into_chunks(text)
    )


def test_splits_multi_million_token_document_in_bounded_memory(spark):
    pieces = stages.build_training_pieces(documents(spark, [(1, " the" * 4_000_000)]))
    ids = reference_token_ids("byte_bpe_50k.json", " the")
    expected = [
        (token_ids_crc32(ids * 257), 1),
        (token_ids_crc32(ids * 1024), 3905),
        (token_ids_crc32([*ids * 1023, 2]), 1),
    ]
    assert rows(pieces.groupBy("ids_crc32").count()) == rows(expected)


@pytest.mark.usefixtures("large_data_plans")
def test_packing_avoids_skew_and_is_independent_of_input_partitioning(spark):
    def pack_with_partitions(n_partitions: int):
        pieces = spark.range(9000, numPartitions=n_partitions).selectExpr(
            "id AS doc_id",
            "0 AS piece",
            "if(id % 3 = 0, 1 + id % 50, 7) AS length",
            "1 AS rank",
        )
        return pack_pieces(pieces, 50)

    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        packed = pack_with_partitions(1)
        count_sequences(packed.collect(), 50)
        assert largest_partition_share(packed) < 0.25 and rows(packed) == rows(
            pack_with_partitions(5)
        )


def test_rejects_pieces_with_invalid_lengths(spark):
    pieces = make_df(
        spark, "doc_id int, piece int, length int", [(1, 0, n) for n in (0, 5, 6, None)]
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces, 5)


def test_sample_corpus_packing_is_near_optimal(spark, data_dir):
    packed = queries.packed_sequences(spark, data_dir).collect()
    assert rows(piece[:5] for piece in packed) == rows(
        (doc["doc_id"], piece_index, start, len(ids), token_ids_crc32(ids))
        for doc in read_sample_rows(data_dir)
        for piece_index, (start, ids) in enumerate(split_into_chunks(doc["text"]))
    )
    assert (
        count_sequences(packed, 1024)
        <= 1.005 * sum(piece.length for piece in packed) / 1024
    )
