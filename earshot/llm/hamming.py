"""Link 64-bit fingerprints within a Hamming radius, using bit-sliced comparison.

The bits are divided into blocks. Two fingerprints within the radius differ in at most `radius`
blocks, so they share a bucket for some combination of blocks (Manku et al., WWW 2007). The same
holds within a bucket, so oversized buckets are split recursively on the bits that vary in them.
Each final bucket has at most a few tiles, and each pair of tiles is an independent work unit (cell).

Each task transposes its fingerprints into bit planes: plane `b` holds bit `b` of 64 fingerprints
per machine word, so a query is compared with 64 at once. Distances accumulate in bit-sliced
carry-save counters, and a word is pruned once all 64 distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    shiftleft,
    sort_array,
    struct,
)

from earshot.llm.arrays import expand_ranges, slice_by_weight
from earshot.operators.joins import skew_join
from earshot.storage.scratch import materialize

_CELL_COLUMNS = ("bucket", "low_tile", "high_tile")
_TYPICAL_BUCKET_ROWS = 512
_WORDS_PER_STEP = 1 << 15
_PLANES_BETWEEN_CHECKS = 8
_ALL_LANES = np.uint64(2**64 - 1)


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int = 4096
) -> DataFrame:
    """Return edges (a, b) spanning the graph of distinct `fingerprint` pairs within `radius`.

    Every close pair is found, but each task emits only a spanning forest of its own pairs.
    `tile_rows` bounds the work per cell and does not affect the connected components.
    """
    if not 0 <= radius < 32:
        raise ValueError("The radius must be from 0 to 31 bits.")
    cells = (
        assign_tiled_buckets(fingerprints, radius, tile_rows)
        .withColumn("tile", expr("pmod(xxhash64(fingerprint), tiles)"))
        .withColumn("partner", expr("explode(sequence(0L, tiles - 1))"))
        .selectExpr(
            "bucket",
            "least(tile, partner) AS low_tile",
            "greatest(tile, partner) AS high_tile",
            "tile",
            "fingerprint",
        )
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _iter_complete_cells(batches):
            yield _build_spanning_forest(rows, radius)

    sorted_cells = cells.repartition(*_CELL_COLUMNS).sortWithinPartitions(
        *_CELL_COLUMNS, "tile", "fingerprint"
    )
    return sorted_cells.mapInArrow(find_partition_edges, "a bigint, b bigint")


def assign_tiled_buckets(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return (bucket, fingerprint, tiles) so that any two fingerprints within `radius` share a bucket.

    A row is replicated once per tile of its bucket, or once per block if the bucket is split. A
    bucket is therefore split when it has more tiles than blocks, and enough rows for its sub-buckets
    to be smaller by that factor. Each block gets at least one varying bit, so splitting terminates.
    """
    num_blocks = radius + 1
    max_bucket_rows = float(max(num_blocks * tile_rows, num_blocks**num_blocks))
    varying_bits = expr("bit_count(bit_or(fingerprint) ^ bit_and(fingerprint))")
    is_overfull = ((count("*") > max_bucket_rows) & (varying_bits >= num_blocks)).alias(
        "is_overfull"
    )
    num_tiles = ceil(count("*") / tile_rows).alias("tiles")

    masks = [
        lit(mask).cast("bigint")
        for mask in build_bucket_masks(fingerprints.count(), radius)
    ]
    to_split = fingerprints.withColumns({"bucket": lit(0), "masks": array(*masks)})
    final_buckets = []
    while True:
        bucketed_rows = to_split.withColumn("mask", explode("masks")).selectExpr(
            "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
        )
        large_buckets = (
            bucketed_rows.groupBy("bucket")
            .agg(num_tiles, is_overfull)
            .filter("tiles > 1")
        )
        large_buckets = materialize(large_buckets, "crowded")
        tiled_rows = skew_join(bucketed_rows, large_buckets, "bucket", "left").fillna(
            1, "tiles"
        )
        final_buckets.append(
            tiled_rows.filter("is_overfull IS NOT TRUE").drop("is_overfull")
        )
        if large_buckets.filter("is_overfull").isEmpty():
            return reduce(DataFrame.union, final_buckets)
        overfull_rows = materialize(
            tiled_rows.filter("is_overfull").select("bucket", "fingerprint"), "members"
        )
        bucket_masks = materialize(
            _build_balanced_masks(overfull_rows, num_blocks), "masks"
        )
        to_split = skew_join(overfull_rows, bucket_masks, "bucket", "left")


def build_bucket_masks(num_rows: int, radius: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `radius` match under at least one.

    Larger inputs use more blocks, and thus more and wider masks, to keep buckets small.
    """
    num_blocks = radius + 1
    while (
        num_blocks < radius + 3
        and num_rows >> (64 * (num_blocks - radius) // num_blocks)
        > _TYPICAL_BUCKET_ROWS
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_close_pairs(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all (i, j) with starts[i] <= j < stops[i] and values within `radius`."""
    values = values.view(np.uint64)
    planes = _to_bit_planes(values)
    word_counts = np.where(starts < stops, (stops - 1) // 64 - starts // 64 + 1, 0)
    for chunk in slice_by_weight(word_counts, _WORDS_PER_STEP):
        query_idx, word_idx = expand_ranges(starts[chunk] // 64, word_counts[chunk])
        query_idx += chunk.start
        skip_low = np.maximum(starts[query_idx] - 64 * word_idx, 0).astype(np.uint64)
        skip_high = np.maximum(64 * (word_idx + 1) - stops[query_idx], 0).astype(
            np.uint64
        )
        lanes = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        matches, lanes = _filter_lanes_within_radius(
            planes, values[query_idx], word_idx, lanes, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lanes))
        yield query_idx[matches[match_idx]], 64 * word_idx[
            matches[match_idx]
        ] + lane_idx


def _build_balanced_masks(bucketed_rows: DataFrame, num_blocks: int) -> DataFrame:
    """Return (bucket, masks), assigning all 64 bits to blocks round-robin, highest variance first."""

    def compute_bit_bias(bit: int) -> Column:
        set_count = F.sum(getbit("fingerprint", lit(bit)))
        bit_mask = shiftleft(lit(1).cast("bigint"), bit)
        return struct(
            F.abs(2 * set_count - count("*")).alias("leaning"), bit_mask.alias("value")
        )

    sorted_bits = sort_array(array(*map(compute_bit_bias, range(64))))["value"]
    bits_by_block = (
        [col("bits")[i] for i in range(block, 64, num_blocks)]
        for block in range(num_blocks)
    )
    masks = array(*(reduce(add, bits) for bits in bits_by_block)).alias("masks")
    return (
        bucketed_rows.groupBy("bucket")
        .agg(sorted_bits.alias("bits"))
        .select("bucket", masks)
    )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose to bit planes, where planes[b, w] holds bit `b` of values 64 * w to 64 * w + 63."""
    bits_by_plane = np.ascontiguousarray(
        _unpack_bits(np.pad(values, (0, -len(values) % 64))).T
    )
    return np.packbits(bits_by_plane, axis=1, bitorder="little").view("<u8")


def _filter_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    word_idx: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its word's `lanes`; return the matching indices and lane masks."""
    # Initialize the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full_like(lanes, _ALL_LANES if initial_count >> d & 1 else 0)
        for d in range(counter_bits)
    ]
    remaining = np.arange(len(lanes))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[b][word_idx] ^ -(queries >> b & 1) for b in (plane, plane + 1)
        )
        half_sum = counters[0] ^ diff_a
        counters[0], carry = half_sum ^ diff_b, (counters[0] & diff_a) | (
            half_sum & diff_b
        )
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            remaining, queries, word_idx, lanes, *counters = (
                column[active]
                for column in (remaining, queries, word_idx, lanes, *counters)
            )
            if not active.size:
                break
    return remaining, lanes


def _find_cell_starts(rows: np.ndarray) -> np.ndarray:
    cell_keys = rows[:, : len(_CELL_COLUMNS)]
    return np.flatnonzero(
        np.append(True, (cell_keys[1:] != cell_keys[:-1]).any(axis=1))
    )


def _iter_complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted rows as matrices, buffering each batch's last cell until it is complete."""
    buffered = np.empty((0, len(_CELL_COLUMNS) + 2), np.int64)
    for batch in batches:
        rows = np.vstack(
            [buffered, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        complete, buffered = np.split(rows, [_find_cell_starts(rows)[-1]])
        if len(complete):
            yield complete
    if len(buffered):
        yield buffered


def _build_spanning_forest(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Link each fingerprint to the first member of its connected component within its cell."""
    *_, low_tile, high_tile, tile, values = np.ascontiguousarray(rows.T)
    cell_starts = _find_cell_starts(rows)
    positions = np.arange(len(rows))
    cell_sizes = np.diff(cell_starts, append=len(rows))
    stops = np.repeat(cell_starts + cell_sizes, cell_sizes)
    # Single-tile cells compare each row with later rows; two-tile cells compare low tile with high.
    is_low = tile < high_tile
    high_starts = np.repeat(
        cell_starts + np.add.reduceat(is_low, cell_starts, dtype=np.int64), cell_sizes
    )
    starts = np.where(
        low_tile == high_tile, positions + 1, np.where(is_low, high_starts, stops)
    )

    roots = positions.copy()
    for left, right in find_close_pairs(values, starts, stops, radius):
        _union_sets(roots, left, right)
    has_parent = roots != positions
    return pa.record_batch([values[has_parent], values[roots[has_parent]]], ["a", "b"])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. `roots` maps each index to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
