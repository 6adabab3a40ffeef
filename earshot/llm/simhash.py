"""Near-duplicate detection with SimHash (Charikar, STOC 2002).

Each text is lowercased (A-Z only), split on ASCII whitespace and turned into shingles of
consecutive words, including repeats. A fingerprint bit is set if it is set in more than half of the
shingles' XXH64 hashes. Fingerprints within a small Hamming distance are linked, and each connected
component is a group. Only distinct fingerprints are compared, so exact duplicates add no comparisons.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, struct, xxhash64
from xxhash import xxh64_intdigest

from earshot.llm.arrays import to_byte_strings
from earshot.llm.hamming import find_spanning_edges
from earshot.llm.tasks import with_text_columns
from earshot.operators.components import find_connected_components
from earshot.operators.joins import skew_join
from earshot.operators.ranking import first_per_group
from earshot.operators.sieve import split_by_bloom_filter
from earshot.storage.scratch import materialize, release

_SEED = 42
_SHINGLES_PER_STEP = 1 << 15


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint`, the SimHash as a signed 64-bit integer.

    A text shorter than `shingle_words` is a single shingle. A text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts) -> list[np.ndarray]:
        fingerprint_bytes = b"".join(
            _compute_fingerprint(text, shingle_words) for text in to_byte_strings(texts)
        )
        return [np.frombuffer(fingerprint_bytes, np.int64)]

    return with_text_columns(docs, compute_fingerprints, "fingerprint bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, group_size) per row. Other columns are dropped.

    `component_id` is the smallest `doc_id` in the row's group, or null if all its ids are null.
    """
    fingerprints_df = with_fingerprint(
        docs.select("doc_id", "text"), shingle_words
    ).drop("text")
    grouped_df = _with_group(fingerprints_df, col("doc_id"), max_distance)
    return grouped_df.selectExpr(
        "doc_id", "fingerprint", "first AS component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest `doc_id`, preserving all columns.

    Null ids sort last. Ties between rows with the same id are broken by a hash of their columns.
    Rows with no near duplicate are not shuffled, except for Bloom filter false positives.
    """
    row_key = concat_ws(":", col("doc_id").cast("string"), xxhash64("text")).alias(
        "name"
    )
    fingerprints_df = with_fingerprint(
        docs.select("doc_id", "text", row_key), shingle_words
    ).drop("text")
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "name")
    keep_flags_df = materialize(
        _with_group(fingerprints_df, sort_key, max_distance)
        .filter("group_size > 1")
        .selectExpr("name", "name = first.name AS stays")
        .distinct(),
        "verdicts",
    )
    candidates_df, unique_df = split_by_bloom_filter(
        docs.select(struct("*").alias("row"), row_key), keep_flags_df, "name"
    )
    deduplicated_df = first_per_group(
        candidates_df, ["name"], [xxhash64(col("row").cast("string"))]
    )
    retained_df = deduplicated_df.join(
        keep_flags_df.filter("NOT stays"), "name", "left_anti"
    )
    return unique_df.unionByName(retained_df).select("row.*")


def _with_group(
    fingerprints_df: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Add `group_size` and `first`, the minimum `sort_key` in each row's group."""
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    aggregations = F.min(sort_key).alias("first"), count("*").alias("group_size")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(*aggregations), "distinct"
    )
    components_df = find_connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    membership_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        ),
        "rooted",
    )
    release(distinct_df)
    groups_df = membership_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("group_size").alias("group_size")
    )
    group_lookup_df = skew_join(
        membership_df.select("fingerprint", "root"), groups_df, "root", "left"
    )
    return skew_join(
        fingerprints_df, group_lookup_df.drop("root"), "fingerprint", "left"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += batch.size
    return np.packbits(2 * bit_counts > shingle_count).tobytes()
