"""Exact deduplication: group by a 128-bit hash of the text, then compare bytes within each group.

Only hashes are shuffled to find the groups. Texts are shuffled only if their hash may be a
duplicate, after map-side aggregation of equal texts. Uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from earshot.operators.joins import skew_join
from earshot.operators.sieve import split_by_bloom_filter
from earshot.storage.scratch import materialize, release

_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def mark_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", hash_fn: Callable[[Column], Column] = md5
) -> DataFrame:
    """Annotate each row with its duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per group is
    kept: the one with the "smallest" or "largest" `doc_id`. Null ids sort last, and ties on id
    are broken by a hash of the row. Identical rows each count towards `group_size`.
    """
    return _compute_dedup_status(docs.drop(*_DEDUP_COLUMNS), keep, hash_fn).select(
        "row.*", *_DEDUP_COLUMNS
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with the columns of `docs`."""
    return _compute_dedup_status(docs, keep, md5).filter("kept").select("row.*")


def _compute_dedup_status(
    docs: DataFrame, keep: str, hash_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return each input row as a `row` struct, along with the deduplication columns."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}.")
    doc_id = col("row.doc_id")
    content = coalesce(col("row.text"), lit("")).cast("binary")
    hashed_rows = docs.select(struct("*").alias("row")).withColumn(
        "hash", hash_fn(content)
    )

    hashes = materialize(hashed_rows.select("hash"), "hashes")
    duplicate_hashes = materialize(
        hashes.groupBy("hash").count().filter("count > 1"), "repeated"
    )
    candidates, non_candidates = split_by_bloom_filter(
        hashed_rows, duplicate_hashes, "hash"
    )
    candidates = skew_join(
        candidates, duplicate_hashes, "hash", "left", keys_like=hashes
    )
    candidates = materialize(
        candidates.withColumn("row_no", monotonically_increasing_id()), "copies"
    )
    release(hashes)

    unique_rows = non_candidates.unionByName(
        candidates.filter("count IS NULL").select("row", "hash")
    )
    shared_hash_rows = candidates.filter("count IS NOT NULL").drop("count")
    sort_key = struct(
        doc_id.isNull().alias("unnamed"),
        (doc_id if keep == "smallest" else bitwise_not(doc_id)).alias("order"),
        xxhash64(col("row").cast("string")).alias("tie"),
        "row_no",
        doc_id.alias("doc_id"),
    )
    groups = shared_hash_rows.groupBy("hash", content.alias("content")).agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    shared_hash_status = (
        skew_join(shared_hash_rows, materialize(groups, "groups"), "hash", "left")
        .filter(content == col("content"))
        .select(
            "row", "keeper.doc_id", "group_size", col("row_no") == col("keeper.row_no")
        )
    )
    unique_status = unique_rows.select("row", doc_id, lit(1).cast("bigint"), lit(True))
    return unique_status.toDF("row", *_DEDUP_COLUMNS).union(shared_hash_status)
