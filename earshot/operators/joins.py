"""Equi-joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from earshot.operators.sieve import split_by_bloom_filter
from earshot.operators.sizes import (
    fits_in_broadcast,
    fits_in_one_task,
    get_hot_key_threshold,
    is_input_within_broadcast_threshold,
    estimate_partition_count,
)
from earshot.sources.literal import create_literal_dataframe
from earshot.storage.scratch import materialize

_SAMPLED_ROWS_PER_SALT = 100
_MAX_HOT_KEYS = 10_000
_CHEAP_HASH_TYPES = ("bigint", "timestamp_ntz")
_HOT = "_hot_key"
_LEFT = "_left_lane"
_RIGHT = "_right_lane"


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware `rows.join(lookup, key, how)`: inner, left, left_semi or left_anti.

    A small enough lookup is broadcast, so `rows` is not shuffled. Otherwise each hot key is salted
    and its matching rows are replicated to every salt bucket. Adaptive query execution alone isn't
    enough: it doesn't split a skewed partition when one side is an aggregate.

    Detecting hot keys requires a scan of the key column. If `rows` is expensive to compute, pass
    a cheaper DataFrame with the same hot keys as `keys_like`.
    """
    is_semi_or_anti = how in ("left_semi", "left_anti")
    if is_semi_or_anti:
        lookup = lookup.select(key)
    if fits_in_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)

    if is_semi_or_anti:
        lookup = lookup.distinct()
    if is_input_within_broadcast_threshold(lookup):
        # Force a sort-merge join; Spark would broadcast the lookup based on its on-disk size.
        lookup = lookup.hint("merge")
    left_salts = _estimate_hot_key_salts(rows if keys_like is None else keys_like, key)
    right_salts = _estimate_hot_key_salts(lookup, key) if how == "inner" else {}
    return _salted_join(rows, lookup, key, how, left_salts, right_salts)


def fan_out_join(
    totals: DataFrame, rows: DataFrame, key: str, keys_like: DataFrame
) -> DataFrame:
    """Inner join `totals`, which has few rows per key, with `rows`, which may have many.

    Hot keys are detected from `keys_like` only, so neither side is computed twice.
    """
    return _salted_join(
        totals, rows, key, "inner", {}, _estimate_hot_key_salts(keys_like, key)
    )


def join_partitioned_by_group(
    rows: DataFrame, lookup: DataFrame, key: str, group_id: Column, num_groups: int
) -> DataFrame:
    """Left join `rows` with `lookup` so that each output partition holds a single `group_id`.

    `group_id` must be in [0, `num_groups`). `lookup` has few rows per key and is replicated to
    every group, so wide rows that must be both joined and grouped are shuffled only once.
    """
    join_keys = [key]
    partitions_per_group = -(-estimate_partition_count(rows) // num_groups)
    if hot_key_salts := _estimate_hot_key_salts(rows, key):
        join_keys = [key, _LEFT, _RIGHT]
        salt_counts = _build_salt_counts(rows, key, hot_key_salts, {})
        rows = _add_salt_columns(rows, salt_counts, key, own=_LEFT, other=_RIGHT)
        lookup = _add_salt_columns(lookup, salt_counts, key, own=_RIGHT, other=_LEFT)
    partition_id = (
        col("_group") * partitions_per_group
        + pmod(F.hash(*join_keys), lit(partitions_per_group))
    ).cast("int")

    def repartition_by_group(df: DataFrame, target_group: Column) -> DataFrame:
        assigned = (
            df.withColumn("_group", target_group)
            .withColumn("_task", partition_id)
            .drop("_group")
        )
        return assigned.repartitionById(num_groups * partitions_per_group, "_task")

    replicated = repartition_by_group(
        lookup, explode(sequence(lit(0), lit(num_groups - 1)))
    )
    joined = repartition_by_group(rows, group_id).join(
        replicated.hint("merge"), [*join_keys, "_task"], "left"
    )
    return joined.drop(_LEFT, _RIGHT, "_task")


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    left_salts: dict,
    right_salts: dict,
) -> DataFrame:
    if not left_salts and not right_salts:
        return rows.join(lookup, key, how)

    salt_counts = _build_salt_counts(rows, key, left_salts, right_salts)
    return (
        _add_salt_columns(rows, salt_counts, key, own=_LEFT, other=_RIGHT)
        .join(
            _add_salt_columns(lookup, salt_counts, key, own=_RIGHT, other=_LEFT),
            [key, _LEFT, _RIGHT],
            how,
        )
        .drop(_LEFT, _RIGHT)
    )


class JoinIndex:
    """A stored table that a loop joins on one key again and again, shuffled only once.

    It is cached in key order, with hot keys in lanes. Partitions lost with an executor are
    rebuilt from the stored table.
    """

    def __init__(self, rows: DataFrame, key: str):
        num_partitions = estimate_partition_count(rows)
        hot_key_salts = _estimate_hot_key_salts(rows, key)
        self._key = key
        self._on = [key]
        self._lanes = None
        if hot_key_salts:
            self._on = [key, _LEFT, _RIGHT]
            self._lanes = _build_salt_counts(rows, key, hot_key_salts, {})
            rows = _add_salt_columns(rows, self._lanes, key, own=_LEFT, other=_RIGHT)
        self.rows = (
            rows.repartition(num_partitions, *self._on)
            .sortWithinPartitions(*self._on)
            .cache()
        )

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join the cached rows with `lookup`, which has few rows per key."""
        if self._lanes is not None:
            lookup = _add_salt_columns(
                lookup, self._lanes, self._key, own=_RIGHT, other=_LEFT
            )
        return self.rows.join(lookup.hint("merge"), self._on).drop(_LEFT, _RIGHT)

    def release(self) -> None:
        self.rows.unpersist()


def _build_salt_counts(
    rows: DataFrame, key: str, left_salts: dict, right_salts: dict
) -> DataFrame:
    """Return each hot key's salt bucket count on both sides (at most 2 * `_MAX_HOT_KEYS` rows)."""
    return create_literal_dataframe(
        rows.sparkSession,
        [
            (value, left_salts.get(value, 1), right_salts.get(value, 1))
            for value in left_salts | right_salts
        ],
        {_HOT: dict(rows.dtypes)[key], _LEFT: "int", _RIGHT: "int"},
    )


def _estimate_hot_key_salts(rows: DataFrame, key: str) -> dict[object, int]:
    """Estimate salt bucket counts for the hottest keys. This affects balance, never the result."""
    if fits_in_one_task(rows):
        return {}
    rows_per_salt = get_hot_key_threshold(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    hot_key_salts = (
        rows.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(ceil(count("*") / (fraction * rows_per_salt)).alias("lanes"))
        .filter("lanes > 1")
        .orderBy(desc("lanes"))
        .take(_MAX_HOT_KEYS)
    )
    return dict(hot_key_salts)


def _add_salt_columns(
    rows: DataFrame, salt_counts: DataFrame, key: str, own: str, other: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side.

    The salt is derived from the input partition ID and the first non-key bigint or timestamp_ntz
    column. Unlike a random salt, it is stable across task retries, and unlike a hash alone, it
    spreads duplicate rows across buckets.
    """
    hash_cols = [
        name
        for name, dtype in rows.dtypes
        if name != key and dtype in _CHEAP_HASH_TYPES
    ]
    salt = F.hash(lit(0), *hash_cols[:1]).cast("bigint") + spark_partition_id()
    return (
        rows.join(broadcast(salt_counts), col(key).eqNullSafe(col(_HOT)), "left")
        .drop(_HOT)
        .withColumn(own, pmod(salt, coalesce(own, lit(1))).cast("int"))
        .withColumn(other, explode(sequence(lit(0), coalesce(other, lit(1)) - 1)))
    )


def fingerprint(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return a SHA-256 digest of `columns`, to compare wide rows without shuffling their text."""
    dtypes = dict(rows.dtypes)
    # Adding zero normalizes -0.0 to 0.0; they compare equal but cast to different strings.
    values = [
        col(name) + 0.0 if dtypes[name] == "double" else col(name) for name in columns
    ]
    string_values = [value.cast("string") for value in values]
    # Length prefixes make field boundaries unambiguous and distinguish null from an empty string.
    lengths = [
        expr(
            f"nvl(octet_length({name}), -1)"
            if dtypes[name] == "string"
            else f"isnull({name})"
        )
        for name in columns
    ]
    return unhex(sha2(concat_ws(";", *lengths, *string_values), 256))


def find_new_rows(
    incoming: DataFrame,
    existing: DataFrame,
    columns: Sequence[str],
    probe: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that match no existing row on `columns`.

    Only digests of the existing rows are shuffled, and a Bloom filter on the selective `probe`
    columns prunes most of those rows before the digest is computed. Incoming rows are shuffled
    only if a second Bloom filter flags them as possible duplicates.
    """
    probe_hash = xxhash64(*probe).alias("_probe")
    candidates, _ = split_by_bloom_filter(
        existing.select(*columns, probe_hash), incoming.select(probe_hash), "_probe"
    )
    digest = fingerprint(incoming, columns).alias("_digest")
    existing_digests = materialize(candidates.select(digest).distinct(), "known")
    hashed_incoming = incoming.select("*", digest)
    if fits_in_broadcast(existing_digests):
        return skew_join(
            hashed_incoming, existing_digests, "_digest", "left_anti"
        ).drop("_digest")
    possible_duplicates, new_rows = split_by_bloom_filter(
        hashed_incoming, existing_digests, "_digest"
    )
    false_positives = skew_join(
        possible_duplicates,
        existing_digests,
        "_digest",
        "left_anti",
        keys_like=hashed_incoming,
    )
    return false_positives.unionByName(new_rows).drop("_digest")
