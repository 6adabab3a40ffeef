"""Generic operators match their naive equivalents and distribute skewed keys across partitions."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from earshot.operators import sizes
from earshot.operators.components import find_connected_components
from earshot.operators.joins import JoinIndex, fan_out_join, skew_join, find_new_rows
from earshot.operators.projection import ALL_ROWS_TERM, explode_range, explode_terms
from earshot.operators.ranking import top_n_per_group
from earshot.operators.sequences import Sequences, as_of_join
from earshot.operators.sieve import split_by_bloom_filter
from earshot.storage.scratch import materialize
from tests.support import (
    largest_partition_share,
    make_df,
    get_physical_plan,
    rows,
    settings,
)


def make_skewed_df(spark, hot_key: str = "0", count: int = 900):
    """Build a DataFrame in which two thirds of the rows are duplicates of one hot-key row."""
    return spark.range(count, numPartitions=12).selectExpr(
        f"if(id % 3 = 0, id, {hot_key}) AS key", "if(id % 3 = 0, id, 0) AS value"
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    left = make_skewed_df(spark, count=90).union(
        make_skewed_df(spark, "NULL", count=30)
    )
    right_rows = [(0, "copy")] * 20 + [(3, "a"), (3, "b"), (None, "c"), (7, "unused")]
    right = make_df(spark, "key bigint, name string", right_rows)
    assert rows(skew_join(left, right, "key", how)) == rows(
        left.join(right, "key", how)
    )


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_skew_join_distributes_duplicate_hot_key_rows(spark, hot):
    left = make_skewed_df(spark, hot)
    right = spark.range(900).selectExpr("id AS key", "-id AS name")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert largest_partition_share(left.join(right, "key", "left")) > 0.6
        assert largest_partition_share(skew_join(left, right, "key", "left")) < 0.25


@pytest.mark.usefixtures("large_data_plans")
def test_skew_join_distributes_hot_key_from_single_input_partition(spark):
    left = spark.range(900, numPartitions=1).selectExpr("0L AS key", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert (
            largest_partition_share(skew_join(left, spark.range(9).toDF("key"), "key"))
            < 0.25
        )


@pytest.mark.usefixtures("large_data_plans")
def test_fan_out_join_distributes_hot_key_matches(spark):
    totals = spark.range(900).selectExpr("id AS key", "-id AS total")
    skewed_df = make_skewed_df(spark)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = fan_out_join(totals, skewed_df, "key", keys_like=skewed_df)
        assert (
            rows(joined) == rows(totals.join(skewed_df, "key"))
            and largest_partition_share(joined) < 0.25
        )


def test_lookup_is_broadcast_only_within_threshold(spark):
    left = make_skewed_df(spark)
    right = spark.range(1000).selectExpr("id AS key")
    for threshold, is_broadcast in (("8k", True), ("1KB", False), ("-1", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert (
                "Broadcast" in get_physical_plan(skew_join(left, right, "key"))
            ) == is_broadcast


def test_lookup_with_underestimated_size_is_not_broadcast(spark):
    duplicates_df = spark.range(30_000_000).selectExpr("0L AS key", "'same' AS name")
    long_strings_df = spark.range(20_000).selectExpr(
        "id AS key", "repeat('same', 2500) AS name"
    )
    small_df = spark.range(6000).selectExpr("id div 6000 AS key", "id")
    for lookup in (
        materialize(duplicates_df),
        materialize(long_strings_df),
        small_df.join(small_df[["key"]], "key"),
    ):
        assert sizes.is_input_within_broadcast_threshold(lookup)
        assert not sizes.fits_in_broadcast(lookup) and not sizes.fits_in_one_task(
            lookup
        )
        plan = get_physical_plan(skew_join(small_df, lookup, "key", "left"))
        assert re.findall(r"(\w+Join) .*LeftOuter", plan) == ["SortMergeJoin"]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 20_000, 10).selectExpr("int(id) AS id")
    splits = split_by_bloom_filter(spark.range(20_000), keys_df, "id")
    candidates, non_matches = (
        {key for (key,) in split_df.collect()} for split_df in splits
    )
    assert candidates >= set(range(0, 20_000, 10)) and len(candidates) < 2100
    assert non_matches == set(range(20_000)) - candidates


def test_size_limits_scale_with_advisory_partition_size(spark):
    assert sizes.fits_in_one_task(spark.range(1000))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        assert not sizes.fits_in_one_task(spark.range(1000))
        assert sizes.get_hot_key_threshold(spark) == 16


@pytest.mark.usefixtures("either_plan")
def test_join_index_matches_plain_join(spark):
    left = make_skewed_df(spark)
    right = spark.range(50).selectExpr("id AS key", "-id AS name")
    index = JoinIndex(left, "key")
    assert rows(index.join(right)) == rows(left.join(right, "key"))
    index.release()


@pytest.mark.usefixtures("either_plan")
def test_find_new_rows_compares_full_column_values(spark):
    schema = "a string, b string, n double"
    existing_df = make_df(spark, schema, [("x", "yz", 0.0), (None, "", 1.0)] * 2)
    new_rows = [("xy", "z", 0.0), ("", None, 1.0), ("null", "", 1.0)]
    incoming_df = make_df(
        spark, schema, [("x", "yz", -0.0), (None, "", 1.0), *new_rows]
    )
    assert rows(
        find_new_rows(incoming_df, existing_df, incoming_df.columns, probe=["a"])
    ) == rows(new_rows)


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    top_df = top_n_per_group(make_skewed_df(spark), ["key"], [desc("value")], 2)
    assert get_physical_plan(top_df).count("WindowGroupLimit") == 2
    assert rows(top_df.filter("key = 0")) == [(0, 0, 1), (0, 0, 2)]


@pytest.mark.usefixtures("either_plan")
def test_sequences_propagate_values_across_chunks(spark):
    values_by_key = {
        "hot": [1 if n in (0, 5, 199) else None for n in range(200)],
        "cold": [None, 2, None],
    }
    input_rows, expected = [], []
    for key, values in values_by_key.items():
        previous_values = accumulate([None, *values], lambda acc, value: value or acc)
        for n, (value, previous) in enumerate(zip(values, previous_values)):
            input_rows.append((key, n, value))
            expected.append((key, n, value, previous, n * (n + 1) // 2))

    sequences = Sequences.of(
        make_df(spark, "key string, n int, mark int", input_rows[::-1]), "key", ["n"]
    )
    sequences = sequences.with_previous("previous", col("mark"))
    assert rows(sequences.with_running_total("total", col("n")).rows()) == rows(
        expected
    )


@pytest.mark.usefixtures("large_data_plans")
def test_sequences_distribute_single_group_across_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        single_group = Sequences.of(
            spark.range(2000).selectExpr("0 AS key", "id"), "key", ["id"]
        )
        assert (
            largest_partition_share(
                single_group.with_running_total("place", lit(1)).rows()
            )
            < 0.3
        )


@pytest.mark.usefixtures("either_plan")
def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(1)
    events = [
        (rng.choice("aaabc"), rng.randrange(30), event_id) for event_id in range(120)
    ]
    versions = [
        (rng.choice("aab"), rng.randrange(5, 30), version) for version in range(25)
    ]
    expected = [
        (key, event_time, event_id)
        + max(
            ((t, v) for k, t, v in versions if k == key and t <= event_time),
            default=(None, None),
        )
        for key, event_time, event_id in events
    ]
    matched = as_of_join(
        make_df(spark, "key string, at int, no int", events),
        make_df(spark, "key string, since int, version int", versions),
        "key",
        event_order=("at", "no"),
        version_order=("since", "version"),
    )
    assert rows(matched) == rows(expected)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 140)),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in (*range(101, 140), 199)
    ]
    assert rows(
        find_connected_components(make_df(spark, "a int, b int", edges))
    ) == rows(expected)


def test_explode_terms_returns_distinct_words_of_at_least_three_letters(spark):
    texts = make_df(
        spark, "title string, content string", [("It's SO good", "good-ish"), ("", "")]
    )
    terms = explode_terms(texts, "title", "content", every_row=True).select("term")
    assert rows(terms) == [(ALL_ROWS_TERM,), (ALL_ROWS_TERM,), ("good",), ("ish",)]


def test_explode_range_handles_long_and_empty_ranges(spark):
    lengths = make_df(spark, "length bigint", [(0,), (1,), (250_001,)])
    result = (
        explode_range(lengths, "n", upto="length")
        .groupBy("length")
        .agg(F.count("*"), F.sum("n"))
    )
    assert rows(result) == [(1, 1, 1), (250_001, 250_001, sum(range(250_002)))]
