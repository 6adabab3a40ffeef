"""Tests that incremental loads preserve existing data and are idempotent."""

from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from earshot.warehouse import increments, marts
from tests.support import assert_same_rows, list_files_recursively, make_df, rows


def test_append_assigns_increasing_keys_and_is_idempotent(spark, awkward_dir, tmp_path):
    fact = increments.fact_incremental_append(spark, awkward_dir, str(tmp_path))
    loads = (
        fact.groupBy("added_in")
        .agg(F.min("review_id"), F.max("review_id"))
        .sort("added_in")
    )
    bounds = [key for _, *keys in loads.collect() for key in keys]
    assert len(bounds) == 8 and bounds == sorted(bounds)

    rerun_df = increments.fact_incremental_append(spark, awkward_dir, str(tmp_path))
    assert sorted(rerun_df.inputFiles()) == sorted(fact.inputFiles())


def test_append_reads_only_affected_month_partitions(spark, awkward_dir, tmp_path):
    fact, incoming_df = increments.open_growing_fact(spark, awkward_dir, str(tmp_path))
    march_df = incoming_df.filter(fact.month() == "2021-03").withColumn(
        "title", lit("new")
    )
    expected = fact.read_months(["2021-03"]).count() + march_df.count()
    # Corrupt all other partitions so that reading any of them fails the test.
    for file in list_files_recursively(tmp_path, "*.parquet"):
        if file.parent.name != "part=2021-03":
            file.write_bytes(b"unreadable")
    for _ in range(2):
        increments.append_monthly(fact, march_df)
    assert 0 < march_df.count() < expected == fact.read_months(["2021-03"]).count()


def test_merge_review_edits_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        increments.merge_review_edits(spark, awkward_dir, str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(second.drop("action"), rows(first.drop("action")))
    assert second.filter("action = 'inserted'").isEmpty()
    assert set(first.inputFiles()) < set(
        second.inputFiles()
    ), "no stored row is rewritten"


def test_dimension_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        increments.dimension_upsert(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert rows(second.drop("action")) == rows(first.drop("action"))
    assert rows(second.select("action").distinct()) == [("retained",), ("unchanged",)]


def test_mart_restates_affected_months_and_rebuilds_after_fact_overwrite(
    spark, tmp_path
):
    def make_batch(*reviews: tuple[int, float]):
        data = [(datetime(2021, month, 9), rating) for month, rating in reviews]
        string_columns = ("itunes_id", "podcast_id", "title", "content", "author_id")
        defaults = dict.fromkeys(string_columns, lit("x")) | {"added_in": lit(None)}
        return make_df(
            spark, "created_at timestamp_ntz, rating double", data
        ).withColumns(defaults)

    def make_mart_row(month: int, count: int, total: float) -> tuple:
        return date(2021, month, 1), None, count, total, None

    fact = increments.get_incremental_fact_table(spark, str(tmp_path))
    mart = marts.get_monthly_mart_table(spark, str(tmp_path))
    dimension = make_df(
        spark, "itunes_id string, advisory_rating string", [("x", None)]
    )

    fact.replace(make_batch((1, 5.0), (2, 4.0)))
    marts.restate_monthly_mart(mart, fact, dimension)
    fact.append(make_batch((1, 1.0)))
    for _ in range(2):
        marts.restate_monthly_mart(mart, fact, dimension)
    assert rows(mart.scan(mart.latest().folders[1:])) == [make_mart_row(1, 2, 6.0)]
    assert rows(mart.read()) == [make_mart_row(1, 2, 6.0), make_mart_row(2, 1, 4.0)]

    fact.replace(make_batch((1, 3.0)))
    marts.restate_monthly_mart(mart, fact, dimension)
    assert rows(mart.read()) == [make_mart_row(1, 1, 3.0)]
