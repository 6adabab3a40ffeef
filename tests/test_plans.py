"""Tests for physical plan properties that affect performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from earshot.jobs import JOBS
from earshot.warehouse.export import enrich_reviews
from earshot.warehouse.star import open_star_schema
from tests.support import get_physical_plan, settings

LAZY_ANALYSES = [
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("earshot.analytics") and not name.startswith("approx")
]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


@pytest.mark.parametrize("name", LAZY_ANALYSES)
def test_analyses_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, data_dir, name
):
    plan = get_physical_plan(JOBS[name](spark, data_dir))
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_null_filters_are_pushed_down_and_unused_text_is_not_cleaned(spark, data_dir):
    plan = get_physical_plan(JOBS["avg_rating_by_advisory"](spark, data_dir))
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(content\)", plan)
    assert "regexp_replace(content" not in plan
    assert plan.count("regexp_replace(podcast_id") == 2, "once per table"
    assert plan.count("regexp_replace(created_at") == 1


def test_largest_codegen_method_is_within_jit_limit(spark, data_dir):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        enriched_df = enrich_reviews(open_star_schema(spark, data_dir))
        with redirect_stdout(io.StringIO()) as explain_output:
            enriched_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output.getvalue())))
        < 8000
    )


def test_scorecard_scans_reviews_once(spark, data_dir):
    assert (
        get_physical_plan(JOBS["podcast_scorecard"](spark, data_dir)).count(
            "reviews.parquet"
        )
        == 1
    )


def test_old_reviews_are_filtered_before_text_is_shuffled(spark, data_dir):
    plan = get_physical_plan(JOBS["latest_reviews_per_podcast"](spark, data_dir))
    first_text_shuffle = list(
        re.finditer(r"Exchange hashpartitioning\(.*content", plan)
    )[-1]
    assert re.search(r"Filter .*cutoff", plan[first_text_shuffle.end() :])


def test_warehouse_analysis_prunes_unused_columns(spark, data_dir, tmp_path):
    for name in ("build_review_fact", "build_podcast_dimension"):
        JOBS[name](spark, data_dir, str(tmp_path))
    plan = get_physical_plan(JOBS["avg_rating_by_advisory"](spark, str(tmp_path)))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "itunes_id:string,advisory_rating:string",
        "itunes_id:string,rating:double",
    ]
