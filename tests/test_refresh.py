"""Tests for the full refresh: idempotency, crash recovery, strict mode and warehouse reads."""

from dataclasses import replace

import pytest

from earshot import schemas
from earshot.enrichment.lookup import LookupFailed
from earshot.jobs import JOBS
from earshot.operators.constraints import ConstraintViolation
from earshot.plans.full_refresh import FINAL_TABLES, STAGING_TABLES, FullRefresh
from earshot.plans.journal import StepJournal
from earshot.plans.lookup_trace import trace_lookup_outcomes
from earshot.storage.table import Table
from earshot.warehouse import dimension
from earshot.warehouse.star import SourceStarSchema
from earshot.warehouse.views import VIEWS, publish_views
from tests.support import (
    GENERATED_KEYS,
    assert_matches_sql_definition,
    list_files_recursively,
    rows,
)


class SimulatedCrash(Exception):
    """Raised to simulate a crash."""


def make_refresh(spark, source: str, base_dir) -> FullRefresh:
    return FullRefresh(spark, source, f"{base_dir}/staging", f"{base_dir}/warehouse")


def collect_table_contents(
    refresh: FullRefresh, specs=(*STAGING_TABLES, *FINAL_TABLES)
) -> dict[str, list[str]]:
    tables = {
        spec.name: refresh.table(spec).read().drop(*GENERATED_KEYS) for spec in specs
    }
    return {name: sorted(map(repr, df.collect())) for name, df in tables.items()}


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, tmp_path_factory):
    refresh = make_refresh(spark, awkward_dir, tmp_path_factory.mktemp("finished"))
    refresh.run()
    return refresh


@pytest.fixture(scope="module")
def stored_star(spark, awkward_dir, tmp_path_factory):
    """Build a warehouse whose dimension table is loaded from the document directory."""
    warehouse = str(tmp_path_factory.mktemp("star"))
    JOBS["build_review_fact"](spark, awkward_dir, warehouse)
    JOBS["build_podcast_dimension"](spark, awkward_dir, warehouse)
    star_schema = SourceStarSchema(spark, awkward_dir)
    Table(spark, warehouse, schemas.STAGED_CATEGORIES).replace(star_schema.categories)
    Table(spark, warehouse, schemas.STAGED_REVIEWS).replace(star_schema.reviews)
    return warehouse


def test_rerun_is_idempotent(finished):
    before = collect_table_contents(finished)
    file_counts = set()
    for _ in range(2):
        finished.run()
        file_counts.add(len(list_files_recursively(f"{finished.staging}/..", "part-*")))
    assert collect_table_contents(finished) == before and len(file_counts) == 1


def test_resume_reruns_only_the_crashed_step(spark, finished, tmp_path, monkeypatch):
    """Crash each step once at the worst point: after its write but before its journal entry."""
    original_record = StepJournal.record
    executed_steps = []

    def crash_on_first_attempt(journal: StepJournal, step: str) -> None:
        executed_steps.append(step)
        if executed_steps.count(step) == 1:
            raise SimulatedCrash
        original_record(journal, step)

    monkeypatch.setattr(StepJournal, "record", crash_on_first_attempt)
    refresh = make_refresh(spark, finished.source, tmp_path)
    for _ in range(20):
        try:
            refresh.resume()
            break
        except SimulatedCrash:
            continue
    refresh.resume()
    assert sorted(executed_steps) == sorted(
        2 * StepJournal(spark, finished.warehouse).finished()
    )
    assert collect_table_contents(refresh) == collect_table_contents(finished)


def test_star_schema_stays_readable_when_strict_run_fails(spark, awkward_dir, tmp_path):
    limited_refresh = replace(make_refresh(spark, awkward_dir, tmp_path), id_limit=4)
    limited_refresh.run()
    assert 0 < limited_refresh.table(schemas.STAGED_DOCUMENTS).read().count() <= 4

    before = collect_table_contents(limited_refresh, FINAL_TABLES)
    with pytest.raises(LookupFailed):
        replace(limited_refresh, id_limit=None, strict=True).run()
    assert collect_table_contents(limited_refresh, FINAL_TABLES) == before


def test_strict_dimension_build_reports_rejects_without_writing_dimension(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(ConstraintViolation):
        dimension.build_podcast_dimension(
            spark, awkward_dir, str(tmp_path), strict=True
        )
    assert not Table(spark, str(tmp_path), schemas.DIMENSION).exists()
    rejects = (
        Table(spark, str(tmp_path), dimension.REJECTS)
        .read()
        .drop("asked_id", "metadata")
    )
    assert_matches_sql_definition(rejects, "dimension_rejects", awkward_dir)


def test_published_views_are_visible_to_other_sessions(spark, stored_star):
    publish_views(spark, stored_star, "reports")
    for name in ("f_reviews", "d_podcasts", "s_reviews", "s_categories"):
        view_df = spark.newSession().table(f"reports.{name}")
        table_df = Table(spark, stored_star, VIEWS[name]).read()
        assert (view_df.dtypes, view_df.count()) == (table_df.dtypes, table_df.count())
    assert not spark.catalog.tableExists("reports.s_documents"), "it was never filled"


@pytest.mark.parametrize(
    ("name", "missing"),
    [
        ("avg_rating_by_advisory", "dimension"),
        ("rating_by_category", "staged_categories"),
        ("reviewer_cohort_retention", "staged_reviews"),
    ],
)
def test_analysis_fails_on_unpopulated_table(spark, empty_dir, tmp_path, name, missing):
    JOBS["build_review_fact"](spark, empty_dir, str(tmp_path))
    with pytest.raises(FileNotFoundError, match=f"{missing} has not been filled"):
        JOBS[name](spark, str(tmp_path))


def test_rejects_include_requested_store_id(spark, awkward_dir, finished):
    outcomes = trace_lookup_outcomes(spark, finished.staging, finished.warehouse)
    assert_matches_sql_definition(outcomes, "trace_lookups_to_dimension", awkward_dir)
    loaded_ids = outcomes.filter("fate = 'loaded'").select("collection_id")
    assert rows(loaded_ids) == rows(
        finished.table(schemas.DIMENSION).read().select("itunes_id")
    )
