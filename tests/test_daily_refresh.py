"""Tests for the daily refresh using a small synthetic dataset."""

import json
import random
from datetime import datetime

import pytest

from earshot import schemas
from earshot.jobs import JOBS
from earshot.plans.daily_refresh import MARTS, DailyRefresh
from earshot.sources.tables import read_source
from earshot.staging.cleaning import read_clean
from earshot.storage.table import Table
from earshot.warehouse.dimension import read_inputs
from earshot.warehouse.marts import read_marts
from earshot.warehouse.star import read_clean_reviews
from tests.support import make_review, rows, shuffle_meter, write_tables

DELIVERED_REVIEWS = [
    make_review("listed", "a1", 5.0),
    *[make_review("listed", "a2", 3.0, created_at="2022-01-05")] * 2,
    make_review("never", "a3", 1.0, created_at="2022-01-06"),
]
EXPECTED_MARTS = [
    ("advisory", "Clean", 2, 1, 4.0),
    ("month", "2020-06", 3, 2, 3.0),
    ("month", "2022-01", 1, 1, 3.0),
    ("staged", "2020-06", 3, 2, 3.0),
    ("staged", "2022-01", 2, 2, 2.0),
    ("waiting", "2022-01", 1, 1, 1.0),
]


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write source tables with one cataloged, one late-arriving and one uncataloged podcast."""
    document = {"collectionId": 1, "artistName": "A", "contentAdvisoryRating": "Clean"}
    return write_tables(
        tmp_path_factory.mktemp("source"),
        reviews=[
            make_review("listed", "a1", 5.0),
            *[make_review("later", "a1", 2.0)] * 2,
        ],
        podcasts=[("listed", "1", "", "", "")],
        podcasts_next=[("listed", "1", "", "", ""), ("later", "2", "", "", "")],
        metadata_files=[("1.json", json.dumps(document))],
        review_feed=[
            (i, datetime(2022, 2, 1), *row) for i, row in enumerate(DELIVERED_REVIEWS)
        ],
    )


@pytest.fixture
def daily(spark, source, tmp_path):
    daily = DailyRefresh(spark, str(tmp_path))
    daily.start(read_clean(spark, source, schemas.REVIEWS), *read_inputs(spark, source))
    return daily


def test_refresh_recovers_from_crash_after_each_commit(daily, source, monkeypatch):
    commit = Table.commit
    crash_after = ["staged_reviews", "fact", "waiting_reviews", "fact_totals"]

    def commit_and_crash(table: Table, *args, **kwargs) -> None:
        commit(table, *args, **kwargs)
        if crash_after[:1] == [table.spec.name]:
            raise SimulatedCrash(crash_after.pop(0))

    monkeypatch.setattr(Table, "commit", commit_and_crash)
    specs = (schemas.PODCASTS_NEXT, schemas.REVIEW_FEED)
    inputs = [read_source(daily.spark, source, spec) for spec in specs]
    existing_rows = set(rows(daily.fact.read()))
    while crash_after:
        with pytest.raises(SimulatedCrash):
            daily.run(*inputs)
    daily.run(*inputs)
    assert rows(read_marts(daily.spark, daily.warehouse, MARTS)) == EXPECTED_MARTS
    new_rows = set(rows(daily.fact.read())) - existing_rows
    assert len(new_rows) == 3 and min(new_rows)[0] > max(existing_rows)[0]


def test_appended_reviews_are_queryable_and_not_loaded_twice(spark, daily, source):
    JOBS["fact_incremental_append"](spark, source, daily.warehouse)
    assert (
        read_clean_reviews(spark, daily.warehouse).count(),
        daily.fact.read().count(),
    ) == (5, 2)
    feed_df = read_source(spark, source, schemas.REVIEW_FEED)
    daily.run(read_source(spark, source, schemas.PODCASTS_NEXT), feed_df)
    assert rows(read_marts(spark, daily.warehouse, MARTS)) == EXPECTED_MARTS


@pytest.mark.usefixtures("large_data_plans")
def test_initial_load_shuffles_review_text_once(spark, tmp_path):
    rng, text_bytes = random.Random(1), 10_000
    podcasts = ["relisted", "never", *["hit"] * 98, *(f"p{i % 20}" for i in range(200))]
    texts = [rng.randbytes(text_bytes // 2).hex() for _ in podcasts]
    catalog_ids = [*sorted(set(podcasts) - {"never"}), "relisted"]
    source = write_tables(
        tmp_path,
        reviews=[
            make_review(
                podcast, f"a{i}", content=texts[i], created_at=f"2020-0{i % 3 + 1}-01"
            )
            for i, podcast in enumerate(podcasts)
        ],
        podcasts=[
            (podcast, str(i), "", "", "") for i, podcast in enumerate(catalog_ids)
        ],
    )
    daily = DailyRefresh(spark, str(tmp_path / "warehouse"))
    with shuffle_meter(spark, tmp_path) as shuffle_stats:
        daily.start(
            read_clean(spark, source, schemas.REVIEWS), *read_inputs(spark, source)
        )
    assert [t.read().count() for t in (daily.staged, daily.fact, daily.waiting)] == [
        300,
        300,
        1,
    ]
    assert set(daily.fact.files_per_month()) == {"2020-01", "2020-02", "2020-03"}
    assert daily.fact.read_months(["2020-01"]).count() == 101
    assert 0 < shuffle_stats["bytes"] < 1.5 * text_bytes * len(texts)
