"""Edge-case tests for each job, using synthetic data and hand-computed expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from earshot.jobs import JOBS
from tests.support import assert_same_rows, make_review, rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_catalog_rows(*podcast_ids: str) -> list[tuple]:
    """Build catalog rows with the same value in both ID columns."""
    return [
        (podcast_id, podcast_id, "", "", podcast_id.upper())
        for podcast_id in podcast_ids
    ]


def make_json_file(collection_id: str, **fields) -> tuple[str, str]:
    return f"{collection_id}.json", json.dumps(
        {"collectionId": collection_id, "artistName": "A"} | fields
    )


def make_reviews_on_date(
    created_at: str, count: int, rating: float, podcast_id: str = "p"
) -> list[tuple]:
    return [
        make_review(podcast_id, f"a{i % 4}", rating, created_at=created_at)
        for i in range(count)
    ]


def make_api_call_row(
    call_id: int, requested_id: str, offset_minutes: int, fields: dict | None
) -> tuple:
    body = json.dumps({"results": [] if fields is None else [fields]})
    return call_id, requested_id, at(offset_minutes), 200, None, 1, body


def at(offset_minutes: int) -> datetime:
    return datetime(2022, 1, 31, 23) + timedelta(minutes=offset_minutes)


def test_burst_requires_ten_reviews_and_five_times_28_day_average(run):
    reviews = [
        *make_reviews_on_date("2021-03-01", 9, 5.0, "few"),
        *make_reviews_on_date("2021-01-31", 9, 1.0, "just")
        + make_reviews_on_date("2021-02-01", 56, 4.0, "just"),
        *make_reviews_on_date("2021-03-01", 10, 2.0, "just"),
        *make_reviews_on_date("2021-02-01", 57, 4.0, "usual")
        + make_reviews_on_date("2021-03-01", 10, 2.0, "usual"),
    ]
    assert rows(
        run(
            "review_bursts",
            reviews=reviews,
            podcasts=make_catalog_rows("few", "just", "usual"),
        )
    ) == [
        ("just", date(2021, 2, 1), 56, 9, 4, 4.0, 1.0),
        ("just", date(2021, 3, 1), 10, 56, 4, 2.0, 4.0),
        ("usual", date(2021, 2, 1), 57, 0, 4, 4.0, None),
    ]


def test_rolling_rating_looks_back_29_days_and_weights_by_review_count(run):
    reviews = make_reviews_on_date("2021-01-01", 3, 1.0) + make_reviews_on_date(
        "2021-01-30 23:59:59", 1, 5.0
    )
    reviews += make_reviews_on_date("2021-01-31", 1, 2.0)
    assert rows(
        run("podcast_rolling_rating", reviews=reviews, podcasts=make_catalog_rows("p"))
    ) == [
        ("p", date(2021, 1, 1), 3, 3, 1.0, 1.0),
        ("p", date(2021, 1, 30), 1, 4, 2.0, 2.0),
        ("p", date(2021, 1, 31), 1, 2, 3.5, 2.0),
    ]


def test_cube_distinguishes_null_country_from_subtotal(run):
    cube_df = run(
        "rating_cube",
        reviews=make_reviews_on_date("2021-01-01", 3, 1.0, "p")
        + make_reviews_on_date("2021-01-01", 1, 5.0, "q"),
        podcasts=make_catalog_rows("p", "q"),
        metadata_files=[make_json_file("p", country="IRL"), make_json_file("q")],
    )
    expected = [
        (grouping_id, None, None, None, 4, 2, 2.0) for grouping_id in (1, 3, 5, 7)
    ]
    for grouping_id in (0, 2, 4, 6):
        expected += [
            (grouping_id, None, None, "IRL", 3, 1, 1.0),
            (grouping_id, None, None, None, 1, 1, 5.0),
        ]
    assert rows(cube_df) == rows(expected)


def test_single_five_star_review_does_not_rank_first(run):
    ratings = {"one": (1, 5.0), "many": (20, 4.5), "twin": (20, 4.5), "poor": (7, 1.0)}
    ranking_df = run(
        "top_podcasts_per_genre",
        reviews=[
            review
            for name in ratings
            for review in make_reviews_on_date("2021-01-01", *ratings[name], name)
        ],
        podcasts=make_catalog_rows(*ratings, "unheard"),
        metadata_files=[
            make_json_file(name, primaryGenreName="Sea")
            for name in (*ratings, "unheard")
        ],
    )
    # The genre's mean rating is 192 / 48 = 4.
    expected = [
        ("Sea", 1, "many", "MANY", 20, 4.5, 4.25),
        ("Sea", 2, "twin", "TWIN", 20, 4.5, 4.25),
        ("Sea", 3, "one", "ONE", 1, 5.0, 85 / 21),
        ("Sea", 4, "poor", "POOR", 7, 1.0, 87 / 27),
    ]
    assert_same_rows(ranking_df, expected)


def test_history_versions_reverted_and_zero_duration_states(run):
    artists = enumerate([(0, "A"), (1, None), (2, "A"), (3, "B"), (3, "A")])
    responses = [
        make_api_call_row(i, "1", minute, artist and {"artistName": artist})
        for i, (minute, artist) in artists
    ]
    assert rows(run("metadata_history", lookup_responses=responses)) == [
        ("1", 1, "A", None, None, at(0), at(3), 2),
        ("1", 2, "B", None, None, at(3), at(3), 1),
        ("1", 3, "A", None, None, at(3), None, 1),
    ]


def test_snapshot_diff_compares_row_sets(run):
    old = make_catalog_rows("same", "same", "gone", "edit")
    old += [("mix", "1", "a", "", ""), ("mix", "2", "b", "", "")]
    new = [
        *make_catalog_rows("same", "new"),
        ("edit", "edit", None, "", "EDIT "),
        (None, "9", "", "", ""),
    ]
    new += [("mix", "1", "b", "", ""), ("mix", "2", "a", "", "")]
    assert rows(run("podcast_snapshot_diff", podcasts=old, podcasts_next=new)) == [
        ("edit", "changed", 1, 1, ["slug", "title"]),
        ("gone", "removed", 1, 0, []),
        ("mix", "changed", 2, 2, []),
        ("new", "added", 0, 1, []),
    ]


def test_classifies_each_missing_metadata_cause(run):
    podcast_ids = ("fine", "bad", "astray", "cut", "none")
    causes_df = run(
        "missing_metadata_causes",
        reviews=[
            make_review(podcast_id, "a1") for podcast_id in (*podcast_ids, "none")
        ],
        podcasts=make_catalog_rows(*podcast_ids, "unreviewed"),
        metadata_files=[
            make_json_file("fine"),
            make_json_file("bad", artistName=None, trackCount="many"),
            make_json_file("astray", collectionId="elsewhere"),
            ("cut.json", '{"collectionId": "cut"'),
        ],
    )
    assert rows(causes_df.drop("last_review_at")) == [
        ("astray", 1, "about_another", None),
        ("bad", 1, "rejected", "bad_track_count, no_artist"),
        ("cut", 1, "unreadable", None),
        ("none", 2, "absent", None),
    ]


def test_id_mismatches_use_only_latest_response(run):
    id_pairs = [("1", "2"), ("1", "1"), ("2", "1"), ("3", "9"), ("4", None)]
    responses = [
        make_api_call_row(i, requested, 0, {"collectionId": returned})
        for i, (requested, returned) in enumerate(id_pairs)
    ]
    assert rows(
        run(
            "lookup_id_mismatches",
            lookup_responses=responses,
            podcasts=make_catalog_rows(*"1234"),
        )
    ) == [
        ("2", 2, "1", "other_podcast"),
        ("3", 3, "9", "unlisted_id"),
        ("4", 4, None, "no_id"),
    ]


def test_attempt_numbers_are_sequential_and_reset_at_midnight(run):
    responses = [
        make_api_call_row(i, "1", 53 + i, {} if i in (5, 6, 7) else None)
        for i in range(8)
    ]
    day = date(2022, 1, 31)
    assert rows(run("lookup_retry_yield", lookup_responses=responses)) == [
        *((day, attempt, 1, 0, 0) for attempt in range(1, 6)),
        (day, 6, 1, 1, 0),
        (day, 7, 1, 0, 1),
        (date(2022, 2, 1), 1, 1, 1, 0),
    ]


def test_delivery_is_late_only_when_delay_exceeds_threshold(run):
    event_times = (
        "2022-02-09",
        "2022-02-08 23:59:59",
        "2022-02-11",
        "2021-01-01",
        "no time",
    )
    feed = [
        (i, datetime(2022, 2, 10), *make_reviews_on_date(ts, 1, 5.0)[0])
        for i, ts in enumerate(event_times)
    ]
    profile_df = run("delivery_delay_profile", review_feed=feed).filter(
        "limit_hours IN (24, 168)"
    )
    assert rows(profile_df) == [
        (date(2022, 2, 1), 4, 168, 1, 0.25),
        (date(2022, 2, 1), 4, 24, 2, 0.5),
    ]
