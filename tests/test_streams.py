"""Streaming jobs match their SQL definitions regardless of micro-batch boundaries or crashes."""

from datetime import datetime
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from earshot import schemas
from earshot.jobs import JOBS
from earshot.session import run_concurrently
from earshot.staging.delimited_load import get_rejected_files_table
from earshot.storage.table import Table
from earshot.streaming import deliveries, live_ratings, staged_files
from earshot.streaming.batches import append_once, process_available_batches
from tests.awkward import make_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_matches_sql_definition,
    make_review,
    rows,
    run_sql,
    write_tables,
)

STREAMED_TABLES = {
    "stream_reviews_to_fact": "review_feed",
    "stream_distinct_reviews": "review_feed",
    "stream_lookup_queue": "review_feed",
    "stream_daily_advisory_rating": "review_feed",
    "stream_current_podcast_rating": "review_feed",
    "stream_reviewer_sessions": "review_feed",
    "stream_latest_metadata": "lookup_responses",
    "stream_lookup_health": "lookup_responses",
}


def crash_before_checkpoint_commit(monkeypatch, job) -> None:
    """Run `job` and crash it after one table commits the batch, before the checkpoint commit."""
    original_commit = Table.commit
    attempted_tables = []

    def commit_and_crash(table, *args, **kwargs):
        attempted_tables.append(table)
        if attempted_tables[0] is table:
            original_commit(table, *args, **kwargs)
        raise OSError("crashed on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "commit", commit_and_crash)
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            job()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_unaffected_by_late_rows_crashes_and_restarts(
    spark, tmp_path, monkeypatch, name
):
    tables = make_edge_case_tables()
    stream_table = STREAMED_TABLES[name]
    source = write_tables(
        tmp_path / "source", **tables | {stream_table: tables[stream_table][1::2]}
    )

    def run_job():
        return JOBS[name](spark, source, str(tmp_path / "output"))

    run_job()
    add_parquet_file(source, stream_table, tables[stream_table][::2])
    crash_before_checkpoint_commit(monkeypatch, run_job)
    assert_matches_sql_definition(run_job(), name, source)


def test_each_arriving_file_is_loaded_exactly_once(spark, tmp_path, monkeypatch):
    lines = [
        line
        for line in make_edge_case_tables()["staged_lines"]
        if line[0][:1].isalpha()
    ]
    files = [
        (name, list(file_lines))
        for name, file_lines in groupby(lines, lambda line: line[0])
    ]
    landing_dir = tmp_path / "watched"
    landing_dir.mkdir()

    def run_job():
        return staged_files.load_arriving_files(
            spark, str(landing_dir), "reviews", str(tmp_path)
        )

    def write_files(batch) -> None:
        for name, file_lines in batch:
            (landing_dir / name).write_bytes(
                "".join(f"{text}\n" for *_, text in file_lines).encode()
            )

    assert run_job().isEmpty()
    write_files(files[1::2])
    crash_before_checkpoint_commit(monkeypatch, run_job)
    write_files(files[::2])
    run_job()
    summaries = staged_files.summarize_loaded_files(run_job())
    source = write_tables(tmp_path / "source", staged_lines=lines)
    assert_matches_sql_definition(summaries, "stream_staged_review_files", source)
    rejected_files = get_rejected_files_table(
        Table(spark, str(tmp_path), schemas.STAGED_REVIEWS)
    )
    assert rows(rejected_files.read()) == [
        ("bad_reviews.csv", 7),
        ("blank_reviews.csv", 1),
    ]


def test_table_rejects_stream_with_different_checkpoint(spark, awkward_dir, tmp_path):
    table = Table(spark, str(tmp_path), schemas.REVIEW_FEED)
    feed = deliveries.read_review_stream(spark, awkward_dir)

    def write_batch(batch_df, batch_id: int) -> None:
        run_concurrently(spark, lambda: append_once(table, batch_df, batch_id))

    process_available_batches(feed, str(tmp_path), "first", write_batch)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        process_available_batches(feed, str(tmp_path), "second", write_batch)


def test_late_review_merges_two_sessions(spark, tmp_path):
    def make_delivery(delivery_id: int, time_of_day: str) -> tuple:
        received_at = datetime(2022, 2, delivery_id)
        return (
            delivery_id,
            received_at,
            *make_review(
                f"p{delivery_id}", "a1", created_at=f"2022-01-05 {time_of_day}"
            ),
        )

    def compute_session_sizes() -> list[tuple]:
        result = JOBS["stream_reviewer_sessions"](
            spark, source, str(tmp_path / "output")
        )
        return rows(result.select("delivery_count"))

    feed = [
        make_delivery(1, "10:00:00"),
        make_delivery(2, "11:00:00"),
        make_delivery(3, "11:30:00.000001"),
    ]
    source = write_tables(tmp_path / "source", review_feed=feed)
    assert compute_session_sizes() == [(1,), (1,), (1,)]
    add_parquet_file(source, "review_feed", [make_delivery(4, "10:30:00")])
    assert compute_session_sizes() == [(1,), (3,)]


def test_every_delivery_is_either_loaded_or_quarantined(spark, awkward_dir, tmp_path):
    deliveries.stream_reviews_to_fact(spark, awkward_dir, str(tmp_path))
    expected = run_sql(
        awkward_dir,
        """
        SELECT delivery_id, if(delivery_id IN (SELECT delivery_id FROM clean_deliveries),
                               'no_podcast', 'incomplete') AS reason
        FROM review_feed ANTI JOIN stream_reviews_to_fact USING (delivery_id)
        """,
    )
    quarantined_df = Table(spark, str(tmp_path), deliveries.QUARANTINE).read()
    assert rows(quarantined_df.select("delivery_id", "reason")) == rows(expected)


def test_late_deliveries_are_routed_to_side_table(spark, awkward_dir, tmp_path):
    live_ratings.stream_daily_advisory_rating(spark, awkward_dir, str(tmp_path))
    expected = run_sql(
        awkward_dir,
        "SELECT delivery_id FROM clean_deliveries WHERE received_at - INTERVAL 7 DAY > created_at",
    )
    late_df = Table(spark, str(tmp_path), live_ratings.LATE_DELIVERIES).read()
    assert expected and rows(late_df.select("delivery_id")) == rows(expected)
