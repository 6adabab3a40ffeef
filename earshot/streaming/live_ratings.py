"""Incrementally maintain rating aggregates from the review stream.

Each micro-batch is aggregated to counts and sums, which are added to a stored table. Addition is
commutative, so results do not depend on arrival order or batch size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from earshot.functions.calendar import day_of
from earshot.operators.ranking import first_per_group
from earshot.operators.sieve import split_by_bloom_filter
from earshot.schemas import PARSED_REVIEW, REVIEW_FEED, TableSpec
from earshot.session import run_concurrently
from earshot.staging.cleaning import clean_table
from earshot.storage.scratch import materialize, resolve_output_location, release
from earshot.storage.table import MergingTable
from earshot.streaming.batches import append_once, process_available_batches
from earshot.streaming.deliveries import read_review_stream
from earshot.warehouse.dimension import build_dimension_rows, read_inputs
from earshot.warehouse.increments import VOTE_KEY
from earshot.warehouse.star import scale_totals, review_count, compute_review_totals

DAILY_RATINGS = TableSpec(
    "daily_ratings",
    {
        "review_date": "date",
        "advisory_rating": "string",
        "review_count": "bigint",
        "rating_sum": "double",
    },
)
LATE_DELIVERIES = TableSpec("late_deliveries", REVIEW_FEED.types | PARSED_REVIEW)
VOTES = TableSpec(
    "current_votes",
    {
        "podcast_id": "string",
        "author_id": "string",
        "created_at": "timestamp_ntz",
        "delivery_id": "bigint",
        "rating": "double",
    },
)
PODCAST_RATINGS = TableSpec(
    "podcast_ratings",
    {
        "podcast_id": "string",
        "rating": "double",
        "votes": "bigint",
        "deliveries": "bigint",
        "last_review_at": "timestamp_ntz",
    },
)


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("review_date", "advisory_rating").agg(
        review_count(), F.sum("rating_sum").alias("rating_sum")
    )


def maintain_daily_ratings(
    feed: DataFrame, dimension: DataFrame, output: str, late_after_hours: int = 168
) -> DataFrame:
    """Maintain the mean rating per day and advisory rating, routing late rows to a side table.

    Lateness is measured per row as `received_at - created_at`, since a watermark would depend on
    what else has arrived. Each dimension row has exactly one catalog row, so it is joined directly.
    """
    spark = feed.sparkSession
    daily_table = MergingTable(spark, output, DAILY_RATINGS, _merge_daily_totals)
    late_table = MergingTable(spark, output, LATE_DELIVERIES)
    advisory_counts = dimension.groupBy("podcast_id", "advisory_rating").count()
    advisory_counts = materialize(advisory_counts, "advisories")
    is_late = expr(f"received_at - created_at > INTERVAL {late_after_hours} HOURS")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        review_date = day_of("created_at").alias("review_date")
        totals = compute_review_totals(
            batch.filter(~is_late), "podcast_id", review_date
        )
        scaled_totals = scale_totals(
            totals.join(advisory_counts, "podcast_id"), "count"
        )
        run_concurrently(
            spark,
            partial(
                append_once, daily_table, _merge_daily_totals(scaled_totals), batch_id
            ),
            partial(append_once, late_table, batch.filter(is_late), batch_id),
        )

    process_available_batches(
        clean_table(feed), output, DAILY_RATINGS.name, process_batch
    )
    mean_rating = expr("rating_sum / review_count")
    return (
        daily_table.read().withColumn("average_rating", mean_rating).drop("rating_sum")
    )


def _get_latest_votes(votes: DataFrame) -> DataFrame:
    return first_per_group(votes, VOTE_KEY, [desc("created_at"), desc("delivery_id")])


def _merge_vote_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("podcast_id", "rating").agg(
        F.sum("votes").alias("votes"),
        F.sum("deliveries").alias("deliveries"),
        F.max("last_review_at").alias("last_review_at"),
    )


def _compute_vote_deltas(deliveries: DataFrame, stored_votes: DataFrame) -> DataFrame:
    """Compute a batch's count deltas, adding the latest votes and retracting superseded ones."""
    candidates, _ = split_by_bloom_filter(stored_votes, deliveries, *VOTE_KEY)
    matched = candidates.join(
        deliveries.select(VOTE_KEY).distinct(), VOTE_KEY, "left_semi"
    )
    before = _get_latest_votes(matched)
    after = _get_latest_votes(before.unionByName(deliveries))

    def to_deltas(df: DataFrame, vote_delta: int, delivery_delta: int) -> DataFrame:
        return df.selectExpr(
            "podcast_id",
            "rating",
            f"{vote_delta} AS votes",
            f"{delivery_delta} AS deliveries",
            "created_at AS last_review_at",
        )

    deltas = (
        to_deltas(after, 1, 0)
        .union(to_deltas(before, -1, 0))
        .union(to_deltas(deliveries, 0, 1))
    )
    return _merge_vote_counts(deltas)


def maintain_podcast_ratings(feed: DataFrame, output: str) -> DataFrame:
    """Maintain each podcast's average rating using the latest vote from each author.

    The stored table counts votes per podcast and rating. Retracting a vote decrements an integer,
    so rounding error does not accumulate. Each batch reads only the buckets for its vote keys.
    """
    spark = feed.sparkSession
    votes = MergingTable(spark, output, VOTES, _get_latest_votes, bucket_by=VOTE_KEY)
    ratings = MergingTable(spark, output, PODCAST_RATINGS, _merge_vote_counts)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, "batch")
        # Write the deltas first, because they depend on the votes as they were before this batch.
        append_once(
            ratings, _compute_vote_deltas(batch, votes.read_near(batch)), batch_id
        )
        append_once(votes, _get_latest_votes(batch), batch_id)
        release(batch)

    process_available_batches(
        clean_table(feed).select(*VOTES.columns),
        output,
        PODCAST_RATINGS.name,
        process_batch,
    )
    return (
        ratings.read()
        .groupBy("podcast_id")
        .agg(
            F.sum("votes").alias("reviewer_count"),
            expr("sum(rating * nullif(votes, 0)) / sum(votes) AS average_rating"),
            F.max("last_review_at").alias("last_review_at"),
            expr("sum(deliveries) - sum(votes) AS superseded_count"),
        )
    )


def stream_daily_advisory_rating(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily mean ratings per advisory rating, diverting reviews over a week late."""
    feed = read_review_stream(spark, data_dir)
    output = resolve_output_location(spark, output)
    return maintain_daily_ratings(
        feed, build_dimension_rows(*read_inputs(spark, data_dir)), output
    )


def stream_current_podcast_rating(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live rating per podcast, where an author's edit replaces their earlier vote."""
    return maintain_podcast_ratings(
        read_review_stream(spark, data_dir), resolve_output_location(spark, output)
    )
