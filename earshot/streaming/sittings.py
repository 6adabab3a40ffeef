"""Sessionize the review stream by author, including late-arriving reviews.

Spark's session windows need either a watermark, which drops late rows, or complete output mode,
which rewrites every session in every batch. Instead, time is bucketed into slots as long as the
session gap. An author's reviews in one slot always share a session, so only per-slot aggregates
are stored. Each batch appends its own aggregates without reading existing ones, and slots are
merged into sessions at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_distinct, expr

from earshot.functions.calendar import time_bucket_of
from earshot.operators.joins import skew_join
from earshot.operators.sequences import Sequences
from earshot.schemas import TableSpec
from earshot.staging.cleaning import clean_table
from earshot.storage.scratch import resolve_output_location
from earshot.storage.table import MergingTable
from earshot.streaming.batches import append_once, process_available_batches
from earshot.streaming.deliveries import read_review_stream
from earshot.warehouse.star import average_rating, roll_up_totals, compute_review_totals

SESSION_GAP_MINUTES = 30

_SLOT_KEY = ("author_id", "slot", "podcast_id")
SLOTS = TableSpec(
    "author_slots",
    {
        "author_id": "string",
        "slot": "bigint",
        "podcast_id": "string",
        "review_count": "bigint",
        "rating_sum": "double",
        "first_review_at": "timestamp_ntz",
        "last_review_at": "timestamp_ntz",
    },
)


def sessionize_slots(slots: DataFrame) -> DataFrame:
    """Merge each author's slots into sessions, splitting at gaps over `SESSION_GAP_MINUTES`."""
    author_slot = concat_ws(":", "slot", "author_id").alias("author_slot")
    exceeds_gap = expr(
        f"first_review_at - previous_at > INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    )
    session_ids = (
        Sequences.of(roll_up_totals(slots, "author_id", "slot"), "author_id", ["slot"])
        .with_previous("previous_at", col("last_review_at"))
        .with_running_total("session", exceeds_gap.eqNullSafe(True).cast("int"))
        .rows()
        .select(author_slot, "session")
    )
    return (
        skew_join(slots.select("*", author_slot), session_ids, "author_slot", "left")
        .groupBy("author_id", "session")
        .agg(
            F.min("first_review_at").alias("session_start"),
            F.max("last_review_at").alias("session_end"),
            F.sum("review_count").alias("delivery_count"),
            count_distinct("podcast_id").alias("podcast_count"),
            average_rating(),
        )
        .drop("session")
    )


def maintain_sessions(feed: DataFrame, output: str) -> DataFrame:
    """Maintain the table of per-slot aggregates and return the sessions derived from it."""
    slots = MergingTable(
        feed.sparkSession, output, SLOTS, lambda df: roll_up_totals(df, *_SLOT_KEY)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_once(slots, compute_review_totals(batch, *_SLOT_KEY), batch_id)

    slot = time_bucket_of("created_at", SESSION_GAP_MINUTES).alias("slot")
    deliveries = clean_table(feed).select(
        "author_id", slot, "podcast_id", "rating", "created_at"
    )
    process_available_batches(deliveries, output, "author_sessions", process_batch)
    return sessionize_slots(slots.read_unmerged())


def stream_reviewer_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each author's reviews to help detect accounts that post ratings in bursts."""
    return maintain_sessions(
        read_review_stream(spark, data_dir), resolve_output_location(spark, output)
    )
