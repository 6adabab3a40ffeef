"""Stream delivered reviews into row-level tables and the lookup queue.

Each job takes the raw feed as a stream and returns the table it maintains. None uses a watermark,
so late deliveries are never dropped and results do not depend on arrival order or batch size.
Joins run per micro-batch, so skewed podcast keys can be handled as in any batch job.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from earshot import schemas
from earshot.operators.joins import fan_out_join, fingerprint, skew_join
from earshot.schemas import PARSED_REVIEW, REVIEW_FEED, TableSpec
from earshot.session import run_concurrently
from earshot.sources.tables import stream_source
from earshot.staging.cleaning import (
    clean_table,
    normalize_columns,
    is_complete,
    read_clean,
)
from earshot.storage.scratch import materialize, resolve_output_location
from earshot.storage.table import MergingTable
from earshot.streaming.batches import append_once, process_available_batches
from earshot.warehouse.dimension import build_dimension_rows, read_inputs

LIVE_FACT = TableSpec(
    "live_fact",
    {"delivery_id": "bigint", "itunes_id": "string"}
    | PARSED_REVIEW
    | {"primary_genre": "string", "advisory_rating": "string"},
)
QUARANTINE = TableSpec(
    "quarantined_deliveries", REVIEW_FEED.types | {"reason": "string"}
)
DISTINCT_REVIEWS = TableSpec("distinct_reviews", PARSED_REVIEW)
LOOKUP_QUEUE = TableSpec(
    "lookup_queue",
    {
        "itunes_id": "string",
        "waiting_count": "bigint",
        "first_received_at": "timestamp_ntz",
        "last_received_at": "timestamp_ntz",
    },
)


def stream_to_live_fact(
    feed: DataFrame, catalog: DataFrame, dimension: DataFrame, output: str
) -> DataFrame:
    """Append cleaned, enriched deliveries to the live fact table and quarantine raw rejects."""
    spark = feed.sparkSession
    fact, quarantine = (
        MergingTable(spark, output, spec) for spec in (LIVE_FACT, QUARANTINE)
    )
    metadata = dimension.select("itunes_id", "primary_genre", "advisory_rating")
    podcasts = skew_join(
        catalog.select("podcast_id", "itunes_id"), metadata, "itunes_id", "left"
    )
    podcasts = materialize(podcasts, "listings")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = skew_join(clean_table(batch), podcasts, "podcast_id")
        normalized = normalize_columns(batch.withColumn("raw", struct("*")))
        complete = is_complete(normalized)
        incomplete = normalized.filter(~complete).selectExpr(
            "raw.*", "'incomplete' AS reason"
        )
        unmatched = skew_join(
            normalized.filter(complete), podcasts, "podcast_id", "left_anti"
        )
        rejects = incomplete.union(
            unmatched.selectExpr("raw.*", "'no_podcast' AS reason")
        )
        run_concurrently(
            spark,
            partial(append_once, fact, enriched, batch_id),
            partial(append_once, quarantine, rejects, batch_id),
        )

    process_available_batches(feed, output, LIVE_FACT.name, process_batch)
    return fact.read()


def deduplicate_review_stream(feed: DataFrame, output: str) -> DataFrame:
    """Append the first occurrence of each review. State holds only digests and never expires.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated first. For a
    heavily duplicated review, only one copy in thousands is shuffled to the task for its digest.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    table = MergingTable(feed.sparkSession, output, DISTINCT_REVIEWS)
    reviews = clean_table(feed).select(*DISTINCT_REVIEWS.columns)
    reviews = reviews.withColumn("digest", fingerprint(reviews, reviews.columns))
    deduplicated = reviews.mapInArrow(
        deduplicate_batches, reviews.schema
    ).dropDuplicates(["digest"])
    process_available_batches(
        deduplicated, output, DISTINCT_REVIEWS.name, partial(append_once, table)
    )
    return table.read()


def _merge_queue_entries(waits: DataFrame, key: str = "itunes_id") -> DataFrame:
    return waits.groupBy(key).agg(
        F.sum("waiting_count").alias("waiting_count"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )


def maintain_lookup_queue(
    feed: DataFrame, catalog: DataFrame, dimension: DataFrame, output: str
) -> DataFrame:
    """Maintain one row per store id that has deliveries but is missing from the dimension."""
    queue = MergingTable(feed.sparkSession, output, LOOKUP_QUEUE, _merge_queue_entries)
    catalog_ids = (
        catalog.select("podcast_id", "itunes_id").filter("itunes_id != ''").distinct()
    )
    missing_ids = skew_join(
        catalog_ids, dimension.select("itunes_id"), "itunes_id", "left_anti"
    )
    missing_ids = materialize(missing_ids, "undescribed")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        entries = batch.selectExpr(
            "podcast_id",
            "1 AS waiting_count",
            "received_at AS first_received_at",
            "received_at AS last_received_at",
        )
        per_podcast = _merge_queue_entries(entries, "podcast_id")
        with_store_ids = fan_out_join(
            per_podcast, missing_ids, "podcast_id", keys_like=missing_ids
        )
        append_once(queue, _merge_queue_entries(with_store_ids), batch_id)

    deliveries = clean_table(feed).select("podcast_id", "received_at")
    process_available_batches(deliveries, output, LOOKUP_QUEUE.name, process_batch)
    return queue.read()


def read_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review feed in `data_dir` as a streaming DataFrame."""
    return stream_source(spark, data_dir, REVIEW_FEED)


def stream_reviews_to_fact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and enrich the review stream and append it to the live fact table."""
    documents, catalog = read_inputs(spark, data_dir)
    feed = read_review_stream(spark, data_dir)
    output = resolve_output_location(spark, output)
    return stream_to_live_fact(
        feed, catalog, build_dimension_rows(documents, catalog), output
    )


def stream_distinct_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the review stream, regardless of how often or how late duplicates arrive."""
    return deduplicate_review_stream(
        read_review_stream(spark, data_dir), resolve_output_location(spark, output)
    )


def stream_lookup_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Queue lookups for podcasts in the next catalog that receive reviews but have no metadata."""
    return maintain_lookup_queue(
        read_review_stream(spark, data_dir),
        read_clean(spark, data_dir, schemas.PODCASTS_NEXT),
        build_dimension_rows(*read_inputs(spark, data_dir)),
        resolve_output_location(spark, output),
    )
