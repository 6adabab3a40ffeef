"""Podcast metadata history and point-in-time joins, built from the lookup response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, when

from earshot import schemas
from earshot.enrichment.answers import extract_found_responses
from earshot.operators.joins import skew_join
from earshot.operators.sequences import Sequences, as_of_join
from earshot.schemas import TableSpec
from earshot.sources.tables import read_source
from earshot.staging.cleaning import read_clean
from earshot.storage.scratch import resolve_output_location
from earshot.storage.table import Table

TRACKED_FIELDS = ("artist_name", "primary_genre", "advisory_rating")
HISTORY = TableSpec(
    "metadata_history",
    {"itunes_id": "string", "version_no": "int"}
    | dict.fromkeys(TRACKED_FIELDS, "string")
    | {
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "response_count": "bigint",
    },
)


def build_metadata_versions(response_log: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows per id, starting a new version when any of `TRACKED_FIELDS` changes."""
    tracked_values = struct(*TRACKED_FIELDS)
    versioned = (
        Sequences.of(
            extract_found_responses(response_log, *TRACKED_FIELDS),
            "itunes_id",
            ["fetched_at", "response_id"],
        )
        .with_previous("previous", tracked_values)
        .with_running_total(
            "run", (~tracked_values.eqNullSafe(col("previous"))).cast("int")
        )
        .rows()
    )
    # Also assign each response to the previous version; the earliest one sets its `valid_to`.
    exploded = versioned.withColumn("version_no", expr("explode(array(run, run - 1))"))
    is_own_version = col("version_no") == col("run")
    return (
        exploded.filter("version_no > 0")
        .groupBy("itunes_id", "version_no")
        .agg(
            *(
                F.max(when(is_own_version, col(name))).alias(name)
                for name in TRACKED_FIELDS
            ),
            F.min("fetched_at").alias("valid_from"),
            F.min(when(~is_own_version, col("fetched_at"))).alias("valid_to"),
            count_if(is_own_version).alias("response_count"),
        )
    )


def join_metadata_as_of(
    review_feed: DataFrame, catalog: DataFrame, response_log: DataFrame
) -> DataFrame:
    """Join each cleaned feed record to the latest document fetched at or before `created_at`."""
    reviews_with_ids = skew_join(
        review_feed.select("delivery_id", "podcast_id", "created_at", "rating"),
        catalog.select("podcast_id", "itunes_id").distinct(),
        "podcast_id",
    )
    fields = ("advisory_rating", "primary_genre")
    enriched_reviews = as_of_join(
        reviews_with_ids.drop("podcast_id"),
        extract_found_responses(response_log, *fields),
        "itunes_id",
        event_order=("created_at", "delivery_id"),
        version_order=("fetched_at", "response_id"),
    )
    return enriched_reviews.select(
        "delivery_id", "itunes_id", "created_at", "rating", "response_id", *fields
    )


def metadata_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each podcast's artist, genre and advisory rating."""
    response_log = read_source(spark, data_dir, schemas.LOOKUP_RESPONSES)
    return Table(spark, resolve_output_location(spark, output), HISTORY).replace(
        build_metadata_versions(response_log)
    )


def reviews_with_metadata_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each review in the feed with the metadata known as of its creation time."""
    return join_metadata_as_of(
        read_clean(spark, data_dir, schemas.REVIEW_FEED),
        read_clean(spark, data_dir, schemas.PODCASTS),
        read_source(spark, data_dir, schemas.LOOKUP_RESPONSES),
    )
