"""Streaming jobs over the lookup call log. Late-arriving records are never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, desc, expr, window

from earshot.enrichment.answers import extract_found_responses, latest_answers
from earshot.operators.ranking import first_per_group
from earshot.schemas import LOOKUP_RESPONSES, TableSpec
from earshot.sources.tables import stream_source
from earshot.storage.scratch import resolve_output_location
from earshot.storage.table import MergingTable
from earshot.streaming.batches import append_once, process_available_batches

_FIELDS = ("artist_name", "primary_genre", "advisory_rating", "track_count_text")
LATEST_METADATA = TableSpec(
    "latest_metadata",
    {"itunes_id": "string", "response_id": "bigint", "fetched_at": "timestamp_ntz"}
    | dict.fromkeys(_FIELDS, "string"),
)
LOOKUP_HEALTH = TableSpec(
    "lookup_health",
    {
        "window_start": "timestamp_ntz",
        "call_count": "bigint",
        "failed_count": "bigint",
        "average_elapsed_ms": "double",
        "alert": "boolean",
    },
)


def upsert_latest_metadata(responses: DataFrame, output: str) -> DataFrame:
    """Upsert the latest document per store id, ignoring empty, failed and stale responses."""
    table = MergingTable(
        responses.sparkSession, output, LATEST_METADATA, latest_answers
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_once(table, latest_answers(batch), batch_id)

    process_available_batches(
        extract_found_responses(responses, *_FIELDS),
        output,
        LATEST_METADATA.name,
        process_batch,
    )
    return table.read()


def maintain_lookup_health(responses: DataFrame, output: str) -> DataFrame:
    """Maintain lookup health metrics over 30-minute windows that slide every 10 minutes.

    A window alerts when it has at least 10 calls and at least 20% of them failed. State is one row
    per window. Counts only increase, so the row with the highest count is the window's latest.
    """
    get_latest = partial(
        first_per_group, keys=["window_start"], order=[desc("call_count")]
    )
    table = MergingTable(responses.sparkSession, output, LOOKUP_HEALTH, get_latest)
    window_metrics = (
        responses.groupBy(window("fetched_at", "30 minutes", "10 minutes"))
        .agg(
            count("*").alias("call_count"),
            expr("count_if(http_status IS DISTINCT FROM 200) AS failed_count"),
            avg("elapsed_ms").alias("average_elapsed_ms"),
        )
        .selectExpr(
            "*",
            "window.start AS window_start",
            "call_count >= 10 AND 5 * failed_count >= call_count AS alert",
        )
    )
    process_available_batches(
        window_metrics,
        output,
        LOOKUP_HEALTH.name,
        partial(append_once, table),
        mode="update",
    )
    return table.read()


def stream_latest_metadata(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each podcast's latest metadata from the lookup response stream."""
    responses = stream_source(spark, data_dir, LOOKUP_RESPONSES)
    return upsert_latest_metadata(responses, resolve_output_location(spark, output))


def stream_lookup_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor lookup failure rate and latency, and alert when the service throttles requests."""
    responses = stream_source(spark, data_dir, LOOKUP_RESPONSES)
    return maintain_lookup_health(responses, resolve_output_location(spark, output))
