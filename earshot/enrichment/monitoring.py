"""Monitoring metrics for lookup runs. A run is one calendar day of the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    percentile_approx,
    struct,
)

from earshot import schemas
from earshot.enrichment.answers import (
    extract_found_responses,
    classify_responses,
    latest_answers,
)
from earshot.enrichment.lookup import read_catalog_ids
from earshot.functions.calendar import day_of
from earshot.operators.joins import skew_join
from earshot.operators.sequences import Sequences
from earshot.sources.tables import read_source
from earshot.storage.scratch import materialize_for_reuse

_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
_RANK_ERROR = 0.0002


def summarize_run_outcomes(responses: DataFrame) -> DataFrame:
    """Count calls and ids per run, classifying each id by the outcome of its latest call."""
    latest_per_id = responses.groupBy(
        day_of("fetched_at").alias("run_date"), "itunes_id"
    ).agg(
        count("*").alias("calls"),
        max_by("body", struct("fetched_at", "response_id")).alias("body"),
    )
    return (
        classify_responses(latest_per_id)
        .groupBy("run_date")
        .agg(
            F.sum("calls").alias("call_count"),
            count("*").alias("id_count"),
            expr("count_if(calls > 1) AS repeated_ids"),
            expr("count_if(outcome = 'found') AS found_ids"),
            expr("count_if(outcome = 'empty') AS empty_ids"),
            expr("count_if(outcome = 'error') AS error_ids"),
            expr("bool_and(outcome = 'found') AS all_succeeded"),
        )
    )


def compute_latency_quantiles(responses: DataFrame) -> DataFrame:
    """Compute latency quantiles (from a mergeable sketch) and the maximum per run and status."""
    quantiles = percentile_approx(
        "elapsed_ms", list(_QUANTILES.values()), int(1 / _RANK_ERROR)
    )
    return (
        responses.filter("elapsed_ms IS NOT NULL")
        .groupBy(day_of("fetched_at").alias("run_date"), "http_status")
        .agg(
            count("*").alias("call_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )


def compute_retry_yield(responses: DataFrame) -> DataFrame:
    """Count all calls, and those returning an id's first document, per run and attempt number.

    `needless_calls` counts calls made after the id was already found.
    """
    calls = classify_responses(responses).selectExpr(
        "concat_ws(' ', date(fetched_at), itunes_id) AS id_in_run",
        "fetched_at",
        "response_id",
        "int(document IS NOT NULL) AS found",
    )
    return (
        Sequences.of(calls, "id_in_run", ["fetched_at", "response_id"])
        .with_running_total("attempts", lit(1))
        .with_running_total("finds", col("found"))
        .rows()
        .groupBy(
            day_of("fetched_at").alias("run_date"),
            expr("int(attempts) AS attempt_no"),
        )
        .agg(
            expr("count(*) AS call_count"),
            expr("count_if(found = 1 AND finds = 1) AS first_finds"),
            expr("count_if(finds > found) AS needless_calls"),
        )
    )


def find_mismatched_responses(
    responses: DataFrame, catalog_ids: DataFrame
) -> DataFrame:
    """Return the ids whose latest response is a document with a different or missing store id."""
    latest_found = extract_found_responses(latest_answers(responses), "collection_id")
    mismatched = materialize_for_reuse(
        latest_found.filter("collection_id IS DISTINCT FROM itunes_id"), "astray"
    )
    catalog = catalog_ids.selectExpr("itunes_id AS collection_id", "true AS is_listed")
    return skew_join(mismatched, catalog, "collection_id", "left").selectExpr(
        "itunes_id",
        "response_id",
        "collection_id",
        "CASE WHEN collection_id IS NULL THEN 'no_id' WHEN is_listed THEN 'other_podcast'"
        " ELSE 'unlisted_id' END AS mismatch",
    )


def lookup_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of found, empty and failed ids for each lookup run."""
    return summarize_run_outcomes(
        read_source(spark, data_dir, schemas.LOOKUP_RESPONSES)
    )


def approx_lookup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency, to help tune timeouts and concurrency."""
    return compute_latency_quantiles(
        read_source(spark, data_dir, schemas.LOOKUP_RESPONSES)
    )


def lookup_retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many ids each retry recovers, to help tune the number of attempts."""
    return compute_retry_yield(read_source(spark, data_dir, schemas.LOOKUP_RESPONSES))


def lookup_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lookups classified as found whose document does not match the requested podcast."""
    responses = read_source(spark, data_dir, schemas.LOOKUP_RESPONSES)
    return find_mismatched_responses(responses, read_catalog_ids(spark, data_dir))
