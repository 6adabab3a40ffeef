"""Lookup runs: query a service by iTunes ID and store each response's first result as a document."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from earshot import schemas
from earshot.enrichment.answers import classify_responses
from earshot.enrichment.services import (
    LookupService,
    RecordedService,
    RemoteService,
    request_url,
)
from earshot.functions.json_text import remove_line_breaks
from earshot.schemas import TableSpec
from earshot.session import run_concurrently
from earshot.sources.tables import read_source
from earshot.staging.documents import (
    FetchedDocuments,
    asked_id,
    read_documents,
    with_fields,
)
from earshot.staging.extract import LookupIdFile, get_lookup_ids
from earshot.storage.line_file import LineFile
from earshot.storage.scratch import (
    materialize,
    resolve_output_location,
    release,
    materialize_for_reuse,
)
from earshot.storage.table import Table

log = logging.getLogger(__name__)

FAILED_IDS = TableSpec(
    "lookup_failed_ids",
    {"itunes_id": "string", "response_id": "bigint", "failure": "string"},
)
OUTCOMES = TableSpec(
    "lookup_outcomes",
    FAILED_IDS.types | {"attempts": "int", "outcome": "string", "document": "string"},
)


class LookupFailed(RuntimeError):
    """Raised when any lookup fails and `fail_on_error` is set."""


@dataclass(frozen=True)
class LookupReport:
    """Number of IDs per lookup outcome."""

    found: int = 0
    empty: int = 0
    error: int = 0

    @property
    def all_succeeded(self) -> bool:
        return not self.empty and not self.error


def load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    """Return a service that replays the responses recorded in `data_dir`."""
    return RecordedService(read_source(spark, data_dir, schemas.LOOKUP_RESPONSES))


def limit_ids(ids_df: DataFrame, limit: int | None) -> DataFrame:
    """Return the first `limit` IDs in lexicographic order, or all IDs if `limit` is None or 0."""
    return ids_df.orderBy("itunes_id").limit(limit) if limit else ids_df


def look_up(ids_df: DataFrame, service: LookupService) -> DataFrame:
    """Return one `OUTCOMES` row per ID. Every Spark action on the result calls the service again."""
    failure_reason = expr(
        "if(outcome = 'error', coalesce(failure, 'the answer is not JSON'), NULL)"
    )
    return (
        classify_responses(service(ids_df))
        .withColumn("failure", failure_reason)
        .select(*OUTCOMES.columns)
    )


def split_into_chunks(ids_df: DataFrame, service: LookupService) -> Iterator[DataFrame]:
    """Yield chunks of roughly `service.chunk_ids` IDs, or a single chunk if no size is set."""
    chunk_size = getattr(service, "chunk_ids", None)
    if not chunk_size:
        yield ids_df
        return
    num_chunks = max(-(-ids_df.count() // chunk_size), 1)
    chunked_df = ids_df.withColumn(
        "chunk", pmod(xxhash64("itunes_id"), lit(num_chunks))
    )
    # Sort before materializing so each chunk can be read without scanning the others.
    materialized_df = materialize(chunked_df.orderBy("chunk"), "ids")
    for chunk_index in range(num_chunks):
        yield materialized_df.filter(col("chunk") == chunk_index).drop("chunk")
    release(materialized_df)


def _fetch_and_store_outcomes(
    ids_df: DataFrame, service: LookupService, table: Table
) -> DataFrame:
    """Fetch and return the IDs' outcomes, overwriting `table` or appending when resuming a run."""
    if table.latest().notes.get("unfinished"):
        pending_df = ids_df.join(table.read(), "itunes_id", "left_anti")
        store = table.append
    else:
        pending_df, store = ids_df, table.replace
    for chunk_df in split_into_chunks(pending_df, service):
        store(look_up(chunk_df, service), unfinished=True)
        store = table.append
    state = table.latest()
    table.commit(state, state.folders, unfinished=False)
    return (
        table.read()
        if pending_df is ids_df
        else table.read().join(ids_df, "itunes_id", "left_semi")
    )


def fetch_documents(
    ids_df: DataFrame,
    service: LookupService,
    staging_dir: str,
    fail_on_error: bool = False,
) -> LookupReport:
    """Look up each ID once, stage the documents found and quarantine the failed IDs.

    Outcomes are persisted before they are read, so downstream steps never repeat a request.
    After an interruption, the next call requests only the IDs that have no outcome yet.
    """
    spark = ids_df.sparkSession
    outcomes_df = _fetch_and_store_outcomes(
        ids_df, service, Table(spark, staging_dir, OUTCOMES)
    )
    found_df = outcomes_df.filter("outcome = 'found'")
    failed_df = outcomes_df.filter("outcome = 'error'")
    quarantine_failed_ids = partial(
        Table(spark, staging_dir, FAILED_IDS).replace, failed_df
    )
    if fail_on_error and not failed_df.isEmpty():
        raise LookupFailed(
            f"{quarantine_failed_ids().count()} ids failed; see {staging_dir}/{FAILED_IDS.name}"
        )
    outcome_counts, *_ = run_concurrently(
        spark,
        outcomes_df.groupBy("outcome").count().collect,
        quarantine_failed_ids,
        partial(FetchedDocuments(spark, staging_dir).replace, found_df),
    )
    report = LookupReport(**dict(outcome_counts))
    log.info("%s; every lookup succeeded: %s", report, report.all_succeeded)
    return report


def fetch_missing_documents(
    ids_df: DataFrame,
    existing_df: DataFrame,
    service: LookupService,
    target_table: Table,
) -> DataFrame:
    """Look up only the IDs that have no document in `existing_df` (itunes_id, document).

    Writes every ID's outcome and document to `target_table`, whose rows can be passed as
    `existing_df` on the next run.
    """
    documents_df = existing_df.filter("document IS NOT NULL").select(
        "itunes_id", "document"
    )
    documents_df = materialize_for_reuse(documents_df, "documents")
    reused_df = documents_df.join(ids_df, "itunes_id", "left_semi").withColumn(
        "outcome", lit("stored")
    )
    checkpoint_table = Table(
        target_table.spark, f"{target_table.location}/_asked", OUTCOMES
    )
    fetched_df = _fetch_and_store_outcomes(
        ids_df.join(documents_df, "itunes_id", "left_anti"), service, checkpoint_table
    )
    return target_table.replace(
        fetched_df.unionByName(reused_df, allowMissingColumns=True)
    )


def fetch_and_store_responses(
    ids_df: DataFrame, service: RemoteService, staging_dir: str
) -> DataFrame:
    """Request each ID, store the raw responses as sharded NDJSON, then read and classify them.

    IDs that already have a stored response, e.g. from an interrupted run, are not requested again.
    """
    response_schema = "itunes_id string, request_url string, attempts int, body string"
    responses_file = LineFile(ids_df.sparkSession, staging_dir, "answers.ndjson")
    for chunk_df in split_into_chunks(
        ids_df.join(
            responses_file.read_records(response_schema), "itunes_id", "left_anti"
        ),
        service,
    ):
        responses_df = service(chunk_df).drop("response_id")
        responses_file.append_records(
            responses_df.select(request_url(service.base_url), "*")
        )
    classified_df = with_fields(
        classify_responses(responses_file.read_records(response_schema)),
        "document",
        "collection_id",
    )
    return classified_df.select(
        "itunes_id", "request_url", "attempts", "outcome", "collection_id"
    ).join(ids_df, "itunes_id", "left_semi")


def read_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs to look up from the source catalog."""
    return get_lookup_ids(read_source(spark, data_dir, schemas.PODCASTS))


def fetch_podcast_metadata(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: LookupService | None = None,
) -> DataFrame:
    """Look up every iTunes ID in the catalog and return the documents found."""
    staging_dir = resolve_output_location(spark, output)
    id_file = LookupIdFile(spark, staging_dir)
    id_file.replace(read_catalog_ids(spark, data_dir))
    fetch_documents(
        id_file.read(), service or load_recorded_service(spark, data_dir), staging_dir
    )
    found_df = Table(spark, staging_dir, OUTCOMES).read().filter("outcome = 'found'")
    documents_df = found_df.select("itunes_id", "response_id", "document")
    return with_fields(
        documents_df, "document", "collection_id", "artist_name", "track_count_text"
    )


def fetch_metadata_trial(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = 10,
    service: LookupService | None = None,
) -> DataFrame:
    """Look up only the first `limit` IDs as a cheap smoke test before a full run."""
    ids_df = materialize(limit_ids(read_catalog_ids(spark, data_dir), limit), "ids")
    outcomes_df = look_up(ids_df, service or load_recorded_service(spark, data_dir))
    return with_fields(outcomes_df, "document", "collection_id").select(
        "itunes_id", request_url(), "outcome", "collection_id"
    )


def fetch_missing_metadata(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: LookupService | None = None,
) -> DataFrame:
    """Resume a lookup run: reuse existing documents and request only the remaining IDs."""
    outcomes_table = Table(spark, resolve_output_location(spark, output), OUTCOMES)
    existing_df = read_documents(spark, data_dir).select(
        asked_id(), remove_line_breaks("metadata").alias("document")
    )
    if outcomes_table.is_filled():
        previously_fetched_df = outcomes_table.read().join(
            existing_df, "itunes_id", "left_anti"
        )
        existing_df = existing_df.union(
            previously_fetched_df.select(*existing_df.columns)
        )
    ids_df = read_catalog_ids(spark, data_dir)
    service = service or load_recorded_service(spark, data_dir)
    outcomes_df = fetch_missing_documents(ids_df, existing_df, service, outcomes_table)
    fields = ("collection_id", "track_count_text")
    return with_fields(outcomes_df, "document", *fields).select(
        "itunes_id", "outcome", "response_id", *fields
    )
