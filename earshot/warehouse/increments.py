"""Incrementally update the star schema from new deliveries, without a full refresh."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    posexplode,
    struct,
    to_json,
)

from earshot import schemas
from earshot.enrichment.lookup import fetch_documents, load_recorded_service
from earshot.enrichment.services import LookupService
from earshot.functions.calendar import month_of
from earshot.operators.joins import find_new_rows
from earshot.operators.ranking import first_per_group
from earshot.operators.sieve import split_by_bloom_filter
from earshot.schemas import DIMENSION, FACT, PARSED_REVIEW, TableSpec
from earshot.session import run_concurrently
from earshot.sources.literal import create_literal_dataframe
from earshot.sources.tables import read_source
from earshot.staging.cleaning import clean_table, read_clean
from earshot.staging.documents import FetchedDocuments, as_document_files
from earshot.staging.extract import get_lookup_ids
from earshot.storage.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_location,
    release,
    materialize_for_reuse,
)
from earshot.storage.table import MergingTable, MonthlyTable, Table
from earshot.warehouse import dimension
from earshot.warehouse.fact import with_store_id

VOTE_KEY = ["podcast_id", "author_id"]
CURRENT_REVIEWS = TableSpec(
    "current_reviews",
    PARSED_REVIEW | {"delivery_id": "bigint", "action": "string", "merge_no": "int"},
)


def get_incremental_fact_table(spark: SparkSession, warehouse: str) -> MonthlyTable:
    """Return the fact table with `added_in`: the load month for appended rows, otherwise null."""
    return MonthlyTable(spark, warehouse, FACT.extended(added_in="date"))


def find_new_reviews(table: MonthlyTable, candidates: DataFrame) -> DataFrame:
    """Return candidate reviews not already in the table, reading only their month partitions."""
    table.lay_out()
    months = [
        month for (month,) in candidates.select(table.month()).distinct().collect()
    ]
    compare_columns = [
        name for name in table.spec.supplied_columns if name != "added_in"
    ]
    return find_new_rows(
        candidates,
        table.read_months(months),
        compare_columns,
        ["author_id", "created_at"],
    )


def stage_new_reviews(staging_table: MonthlyTable, deliveries: DataFrame) -> None:
    """Deduplicate cleaned deliveries and append the reviews that are not already staged."""
    reviews = materialize(deliveries.select(*PARSED_REVIEW).distinct(), "reviews")
    staging_table.append(find_new_reviews(staging_table, reviews))
    release(reviews)


def build_candidate_rows(deliveries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build distinct fact rows from cleaned deliveries; `added_in` is the month first received."""
    reviews = deliveries.groupBy(*PARSED_REVIEW).agg(
        F.min(month_of("received_at")).alias("added_in")
    )
    catalog_ids = catalog.select("podcast_id", "itunes_id").distinct()
    return materialize(
        with_store_id(materialize_for_reuse(reviews, "reviews"), catalog_ids), "offered"
    )


def append_monthly(
    fact: MonthlyTable,
    candidates: DataFrame,
    after_load: Callable[[], object] = lambda: None,
) -> None:
    """Append new rows from `build_candidate_rows` to `fact`, one load per month, oldest first.

    Each candidate belongs to one load month, so a single scan of the fact table covers all loads.
    """
    new_rows = find_new_reviews(fact, candidates)
    new_rows, metrics = materialize_with_metrics(
        new_rows, "unseen", months="collect_set(string(added_in))"
    )
    for month in sorted(metrics["months"]):
        fact.append(new_rows.filter(f"added_in = DATE '{month}'"))
        after_load()
    release(new_rows)


def open_growing_fact(
    spark: SparkSession, data_dir: str, warehouse: str
) -> tuple[MonthlyTable, DataFrame]:
    """Return the fact table, built from the snapshot if needed, and the feed's candidate rows.

    Some analyses read the staged reviews, so if there are any, the feed is appended to them first.
    """
    fact = get_incremental_fact_table(spark, warehouse)
    catalog = read_clean(spark, data_dir, schemas.PODCASTS)
    staging_table = MonthlyTable(spark, warehouse, schemas.STAGED_REVIEWS)
    deliveries = read_clean(spark, data_dir, schemas.REVIEW_FEED)

    def prepare_tables() -> None:
        if not fact.is_filled():
            initial_rows = with_store_id(
                read_clean(spark, data_dir, schemas.REVIEWS), catalog
            )
            fact.replace(initial_rows.withColumn("added_in", lit(None)))
        if staging_table.is_filled():
            stage_new_reviews(staging_table, deliveries)

    _, candidates = run_concurrently(
        spark, prepare_tables, lambda: build_candidate_rows(deliveries, catalog)
    )
    return fact, candidates


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review per podcast and author."""
    order = [desc(name) for name in ("created_at", "rating", "title", "content")]
    return first_per_group(reviews, VOTE_KEY, order)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return first_per_group(versions, VOTE_KEY, [desc("merge_no")])


def get_current_review_table(spark: SparkSession, location: str) -> MergingTable:
    """Return the table holding the current review per podcast and author.

    Each merge appends only the inserted and updated rows.
    """
    return MergingTable(
        spark, location, CURRENT_REVIEWS, _get_latest_versions, bucket_by=VOTE_KEY
    )


def upsert_review_edits(table: MergingTable, deliveries: DataFrame) -> DataFrame:
    """Upsert cleaned deliveries into the current review table, ignoring stale ones.

    Reads only keys and timestamps from the affected buckets, and never rewrites stored rows.
    Returns the merged table with each row's `action` and the `delivery_id` applied to it, if any.
    """
    latest = first_per_group(
        deliveries, VOTE_KEY, [desc("created_at"), desc("delivery_id")]
    )
    changes = materialize(latest, "changes")
    merge_no = table.latest().number
    possible_matches, _ = split_by_bloom_filter(
        table.read_near(changes), changes, *VOTE_KEY
    )
    stored = possible_matches.groupBy(VOTE_KEY).agg(
        F.max("created_at").alias("stored_at")
    )
    upserts = (
        changes.join(stored, VOTE_KEY, "left")
        .filter("stored_at IS NULL OR created_at >= stored_at")
        .withColumn("action", expr("if(stored_at IS NULL, 'inserted', 'updated')"))
    )
    upserts = materialize(upserts.withColumn("merge_no", lit(merge_no)), "winners")
    table.append(upserts)
    for df in (changes, upserts):
        release(df)
    return table.read().selectExpr(
        *PARSED_REVIEW,
        f"if(merge_no = {merge_no}, delivery_id, NULL) AS delivery_id",
        f"if(merge_no = {merge_no}, action, 'kept') AS action",
    )


def upsert_dimension(table: Table, incoming: DataFrame) -> DataFrame:
    """Upsert rows into the dimension table without deleting any, and record each row's `action`."""
    attributes = struct(*(name for name in DIMENSION.columns if name != DIMENSION.key))
    stored = table.read().select(DIMENSION.key, attributes.alias("old"))
    joined = stored.join(
        incoming.select(DIMENSION.key, attributes.alias("new")), DIMENSION.key, "full"
    )
    merged = joined.selectExpr(
        DIMENSION.key,
        "coalesce(new, old) AS winner",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'retained'"
        " WHEN new = old THEN 'unchanged' ELSE 'updated' END AS action",
    ).select(DIMENSION.key, "winner.*", "action")
    return table.extended(action="string").replace(merged)


def refresh_dimension(
    raw_catalog: DataFrame, service: LookupService, warehouse: str
) -> DataFrame:
    """Fetch documents for a catalog's ids, quarantine invalid ones and upsert the rest."""
    spark = raw_catalog.sparkSession
    staging_dir = f"{warehouse}/_lookups"
    fetch_documents(get_lookup_ids(raw_catalog), service, staging_dir)
    documents = as_document_files(FetchedDocuments(spark, staging_dir).read())
    validated = dimension.validate_documents(documents, clean_table(raw_catalog))
    _, merged = run_concurrently(
        spark,
        lambda: dimension.quarantine_rejects(validated, warehouse),
        lambda: upsert_dimension(
            Table(spark, warehouse, DIMENSION), dimension.filter_accepted(validated)
        ),
    )
    return merged


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return podcasts whose row sets differ between two raw catalogs, with the changed columns."""
    columns = [name for name in schemas.PODCASTS.columns if name != "podcast_id"]
    combined = old.selectExpr("*", "true AS in_old").unionByName(
        new.selectExpr("*", "false AS in_old")
    )

    # `facet` 0 is the whole row and the rest are its columns; each is compared as a set per podcast.
    row_and_columns = array(to_json(array(*columns)), *columns)
    distinct_values = (
        combined.filter("podcast_id IS NOT NULL")
        .select(
            "podcast_id", "in_old", posexplode(row_and_columns).alias("facet", "value")
        )
        .groupBy("podcast_id", "facet", "value")
        .agg(expr("bool_or(in_old) AS in_old"), expr("bool_or(NOT in_old) AS in_new"))
    )
    changed_columns_sql = ", ".join(
        f"if(bool_or(facet = {position} AND in_old != in_new), '{name}', NULL)"
        for position, name in enumerate(columns, 1)
    )
    podcasts = distinct_values.groupBy("podcast_id").agg(
        expr("count_if(facet = 0 AND in_old) AS old_rows"),
        expr("count_if(facet = 0 AND in_new) AS new_rows"),
        expr("bool_or(in_old != in_new) AS differs"),
        expr(f"array({changed_columns_sql}) AS differing"),
    )
    return podcasts.filter("differs").selectExpr(
        "podcast_id",
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END"
        " AS change_type",
        "old_rows",
        "new_rows",
        "if(old_rows > 0 AND new_rows > 0, array_compact(differing), array()) AS changed_columns",
    )


def fact_incremental_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally append the feed to the fact table without duplicating rows or keys."""
    fact, candidates = open_growing_fact(
        spark, data_dir, resolve_output_location(spark, output)
    )
    append_monthly(fact, candidates)
    return fact.read()


def compact_review_fact(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Append the feed to the fact table, compact its files, and return per-month statistics."""
    fact, candidates = open_growing_fact(
        spark, data_dir, resolve_output_location(spark, output)
    )
    append_monthly(fact, candidates)
    fact.compact(rows_per_file)
    file_counts = [*fact.files_per_month().items()]
    return (
        fact.read()
        .groupBy(
            fact.month().alias("month"), month_of("created_at").alias("review_month")
        )
        .agg(
            count("*").alias("review_count"),
            count("added_in").alias("appended_count"),
            count_distinct("itunes_id").alias("podcast_count"),
            avg("rating").alias("average_rating"),
        )
        .join(
            create_literal_dataframe(
                spark, file_counts, {"month": "string", "file_count": "bigint"}
            ),
            "month",
        )
        .drop("month")
    )


def merge_review_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into a table holding the current review per podcast and author."""
    table = get_current_review_table(spark, resolve_output_location(spark, output))
    if not table.is_filled():
        reviews = get_latest_reviews(read_clean(spark, data_dir, schemas.REVIEWS))
        null_merge_columns = dict.fromkeys(
            ("delivery_id", "action", "merge_no"), lit(None)
        )
        table.replace(reviews.withColumns(null_merge_columns))
    return upsert_review_edits(table, read_clean(spark, data_dir, schemas.REVIEW_FEED))


def dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: LookupService | None = None,
) -> DataFrame:
    """Refresh the dimension table from the next catalog, keeping podcasts whose lookup failed."""
    warehouse = resolve_output_location(spark, output)
    table = Table(spark, warehouse, DIMENSION)
    if not table.is_filled():
        table.replace(
            dimension.build_dimension_rows(*dimension.read_inputs(spark, data_dir))
        )
    catalog = read_source(spark, data_dir, schemas.PODCASTS_NEXT)
    return refresh_dimension(
        catalog, service or load_recorded_service(spark, data_dir), warehouse
    )


def podcast_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff two catalog snapshots so that a refresh can process only the changed podcasts."""
    return diff_catalogs(
        read_source(spark, data_dir, schemas.PODCASTS),
        read_source(spark, data_dir, schemas.PODCASTS_NEXT),
    )
