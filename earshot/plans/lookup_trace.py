"""Trace each requested store id from its lookup to the dimension or quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, sort_array

from earshot import schemas
from earshot.enrichment.lookup import OUTCOMES
from earshot.enrichment.services import LookupService
from earshot.plans.full_refresh import create_full_refresh
from earshot.staging.documents import asked_id, with_fields
from earshot.storage.table import Table
from earshot.warehouse.dimension import REJECTS


def trace_lookup_outcomes(
    spark: SparkSession, staging_dir: str, warehouse_dir: str
) -> DataFrame:
    """Return one row per id requested by the last full refresh, based on its output tables.

    The `fate` column holds the final status: `empty` or `error` if no document was fetched,
    `ignored` if the document has no store id, `rejected` if it failed validation (see `reasons`),
    and `loaded` otherwise.
    """
    outcomes_df = Table(spark, staging_dir, OUTCOMES).read_filled()
    staged_df = Table(spark, warehouse_dir, schemas.STAGED_DOCUMENTS).read_filled()
    document_ids_df = with_fields(staged_df, "metadata", "collection_id").select(
        asked_id(), "collection_id"
    )
    rejected_df = (
        Table(spark, warehouse_dir, REJECTS)
        .read_filled()
        .groupBy(col("asked_id").alias("itunes_id"))
        .agg(sort_array(collect_set("reason")).alias("reasons"))
    )
    return (
        outcomes_df.join(document_ids_df, "itunes_id", "left")
        .join(rejected_df, "itunes_id", "left")
        .selectExpr(
            "itunes_id AS asked_id",
            "response_id",
            "collection_id",
            "CASE WHEN outcome != 'found' THEN outcome WHEN collection_id IS NULL THEN 'ignored'"
            " WHEN reasons IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS fate",
            "coalesce(reasons, array()) AS reasons",
        )
    )


def trace_lookups_to_dimension(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: LookupService | None = None,
) -> DataFrame:
    """Load the dimension from fresh lookups and return the final status of each requested id."""
    refresh = create_full_refresh(spark, data_dir, output, service)
    refresh.run_dimension()
    return trace_lookup_outcomes(spark, refresh.staging, refresh.warehouse)
