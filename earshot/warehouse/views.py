"""SQL views that expose the warehouse tables to analysts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from earshot import schemas
from earshot.storage.files import escape_glob
from earshot.storage.table import Table

VIEWS = {
    "f_reviews": schemas.FACT,
    "d_podcasts": schemas.DIMENSION,
    "s_reviews": schemas.STAGED_REVIEWS,
    "s_podcasts": schemas.STAGED_PODCASTS,
    "s_categories": schemas.STAGED_CATEGORIES,
    "s_documents": schemas.STAGED_DOCUMENTS,
}


def _get_populated_tables(spark: SparkSession, warehouse: str) -> dict[str, Table]:
    """Return populated tables by view name. Other tables get no view, so querying them fails."""
    tables = {name: Table(spark, warehouse, spec) for name, spec in VIEWS.items()}
    populated = {name: table for name, table in tables.items() if table.is_filled()}
    if not populated:
        raise FileNotFoundError(f"{warehouse} holds no warehouse")
    return populated


def register_views(spark: SparkSession, warehouse: str) -> None:
    """Register the current table snapshots as temporary views in this session."""
    for name in VIEWS:
        spark.catalog.dropTempView(name)
    for name, table in _get_populated_tables(spark, warehouse).items():
        table.read().createOrReplaceTempView(name)


def publish_views(spark: SparkSession, warehouse: str, database: str) -> None:
    """Create or replace persistent views in `database` over the current table snapshots.

    Dashboards and other sessions then need only the catalog. Call this after each load or
    compaction; until then the views reference the previous snapshot, whose files may be deleted.
    """
    tables = _get_populated_tables(spark, warehouse)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, table in tables.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {_build_view_query(table)}"
        )


def _build_view_query(table: Table) -> str:
    columns = dict(zip(table.spec.columns, table.spec.casts))
    if key_offset := table.key_shift():
        columns[table.spec.key] = f"{table.spec.key} - {key_offset} AS {table.spec.key}"
    path_glob = f"{escape_glob(table.location)}/{{{','.join(table.latest().folders)}}}"
    return f"SELECT {', '.join(columns.values())} FROM parquet.{_quote_identifier(path_glob)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
