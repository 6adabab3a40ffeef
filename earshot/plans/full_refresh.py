"""Full refresh pipeline: load the star schema from the source tables and the lookup service."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas
from earshot.enrichment.lookup import (
    OUTCOMES,
    read_catalog_ids,
    fetch_documents,
    limit_ids,
    load_recorded_service,
)
from earshot.enrichment.services import LookupService
from earshot.plans.journal import StepJournal
from earshot.schemas import TableSpec
from earshot.session import run_concurrently
from earshot.staging.delimited_load import TARGETS, file_pattern, parse_or_fail
from earshot.staging.documents import (
    DOCUMENT_SUFFIX,
    FetchedDocuments,
    as_document_files,
    filter_valid_documents,
    with_fields,
)
from earshot.staging.extract import LookupIdFile, get_extract_file, extract_table
from earshot.storage.scratch import resolve_output_location
from earshot.storage.table import Table
from earshot.warehouse.dimension import publish_dimension
from earshot.warehouse.fact import publish_fact
from earshot.warehouse.star import compute_review_totals

log = logging.getLogger(__name__)

SOURCES = (schemas.REVIEWS, schemas.PODCASTS, schemas.CATEGORIES)
STAGING_TABLES = (*TARGETS.values(), schemas.STAGED_DOCUMENTS)
FINAL_TABLES = (schemas.DIMENSION, schemas.FACT)

# Named steps that run sequentially.
StepChain = dict[str, Callable[[], object]]


@dataclass(frozen=True)
class FullRefresh:
    """Rebuilds the star schema under `warehouse` from the tables in `source`, via `staging`.

    Every step fully overwrites its output, so steps are safe to rerun and partial output from an
    interrupted step is never read. The existing fact and dimension stay readable until replaced.

    `service` defaults to replaying the source's recorded responses, and `id_limit` caps the ids
    looked up for a trial run. If `strict`, a failed lookup or a rejected document fails the load
    instead of being quarantined.
    """

    spark: SparkSession
    source: str
    staging: str
    warehouse: str
    service: LookupService | None = None
    id_limit: int | None = None
    strict: bool = False

    def run(self, until: str | None = None) -> None:
        """Run from a clean state. `until` names the last phase to run: `prepare` or `stage`."""
        StepJournal(self.spark, self.warehouse).start_over()
        self.resume(until)

    def resume(self, until: str | None = None) -> None:
        """Resume the latest run, skipping completed steps."""
        phases = self._phases()
        if until is not None and until not in phases:
            raise ValueError(f"unknown phase {until!r}; choose from {list(phases)}")
        journal = StepJournal(self.spark, self.warehouse)
        completed_steps = journal.finished()

        def run_chain(chain: StepChain) -> None:
            for name, step in chain.items():
                if name not in completed_steps:
                    step()
                    journal.record(name)
                    log.info("Finished %s", name)

        for phase, chains in phases.items():
            run_concurrently(
                self.spark, *(partial(run_chain, chain) for chain in chains)
            )
            if phase == until:
                break

    def run_dimension(self) -> None:
        """Run only the steps needed to build the dimension, leaving the reviews unchanged."""
        run_concurrently(
            self.spark,
            *(
                partial(_run_steps, chain)
                for chain in (self._staging(schemas.PODCASTS), self._fetching())
            ),
        )
        self._publish_dimension()

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.warehouse, spec)

    def _phases(self) -> dict[str, list[StepChain]]:
        """Return the phases in execution order. Chains within a phase are independent."""
        return {
            "prepare": [
                {"clear_staging": self._clear_staging},
                {"create_tables": self._create},
            ],
            "stage": [*map(self._staging, SOURCES), self._fetching()],
            "publish": [
                {"dimension": self._publish_dimension},
                {"fact": self._publish_fact},
            ],
        }

    def _staging(self, source_spec: TableSpec) -> StepChain:
        return {
            f"extract_{source_spec.name}": partial(self._extract, source_spec),
            f"load_{source_spec.name}": partial(self._load, source_spec),
        }

    def _fetching(self) -> StepChain:
        return {
            "extract_ids": self._extract_ids,
            "look_up": self._look_up,
            "load_documents": self._load_documents,
        }

    def _clear_staging(self) -> None:
        files = [get_extract_file(self.spark, self.staging, spec) for spec in SOURCES]
        files += [
            file_cls(self.spark, self.staging).file
            for file_cls in (LookupIdFile, FetchedDocuments)
        ]
        tables = [
            Table(self.spark, self.staging, OUTCOMES),
            *map(self.table, STAGING_TABLES),
        ]
        run_concurrently(self.spark, *(dataset.clear for dataset in files + tables))

    def _create(self) -> None:
        for spec in FINAL_TABLES:
            self.table(spec).create()

    def _extract(self, source_spec: TableSpec) -> None:
        extract_table(self.spark, self.source, source_spec, self.staging)

    def _load(self, source_spec: TableSpec) -> None:
        target_spec = TARGETS[source_spec.name]
        lines_df = get_extract_file(self.spark, self.staging, source_spec).read(
            file_pattern(source_spec.name)
        )
        self.table(target_spec).replace(parse_or_fail(lines_df, target_spec))

    def _extract_ids(self) -> None:
        LookupIdFile(self.spark, self.staging).replace(
            read_catalog_ids(self.spark, self.source)
        )

    def _look_up(self) -> None:
        ids_df = limit_ids(LookupIdFile(self.spark, self.staging).read(), self.id_limit)
        service = self.service or load_recorded_service(self.spark, self.source)
        fetch_documents(ids_df, service, self.staging, fail_on_error=self.strict)

    def _load_documents(self) -> None:
        fetched_df = FetchedDocuments(self.spark, self.staging).read(
            f"*{DOCUMENT_SUFFIX}"
        )
        self.table(schemas.STAGED_DOCUMENTS).replace(
            filter_valid_documents(as_document_files(fetched_df))
        )

    def _publish_dimension(self) -> None:
        documents_df = self.table(schemas.STAGED_DOCUMENTS).read()
        catalog_df = self.table(schemas.STAGED_PODCASTS).read()
        publish_dimension(documents_df, catalog_df, self.warehouse, self.strict)

    def _publish_fact(self) -> None:
        reviews_df = self.table(schemas.STAGED_REVIEWS).read()
        publish_fact(
            reviews_df, self.table(schemas.STAGED_PODCASTS).read(), self.warehouse
        )


def _run_steps(chain: StepChain) -> None:
    for step in chain.values():
        step()


def summarize_star(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return metadata and review statistics for each store id in the fact or dimension table."""
    totals_df = compute_review_totals(
        Table(spark, warehouse, schemas.FACT).read(), "itunes_id"
    )
    dimension_df = Table(spark, warehouse, schemas.DIMENSION).read()
    return dimension_df.join(totals_df, "itunes_id", "full").selectExpr(
        "itunes_id",
        "podcast_id",
        "artist_name",
        "advisory_rating",
        "track_count",
        "coalesce(review_count, 0) AS review_count",
        "rating_sum / review_count AS average_rating",
        "last_review_at",
    )


def count_table_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the rows and distinct ids in each of the six staging and final tables."""

    def count_rows(spec: TableSpec) -> DataFrame:
        df = Table(spark, warehouse, spec).read()
        id_column = "itunes_id" if spec in FINAL_TABLES else "podcast_id"
        if spec is schemas.STAGED_DOCUMENTS:
            df = with_fields(df, "metadata", "collection_id")
            id_column = "collection_id"
        return df.selectExpr(
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {id_column}) AS id_count",
        )

    return reduce(DataFrame.union, map(count_rows, (*STAGING_TABLES, *FINAL_TABLES)))


def create_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    service: LookupService | None,
) -> FullRefresh:
    """Create a refresh that writes to the `staging` and `warehouse` directories under `output`."""
    output_dir = resolve_output_location(spark, output)
    return FullRefresh(
        spark, data_dir, f"{output_dir}/staging", f"{output_dir}/warehouse", service
    )


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: LookupService | None = None,
) -> DataFrame:
    """Rebuild the star schema from a clean state and return its summary."""
    refresh = create_full_refresh(spark, data_dir, output, service)
    refresh.run()
    return summarize_star(spark, refresh.warehouse)


def warehouse_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: LookupService | None = None,
) -> DataFrame:
    """Stop the load after the `stage` phase, resume it, and return row and id counts per table."""
    refresh = create_full_refresh(spark, data_dir, output, service)
    refresh.run(until="stage")
    refresh.resume()
    return count_table_rows(spark, refresh.warehouse)
