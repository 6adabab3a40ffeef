"""Daily incremental refresh of the staged reviews, fact table, dimension table and marts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from earshot import schemas
from earshot.enrichment.lookup import load_recorded_service
from earshot.enrichment.services import LookupService
from earshot.functions.calendar import month_of
from earshot.operators.joins import join_partitioned_by_group, skew_join
from earshot.schemas import PARSED_REVIEW, TableSpec
from earshot.session import run_concurrently
from earshot.sources.tables import read_source
from earshot.staging.cleaning import clean_table, read_clean
from earshot.storage.scratch import materialize, resolve_output_location, release
from earshot.storage.table import GroupedMonthlyTable, MonthlyTable, Table
from earshot.warehouse import dimension, increments, marts
from earshot.warehouse.fact import with_store_id

PENDING_REVIEWS = TableSpec("waiting_reviews", PARSED_REVIEW)
MARTS = ("advisory", "genre", "month", "staged", "waiting")


@dataclass(frozen=True)
class DailyRefresh:
    """Incrementally updates a warehouse initialized by `start` or a full refresh.

    Reviews whose podcast has not yet appeared in a catalog are held in a pending table and loaded
    into the fact table once it does. The staging and fact tables are append-only. Every step is
    idempotent, so an interrupted refresh can be completed by rerunning it.
    """

    spark: SparkSession
    warehouse: str

    @property
    def staged(self) -> MonthlyTable:
        return MonthlyTable(self.spark, self.warehouse, schemas.STAGED_REVIEWS)

    @property
    def fact(self) -> MonthlyTable:
        return increments.get_incremental_fact_table(self.spark, self.warehouse)

    @property
    def waiting(self) -> Table:
        return Table(self.spark, self.warehouse, PENDING_REVIEWS)

    def start(
        self, reviews: DataFrame, documents: DataFrame, catalog: DataFrame
    ) -> None:
        """Rebuild the warehouse and marts from cleaned reviews, documents and a cleaned catalog."""
        run_concurrently(
            self.spark,
            partial(self._load_reviews, reviews, catalog),
            partial(dimension.publish_dimension, documents, catalog, self.warehouse),
        )
        self._publish_marts()

    def run(
        self,
        catalog: DataFrame,
        deliveries: DataFrame,
        service: LookupService | None = None,
    ) -> None:
        """Ingest a raw catalog and raw deliveries, and refresh the dimension if given a service."""
        steps = [
            partial(self._take_reviews, clean_table(deliveries), clean_table(catalog))
        ]
        if service:
            steps.append(
                partial(increments.refresh_dimension, catalog, service, self.warehouse)
            )
        run_concurrently(self.spark, *steps)
        self._publish_marts()

    def _load_reviews(self, reviews: DataFrame, catalog: DataFrame) -> None:
        """Overwrite the staging, fact and pending tables, shuffling the review text only once.

        That shuffle partitions reviews by month and adds each podcast's listing count and store ID.
        Both are kept in the staged files, so only podcasts with multiple listings need another join
        to build the fact table.
        """
        listings = catalog.groupBy("podcast_id").agg(
            count("*").alias("listings"), F.min("itunes_id").alias("itunes_id")
        )
        month_of_year = expr("nvl(month(created_at), 1) - 1")
        extended_spec = schemas.STAGED_REVIEWS.extended(
            listings="bigint", itunes_id="string"
        )
        staged = GroupedMonthlyTable(self.spark, self.warehouse, extended_spec).replace(
            join_partitioned_by_group(
                reviews.select(*PARSED_REVIEW),
                listings,
                "podcast_id",
                month_of_year,
                12,
            )
        )
        multi_listed = with_store_id(
            staged.filter("listings > 1").select(*PARSED_REVIEW), catalog
        )
        multi_listed = multi_listed.withColumn("month", MonthlyTable.month()).hint(
            "rebalance", "month"
        )
        columns = [*PARSED_REVIEW, "itunes_id"]
        matched = (
            staged.filter("listings = 1")
            .select(columns)
            .union(multi_listed.select(columns))
        )
        fact = GroupedMonthlyTable(self.spark, self.warehouse, self.fact.spec)
        fact.replace(matched.withColumn("added_in", lit(None)))
        self._store_waiting(staged.filter("listings IS NULL"))

    def _take_reviews(self, deliveries: DataFrame, catalog: DataFrame) -> None:
        bookmarks = self.waiting.latest().notes
        if any(
            table.rows_after(bookmarks.get(table.spec.name)) is None
            for table in (self.staged, self.fact)
        ):
            self._find_waiting()
        increments.stage_new_reviews(self.staged, deliveries)

        newly_staged = self.staged.rows_after(
            self.waiting.latest().notes[self.staged.spec.name]
        )
        pending = self.waiting.read().unionByName(newly_staged.drop("review_id"))
        (load_month,) = deliveries.agg(F.max(month_of("received_at"))).first()
        matched = materialize(with_store_id(pending, catalog), "paired")
        new_reviews = increments.find_new_reviews(self.fact, matched)
        self.fact.append(new_reviews.withColumn("added_in", lit(load_month)))
        release(matched)
        self._store_waiting(skew_join(pending, catalog, "podcast_id", "left_anti"))

    def _find_waiting(self) -> None:
        """After a full load, mark staged reviews as pending if their podcast has no fact rows."""
        staged = self.staged.read_filled()
        loaded_ids = materialize(
            self.fact.read_filled().select("podcast_id").distinct(), "loaded"
        )
        self._store_waiting(skew_join(staged, loaded_ids, "podcast_id", "left_anti"))
        release(loaded_ids)

    def _store_waiting(self, reviews: DataFrame) -> None:
        bookmarks = {
            table.spec.name: table.bookmark() for table in (self.staged, self.fact)
        }
        self.waiting.replace(reviews, **bookmarks)

    def _publish_marts(self) -> None:
        def publish_star_marts() -> None:
            dimension_df = Table(
                self.spark, self.warehouse, schemas.DIMENSION
            ).read_filled()
            totals = marts.update_monthly_totals(self.fact, "itunes_id")
            marts.publish_marts_from_totals(totals, dimension_df, self.warehouse)

        def publish_staged_mart() -> None:
            totals = marts.update_monthly_totals(self.staged, "podcast_id")
            marts.publish_mart("staged", totals, "month", "podcast_id", self.warehouse)

        def publish_pending_mart() -> None:
            totals = marts.compute_monthly_totals(self.waiting.read(), "podcast_id")
            marts.publish_mart("waiting", totals, "month", "podcast_id", self.warehouse)

        run_concurrently(
            self.spark, publish_star_marts, publish_staged_mart, publish_pending_mart
        )


def warehouse_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: LookupService | None = None,
    next_catalog_from: str = "2022-04-30",
) -> DataFrame:
    """Build the warehouse, refresh it once per catalog snapshot, and return its marts."""
    refresh = DailyRefresh(spark, resolve_output_location(spark, output))
    reviews = read_clean(spark, data_dir, schemas.REVIEWS)
    refresh.start(reviews, *dimension.read_inputs(spark, data_dir))

    read_table = partial(read_source, spark, data_dir)
    feed = read_table(schemas.REVIEW_FEED)
    service = service or load_recorded_service(spark, data_dir)
    is_before_cutoff = col("received_at") < lit(next_catalog_from).cast("timestamp_ntz")
    refresh.run(read_table(schemas.PODCASTS), feed.filter(is_before_cutoff))
    refresh.run(
        read_table(schemas.PODCASTS_NEXT), feed.filter(~is_before_cutoff), service
    )
    return marts.read_marts(spark, refresh.warehouse, MARTS)
