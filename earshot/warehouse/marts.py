"""Small pre-aggregated data marts that dashboards read instead of the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    col,
    count,
    desc,
    explode,
    lit,
)

from earshot.functions.calendar import month_label, month_of
from earshot.operators.ranking import first_per_group
from earshot.schemas import TableSpec
from earshot.session import run_concurrently
from earshot.storage.scratch import materialize, resolve_output_location, release
from earshot.storage.table import MergingTable, Table
from earshot.warehouse.dimension import build_dimension_rows, read_inputs
from earshot.warehouse.increments import append_monthly, open_growing_fact
from earshot.warehouse.star import (
    StarSchema,
    average_rating,
    open_star_schema,
    review_count,
)

_DASHBOARD_TYPES = {
    "group_value": "string",
    "review_count": "bigint",
    "podcast_count": "bigint",
    "average_rating": "double",
}
_MONTHLY_KEY = ["review_month", "advisory_rating"]
MONTHLY_MART = TableSpec(
    "mart_monthly_rating",
    {
        "review_month": "date",
        "advisory_rating": "string",
        "review_count": "bigint",
        "rating_sum": "double",
        "last_changed_in": "date",
    },
)


def _get_mart_table(spark: SparkSession, location: str, name: str) -> Table:
    return Table(spark, location, TableSpec(f"mart_{name}", _DASHBOARD_TYPES))


def read_marts(spark: SparkSession, location: str, names: Sequence[str]) -> DataFrame:
    """Return the union of the named marts, with each row's mart name in the `mart` column."""
    marts = (
        _get_mart_table(spark, location, name)
        .read_filled()
        .select(lit(name).alias("mart"), "*")
        for name in names
    )
    return reduce(DataFrame.union, marts)


def publish_mart(
    name: str, totals: DataFrame, group: Column | str, podcast: str, location: str
) -> None:
    """Overwrite a mart with the review count, distinct `podcast` count and mean rating per `group`.

    `totals` has one row per podcast and group, so podcasts are counted without shuffling their IDs.
    """
    mart_df = (
        totals.withColumn(
            "group_value", col(group) if isinstance(group, str) else group
        )
        .groupBy("group_value")
        .agg(review_count(), count(podcast).alias("podcast_count"), average_rating())
    )
    _get_mart_table(totals.sparkSession, location, name).replace(mart_df)


def publish_marts_from_totals(
    totals: DataFrame, dimension: DataFrame, location: str
) -> None:
    """Overwrite the advisory, genre and month marts from totals per `itunes_id` and `month`."""
    totals = materialize(
        totals["itunes_id", "month", "review_count", "rating_sum"], "totals"
    )
    podcast_totals = totals.groupBy("itunes_id").agg(
        review_count(), F.sum("rating_sum").alias("rating_sum")
    )
    attributes = dimension.select("itunes_id", "advisory_rating", "genres")
    enriched_totals = materialize(
        podcast_totals.join(attributes, "itunes_id"), "described"
    )
    mart_inputs = {
        "advisory": (enriched_totals, "advisory_rating"),
        "genre": (enriched_totals, explode(array_distinct(array_compact("genres")))),
        "month": (totals, "month"),
    }
    run_concurrently(
        totals.sparkSession,
        *(
            partial(publish_mart, name, *mart_inputs[name], "itunes_id", location)
            for name in mart_inputs
        ),
    )
    for df in (totals, enriched_totals):
        release(df)


def publish_dashboard_marts(star: StarSchema, location: str) -> DataFrame:
    """Overwrite and return the advisory, genre and month marts, scanning the fact table once."""
    publish_marts_from_totals(
        star.totals(month=month_label("created_at")), star.dimension, location
    )
    return read_marts(
        star.dimension.sparkSession, location, ("advisory", "genre", "month")
    )


def compute_monthly_totals(reviews: DataFrame, podcast: str) -> DataFrame:
    """Return the review count and rating sum, grouped by the `podcast` column and `month`."""
    return reviews.groupBy(podcast, month_label("created_at").alias("month")).agg(
        count("*").alias("review_count"), F.sum("rating").alias("rating_sum")
    )


def update_monthly_totals(reviews: Table, podcast: str) -> DataFrame:
    """Update and return a table's monthly totals, stored alongside it so only new rows are read."""

    def merge_totals(totals: DataFrame) -> DataFrame:
        rating_sum = F.sum("rating_sum").alias("rating_sum")
        return totals.groupBy(podcast, "month").agg(review_count(), rating_sum)

    types = {
        podcast: "string",
        "month": "string",
        "review_count": "bigint",
        "rating_sum": "double",
    }
    spec = TableSpec(f"{reviews.spec.name}_totals", types)
    totals = MergingTable(
        reviews.spark, reviews.root, spec, merge_totals, key=[podcast, "month"]
    )
    new_reviews = reviews.rows_after(totals.latest().notes.get("counted"))
    if new_reviews is None:
        totals.replace(
            compute_monthly_totals(reviews.read(), podcast), counted=reviews.bookmark()
        )
    else:
        totals.append(
            compute_monthly_totals(new_reviews, podcast), counted=reviews.bookmark()
        )
    return totals.read()


def get_monthly_mart_table(spark: SparkSession, location: str) -> MergingTable:
    """Return the mart of ratings by month and advisory rating.

    Counts only increase, so the row with the highest count is the latest for its key.
    """
    keep_latest = partial(
        first_per_group, keys=_MONTHLY_KEY, order=[desc("review_count")]
    )
    return MergingTable(spark, location, MONTHLY_MART, keep_latest)


def restate_monthly_mart(mart: MergingTable, fact: Table, dimension: DataFrame) -> None:
    """Apply unprocessed fact loads to the mart, updating only the affected months.

    The mart stores a bookmark of the last processed load, so the update is idempotent and resumes
    after an interruption. If the fact table has been overwritten, the mart is fully recomputed.
    """
    bookmark = mart.latest().notes.get("counted")
    if bookmark == fact.bookmark():
        return
    new_reviews = fact.rows_after(bookmark)
    existing_totals = mart.read()
    publish = mart.append
    if new_reviews is None:
        new_reviews = fact.read()
        existing_totals = mart.scan([])
        publish = mart.replace
    new_totals = (
        new_reviews.groupBy("itunes_id", month_of("created_at").alias("review_month"))
        .agg(
            count("*").alias("review_count"),
            F.sum("rating").alias("rating_sum"),
            F.max("added_in").alias("last_changed_in"),
        )
        .join(dimension.select("itunes_id", "advisory_rating"), "itunes_id")
        .selectExpr(*MONTHLY_MART.columns, "true AS touched")
    )
    merged_totals = (
        new_totals.union(existing_totals.selectExpr("*", "false AS touched"))
        .groupBy(*_MONTHLY_KEY)
        .agg(
            review_count(),
            F.sum("rating_sum").alias("rating_sum"),
            F.max("last_changed_in").alias("last_changed_in"),
            bool_or("touched").alias("touched"),
        )
    )
    publish(merged_totals.filter("touched"), counted=fact.bookmark())


def dashboard_marts_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the dashboard marts: ratings by advisory rating, by genre and by month."""
    return publish_dashboard_marts(
        open_star_schema(spark, data_dir), resolve_output_location(spark, output)
    )


def monthly_mart_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the monthly mart after each feed load, including late-arriving reviews."""
    warehouse = resolve_output_location(spark, output)
    dimension = build_dimension_rows(*read_inputs(spark, data_dir))
    (fact, incoming_rows), advisories = run_concurrently(
        spark,
        partial(open_growing_fact, spark, data_dir, warehouse),
        partial(
            materialize, dimension.select("itunes_id", "advisory_rating"), "advisories"
        ),
    )
    mart = get_monthly_mart_table(spark, warehouse)
    refresh_mart = partial(restate_monthly_mart, mart, fact, advisories)
    refresh_mart()
    append_monthly(fact, incoming_rows, after_load=refresh_mart)
    return mart.read().selectExpr(
        *_MONTHLY_KEY,
        "review_count",
        "rating_sum / review_count AS average_rating",
        "last_changed_in",
    )
