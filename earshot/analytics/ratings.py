"""Rating aggregations by podcast category and lookup metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    expr,
    grouping_id,
    lag,
    when,
    year,
)

from earshot.functions.calendar import month_of
from earshot.warehouse.star import (
    StarSchema,
    average_rating,
    open_star_schema,
    review_count,
)

_STAR_RATINGS = range(1, 6)
_CUBE_DIMENSIONS = ("explicitness", "primary_genre", "country")


def average_ratings_by(star: StarSchema, attribute: str) -> DataFrame:
    """Return the average rating for each value of a dimension column, including null."""
    return star.described_totals(attribute).groupBy(attribute).agg(average_rating())


def build_ratings_cube(star: StarSchema, *attributes: str) -> DataFrame:
    """Cube ratings by `attributes`. `rolled_up` is a bitmask of the attributes aggregated out."""
    return (
        star.described_totals(*attributes)
        .cube(*attributes)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            review_count(),
            count("*").alias("podcast_count"),
            average_rating(),
        )
        .select(
            "rolled_up", *attributes, "review_count", "podcast_count", "average_rating"
        )
    )


def compute_rating_distribution_by_category(star: StarSchema) -> DataFrame:
    """Compute the average rating and rating distribution per category (null if uncategorised)."""
    rating_bucket = when(
        col("rating").isin(*_STAR_RATINGS), col("rating").cast("int")
    ).otherwise(0)
    bucket_columns = {f"stars_{stars}": stars for stars in _STAR_RATINGS} | {
        "other_ratings": 0
    }
    podcast_totals = (
        star.totals(podcast_id=col("podcast_id"), stars=rating_bucket)
        .groupBy("podcast_id")
        .agg(
            review_count(),
            F.sum("rating_sum").alias("rating_sum"),
            *(
                expr(f"sum(if(stars = {stars}, review_count, 0)) AS {name}")
                for name, stars in bucket_columns.items()
            ),
        )
    )
    return (
        podcast_totals.join(star.categories.distinct(), "podcast_id", "left")
        .groupBy("category")
        .agg(
            review_count(),
            count("*").alias("podcast_count"),
            average_rating(),
            *(F.sum(name).alias(name) for name in bucket_columns),
        )
    )


def aggregate_by_tracks_and_release_year(star: StarSchema) -> DataFrame:
    """Aggregate ratings by episode count bucket and latest release year."""
    track_band = expr(
        "CASE WHEN track_count < 10 THEN 'under 10' WHEN track_count < 50 THEN '10-49'"
        " WHEN track_count < 200 THEN '50-199' WHEN track_count >= 200 THEN '200+' END"
    )
    return (
        star.described_totals("track_count", "release_date")
        .groupBy(
            track_band.alias("track_band"), year("release_date").alias("release_year")
        )
        .agg(
            review_count(),
            count("*").alias("podcast_count"),
            average_rating(),
            expr("avg(rating_sum / review_count) AS average_podcast_rating"),
        )
    )


def compute_monthly_trend(star: StarSchema) -> DataFrame:
    """Compute the review count and average rating per genre and month.

    Includes the genre's share of the month's reviews, previous-month values and a running count.
    """
    monthly_totals = (
        star.described_totals("primary_genre", review_month=month_of("created_at"))
        .groupBy("primary_genre", "review_month")
        .agg(review_count(), average_rating())
    )
    genre_window = Window.partitionBy("primary_genre").orderBy("review_month")
    all_genres_count = F.sum("review_count").over(Window.partitionBy("review_month"))
    is_consecutive = lag("review_month").over(genre_window) == add_months(
        "review_month", -1
    )
    return monthly_totals.withColumns(
        {
            "month_share": col("review_count") / all_genres_count,
            "previous_count": when(
                is_consecutive, lag("review_count").over(genre_window)
            ).otherwise(0),
            "previous_rating": when(
                is_consecutive, lag("average_rating").over(genre_window)
            ),
            "running_count": F.sum("review_count").over(genre_window),
        }
    )


def compute_monthly_coverage(star: StarSchema) -> DataFrame:
    """Compute monthly metadata coverage and average ratings of enriched and unenriched reviews."""
    enriched_ids = star.dimension.selectExpr("itunes_id", "true AS enriched")
    totals = star.totals(review_month=month_of("created_at")).join(
        enriched_ids, "itunes_id", "left"
    )

    def build_average_rating_sql(condition: str) -> str:
        filter_clause = f"FILTER (WHERE {condition})"
        return f"sum(rating_sum) {filter_clause} / sum(review_count) {filter_clause}"

    return totals.groupBy("review_month").agg(
        review_count(),
        expr("sum(if(enriched, review_count, 0)) AS enriched_reviews"),
        expr("sum(if(enriched, review_count, 0)) / sum(review_count) AS coverage"),
        expr("count(*) AS podcast_count"),
        expr("count(enriched) AS enriched_podcasts"),
        expr(build_average_rating_sql("enriched")).alias("enriched_rating"),
        expr(build_average_rating_sql("enriched IS NULL")).alias("unenriched_rating"),
    )


def avg_rating_by_advisory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the average review rating for each advisory rating."""
    return average_ratings_by(open_star_schema(spark, data_dir), "advisory_rating")


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by explicitness, genre and country, with subtotals for drill-down."""
    return build_ratings_cube(open_star_schema(spark, data_dir), *_CUBE_DIMENSIONS)


def rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating and rating distribution for each source category."""
    return compute_rating_distribution_by_category(open_star_schema(spark, data_dir))


def rating_by_tracks_and_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by episode count and latest release year."""
    return aggregate_by_tracks_and_release_year(open_star_schema(spark, data_dir))


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each genre's review volume, share and rating from month to month."""
    return compute_monthly_trend(open_star_schema(spark, data_dir))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table's metadata coverage and compare enriched and unenriched ratings."""
    return compute_monthly_coverage(open_star_schema(spark, data_dir))
