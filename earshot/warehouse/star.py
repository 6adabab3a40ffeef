"""A common interface to the star schema, whether stored or derived from the source tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot import schemas
from earshot.operators.joins import fan_out_join, skew_join
from earshot.operators.sizes import repartition_small_input
from earshot.sources.tables import read_source
from earshot.staging.cleaning import clean_table, normalize_columns, read_clean
from earshot.staging.documents import read_document_files
from earshot.storage.scratch import materialize_for_broadcast
from earshot.storage.table import Table
from earshot.warehouse.dimension import build_dimension_rows

# Measures of `StarSchema.totals`: name -> (aggregate over reviews, function to merge partials).
_TOTAL_AGGREGATES = {
    "review_count": ("count(*)", "sum"),
    "rating_sum": ("sum(rating)", "sum"),
    "first_review_at": ("min(created_at)", "min"),
    "last_review_at": ("max(created_at)", "max"),
}


def compute_review_totals(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the review count, rating sum, and first and last review timestamps per group."""
    measures = (
        F.expr(f"{expr} AS {name}") for name, (expr, _) in _TOTAL_AGGREGATES.items()
    )
    return reviews.groupBy(*keys).agg(*measures)


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up the output of `compute_review_totals` to a coarser grain."""
    measures = (
        F.expr(f"{merge}({name}) AS {name}")
        for name, (_, merge) in _TOTAL_AGGREGATES.items()
    )
    return totals.groupBy(*keys).agg(*measures)


def scale_totals(totals: DataFrame, weight_col: str) -> DataFrame:
    """Multiply the additive measures by `weight_col`, counting each review that many times."""
    additive_cols = [
        name for name, (_, merge) in _TOTAL_AGGREGATES.items() if merge == "sum"
    ]
    return totals.withColumns(
        {name: F.expr(f"{name} * {weight_col}") for name in additive_cols}
    )


def review_count() -> Column:
    """Return an aggregate expression that sums review counts over pre-aggregated totals."""
    return F.expr("sum(review_count) AS review_count")


def average_rating() -> Column:
    """Return an aggregate expression for the mean rating over totals, weighted by review count."""
    return F.expr("sum(rating_sum) / sum(review_count) AS average_rating")


def _join_lookups(df: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    joined = df
    for key, lookup in lookups.items():
        joined = skew_join(joined, lookup, key, "left", keys_like=df)
    return joined


class StarSchema(ABC):
    """The review fact table, podcast dimension and podcast categories.

    Most analyses start from `totals`, which aggregates each podcast to a few rows before any
    join, so podcasts with many reviews don't cause join skew.
    """

    fact: DataFrame
    dimension: DataFrame
    categories: DataFrame

    # `link` is the join key: a dimension row's fact rows are the `reviews` that match on it.
    reviews: DataFrame
    link: str

    @abstractmethod
    def spread(self) -> StarSchema:
        """Return a copy with `repartition_small_input` applied to reviews, for CPU-heavy work."""

    @abstractmethod
    def totals(self, **grain: Column) -> DataFrame:
        """Return review totals per `itunes_id` and `grain`, such as the review month."""

    @abstractmethod
    def fact_with(self, **lookups: DataFrame) -> DataFrame:
        """Left-join the fact table to lookups that are unique on `itunes_id` or `podcast_id`.

        Pass each lookup as a keyword argument named after its join key.
        """

    def described_totals(self, *columns: str, **grain: Column) -> DataFrame:
        """Return `totals` for podcasts in the dimension, enriched with its `columns`."""
        return self._totals_with(self._attributes(columns), grain)

    def described_fact(self, *columns: str) -> DataFrame:
        """Return fact rows that match a dimension row, enriched with its `columns`."""
        return self._reviews_with(self._attributes(columns))

    def _attributes(self, columns: tuple[str, ...]) -> DataFrame:
        return self.dimension.select(*dict.fromkeys([self.link, "itunes_id", *columns]))

    def _linked_totals(self, grain: dict[str, Column]) -> DataFrame:
        return compute_review_totals(
            self.reviews.withColumns(grain), *dict.fromkeys([self.link, *grain])
        )

    @abstractmethod
    def _totals_with(self, lookup: DataFrame, grain: dict[str, Column]) -> DataFrame:
        """Join `_linked_totals` to `lookup` on `link`."""

    @abstractmethod
    def _reviews_with(self, lookup: DataFrame) -> DataFrame:
        """Join `reviews` to `lookup` on `link`."""


class StoredStarSchema(StarSchema):
    """A star schema backed by prebuilt tables."""

    link = "itunes_id"

    def __init__(self, fact: DataFrame, dimension: DataFrame, categories: DataFrame):
        self.fact = self.reviews = fact
        self.dimension = dimension
        self.categories = categories

    def spread(self) -> StarSchema:
        return StoredStarSchema(
            repartition_small_input(self.fact), self.dimension, self.categories
        )

    def totals(self, **grain: Column) -> DataFrame:
        return self._linked_totals(grain)

    def fact_with(self, **lookups: DataFrame) -> DataFrame:
        return _join_lookups(self.fact, lookups)

    def _totals_with(self, lookup: DataFrame, grain: dict[str, Column]) -> DataFrame:
        return self._linked_totals(grain).join(lookup, self.link)

    def _reviews_with(self, lookup: DataFrame) -> DataFrame:
        return skew_join(self.reviews, lookup, self.link)


class SourceStarSchema(StarSchema):
    """A star schema derived on the fly from source tables. Its fact table has no `review_id`.

    Building the fact table requires a join that most analyses can skip. Reviews are aggregated
    before being joined to the catalog. Each dimension row also maps to exactly one catalog row,
    so its fact rows are simply the reviews with its `podcast_id`.
    """

    link = "podcast_id"

    def __init__(self, spark: SparkSession, data_dir: str):
        self._source = (spark, data_dir)

    @cached_property
    def _raw_reviews(self) -> DataFrame:
        return read_source(*self._source, schemas.REVIEWS)

    @cached_property
    def _catalog(self) -> DataFrame:
        return read_clean(*self._source, schemas.PODCASTS)

    @cached_property
    def reviews(self) -> DataFrame:
        return clean_table(self._raw_reviews)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_with()

    @cached_property
    def dimension(self) -> DataFrame:
        return build_dimension_rows(read_document_files(*self._source), self._catalog)

    @cached_property
    def categories(self) -> DataFrame:
        return read_clean(*self._source, schemas.CATEGORIES)

    def spread(self) -> StarSchema:
        star = SourceStarSchema(*self._source)
        star.reviews = clean_table(repartition_small_input(star._raw_reviews))
        return star

    def totals(self, **grain: Column) -> DataFrame:
        listing_counts = self._catalog.groupBy("podcast_id", "itunes_id").count()
        joined_totals = self._totals_with(listing_counts, grain)
        return roll_up_totals(scale_totals(joined_totals, "count"), "itunes_id", *grain)

    def fact_with(self, **lookups: DataFrame) -> DataFrame:
        listings = self._catalog.select("podcast_id", "itunes_id")
        return self._reviews_with(_join_lookups(listings, lookups))

    def _totals_with(self, lookup: DataFrame, grain: dict[str, Column]) -> DataFrame:
        return fan_out_join(
            self._linked_totals(grain), lookup, self.link, keys_like=self._catalog
        )

    def _reviews_with(self, lookup: DataFrame) -> DataFrame:
        join_keys = normalize_columns(self._raw_reviews.select(self.link))
        return skew_join(
            self.reviews,
            materialize_for_broadcast(lookup, "listings"),
            self.link,
            keys_like=join_keys,
        )


class WarehouseStarSchema(StoredStarSchema):
    """A star schema read from a warehouse. Accessing a table that was never populated fails."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self._warehouse = (spark, warehouse)

    @cached_property
    def fact(self) -> DataFrame:
        return Table(*self._warehouse, schemas.FACT).read_filled()

    @property
    def reviews(self) -> DataFrame:
        return self.fact

    @cached_property
    def dimension(self) -> DataFrame:
        return Table(*self._warehouse, schemas.DIMENSION).read_filled()

    @cached_property
    def categories(self) -> DataFrame:
        return Table(*self._warehouse, schemas.STAGED_CATEGORIES).read_filled()

    def spread(self) -> StarSchema:
        star = WarehouseStarSchema(*self._warehouse)
        star.fact = repartition_small_input(self.fact)
        return star


def _is_warehouse(spark: SparkSession, location: str) -> bool:
    specs = (schemas.FACT, schemas.DIMENSION, schemas.STAGED_REVIEWS)
    return any(Table(spark, location, spec).exists() for spec in specs)


def open_star_schema(spark: SparkSession, location: str) -> StarSchema:
    """Open the stored star schema if `location` is a warehouse, else derive it from the sources."""
    return (
        WarehouseStarSchema if _is_warehouse(spark, location) else SourceStarSchema
    )(spark, location)


def read_clean_reviews(spark: SparkSession, location: str) -> DataFrame:
    """Read all cleaned reviews, including those with no catalog match.

    Uses the staging table if `location` is a warehouse, otherwise the source table.
    """
    if _is_warehouse(spark, location):
        return (
            Table(spark, location, schemas.STAGED_REVIEWS)
            .read_filled()
            .drop("review_id")
        )
    return SourceStarSchema(spark, location).reviews
