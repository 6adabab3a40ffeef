"""Explicit schemas for the source, staging and star schema tables. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and the constraints validated before its rows are published.

    `required` columns must not be null. `key` names the unique key column. If `generated_key` is
    set, the key is a surrogate key generated by the table.
    """

    name: str
    types: dict[str, str]
    required: tuple[str, ...] = ()
    key: str | None = None
    generated_key: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def supplied_columns(self) -> list[str]:
        """The columns a writer must supply: all except a generated key."""
        return [
            name for name in self.types if not (self.generated_key and name == self.key)
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type, in schema order."""
        return [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        ]

    def extended(self, **types: str) -> TableSpec:
        """Return a copy of this spec with the given columns appended."""
        return replace(self, types=self.types | types)

    def narrowed(self, columns: Sequence[str]) -> TableSpec:
        """Return a copy of this spec with only `columns`, in the given order."""
        unknown_columns = [
            name for name in columns if name not in self.supplied_columns
        ]
        if unknown_columns:
            raise ValueError(
                f"{self.name} takes the columns {self.supplied_columns}: {unknown_columns}"
            )
        return replace(self, types={name: self.types[name] for name in columns})


# Source tables.

REVIEWS = TableSpec(
    "reviews",
    {
        "podcast_id": "string",
        "title": "string",
        "content": "string",
        "rating": "double",
        "author_id": "string",
        "created_at": "string",
    },
)
PODCASTS = TableSpec(
    "podcasts",
    dict.fromkeys(("podcast_id", "itunes_id", "slug", "itunes_url", "title"), "string"),
)
PODCASTS_NEXT = replace(PODCASTS, name="podcasts_next")
CATEGORIES = TableSpec("categories", {"podcast_id": "string", "category": "string"})
METADATA_FILES = TableSpec(
    "metadata_files", {"file_name": "string", "metadata": "string"}
)
LOOKUP_RESPONSES = TableSpec(
    "lookup_responses",
    {
        "response_id": "bigint",
        "itunes_id": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "content_type": "string",
        "elapsed_ms": "int",
        "body": "string",
    },
)
STAGED_LINES = TableSpec(
    "staged_lines", {"file_name": "string", "line_no": "bigint", "line_text": "string"}
)
REVIEW_FEED = TableSpec(
    "review_feed",
    {"delivery_id": "bigint", "received_at": "timestamp_ntz"} | REVIEWS.types,
)
SOURCE_TABLES = {
    spec.name: spec
    for spec in (
        REVIEWS,
        PODCASTS,
        PODCASTS_NEXT,
        CATEGORIES,
        METADATA_FILES,
        LOOKUP_RESPONSES,
        STAGED_LINES,
        REVIEW_FEED,
    )
}

# Staging tables.

PARSED_REVIEW = REVIEWS.types | {"created_at": "timestamp_ntz"}

STAGED_REVIEWS = TableSpec(
    "staged_reviews",
    {"review_id": "bigint"} | PARSED_REVIEW,
    required=("review_id", "podcast_id"),
    key="review_id",
    generated_key=True,
)
STAGED_PODCASTS = TableSpec(
    "staged_podcasts", PODCASTS.types, required=("podcast_id", "itunes_id")
)
STAGED_CATEGORIES = TableSpec(
    "staged_categories", CATEGORIES.types, required=("podcast_id",)
)
STAGED_DOCUMENTS = TableSpec(
    "staged_documents",
    {"file_name": "string", "metadata_staging_id": "bigint", "metadata": "string"},
    required=("metadata_staging_id", "metadata"),
    key="metadata_staging_id",
    generated_key=True,
)

# Star schema tables.

DIMENSION = TableSpec(
    "dimension",
    {
        "itunes_id": "string",
        "podcast_id": "string",
        "slug": "string",
        "title": "string",
        "artist_name": "string",
        "price": "double",
        "genres": "array<string>",
        "primary_genre": "string",
        "explicitness": "string",
        "advisory_rating": "string",
        "track_count": "int",
        "country": "string",
        "release_date": "timestamp_ntz",
    },
    required=("itunes_id", "podcast_id", "artist_name"),
    key="itunes_id",
)
FACT = TableSpec(
    "fact",
    {"review_id": "bigint", "itunes_id": "string"} | PARSED_REVIEW,
    required=("review_id", "itunes_id", "podcast_id"),
    key="review_id",
    generated_key=True,
)
