"""Parse and classify lookup responses by body alone, ignoring status code and content type."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when

from earshot.functions import json_text
from earshot.operators.projection import with_column_evaluated_once
from earshot.operators.ranking import first_per_group
from earshot.operators.sizes import repartition_small_input
from earshot.staging.documents import with_fields


@cache
def _first_result() -> Column:
    return json_text.extract_first_object("body", "results")


@cache
def _outcome() -> Column:
    when_found = when(col("document").isNotNull(), "found")
    return when_found.when(json_text.is_json("body"), "empty").otherwise("error")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add `document` and `outcome` columns derived from the response `body`.

    The outcome is `found` if the first element of `results` is an object (used as the document),
    `empty` for any other valid JSON, and `error` for a missing or malformed body.
    """
    return with_column_evaluated_once(
        responses, "document", _first_result()
    ).withColumn("outcome", _outcome())


def extract_found_responses(log: DataFrame, *fields: str) -> DataFrame:
    """Return the logged responses that contain a document, with `fields` extracted from it."""
    found_responses = classify_responses(repartition_small_input(log)).filter(
        "document IS NOT NULL"
    )
    return with_fields(found_responses, "document", *fields).select(
        "itunes_id", "response_id", "fetched_at", *fields
    )


def latest_answers(log: DataFrame, *within: str) -> DataFrame:
    """Return the latest logged response per id, also grouping by any `within` columns."""
    newest_first = [desc("fetched_at"), desc("response_id")]
    return first_per_group(log, [*within, "itunes_id"], newest_first)
