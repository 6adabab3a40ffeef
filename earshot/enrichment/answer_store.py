"""Persistent store of lookup outcomes, updated incrementally to avoid refetching documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from earshot.enrichment.lookup import OUTCOMES, split_into_chunks, look_up
from earshot.enrichment.services import LookupService
from earshot.schemas import TableSpec
from earshot.staging.documents import with_fields
from earshot.storage.table import MergingTable

ANSWERS = TableSpec("lookup_answers", {"run_no": "int"} | OUTCOMES.types)


class AnswerStore:
    """Stores one lookup outcome per requested id and run."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = MergingTable(spark, location, ANSWERS)

    def sync(self, ids: DataFrame, service: LookupService) -> int:
        """Look up the ids that have no stored document and return the run number.

        Outcomes are committed one chunk at a time. If the previous run was interrupted, this call
        resumes it and skips the ids it already recorded, regardless of their outcome.
        """
        state = self.table.latest()
        run_no = state.notes.get("finished_run", 0) + 1
        processed = self.table.read().filter(f"outcome = 'found' OR run_no = {run_no}")
        for chunk in split_into_chunks(
            ids.join(processed, "itunes_id", "left_anti"), service
        ):
            self.table.append(look_up(chunk, service).withColumn("run_no", lit(run_no)))
        state = self.table.latest()
        self.table.commit(state, state.folders, finished_run=run_no)
        return run_no

    def documents(self) -> DataFrame:
        """Return (itunes_id, document) for every id found in any run."""
        return (
            self.table.read()
            .filter("outcome = 'found'")
            .select("itunes_id", "document")
        )

    def summary(self) -> DataFrame:
        """Return the first and last run, total attempts and latest outcome per requested id."""
        return (
            with_fields(self.table.read(), "document", "collection_id")
            .groupBy("itunes_id")
            .agg(
                F.min("run_no").alias("first_run"),
                F.max("run_no").alias("last_run"),
                F.sum("attempts").cast("int").alias("total_attempts"),
                max_by("outcome", "run_no").alias("outcome"),
                max_by("collection_id", "run_no").alias("collection_id"),
            )
        )
