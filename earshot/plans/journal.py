"""Persistent journal of completed load steps."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession

from earshot.storage.dataset import Dataset


class StepJournal:
    """Tracks steps completed since the last `start_over`. Stored alongside the warehouse tables."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self._record = Dataset(spark, f"{warehouse}/_journal")
        self._lock = threading.Lock()

    def start_over(self) -> None:
        self._record.clear()

    def finished(self) -> list[str]:
        return self._record.latest().notes.get("finished", [])

    def record(self, step_name: str) -> None:
        with self._lock:
            base_version = self._record.latest()
            self._record.commit(
                base_version,
                [],
                finished=[*base_version.notes.get("finished", []), step_name],
            )
