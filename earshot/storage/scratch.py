"""Scratch space that outlives any executor: folders below the session's `spark.checkpoint.dir`.

Each process makes one folder of its own there, and removes that folder, and nothing else, on exit.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from earshot.operators.sizes import fits_in_broadcast, fits_in_one_task
from earshot.storage.files import Folder

_scratch_roots: dict[str, Folder] = {}
_materialized_tables: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = (
    WeakKeyDictionary()
)
_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def _get_scratch_root(spark: SparkSession) -> Folder:
    shared_dir = _get_shared_folder(spark)
    if shared_dir not in _scratch_roots:
        _scratch_roots[shared_dir] = Folder(
            spark, Folder(spark, shared_dir).add_temporary_folder("earshot-")
        )
    return _scratch_roots[shared_dir]


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a new, unique scratch location."""
    root = _get_scratch_root(spark)
    return f"{root.location}/{root.claim_name(f'{label}-')}"


def resolve_output_location(spark: SparkSession, output: str | None) -> str:
    """Return the location for a job's tables: `output` if given, else a new scratch location."""
    return output or new_scratch_location(spark, "output")


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Compute `rows` once, write them to a scratch table and return that table.

    This truncates the lineage in a way that survives executor loss, freezes nondeterministic
    results, and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    root = _get_scratch_root(spark)
    name = root.claim_name(f"{label}-")
    rows.write.parquet(f"{root.location}/{name}")
    table = spark.read.schema(rows.schema).parquet(root.glob(name))
    _materialized_tables[table] = root, name
    if scope := _scope.get():
        scope.callback(release, table)
    return table


def release(table: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `materialize`; a no-op for any other."""
    if table in _materialized_tables:
        root, name = _materialized_tables.pop(table)
        root.remove_claimed(name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release every table that this thread materialized inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize_for_reuse(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` for multiple passes, unless recomputing them is cheaper."""
    return rows if fits_in_one_task(rows) else materialize(rows, label)


def materialize_for_broadcast(lookup_df: DataFrame, label: str) -> DataFrame:
    """Materialize a projection of larger tables if Spark needs its actual size to broadcast it."""
    return lookup_df if fits_in_broadcast(lookup_df) else materialize(lookup_df, label)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the SQL aggregates in `metrics` in the same pass."""
    observation = Observation()
    columns = (F.expr(expr).alias(name) for name, expr in metrics.items())
    return materialize(rows.observe(observation, *columns), label), observation.get
