"""Helpers for building small source folders and comparing results."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from earshot import definitions
from earshot.operators.sizes import HOT_KEY_ROWS_SETTING, TASK_BYTES_SETTING
from earshot.schemas import SOURCE_TABLES
from earshot.sources.literal import create_literal_dataframe

GENERATED_KEYS = ("review_id", "metadata_staging_id")

# Force the large-data plans by making every size check fail.
LARGE_DATA_SETTINGS = {
    TASK_BYTES_SETTING: "-1",
    HOT_KEY_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_JSON_COLUMNS = ("document", "metadata")
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def add_parquet_file(folder: Path, table: str, rows: list[tuple]) -> None:
    """Append `rows` to a source table as a single Parquet file."""
    types = SOURCE_TABLES[table].types
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()})
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    data = pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], schema
    )
    pq.write_table(data, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write the given rows to a source folder, three files per table. Other tables are empty."""
    for name in SOURCE_TABLES:
        rows = tables.get(name, [])
        for part in range(3 if rows else 1):
            add_parquet_file(folder, name, rows[part::3])
    return str(folder)


def _connect(data_dir: str):
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query over a source folder and the SQL definitions, and return its rows."""
    return _connect(data_dir).sql(definitions.prepend_definitions(query)).fetchall()


def rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted so that small rounding errors don't affect the order."""

    def sort_key(row: tuple) -> tuple:
        floats = [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]
        return (
            repr(["" if isinstance(value, float) else value for value in row]),
            floats,
        )

    records = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, records), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, nan_ok=True)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `df` matches its SQL definition, with unique surrogate keys starting at 1."""
    for key in set(GENERATED_KEYS) & set(df.columns):
        key_values = [value for (value,) in df.select(key).collect()]
        assert len(set(key_values)) == len(key_values)
        assert min(key_values, default=1) == 1
    df = df.drop(*GENERATED_KEYS)

    expected = _connect(data_dir).sql(definitions.sql(name))
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))

    def normalize_json(row: tuple) -> tuple:
        return tuple(
            (
                json.dumps(json.loads(value), sort_keys=True)
                if column in _JSON_COLUMNS
                else value
            )
            for column, value in zip(expected.columns, row)
        )

    assert_same_rows(
        map(normalize_json, df.collect()), map(normalize_json, expected.fetchall())
    )


def make_df(spark, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows and a schema string such as "id int, name string"."""
    return create_literal_dataframe(
        spark, list(values), dict(map(str.split, schema.split(", ")))
    )


def evaluate_expression(spark, expression: Column, texts: Iterable[str | None]) -> list:
    """Evaluate an expression with `texts` as the `text` column, preserving input order."""
    indexed_df = make_df(spark, "no int, text string", enumerate(texts)).repartition(1)
    return [value for _, value in sorted(indexed_df.select("no", expression).collect())]


def make_review(
    podcast_id: str, author_id: str, rating: float = 5.0, **overrides: str
) -> tuple:
    """Build a raw review row."""
    row = {"title": "Title", "content": "Text", "created_at": "2020-06-01"} | overrides
    return (
        podcast_id,
        row["title"],
        row["content"],
        rating,
        author_id,
        row["created_at"],
    )


def make_clustered_reviews(spark) -> DataFrame:
    """Generate reviews in 200 sparsely linked clusters, each with 10 podcasts and 30 authors."""
    rng, edges = random.Random(1), []
    for cluster in range(200):
        for author in range(30):
            reviewed = rng.sample(range(10), 4)
            edges += [
                (f"{cluster}-{podcast}", f"{cluster}-{author}", 5.0)
                for podcast in reviewed
            ]
        for endpoint in (cluster, (cluster + 1) % 200):
            edges += [
                (f"{endpoint}-{rng.randrange(10)}", f"{tag}{cluster}", 5.0)
                for tag in "xy"
            ]
    return make_df(spark, "podcast_id string, author_id string, rating double", edges)


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def list_files_recursively(folder: Path | str, pattern: str = "*") -> list[Path]:
    return sorted(path for path in Path(folder).rglob(pattern) if path.is_file())


@contextmanager
def shuffle_meter(spark, folder: Path):
    """Yield a counter of shuffled `rows` and `bytes`, populated from an event log on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    shuffle_stats = Counter()
    conf = sc.getConf()
    for name in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(name, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield shuffle_stats
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            shuffle_stats["rows"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_stats["bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
