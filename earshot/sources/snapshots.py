"""Snapshot source tables from a database or from files in other formats.

The source is read once, in parallel, into the Parquet directory that all other jobs read from.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from earshot.schemas import TableSpec
from earshot.storage.files import escape_glob

# CSV input has a header, uses RFC 4180 quoting, and represents null as an unquoted empty field.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "nullValue": "\0",
    "mode": "FAILFAST",
}

# Reader options by format. A multiline CSV file is not splittable and must be read by one task,
# so use "csv-lines" for large files that have one row per line.
FILE_FORMATS = {
    "csv": _CSV_OPTIONS | {"multiLine": True},
    "csv-lines": _CSV_OPTIONS,
    "json": {"mode": "FAILFAST"},
    "orc": {},
    "parquet": {},
}


def read_file_table(
    spark: SparkSession, source_dir: str, spec: TableSpec, file_format: str
) -> DataFrame:
    """Read the table `<name>.<format>`, a single file or a directory, from `source_dir`."""
    spark_format = file_format.removesuffix("-lines")
    reader = (
        spark.read.format(spark_format)
        .schema(spec.ddl)
        .options(**FILE_FORMATS[file_format])
    )
    return reader.load(f"{escape_glob(source_dir)}/{spec.name}.{spark_format}")


def read_database_table(
    spark: SparkSession,
    url: str,
    spec: TableSpec,
    partition_column: str,
    num_partitions: int,
) -> DataFrame:
    """Read a table over JDBC, range-partitioned on the integer `partition_column`."""
    table_query = f"(SELECT {partition_column} AS split_key, {', '.join(spec.columns)} FROM {spec.name}) t"
    bounds_query = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {spec.name}) t"
    lower_bound, upper_bound = (
        int(bound or 0) for bound in spark.read.jdbc(url, bounds_query).first()
    )
    df = spark.read.jdbc(
        url, table_query, "split_key", lower_bound, upper_bound + 1, num_partitions
    )
    return df.selectExpr(*spec.casts)


def take_snapshot(
    spark: SparkSession,
    source: str,
    data_dir: str,
    tables: Iterable[TableSpec],
    file_format: str = "csv",
    partition_column: str = "rowid",
    num_partitions: int = 8,
) -> None:
    """Copy tables from `source`, a JDBC URL or a directory, to new Parquet tables in `data_dir`."""
    for spec in tables:
        if source.startswith("jdbc:"):
            df = read_database_table(
                spark, source, spec, partition_column, num_partitions
            )
        else:
            df = read_file_table(spark, source, spec, file_format)
        df.write.parquet(f"{data_dir}/{spec.name}.parquet")
