"""Snapshots of source tables from files and databases preserve every value."""

import json

import pytest

from earshot.schemas import CATEGORIES
from earshot.sources.snapshots import (
    read_database_table,
    read_file_table,
    take_snapshot,
)
from earshot.sources.tables import read_source
from tests.support import largest_partition_share, rows, settings

# Synthetic rows covering the values that a file format could fail to round-trip.
EDGE_CASE_ROWS = [
    ("p1", 'two\nlines, "quoted" \\ é'),
    ("p2", ""),
    ("p3", None),
    (" p4 ", "NULL"),
]
FILES = {
    "csv": 'podcast_id,category\np1,"two\nlines, ""quoted"" \\ é"\np2,""\np3,\n p4 ,NULL\n',
    "json": "\n".join(
        json.dumps(dict(zip(CATEGORIES.columns, row))) for row in EDGE_CASE_ROWS
    ),
}


@pytest.mark.parametrize("file_format", FILES)
def test_file_snapshot_preserves_values(spark, tmp_path, file_format):
    (tmp_path / f"categories.{file_format}").write_bytes(FILES[file_format].encode())
    take_snapshot(spark, str(tmp_path), f"{tmp_path}/source", [CATEGORIES], file_format)
    assert rows(read_source(spark, f"{tmp_path}/source", CATEGORIES)) == rows(
        EDGE_CASE_ROWS
    )


def test_line_delimited_csv_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "categories.csv").write_text(
        "podcast_id,category\n" + 'p1,"a, b"\n' * 500
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        df = read_file_table(spark, str(tmp_path), CATEGORIES, "csv-lines")
        assert rows(df) == [("p1", "a, b")] * 500 and largest_partition_share(df) < 0.25


def test_mismatched_csv_header_is_rejected(spark, tmp_path):
    (tmp_path / "categories.csv").write_text("category,podcast_id\nsea,p1\n")
    with pytest.raises(Exception, match="header does not conform"):
        take_snapshot(spark, str(tmp_path), f"{tmp_path}/source", [CATEGORIES])


def test_database_snapshot_uses_partitioned_jdbc_read(spark, tmp_path):
    """Use an in-memory Derby database embedded in the Spark driver JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "database.log")
    )
    url = "jdbc:derby:memory:source;create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().execute(
        "CREATE TABLE categories (rowid INT, podcast_id VARCHAR(9), category VARCHAR(99))"
    )
    insert = connection.prepareStatement("INSERT INTO categories VALUES (?, ?, ?)")
    for row_index, row in enumerate(EDGE_CASE_ROWS):
        for position, value in enumerate((10 * row_index, *row), 1):
            insert.setObject(position, value)
        insert.execute()
    connection.close()

    assert (
        read_database_table(spark, url, CATEGORIES, "rowid", 3).rdd.getNumPartitions()
        == 3
    )
    take_snapshot(spark, url, str(tmp_path), [CATEGORIES])
    assert rows(read_source(spark, str(tmp_path), CATEGORIES)) == rows(EDGE_CASE_ROWS)
