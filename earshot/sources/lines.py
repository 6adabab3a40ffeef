"""Read lines from the files in a staging directory that match a glob pattern.

A "file" is either a regular file or a directory of part files with that name, which is how Spark
writes output that is too large for a single task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    left,
    lit,
    md5,
    octet_length,
    replace,
    right,
    split,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from earshot.operators.sizes import estimate_partition_count
from earshot.sources.literal import create_empty_dataframe
from earshot.storage.files import Folder, escape_glob

LINE_TYPES = {"file_name": "string", "line_text": "string"}

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_UNPACKED_PREFIX = "file_name="
_LINES_PER_PART = 100_000

# Readers strip a byte order mark from the start of a file, and directory names are limited to 255
# bytes once escaped. Where either could lose data, the unpacked line is prefixed with its
# URL-encoded file name between two guard characters.
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_GUARD_CHAR = "\N{WORD JOINER}"
_MAX_PLAIN_NAME_LENGTH = 80


def _percent_decode(text: Column) -> Column:
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def _with_file_name(lines_df: DataFrame, folder: Folder) -> DataFrame:
    relative_path = substring_index("_metadata.file_path", f"{folder.uri_path}/", -1)
    top_level_entry = _percent_decode(substring_index(relative_path, "/", 1))
    entry_name = col("entry")
    unpacked_name = _percent_decode(substr(entry_name, lit(len(_UNPACKED_PREFIX) + 1)))
    is_unpacked = entry_name.startswith(_UNPACKED_PREFIX)
    is_guarded = is_unpacked & col("value").startswith(_GUARD_CHAR)
    line_parts = split("value", _GUARD_CHAR, 3)
    file_name = when(is_guarded, url_decode(line_parts[1])).when(
        is_unpacked, unpacked_name
    )
    return lines_df.select(top_level_entry.alias("entry"), "value").select(
        file_name.otherwise(entry_name).alias("file_name"),
        when(is_guarded, line_parts[2]).otherwise(col("value")).alias("line_text"),
    )


def read_lines(spark: SparkSession, location: str, pattern: str) -> DataFrame:
    """Read all lines, even empty ones, as (file_name, line_text). No match returns no rows."""
    folder = Folder(spark, location)
    try:
        lines_df = spark.read.text(folder.glob(pattern), **_READ_OPTIONS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_empty_dataframe(spark, LINE_TYPES)
    return _with_file_name(lines_df, folder)


def stream_lines(spark: SparkSession, location: str, pattern: str) -> DataFrame:
    """Streaming version of `read_lines`.

    Files must appear atomically. All lines of a file arrive in the same micro-batch.
    """
    folder = Folder(spark, location)
    return _with_file_name(
        spark.readStream.text(folder.glob(pattern), **_READ_OPTIONS), folder
    )


def read_whole_files(spark: SparkSession, location: str, pattern: str) -> DataFrame:
    """Read each non-empty matching file as a single (file_name, metadata) row."""
    return spark.read.text(
        escape_glob(location), wholetext=True, pathGlobFilter=pattern
    ).select(
        _percent_decode(col("_metadata.file_name")).alias("file_name"),
        col("value").alias("metadata"),
    )


def unpack_lines(archive_df: DataFrame, location: str) -> None:
    """Append (file_name, line_no, line_text) rows to `location` as text partitioned by file name."""
    name = col("file_name")
    text = col("line_text")
    is_long_name = octet_length(name) > _MAX_PLAIN_NAME_LENGTH
    # Keep the name's prefix and suffix so that glob patterns still match.
    short_name = concat(left(name, lit(24)), md5(name), right(name, lit(24)))
    needs_guard = (
        is_long_name | text.startswith(_BYTE_ORDER_MARK) | text.startswith(_GUARD_CHAR)
    )
    guarded_text = concat(lit(_GUARD_CHAR), url_encode(name), lit(_GUARD_CHAR), text)
    part_index = floor(col("line_no") / _LINES_PER_PART)
    (
        archive_df.select(
            when(is_long_name, short_name).otherwise(name).alias("file_name"),
            "line_no",
            when(needs_guard, guarded_text).otherwise(text).alias("line_text"),
        )
        .repartition(estimate_partition_count(archive_df), "file_name", part_index)
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line_text")
        .write.mode("append")
        .partitionBy("file_name")
        .text(location)
    )
