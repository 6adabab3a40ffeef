"""Single entry point for loading a folder of staging files in any supported format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot.sources.lines import read_lines, read_whole_files
from earshot.staging.delimited_load import load_files
from earshot.staging.documents import load_documents
from earshot.storage.table import Table


def _read_document_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return read_lines(spark, folder, pattern).withColumnRenamed("line_text", "metadata")


_DOCUMENT_READERS = {"json": read_whole_files, "ndjson": _read_document_lines}
FORMATS = ("csv", *_DOCUMENT_READERS)


def load_folder(
    table: Table,
    folder: str,
    pattern: str,
    file_format: str,
    columns: Sequence[str] | None = None,
) -> None:
    """Append the files matching `pattern` to a staging table. It is not an error if none match.

    `csv` files contain delimited rows whose fields map to `columns` (by default, all the table's
    columns). `json` files contain one document each and `ndjson` files one per line. Rejected
    input is recorded in a sibling table named after the target with the suffix `_refused`.
    """
    allowed_formats = (
        tuple(_DOCUMENT_READERS) if "metadata" in table.spec.types else ("csv",)
    )
    if file_format not in allowed_formats:
        raise ValueError(
            f"{table.spec.name} loads {' or '.join(allowed_formats)}, not {file_format}"
        )
    if file_format == "csv":
        load_files(table, folder, pattern, columns)
    else:
        load_documents(
            table, _DOCUMENT_READERS[file_format](table.spark, folder, pattern)
        )
