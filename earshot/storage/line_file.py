"""Output for external tools: folders of part files at fixed paths, overwritten on rerun."""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit

from earshot.sources.lines import LINE_TYPES
from earshot.sources.literal import create_empty_dataframe
from earshot.storage.files import Folder, escape_glob

# Delimited lines are ASCII, so with non-ASCII special characters Spark's CSV writer emits them
# verbatim. Unlike the text writer, it gives the part files a `.csv` extension.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\N{BROKEN BAR}",
    "quote": "\N{DIAERESIS}",
    "escape": "\N{DIAERESIS}",
    "comment": "\N{SECTION SIGN}",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def safe_overwrite(
    writer: DataFrameWriter, folder: Folder, partition_column: str = "part"
) -> None:
    """Save in overwrite mode, or raise if the destination contains anything but Spark output."""
    output_pattern = f"{{part-*,_SUCCESS,_temporary,.*.crc,{partition_column}=*}}"
    if folder.is_file() or folder.count("*") != folder.count(output_pattern):
        raise FileExistsError(
            f"{folder.location} holds files that are not an earlier output"
        )
    writer.mode("overwrite").save(folder.location)


class LineFile:
    """A logical file, such as `reviews.csv`, stored as part files under `<staging>/<name>`."""

    def __init__(self, spark: SparkSession, staging: str, name: str):
        self.spark = spark
        self.name = name
        self._folder = Folder(spark, f"{staging}/{name}")
        self.location = self._folder.location

    def exists(self) -> bool:
        return self._folder.has(".")

    def replace(self, rows: DataFrame, line_expr: Column) -> None:
        """Overwrite the file with one line per row, computed by `line_expr`."""
        writer = rows.select(line_expr).write.format("text")
        if self.name.endswith(".csv"):
            writer = writer.format("csv").options(lineSep="\n", **_VERBATIM_CSV_OPTIONS)
        safe_overwrite(writer, self._folder)

    def replace_records(self, rows: DataFrame) -> None:
        """Overwrite the file with one JSON record per row."""
        safe_overwrite(rows.write.format("json"), self._folder)

    def append_records(self, rows: DataFrame) -> None:
        rows.write.mode("append").json(self.location)

    def clear(self) -> None:
        if self.exists():
            self.replace(
                create_empty_dataframe(self.spark, LINE_TYPES), col("line_text")
            )

    def read(self, pattern: str = "*") -> DataFrame:
        """Read (file_name, line_text); empty if the file is missing or doesn't match `pattern`."""
        if not fnmatchcase(self.name, pattern) or not self.exists():
            return create_empty_dataframe(self.spark, LINE_TYPES)
        lines_df = self.spark.read.text(escape_glob(self.location), lineSep="\n")
        return lines_df.select(lit(self.name), "value").toDF(*LINE_TYPES)

    def read_records(self, schema: str, pattern: str = "*") -> DataFrame:
        """Parse each line as a JSON record with the given `schema`."""
        record = from_json("line_text", schema, {"mode": "FAILFAST"})
        return self.read(pattern).select(inline(array(record)))
