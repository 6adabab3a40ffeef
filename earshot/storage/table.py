"""Parquet tables with a declared schema, enforced constraints and generated keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from earshot.functions.calendar import month_label
from earshot.operators.constraints import check_constraints
from earshot.operators.sieve import split_by_bloom_filter
from earshot.operators.sizes import (
    fits_in_one_task,
    has_known_size,
    estimate_input_bytes,
    is_input_within_broadcast_threshold,
    get_target_partition_bytes,
    estimate_partition_count,
)
from earshot.schemas import TableSpec
from earshot.sources.literal import create_literal_dataframe, create_empty_dataframe
from earshot.storage.dataset import Commit, Dataset, part_of, write_of
from earshot.storage.files import escape_glob

_MAX_BUCKETS = 4096


class Table(Dataset):
    """A table defined by `spec` under `root`. Rows are written, then validated, then committed."""

    _compression: str | None = None

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        super().__init__(spark, f"{root}/{spec.name}")
        self.root = root
        self.spec = spec

    def extended(self, **types: str) -> Table:
        """Return this table with additional columns, which are null in rows written without them."""
        return Table(self.spark, self.root, self.spec.extended(**types))

    def read(self) -> DataFrame:
        """Read the current snapshot. The next write doesn't affect the returned DataFrame."""
        return self.scan(self.latest().folders)

    def read_filled(self) -> DataFrame:
        """Like `read`, but raise `FileNotFoundError` if the table has never been loaded."""
        if not self.is_filled():
            raise FileNotFoundError(f"{self.location} has not been filled")
        return self.read()

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with `rows` and return them as stored."""
        return self._publish(rows, self.latest(), [], notes)

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Append `rows` to the table and return them as stored."""
        base_commit = self.latest()
        return self._publish(rows, base_commit, base_commit.folders, notes)

    def scan(self, folders: list[str]) -> DataFrame:
        """Read the rows in the given committed folders."""
        df, key = self._stored(folders), self.spec.key
        offset = self.key_shift()
        return df.withColumn(key, col(key) - offset) if offset else df

    def key_shift(self) -> int:
        """Return the offset to subtract from stored generated keys on read."""
        return self.latest().notes.get("key_shift", 0) if self.spec.generated_key else 0

    def bookmark(self) -> dict[str, Any]:
        """Return the high-water mark of a table with generated keys, for incremental reads."""
        commit = self.latest()
        position = {
            name: commit.notes.get(name) for name in ("first_write", "last_key")
        }
        return position | {"writes": sorted(set(map(write_of, commit.folders)))}

    def rows_after(self, bookmark: dict[str, Any] | None) -> DataFrame | None:
        """Return rows appended since `bookmark`; None if it is unset or the table was replaced."""
        commit = self.latest()
        if not bookmark or bookmark["first_write"] != commit.notes.get("first_write"):
            return None
        appended_df = self.scan(
            [
                folder
                for folder in commit.folders
                if write_of(folder) not in bookmark["writes"]
            ]
        )
        return appended_df.filter(
            col(self.spec.key) > (bookmark["last_key"] or 0) - self.key_shift()
        )

    def _publish(
        self,
        rows: DataFrame,
        base_commit: Commit,
        retained_folders: list[str],
        notes: dict[str, Any],
    ) -> DataFrame:
        if self.spec.generated_key:
            folders, key_notes = self._write_with_keys(
                rows, base_commit.notes["last_key"] if retained_folders else 0
            )
            notes = (
                notes
                | key_notes
                | ({} if retained_folders else {"first_write": write_of(folders[0])})
            )
        else:
            folders = self._write(self._arranged(rows))
            if self.spec.key or self.spec.required:
                folders_to_recheck = retained_folders if self.spec.key else []
                check_constraints(self._stored(folders_to_recheck + folders), self.spec)
        if retained_folders and not self._folder.count(f"{folders[0]}/part-*"):
            folders = []
        self.commit(base_commit, retained_folders + folders, **notes)
        return self.scan(folders)

    def _write_with_keys(
        self, rows: DataFrame, last_key: int
    ) -> tuple[list[str], dict[str, int]]:
        """Write rows with keys above `last_key`; return the folders and the key metadata.

        Each task assigns keys from its own range, which leaves gaps but avoids a shuffle. A
        table's keys start at 1. If the leading partitions of the initial load are empty, readers
        subtract an offset, which avoids rewriting the data.
        """
        key_expr = monotonically_increasing_id() + last_key + 1
        folders = self._write(self._arranged(rows).withColumn(self.spec.key, key_expr))
        min_key, max_key = check_constraints(self._stored(folders), self.spec)
        offset_notes = {} if last_key else {"key_shift": (min_key or 1) - 1}
        return folders, {"last_key": max_key or last_key} | offset_notes

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Prepare rows for writing. A `part` column in the result partitions the output."""
        return rows.select(*self.spec.supplied_columns)

    def _write(self, rows: DataFrame) -> list[str]:
        write_folder = self.new_folder()
        partition_columns = [name for name in rows.columns if name == "part"]
        typed_df = rows.selectExpr(*self.spec.casts, *partition_columns)
        typed_df.write.partitionBy(*partition_columns).parquet(
            self.path_of(write_folder), compression=self._compression
        )
        partitions = (
            self._folder.names(f"{write_folder}/part=*") if partition_columns else []
        )
        return [f"{write_folder}/{partition}" for partition in partitions] or [
            write_folder
        ]

    def _stored(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_dataframe(self.spark, self.spec.types)
        paths = [escape_glob(self.path_of(folder)) for folder in folders]
        return self.spark.read.schema(self.spec.ddl).parquet(*paths)


class MonthlyTable(Table):
    """A reviews table whose writes are partitioned by the month of `created_at`.

    It may have been loaded as a plain `Table`, which avoids a shuffle. Those rows remain
    unpartitioned until `lay_out` or `compact` rewrites them.
    """

    # Review text compresses much better with this codec than with Spark's default.
    _compression = "zstd"

    @staticmethod
    def month() -> Column:
        """Return a row's month partition value, such as `2021-03`."""
        return coalesce(month_label("created_at"), lit("none"))

    def read_months(self, months: Collection[str]) -> DataFrame:
        """Read the rows for the given months, pruning all other monthly partitions."""
        folders = [
            folder
            for folder in self.latest().folders
            if part_of(folder) in ("", *months)
        ]
        return self.scan(folders).filter(self.month().isin(*months))

    def lay_out(self) -> None:
        """Rewrite unpartitioned rows into monthly partitions."""
        base_commit = self.latest()
        unpartitioned = [
            folder for folder in base_commit.folders if not part_of(folder)
        ]
        if unpartitioned and not self._stored(unpartitioned).isEmpty():
            self._rewrite(
                base_commit, unpartitioned, self._in_months(self._stored(unpartitioned))
            )

    def compact(self, rows_per_file: int) -> None:
        """Compact months with more files than their row count requires. Values are unchanged."""
        self.lay_out()
        base_commit = self.latest()
        row_counts_df = self._stored(base_commit.folders).groupBy(self.month()).count()
        target_file_counts = {
            month: -(-count // rows_per_file)
            for month, count in row_counts_df.collect()
        }
        file_counts = self.files_per_month()
        compaction_targets = {
            month: count
            for month, count in target_file_counts.items()
            if file_counts[month] > count
        }
        if compaction_targets:
            folders = [
                folder
                for folder in base_commit.folders
                if part_of(folder) in compaction_targets
            ]
            targets_df = create_literal_dataframe(
                self.spark,
                [*compaction_targets.items()],
                {"part": "string", "n": "int"},
            )
            repartitioned_df = (
                self._stored(folders)
                .withColumn("part", self.month())
                .join(broadcast(targets_df), "part")
                .repartition(
                    sum(compaction_targets.values()),
                    "part",
                    pmod(xxhash64(self.spec.key), "n"),
                )
            )
            self._rewrite(base_commit, folders, repartitioned_df)
        self.free_superseded()

    def files_per_month(self) -> Counter[str]:
        files = self._stored(self.latest().folders).inputFiles()
        return Counter(file.split("/")[-2].removeprefix("part=") for file in files)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return self._in_months(super()._arranged(rows))

    def _in_months(self, rows: DataFrame) -> DataFrame:
        with_month_df = rows.withColumn("part", self.month())
        if fits_in_one_task(rows):
            # Creating the partition folders dominates the write time, so spread it over all cores.
            return with_month_df.repartition(estimate_partition_count(rows), "part")
        # Adaptive query execution coalesces small months into one task and splits large ones.
        return with_month_df.hint("rebalance", "part")

    def _rewrite(
        self, base_commit: Commit, folders: list[str], rows: DataFrame
    ) -> None:
        self.commit(
            base_commit,
            [folder for folder in base_commit.folders if folder not in folders]
            + self._write(rows),
        )


class GroupedMonthlyTable(MonthlyTable):
    """A `MonthlyTable` written without a shuffle, for input with only a few months per task."""

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.spec.supplied_columns, self.month().alias("part"))


class MergingTable(Table):
    """A keyed merge-on-read table whose write cost scales with the changes, not the table size.

    `merge` reduces any mix of stored and appended rows to the current rows, for example by summing
    counts or keeping the latest row per key. Each batch passed to `append` must already be merged.
    When there are more than `max_writes` writes, the newest are compacted into one, skipping older
    writes that are much larger, so each row is rewritten only a logarithmic number of times.
    Without a `merge` function, compaction just combines the files of many small appends.

    Large writes are bucketed by a hash of `bucket_by`, which lets `read_near` prune most buckets.
    An unbucketed table can specify `key` so that readers merge only the affected rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        bucket_by: Sequence[str] = (),
        max_writes: int = 16,
        key: Sequence[str] = (),
    ):
        super().__init__(spark, root, spec)
        self.merge = merge
        self.bucket_by = bucket_by
        self.max_writes = max_writes
        self.key = key or bucket_by

    def read(self) -> DataFrame:
        base_write, *delta_writes = self._writes(self.latest()) or [[]]
        if not delta_writes:
            return self.scan(base_write)
        changes_df = self.scan(sum(delta_writes, []))
        if not self.key or not self._is_large(base_write):
            return self.merge(self.scan(base_write).union(changes_df)).select(
                *self.spec.columns
            )
        # For a large base write, shuffle only the rows whose keys may appear in a later write.
        candidates_df, unchanged_df = split_by_bloom_filter(
            self.scan(base_write), changes_df, *self.key
        )
        return unchanged_df.unionByName(self.merge(candidates_df.union(changes_df)))

    def read_unmerged(self) -> DataFrame:
        """Read the rows as stored, for callers that merge them downstream."""
        return super().read()

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read the unmerged rows, pruning buckets that no row of `keys` hashes to."""
        folders = self.latest().folders
        bucket_counts = {
            int(part_of(folder).partition("of")[2])
            for folder in folders
            if part_of(folder)
        }
        bucket_ids = (
            keys.select(self._bucket(max(bucket_counts))).distinct().collect()
            if bucket_counts
            else []
        )
        partitions_to_read = {
            "",
            *(
                f"{bucket_id % count}of{count}"
                for (bucket_id,) in bucket_ids
                for count in bucket_counts
            ),
        }
        return self.scan(
            [folder for folder in folders if part_of(folder) in partitions_to_read]
        )

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        appended_df = super().append(rows, **notes)
        base_commit = self.latest()
        writes = self._writes(base_commit)
        if len(writes) > self.max_writes:
            folders_to_compact = writes.pop() + writes.pop()
            while writes and self._bytes(writes[-1]) <= 2 * self._bytes(
                folders_to_compact
            ):
                folders_to_compact += writes.pop()
            self._publish(
                self.merge(self.scan(folders_to_compact)),
                base_commit,
                sum(writes, []),
                {},
            )
        return appended_df

    def _arranged(self, rows: DataFrame) -> DataFrame:
        rows = super()._arranged(rows)
        if not self.bucket_by or not has_known_size(rows):
            return rows
        # With power-of-two counts, a key's bucket in a large write determines it in smaller ones.
        full_partition_count = estimate_input_bytes(rows) // get_target_partition_bytes(
            self.spark
        )
        bucket_count = min(1 << full_partition_count.bit_length(), _MAX_BUCKETS)
        bucket_label = concat(
            self._bucket(bucket_count).cast("string"), lit(f"of{bucket_count}")
        )
        return (
            rows.withColumn("part", bucket_label).hint("rebalance", "part")
            if full_partition_count
            else rows
        )

    @staticmethod
    def _writes(commit: Commit) -> list[list[str]]:
        return [list(folders) for _, folders in groupby(commit.folders, write_of)]

    def _is_large(self, folders: list[str]) -> bool:
        return (
            bool(part_of(folders[0]))
            if self.bucket_by
            else not is_input_within_broadcast_threshold(self._stored(folders))
        )

    def _bucket(self, bucket_count: int) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(bucket_count))

    def _bytes(self, folders: list[str]) -> int:
        return estimate_input_bytes(self._stored(folders))
