"""Table writes are atomic and commit only if they satisfy the table's constraints."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from earshot.operators.constraints import ConstraintViolation, check_constraints
from earshot.schemas import TableSpec
from earshot.storage.files import Folder
from earshot.storage.scratch import (
    materialize,
    release,
    new_scratch_location,
    scratch_scope,
)
from earshot.storage.table import MergingTable, MonthlyTable, Table
from tests.support import list_files_recursively, make_df, rows, settings

COLUMNS = "id bigint, name string"
KEYED_SPEC = TableSpec(
    "keyed", {"id": "bigint", "name": "string"}, ("id", "name"), key="id"
)
GENERATED_KEY_SPEC = TableSpec(
    "numbered", KEYED_SPEC.types, ("id",), key="id", generated_key=True
)


@pytest.fixture
def keyed(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [name] 100%"), KEYED_SPEC)
    table.replace(make_df(spark, COLUMNS, [(1, "first")]))
    return table


def test_create_initializes_empty_table_and_preserves_existing_table(spark, keyed):
    new_table = Table(spark, keyed.root, GENERATED_KEY_SPEC)
    for table in (new_table, keyed):
        table.create()
    assert new_table.exists() and new_table.read().dtypes == list(
        GENERATED_KEY_SPEC.types.items()
    )
    assert (rows(new_table.read()), rows(keyed.read())) == ([], [(1, "first")])


@pytest.mark.parametrize(
    ("offered", "complaint"),
    [
        ([(2, "sound"), (3, None)], "null name"),
        ([(2, "twice"), (2, "twice")], "repeated id"),
        ([(1, "taken")], "repeated id"),
    ],
)
def test_constraint_violation_leaves_table_unchanged(spark, keyed, offered, complaint):
    with pytest.raises(ConstraintViolation, match=complaint):
        keyed.append(make_df(spark, COLUMNS, offered))
    assert rows(keyed.read()) == [(1, "first")]


def test_partial_write_is_not_visible(spark, keyed):
    failing_df = spark.range(100).selectExpr(
        "id", "if(id < 99, 'x', raise_error('lost')) AS name"
    )
    with pytest.raises(Exception, match="lost"):
        keyed.replace(failing_df)
    assert rows(keyed.read()) == [(1, "first")]


def test_reader_keeps_its_snapshot_when_table_is_replaced(keyed):
    snapshot_df = keyed.read()
    snapshot_paths = keyed.paths()
    keyed.replace(snapshot_df.withColumn("name", lit("second")))
    assert (rows(snapshot_df), rows(keyed.read())) == ([(1, "first")], [(1, "second")])
    assert keyed.superseded_folders() == snapshot_paths


def test_process_deletes_only_its_own_superseded_versions(keyed):
    location = Path(keyed.root, KEYED_SPEC.name)
    (location / "data-of-an-earlier-process").mkdir()
    for _ in range(5):
        keyed.replace(keyed.read())
    assert keyed.latest().number == 6 and len(list(location.glob("data-*"))) == 3
    keyed.free_superseded()
    assert keyed.superseded_folders() == [keyed.path_of("data-of-an-earlier-process")]
    assert rows(keyed.read()) == [(1, "first")]
    with pytest.raises(PermissionError):
        Folder(keyed.spark, keyed.location).remove_claimed("data-of-an-earlier-process")


def test_commit_from_stale_version_is_rejected(keyed):
    base_version = keyed.latest()
    keyed.clear()
    with pytest.raises(FileExistsError):
        keyed.commit(base_version, base_version.folders)


def test_generated_keys_start_at_one_and_increase_across_loads(spark, tmp_path):
    table = Table(spark, str(tmp_path), GENERATED_KEY_SPEC)
    last_partitions_df = (
        spark.range(100).filter("id >= 60").selectExpr("string(id) AS name")
    )
    first_keys, empty_load_keys, second_keys = (
        [key for key, _ in table.append(batch_df).collect()]
        for batch_df in (
            last_partitions_df,
            last_partitions_df.limit(0),
            last_partitions_df,
        )
    )
    assert (min(first_keys), empty_load_keys, len({*first_keys, *second_keys})) == (
        1,
        [],
        80,
    )
    assert max(first_keys) < min(second_keys)
    assert len(list(tmp_path.glob("numbered/data-*"))) == 3, "each load is written once"


def test_duplicate_generated_keys_are_counted(spark):
    input_rows = [(key, "x") for key in (1, 63, 64, 65, 65, 65, 1 << 33, 1 << 33)]
    with pytest.raises(ConstraintViolation, match="3 rows with repeated id"):
        check_constraints(make_df(spark, COLUMNS, input_rows), GENERATED_KEY_SPEC)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    names_df = spark.range(30_000, numPartitions=2).selectExpr("string(id) AS name")
    table = Table(spark, str(tmp_path), GENERATED_KEY_SPEC)
    written_df = table.replace(
        names_df.mapInArrow(fail_on_first_attempt, names_df.schema)
    )
    counts = written_df.selectExpr(
        "count(*)", "count(DISTINCT id)", "count(DISTINCT name)"
    )
    assert rows(counts) == [(30_000,) * 3]


def make_counts_table(spark, folder, **options) -> MergingTable:
    def sum_counts(counts):
        return counts.groupBy("name").agg(F.sum("n").alias("n"))

    spec = TableSpec("counts", {"name": "string", "n": "bigint"})
    return MergingTable(spark, str(folder), spec, sum_counts, **options)


def test_small_updates_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    table = make_counts_table(spark, tmp_path, bucket_by=["name"], max_writes=3)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}):
        table.replace(spark.range(5000).selectExpr("string(id) AS name", "1L AS n"))
    base_paths = table.paths()
    update_df = make_df(spark, "name string, n bigint", [("77", 1)])
    for _ in range(5):
        table.append(update_df)

    pruned_df = table.read_near(update_df)
    assert (
        len(base_paths) == 8
        and table.paths()[:8] == base_paths
        and len(table.paths()) <= 10
    )
    assert sum("part=" in file for file in pruned_df.inputFiles()) == 1
    assert rows(pruned_df.filter("name = '77'").agg(F.sum("n"))) == [(6,)]
    assert rows(table.read().groupBy("n").count()) == [(1, 4999), (6, 1)]


def test_compaction_limits_files_per_month_and_preserves_rows(spark, tmp_path):
    spec = TableSpec(
        "dated", {"id": "bigint", "created_at": "timestamp_ntz"}, ("id",), "id", True
    )
    table = MonthlyTable(spark, str(tmp_path), spec)

    def make_batch(months: str):
        timestamp_expr = f"make_timestamp_ntz(2021, element_at(array({months}), int(1 + id % 3)), 9, 0, 0, 0)"
        second_partition_df = spark.range(60, numPartitions=2).filter("id >= 30")
        return second_partition_df.selectExpr(f"{timestamp_expr} AS created_at")

    Table(spark, table.root, spec).replace(make_batch("1, 2, NULL"))
    bookmark = table.bookmark()
    appended = [
        row for _ in range(3) for row in table.append(make_batch("2, 2, 3")).collect()
    ]
    before = rows(table.read())
    table.compact(rows_per_file=40)

    files = list_files_recursively(tmp_path, "*.parquet")
    assert table.files_per_month() <= Counter(
        {"2021-01": 1, "2021-02": 2, "2021-03": 1, "none": 1}
    )
    assert (
        len(files) == table.files_per_month().total() and rows(table.read()) == before
    )
    assert rows(table.rows_after(bookmark)) == rows(appended)
    assert len(table.read_months(["2021-03"]).inputFiles()) == 1
    table.compact(rows_per_file=40)
    assert list_files_recursively(tmp_path, "*.parquet") == files


def test_merging_table_compaction_preserves_rows(spark, tmp_path):
    table = make_counts_table(spark, tmp_path, max_writes=2)
    for load_count in range(1, 5):
        table.append(make_df(spark, "name string, n bigint", [("a", 1), (None, 2)]))
        assert rows(table.read()) == [("a", load_count), (None, 2 * load_count)]
        assert len(table.paths()) <= 2


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_df = materialize(spark.range(3))
    files = scratch_df.inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
    release(scratch_df.filter("id > 0"))
    assert scratch_df.count() == 3
    release(scratch_df)
    assert not any(Path(file.removeprefix("file:")).exists() for file in files)


def test_scratch_scope_releases_only_its_own_tables_even_on_failure(spark):
    def create_scratch_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))

    with ThreadPoolExecutor(1) as pool:
        existing_file = pool.submit(create_scratch_file).result()
        with pytest.raises(OSError, match="stopped"), scratch_scope():
            first_file = create_scratch_file()
            other_thread_file = pool.submit(create_scratch_file).result()
            with scratch_scope():
                nested_file = create_scratch_file()
                release(materialize(spark.range(1)))
            last_file = create_scratch_file()
            assert first_file.exists() and not nested_file.exists()
            raise OSError("stopped")
    assert not first_file.exists() and not last_file.exists()
    assert (
        existing_file.exists()
        and other_thread_file.exists()
        and create_scratch_file().exists()
    )


def test_exit_hook_removes_only_its_own_temporary_folder(spark, tmp_path, monkeypatch):
    exit_hooks = []
    monkeypatch.setattr(
        "earshot.storage.files.atexit", SimpleNamespace(register=exit_hooks.append)
    )
    (tmp_path / "job-of-someone-else").mkdir()
    temp_folder = Folder(spark, str(tmp_path)).add_temporary_folder("job-")
    Folder(spark, temp_folder).add_text("rows.txt", "1")
    assert len(list(tmp_path.iterdir())) == 2
    for hook in exit_hooks:
        hook()
    assert [entry.name for entry in tmp_path.iterdir()] == ["job-of-someone-else"]


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(SimpleNamespace(conf={}, sparkContext=context), "rows")
