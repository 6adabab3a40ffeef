"""Size checks for choosing between small-data and large-data execution strategies.

Thresholds follow Spark's broadcast and shuffle partition size settings. On-disk size can show that
a table is large, but not that it is small: millions of identical rows compress to almost nothing,
and a join can multiply them. Inputs that look small therefore have their decoded size measured.
"""

from __future__ import annotations

import re
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_SETTING = "spark.earshot.taskBytes"
HOT_KEY_ROWS_SETTING = "spark.earshot.hotKeyRows"

_TYPICAL_ROW_BYTES = 256
_MIN_BYTES_PER_PARTITION = 256 << 10
_MIN_BYTES_PER_FILE_SPLIT = 4 << 20
_STORED_BYTES_PER_PARTITION = 16 << 20
_MAX_PARTITIONS = 100_000

_BYTES_PER_VALUE = 8
_DECODED_PER_STORED_BYTE = 4
_FIXED_WIDTH_TYPES = ("bigint", "boolean", "date", "double", "int", "timestamp_ntz")

# Logical plan nodes that never output more rows than they receive.
_NON_EXPANDING_NODES = {
    "Aggregate",
    "Deduplicate",
    "Filter",
    "GlobalLimit",
    "LocalLimit",
    "Project",
    "Repartition",
    "RepartitionByExpression",
    "Sort",
    "SubqueryAlias",
    "Union",
    "Window",
}

_file_size_cache: dict[int, float] = {}
_dataframe_size_cache: WeakKeyDictionary[DataFrame, float] = WeakKeyDictionary()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of all inputs. Spark reports an unknown size as a huge value."""
    return sum(
        map(
            _get_stored_bytes,
            _scala_seq_to_list(_get_analyzed_plan(df).collectLeaves()),
        )
    )


def has_known_size(df: DataFrame) -> bool:
    return estimate_input_bytes(df) < 1 << 62


def get_target_partition_bytes(spark: SparkSession) -> int:
    return _get_bytes_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 64 << 20
    )


def is_input_within_broadcast_threshold(df: DataFrame) -> bool:
    """Whether the frame's input, as stored, is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def fits_in_broadcast(df: DataFrame) -> bool:
    """Return whether both the on-disk and decoded sizes are within the broadcast threshold."""
    max_bytes = _get_broadcast_threshold(df.sparkSession)
    if not is_input_within_broadcast_threshold(df):
        return False
    if _is_bounded_by_input(df, max_bytes):
        return True
    if df not in _dataframe_size_cache:
        _dataframe_size_cache[df] = _measure_decoded_bytes(df, max_bytes)
    return _dataframe_size_cache[df] <= max_bytes


def fits_in_one_task(df: DataFrame) -> bool:
    """Return whether `df` is known to be small enough that no hot key can overload a task."""
    max_bytes = _get_max_task_bytes(df.sparkSession)
    return estimate_input_bytes(df) <= max_bytes and _is_bounded_by_input(
        df, _DECODED_PER_STORED_BYTE * max_bytes
    )


def is_read_by_few_tasks(df: DataFrame) -> bool:
    return estimate_input_bytes(df) <= _get_max_task_bytes(df.sparkSession)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a join key is salted across multiple tasks."""
    configured = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    return (
        int(configured)
        if configured
        else max(get_target_partition_bytes(spark) // _TYPICAL_ROW_BYTES, 1)
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count for heavy work: at least one per core, growing with input size."""
    partitions_by_size = min(
        estimate_input_bytes(df) // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    return max(df.sparkSession.sparkContext.defaultParallelism, partitions_by_size)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few megabytes to parallelize expensive per-row work.

    Large inputs already have enough partitions, and tiny ones aren't worth a shuffle.
    """
    input_bytes = estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, input_bytes // _MIN_BYTES_PER_PARTITION)
    is_worth_shuffling = num_partitions >= 4 * (
        1 + input_bytes // _MIN_BYTES_PER_FILE_SPLIT
    )
    return (
        df.repartition(num_partitions)
        if is_worth_shuffling and is_read_by_few_tasks(df)
        else df
    )


def _get_bytes_setting(spark: SparkSession, name: str, default: int) -> int:
    value = spark.conf.get(name, None) or str(default)
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return _get_bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold", 10 << 20)


def _get_max_task_bytes(spark: SparkSession) -> int:
    return _get_bytes_setting(
        spark, TASK_BYTES_SETTING, get_target_partition_bytes(spark) // 2
    )


def _get_analyzed_plan(df: DataFrame):
    return df._jdf.queryExecution().analyzed()


def _scala_seq_to_list(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


def _get_stored_bytes(leaf) -> int:
    return int(str(leaf.stats().sizeInBytes()))


def _is_bounded_by_input(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the plan cannot add rows and its decoded input is at most `max_bytes`."""
    plan = _get_analyzed_plan(df)
    spark = df.sparkSession
    sizes = (
        _get_decoded_bytes(spark, leaf)
        for leaf in _scala_seq_to_list(plan.collectLeaves())
    )
    return not _may_expand_rows(plan) and sum(sizes) <= max_bytes


def _may_expand_rows(plan) -> bool:
    name = plan.nodeName()
    children = _scala_seq_to_list(plan.children())
    if name == "Generate":
        generator_input = plan.generator().children().head()
        is_non_expanding = (
            generator_input.nodeName() == "CreateArray"
            and generator_input.children().size() == 1
        )
    else:
        is_non_expanding = not children or name in _NON_EXPANDING_NODES
    return not is_non_expanding or any(map(_may_expand_rows, children))


def _get_decoded_bytes(spark: SparkSession, leaf) -> float:
    """Return the decoded size of a leaf node. Sizes of file-based inputs are cached per process."""
    df = DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            spark._jsparkSession, leaf
        ),
        spark,
    )
    files = df.inputFiles()
    if not files:
        return _measure_decoded_bytes(df)
    cache_key = hash((*files, _get_stored_bytes(leaf), *df.columns))
    if cache_key not in _file_size_cache:
        _file_size_cache[cache_key] = _measure_decoded_bytes(df)
    return _file_size_cache[cache_key]


def _measure_decoded_bytes(df: DataFrame, max_bytes: int | None = None) -> float:
    """Return the decoded size, or infinity if there are too many rows to fit in `max_bytes`."""
    min_row_bytes = _BYTES_PER_VALUE * max(len(df.columns), 1)
    length_exprs = [
        f"nvl(octet_length(CAST(`{name.replace('`', '``')}` AS string)), 0)"
        for name, dtype in df.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    ]
    row_sizes = df.selectExpr(
        " + ".join([f"{min_row_bytes}L", *length_exprs]) + " AS width"
    )
    row_limit = None if max_bytes is None else max_bytes // min_row_bytes + 1
    limited_sizes = row_sizes.limit(row_limit) if row_limit else row_sizes
    ((row_count, total_bytes),) = limited_sizes.selectExpr(
        "count(*)", "nvl(sum(width), 0)"
    ).collect()
    return float("inf") if row_count == row_limit else total_bytes
