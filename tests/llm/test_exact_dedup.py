"""Test exact deduplication against a dictionary-based reference, including hash collisions."""

import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import length, md5

from earshot.llm import queries
from earshot.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import largest_partition_share, get_physical_plan, rows, settings

NEAR_DUPLICATE_ROWS = [(50, "One"), (51, "one "), (52, "é"), (53, "é"), (54, "é")]


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    ("keep", "choose", "content_hash"),
    [("smallest", min, md5), ("largest", max, lambda text: length(text) % 2)],
)
def test_keeps_one_row_per_distinct_text(spark, keep, choose, content_hash):
    input_rows = EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS
    groups = defaultdict(list)
    for doc_id, text in input_rows:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: choose(set(ids) - {None}, default=None) for text, ids in groups.items()
    }

    docs = with_conflicting_columns(documents(spark, input_rows))
    marked = mark_exact_duplicates(docs, keep, content_hash).collect()
    assert rows(
        (row.doc_id, row.text, row.keep_id, row.group_size, row.hash) for row in marked
    ) == rows(
        (doc_id, text, keep_ids[text or ""], len(groups[text or ""]), "mine")
        for doc_id, text in input_rows
    )
    assert rows((row.text or "", row.doc_id) for row in marked if row.kept) == rows(
        keep_ids.items()
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    def deduplicate(num_partitions: int) -> list[tuple]:
        docs = spark.range(40).selectExpr("1L AS doc_id", "'x' AS text", "id AS kept")
        return rows(drop_exact_duplicates(docs.repartition(num_partitions)))

    baseline = deduplicate(1)
    assert len(baseline) == 1 and baseline == deduplicate(7)


@pytest.mark.usefixtures("large_data_plans")
def test_hot_key_avoids_partition_skew_and_python_udfs(spark):
    docs = spark.range(1500, numPartitions=6).selectExpr(
        "id AS doc_id", "if(id % 5 = 0, string(id), 'again') AS text"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        marked = mark_exact_duplicates(docs)
        assert largest_partition_share(marked) < 0.3
    assert Counter(rows(marked.select("group_size", "kept"))) == {
        (1, True): 300,
        (1200, True): 1,
        (1200, False): 1199,
    }
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(marked)
    )


def test_sample_corpus_duplicates_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert rows(queries.exact_duplicates(spark, data_dir)) == rows(expected)
