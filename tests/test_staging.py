"""Tests for extracts and loads on real files. All content, valid or malformed, is synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from earshot import schemas
from earshot.jobs import JOBS
from earshot.operators.constraints import ConstraintViolation
from earshot.staging import documents, extract
from earshot.staging.cleaning import clean_table
from earshot.staging.delimited_load import parse_or_fail, get_rejected_files_table
from earshot.staging.folders import load_folder
from earshot.storage.table import Table
from tests.support import (
    assert_matches_sql_definition,
    list_files_recursively,
    make_df,
    make_review,
    rows,
    write_tables,
)


def make_folder_with_files(tmp_path: Path, files: dict[str, str]) -> str:
    folder = tmp_path / "incoming files"
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_extract_writes_headerless_delimited_file_and_overwrites_on_rerun(
    spark, tmp_path
):
    staging = str(tmp_path / "staging")
    new_review = make_review(
        "p2", "", 4.5, title='"Hi"; é', created_at="2021-03-14T02:30:00-07:00"
    )
    for name, reviews in (
        ("first", [make_review("p1", "a1")] * 3),
        ("second", [new_review]),
    ):
        extract.extract_reviews(
            spark, write_tables(tmp_path / name, reviews=reviews), staging
        )
    part_files = list_files_recursively(f"{staging}/reviews.csv", "*.csv")
    assert (
        "".join(map(Path.read_text, part_files))
        == 'p2;"Hi", ;Text;4.5;;2021-03-14 02:30:00\n'
    )


def test_republish_replaces_previous_files_and_preserves_unrelated_files(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "notes.csv").write_text("unrelated")
    file_counts = set()
    for _ in range(2):
        row_counts = JOBS["republish_staging_files"](
            spark, awkward_dir, str(tmp_path)
        ).collect()
        file_counts.add(len(list_files_recursively(tmp_path)))
    assert len(file_counts) == 1 and (tmp_path / "notes.csv").read_text() == "unrelated"

    def read_lines(dataset: str) -> list[bytes]:
        suffix = ".json" if dataset == "documents" else ".csv"
        part_files = list_files_recursively(
            tmp_path / f"{dataset}{suffix}", f"*{suffix}"
        )
        return [
            line
            for part_file in part_files
            for line in part_file.read_bytes().splitlines()
        ]

    assert all(
        len(read_lines(row.data_set)) == row.row_count > 0
        for row in row_counts
        if row.cycle_no == 2
    )
    assert {tuple(json.loads(line)) for line in read_lines("documents")} == {
        ("itunes_id", "document")
    }


@pytest.mark.parametrize("name", ["reviews.csv", "reviews.csv/mine.txt"])
def test_extract_does_not_overwrite_unrelated_files(spark, awkward_dir, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("precious")
    with pytest.raises(FileExistsError):
        extract.extract_reviews(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / name).read_text() == "precious"


def test_load_preserves_byte_order_marks_and_long_file_names(spark, tmp_path):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    word_joiner = "\N{WORD JOINER}"
    lines = [
        ("a_categories.csv", 1, f"{bom}p1;sea"),
        ("b_categories.csv", 1, f"{bom}\\N;sea"),
        ("b_categories.csv", 2, f"{word_joiner}p2{word_joiner};sea"),
        ("x" * 233 + "categories.csv", 1, "p3;sea"),
        ("%" * 233 + "categories.csv", 1, "too few fields"),
    ]
    source = write_tables(tmp_path / "source", staged_lines=lines)
    loaded_df = JOBS["load_staged_categories"](spark, source, str(tmp_path))
    assert rows(loaded_df) == rows(text.split(";") for *_, text in lines[:-1])
    rejected_files = get_rejected_files_table(
        Table(spark, str(tmp_path), schemas.STAGED_CATEGORIES)
    )
    assert rows(rejected_files.read()) == [(lines[-1][0], 1)]


def test_clean_table_supports_arbitrary_schemas(spark):
    input_rows = [
        (1, "a;b é", 0.5, "April 24, 2018"),
        (2, "", 0.5, "2018-04-24T01:02:03+05:30\r"),
        (3, "kept out", float("nan"), "2018-04-24"),
        (4, "kept out", 0.5, "soon"),
        (None, "kept out", 0.5, "2018-04-24"),
    ]
    df = make_df(spark, "no int, note string, weight float, seen string", input_rows)
    assert rows(clean_table(df, ["seen"], ["MMMM d, yyyy"])) == [
        (1, "a,b ", 0.5, datetime(2018, 4, 24)),
        (2, "", 0.5, datetime(2018, 4, 24, 1, 2, 3)),
    ]


def test_files_matching_pattern_are_loaded_atomically(spark, tmp_path):
    files = {
        "a+b 100%categories.csv": "p1;sea\np1;\\N\n;",
        "blank_line_categories.csv": "p2;sea\n\np3\n",
        "empty_categories.csv": "",
        "categories.csv.bak": "p4;sea\n",
    }
    folder = make_folder_with_files(tmp_path, files)
    table = Table(spark, str(tmp_path), schemas.STAGED_CATEGORIES)
    for pattern in ("*categories.csv", "*.nothing", "a+b*"):
        load_folder(table, folder, pattern, "csv")
    assert rows(table.read()) == rows([("p1", "sea"), ("p1", None), ("", "")] * 2)
    assert rows(get_rejected_files_table(table).read()) == [
        ("blank_line_categories.csv", 2)
    ]


def test_column_list_maps_fields_and_leaves_other_columns_null(spark, tmp_path):
    folder = make_folder_with_files(tmp_path, {"short.csv": "2021-05-06;p1;4\n"})
    table = Table(spark, str(tmp_path), schemas.STAGED_REVIEWS)
    load_folder(table, folder, "*.csv", "csv", ["created_at", "podcast_id", "rating"])
    with pytest.raises(ConstraintViolation, match="null podcast_id"):
        load_folder(table, folder, "*.csv", "csv", ["created_at", "title", "rating"])
    with pytest.raises(ValueError, match="stars"):
        load_folder(
            table, folder, "*.csv", "csv", ["created_at", "podcast_id", "stars"]
        )
    with pytest.raises(ValueError, match="not json"):
        load_folder(table, folder, "*.csv", "json")
    assert rows(table.read()) == [
        (1, "p1", None, None, 4.0, None, datetime(2021, 5, 6))
    ]


def test_documents_load_from_json_and_ndjson(spark, tmp_path):
    pretty_json = json.dumps({"artistName": 'Zoë "Z"\\'}, indent=2, ensure_ascii=False)
    files = {"1.json": pretty_json, "2.json": "", "3.json": '{"a":', "4.JSON": "{}"}
    folder = make_folder_with_files(tmp_path, files | {"5.ndjson": "{}\n\n[]"})
    table = Table(spark, str(tmp_path), schemas.STAGED_DOCUMENTS)
    for pattern, file_format in (
        ("*.json", "json"),
        ("*.ndjson", "ndjson"),
        ("*.nothing", "json"),
    ):
        load_folder(table, folder, pattern, file_format)
    loaded_df = table.read().select("file_name", "metadata")
    assert rows(loaded_df) == [("1.json", pretty_json), ("5.ndjson", "{}")]
    rejected_df = Table(spark, table.root, documents.REJECTED_DOCUMENTS).read()
    assert rows(rejected_df) == [("3.json", '{"a":'), ("5.ndjson", "[]")]


def test_malformed_extract_fails_load_despite_column_pruning(spark):
    lines = make_df(
        spark, "file_name string, line_text string", [("categories.csv", "p1;a;b")]
    )
    with pytest.raises(Exception, match="categories.csv - field_count"):
        parse_or_fail(lines, schemas.STAGED_CATEGORIES).count()


def test_compaction_overwrites_output_with_requested_shard_count(
    spark, awkward_dir, tmp_path
):
    for shard_count in (5, 2):
        result = documents.compact_metadata_files(
            spark, awkward_dir, str(tmp_path), shard_count
        )
        assert len(list_files_recursively(tmp_path, "part-*")) == shard_count
        assert_matches_sql_definition(result, "compact_metadata_files", awkward_dir)
