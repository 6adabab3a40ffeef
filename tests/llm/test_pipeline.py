"""Test the corpus pipeline end to end, and each stage and query on edge-case and empty tables."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from earshot.llm import queries, stages
from earshot.llm.corpus import DOCUMENTS, LABELS
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from tests.support import make_df, rows

FILTERS = dict(corpus_pipeline.STAGES[:-1])
QUERIES = [
    queries.packed_sequences,
    queries.stored_tokens,
    queries.exact_duplicates,
    queries.bpe_round_trip,
    queries.document_licenses,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.document_languages,
    queries.toxicity_scores,
    queries.near_duplicates,
    corpus_pipeline.run,
]


def write_corpus(
    spark, output_dir: Path, docs: list[tuple], labels: list[tuple]
) -> str:
    make_df(spark, DOCUMENTS, docs).write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, LABELS, labels).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write a corpus of 40 clean documents plus test cases for each filter (doc_id >= 100)."""
    rng = random.Random(13)
    texts = {
        doc_id: (generate_text(rng, 400, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 20)
    }
    texts |= {
        100: ("far too short", "north"),
        101: ("again and again " * 40, "north"),
        102: (generate_text(rng, 400).replace(" ", "### "), "north"),
        103: (None, None),
        110: (" ".join(map(str, range(1000, 1060))), "north"),
        120: texts[0],
        130: (texts[1][0].capitalize().replace(" ", "  "), None),
    }
    docs = [
        (doc_id, text, lang, "made up", len(text or ""))
        for doc_id, (text, lang) in texts.items()
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(20)] + [
        (102, 0, 0),
        (None, 1, None),
        (0, 1, 0),
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("planted"), docs, labels)


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), [], [])


def test_each_stage_drops_expected_documents(spark, planted_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.glob("earshot-*/*"))
    pieces = corpus_pipeline.run(spark, planted_dir, str(tmp_path))
    assert (
        set(checkpoint_dir.glob("earshot-*/*")) == existing_tables
    ), "no stage leaves scratch tables"

    before, dropped = (
        set(rows(spark.read.parquet(f"{planted_dir}/documents.parquet"))),
        {},
    )
    for stage_number, name in enumerate(FILTERS, 1):
        after = set(rows(spark.read.parquet(f"{tmp_path}/{stage_number}_{name}")))
        assert after <= before
        before, dropped[name] = after, {row[0] for row in before - after}
    assert dropped == {
        "quality_rules": {100, 101, 102, 103},
        "language_id": {110},
        "exact_dedup": {0},
        "simhash_near_dedup": {130},
    }
    assert rows(pieces.filter("piece = 0").select("doc_id")) == rows(
        row[:1] for row in before
    )


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, planted_dir, tmp_path, monkeypatch
):
    conditions = {"low": "doc_id < 6", "even": "raise_error('stopped') IS NULL"}
    started = []

    def apply_filter(name: str, spark, docs, data_dir):
        started.append(name)
        return docs.coalesce(1).filter(conditions[name])

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(apply_filter, name)) for name in conditions],
    )
    run = partial(corpus_pipeline.run, spark, planted_dir, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        run()
    conditions["even"] = "doc_id % 2 = 0"
    with pytest.raises(FileExistsError, match="1_low"):
        run()
    assert rows(run(resume=True)[["doc_id"]]) == [(0,), (2,), (4,)]
    assert run(resume=True).count() == 3 and started == ["low", "even", "even"]


def test_resume_does_not_read_or_delete_partial_stage_output(
    spark, planted_dir, tmp_path
):
    partial_output = tmp_path / "1_quality_rules" / "_temporary"
    partial_output.mkdir(parents=True)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, planted_dir, str(tmp_path), resume=True)
    assert partial_output.exists()


@pytest.mark.parametrize("name", FILTERS)
def test_filter_returns_input_subset_with_conflicting_column_names(
    spark, planted_dir, name
):
    edge_cases = make_df(
        spark,
        DOCUMENTS,
        [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS],
    )
    docs = with_conflicting_columns(
        spark.read.parquet(f"{planted_dir}/documents.parquet").union(edge_cases)
    )
    filtered = FILTERS[name](spark, docs, planted_dir)
    filtered_rows = rows(filtered)
    assert (
        filtered.dtypes == docs.dtypes
        and len(filtered_rows) >= 40
        and set(filtered_rows) < set(rows(docs))
    )


def test_all_stages_tolerate_invalid_utf8(spark, planted_dir):
    """The text is deliberately corrupted with invalid UTF-8 bytes."""
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet").filter("doc_id = 2")
    docs = docs.withColumn("text", concat("text", lit(b"\xff\xc3").cast("string")))
    for _, stage in corpus_pipeline.STAGES:
        assert rows(stage(spark, docs, planted_dir).select("doc_id").distinct()) == [
            (2,)
        ]


def test_drops_unknown_script_unless_corpus_has_no_language_labels(spark):
    rng = random.Random(14)
    texts = [
        (1, generate_text(rng, 90), "north"),
        (2, generate_text(rng, 90), None),
        (4, "1 2 3", None),
    ]
    schema = "doc_id bigint, text string, lang string"
    docs = make_df(spark, schema, [*texts, (3, generate_text(rng, 90, "east"), None)])
    for input_docs, expected in ((docs, [1, 2]), (docs.filter("lang IS NULL"), [2, 3])):
        assert [
            row[0] for row in rows(stages.keep_known_languages(spark, input_docs, ""))
        ] == expected


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_corpus_returns_empty_result(spark, empty_corpus_dir, query):
    result = query(spark, empty_corpus_dir)
    assert result.collect() == [] and result.columns[0] == "doc_id"
