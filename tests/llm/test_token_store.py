"""Test that the token store keeps all token IDs in order and supports selective reads."""

from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from earshot.llm import queries
from earshot.llm.corpus import read_documents
from earshot.llm.stages import resolve_tokenizer_path
from earshot.llm.token_store import StorageLayout, TokenStore
from earshot.llm.tokenizing import Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    token_ids_crc32,
    documents,
    reference_token_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows, settings

WORD_TOKENIZER = "word_bpe_49k.json"
PARQUET_ENCODINGS = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}


@pytest.fixture(scope="module")
def sample_ids(data_dir):
    docs = sorted(read_sample_rows(data_dir), key=lambda doc: doc["doc_id"])
    return {
        doc["doc_id"]: [*reference_token_ids(WORD_TOKENIZER, doc["text"]), 1]
        for doc in docs
    }


@pytest.fixture(scope="module", params=PARQUET_ENCODINGS)
def encoding(request):
    return request.param


@pytest.fixture(scope="module")
def store(spark, data_dir, tmp_path_factory, encoding):
    store = TokenStore(spark, str(tmp_path_factory.mktemp("tokens") / "odd [name]"))
    layout = StorageLayout(encoding, row_group_bytes=128 << 10, page_bytes=16 << 10)
    store.write(
        read_documents(spark, data_dir),
        Vocabulary(resolve_tokenizer_path(WORD_TOKENIZER), 1),
        layout,
        3,
    )
    return store


def test_pyarrow_reads_ordered_ids_from_indexed_row_groups(store, sample_ids, encoding):
    files = list(
        map(pq.ParquetFile, sorted(Path(store.location, "documents").glob("part-*")))
    )
    stored = [
        (doc["doc_id"], doc["token_ids"]) for f in files for doc in f.read().to_pylist()
    ]
    assert len(files) == 3 and stored == list(sample_ids.items())
    for file in files:
        assert file.num_row_groups > 1
        doc_ids, ids = (file.metadata.row_group(0).column(i) for i in (0, 4))
        assert PARQUET_ENCODINGS[encoding] in ids.encodings and ids.has_offset_index
        assert doc_ids.has_column_index and ids.total_compressed_size < 256 << 10


def test_reads_use_column_pruning_and_predicate_pushdown(spark, store, sample_ids):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "token_ids" not in get_physical_plan(store.read().drop("token_ids"))
        single_doc = store.read().filter("doc_id = 421").select("token_ids")
        assert "EqualTo(doc_id,421)" in get_physical_plan(single_doc) and rows(
            single_doc
        ) == [(sample_ids[421],)]


def test_reads_arbitrary_position_ranges(store, sample_ids):
    stream = [token for ids in sample_ids.values() for token in ids]
    boundary = max(shard.position for shard in store.shards().collect())
    end = len(stream)
    for start, stop in (
        (0, 5),
        (boundary - 3000, boundary + 3000),
        (end - 1, end + 9),
        (end, end + 1),
    ):
        parts = sorted(
            store.read_positions(start, stop).select("start", "token_ids").collect()
        )
        assert [token for _, ids in parts for token in ids] == stream[start:stop]


def test_stores_all_edge_case_rows_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    vocabulary = Vocabulary(resolve_tokenizer_path(WORD_TOKENIZER), 1)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    store.write(docs, vocabulary)
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(docs.limit(1), vocabulary)

    doc_ids, starts, counts, ids = zip(*store.read().orderBy("start").collect())
    assert rows(zip(doc_ids, ids)) == rows(
        (doc_id, [*reference_token_ids(WORD_TOKENIZER, text), 1])
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert doc_ids == (None, None, None, *sorted(doc_ids[3:]))
    assert starts == (0, *accumulate(counts[:-1])) and counts == tuple(map(len, ids))


def test_sample_corpus_offsets_counts_and_checksums_match_reference(
    spark, data_dir, sample_ids
):
    starts = accumulate(map(len, sample_ids.values()), initial=0)
    assert rows(queries.stored_tokens(spark, data_dir)) == rows(
        (doc_id, start, len(ids), token_ids_crc32(ids))
        for (doc_id, ids), start in zip(sample_ids.items(), starts)
    )
