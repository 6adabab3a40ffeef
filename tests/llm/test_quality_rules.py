"""Test quality metrics against a reference implementation, and filter decisions against labels."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from earshot.llm import queries
from earshot.llm.corpus import read_documents, read_labels
from earshot.llm.quality_rules import (
    apply_quality_rules,
    fit_log_ratios,
    select_trusted_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    def make_text(n_repeated: int, n_unique: int) -> str:
        return " ".join(["x"] * n_repeated + [f"w{i}" for i in range(n_unique)])

    input_rows = EDGE_CASE_ROWS + list(
        enumerate(
            [make_text(0, 49), make_text(0, 50), make_text(25, 25), make_text(26, 25)],
            50,
        )
    )
    docs = with_conflicting_columns(documents(spark, input_rows))
    scored = apply_quality_rules(docs, fit_log_ratios(docs.limit(0), docs))
    assert rows(
        scored.select("doc_id", *METRIC_COLUMNS, "kept", "log_ratio", "score")
    ) == rows(
        (doc_id, *reference_metrics(text), not reference_metrics(text)[-1], 0.0, "mine")
        for doc_id, text in input_rows
    )


def test_log_ratio_matches_multinomial_reference(spark):
    def ngrams(text: str) -> list:
        tokens = re.findall(r"[^\W_]+|[^\w\s]+", text)
        return tokens + list(pairwise(tokens))

    trusted_texts = [generate_text(random.Random(seed), 12) for seed in range(2)]
    texts = [*trusted_texts, "buy!! buy!! | now ### ul", "ul", ""]
    trusted, raw = (
        Counter(gram for text in corpus for gram in ngrams(text))
        for corpus in (trusted_texts, texts)
    )
    scale = trusted.total() / raw.total()
    expected = [
        np.mean(
            [
                math.log((trusted[gram] + 4) / (raw[gram] * scale + 4))
                for gram in ngrams(text)
            ]
            or 0
        )
        for text in texts
    ]

    docs = documents(spark, enumerate(texts))
    scored = apply_quality_rules(
        docs, fit_log_ratios(docs.filter("doc_id < 2"), docs, 18)
    )
    assert [ratio for _, ratio in rows(scored["doc_id", "log_ratio"])] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_selects_all_trusted_documents_with_and_without_broadcast(spark, broadcast_ids):
    labels = make_df(
        spark, "doc_id int, quality int", [(0, 1), (1, 0), (4, 1), (4, 1), (None, 1)]
    )
    trusted = select_trusted_documents(
        documents(spark, EDGE_CASE_ROWS), labels, broadcast_ids
    )
    assert rows(trusted) == rows(row for row in EDGE_CASE_ROWS if row[0] in (0, 4))


def test_sample_corpus_metrics_match_reference(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir).select("doc_id", *METRIC_COLUMNS)
    expected = [
        (doc["doc_id"], *reference_metrics(doc["text"]))
        for doc in read_sample_rows(data_dir)
    ]
    assert rows(result) == rows(expected)


def test_log_ratio_filter_matches_held_out_quality_labels(spark, data_dir):
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    log_ratios = fit_log_ratios(
        select_trusted_documents(docs, labels.filter("doc_id % 2 = 0")), docs
    )
    scored = apply_quality_rules(docs, log_ratios).filter(
        "NOT base_failed AND doc_id % 2 = 1"
    )
    assert set(rows(scored.join(labels, "doc_id")["quality", "kept"])) == {
        (0, False),
        (1, True),
    }
