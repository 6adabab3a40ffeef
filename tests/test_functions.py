"""Tests for column expressions using synthetic edge-case and malformed strings."""

import json
from datetime import datetime
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from earshot.functions import json_text
from earshot.functions.parsing import (
    parse_clock_time,
    parse_decimal,
    parse_integer,
    parse_clock_time_fast,
)
from earshot.functions.text import clean_text, words
from tests.support import evaluate_expression

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
dirty_texts = st.text(
    st.sampled_from("\\\t\n\r;,. a$1é😀") | st.characters(codec="utf-8")
)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | dirty_texts,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(dirty_texts, inner, max_size=3),
    max_leaves=4,
)
json_objects = st.dictionaries(dirty_texts, json_values, min_size=1, max_size=4)


def assert_maps(spark, expression, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


def test_clean_text_applies_all_rules(spark):
    expected = {
        'a\\b\tc\nd\r\ne;f é☃"q"': 'ab. c. d. e,f "q"',
        " Kept As Is ": " Kept As Is ",
        "日本語": "",
        "\\N": "N",
        "é" + "long " * 50_000 + ";": "long " * 50_000 + ",",
        None: None,
    }
    assert_maps(spark, clean_text("text"), expected)


@few_examples
@given(st.lists(dirty_texts, min_size=20))
def test_clean_text_matches_reference_implementation(spark, texts):
    replacements = {"\\": "", "\r": "", "\t": ". ", "\n": ". ", ";": ","}
    expected = [
        "".join(replacements.get(c, c) for c in text if c.isascii()) for text in texts
    ]
    assert (
        evaluate_expression(spark, clean_text("text"), texts + expected)
        == expected + expected
    )


def test_parse_clock_time_preserves_local_time(spark):
    expected = {
        "2018-04-24T12:05:16-07:00": datetime(2018, 4, 24, 12, 5, 16),
        "2021-03-14 02:30:00.25Z": datetime(2021, 3, 14, 2, 30, 0, 250_000),
        "2020-02-29": datetime(2020, 2, 29),
    }
    invalid = (
        "2021-02-29",
        "2018",
        "",
        "2018-04-24T12:05",
        " 2018-04-24",
        "April 24, 2018",
    )
    assert_maps(spark, parse_clock_time("text"), expected | dict.fromkeys(invalid))


def test_fast_timestamp_parser_matches_full_parser_when_not_null(spark):
    base = "2019-01-01T01:01:09-07:00"
    texts = {
        base[:i] + first + base[i + 1 : j] + second + base[j + 1 :]
        for i, j in combinations(range(len(base)), 2)
        for first, second in product(["", "00", *"06 -+:.TZ\né"], repeat=2)
    }
    expression = struct(parse_clock_time_fast("text"), parse_clock_time("text"))
    parsed = [
        (fast, full)
        for fast, full in evaluate_expression(spark, expression, texts)
        if fast
    ]
    assert len(parsed) > 100 and all(fast == full for fast, full in parsed)


def test_parse_clock_time_accepts_additional_formats(spark):
    expected = dict.fromkeys(["April 24, 2018", "2018-04-24"], datetime(2018, 4, 24))
    assert_maps(
        spark, parse_clock_time("text", ["MMMM d, yyyy"]), expected | {"soon": None}
    )


def test_numbers_are_parsed_strictly(spark):
    invalid = dict.fromkeys(("", " 1", "1\n", "1,5", "NaN", "1d", "0x1", ".", None))
    assert_maps(spark, parse_decimal("text"), {"+.5e1": 5.0, "-2.": -2.0} | invalid)
    invalid_ints = {"10.5": None, str(2**31): None}
    assert_maps(
        spark, parse_integer("text"), {"007": 7, "-3": -3} | invalid_ints | invalid
    )


@few_examples
@given(json_objects)
def test_is_json_matches_strict_parser(spark, document):
    def is_valid(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    raw = json.dumps(document)
    fragments = [fragment for i in range(len(raw)) for fragment in (raw[:i], raw[i:])]
    texts = [*fragments, f"\n{raw}\r\n", raw + raw, f"{raw},{raw}", f"{raw} junk"]
    assert evaluate_expression(spark, json_text.is_json("text"), texts) == list(
        map(is_valid, texts)
    )


@few_examples
@given(st.lists(json_objects, min_size=3, max_size=3))
def test_inferred_field_types_match_parsed_document(spark, documents):
    type_names = {
        str: "string",
        int: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = [
        {k: type_names.get(type(v), "null") for k, v in doc.items()}
        for doc in documents
    ]
    actual = evaluate_expression(
        spark, json_text.infer_field_types("text"), map(json.dumps, documents)
    )
    assert list(map(dict, actual)) == expected


def test_json_injection_cannot_escape_validation_wrapper(spark):
    texts = [
        '{"collectionId":1,"artistName":"a"}],"earshot_seal":true} junk',
        '{"a":1}],"other":[{}',
        '{"a":1},{}]} junk',
        '{"a":1},{"b":[1',
        '{"a":1},"',
        '{1e999:1,"a":1}',
        '{"a":01.5e999}',
    ]
    for check in (
        json_text.is_json("text"),
        json_text.extract_text_fields("text", ["a"]).isNotNull(),
    ):
        assert evaluate_expression(spark, check, texts) == [False] * len(texts)


@pytest.mark.parametrize(
    "number", ["0.12345678901234567890123", "1e999", "-2.5E-400", "9" * 30]
)
def test_preserves_numbers_not_representable_as_double(spark, number):
    document = f'{{"a":{number},"b":"x:{number},","c":[1.5,{number}]}}'
    assert_maps(
        spark,
        json_text.extract_first_object("text", "r"),
        {f'{{"r": [{document}]}}': document},
    )
    fields = (number, f"x:{number},", f"[1.5,{number}]")
    assert_maps(spark, json_text.extract_text_fields("text", "abc"), {document: fields})


def test_extract_first_object_rejects_stringified_objects(spark):
    expected = {
        '{"results": [{"a": "{"}, 2]}': '{"a":"{"}',
        '{"results": ["{}"]}': None,
        '{"results": ["\\u007b}"]}': None,
        '{"results": [{}]} junk': None,
        '{"results": {"a": 1}}': None,
        '{"results": []}': None,
    }
    assert_maps(spark, json_text.extract_first_object("text", "results"), expected)


@pytest.mark.parametrize("value", [["a,b", "c:d", 'say "é"\n'], [{"a": [1, None]}], []])
def test_format_with_spaces_preserves_string_values(spark, value):
    expected = {
        json.dumps(value, separators=",:"): json.dumps(value, ensure_ascii=False)
    }
    assert_maps(spark, json_text.format_with_spaces(col("text")), expected)


def test_words_tokenizes_on_non_letters(spark):
    expected = {
        "It's SO good-ish, 10outof10": ["it", "s", "so", "good", "ish", "outof"],
        "": [],
    }
    assert_maps(spark, words("text"), expected)
