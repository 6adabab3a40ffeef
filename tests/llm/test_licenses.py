"""Test the license scan against brute-force matching of all passages, windows and templates."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from earshot.llm import queries
from earshot.llm.license_templates import build_common_templates
from earshot.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows


def bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def brute_force_window_matches(
    text: str, templates: list[tuple[str, set, int]], min_dice: float
) -> list[tuple]:
    words = list(re.finditer(r"[^\W_]+", text.lower()))
    candidates = []
    pairs = list(pairwise(word[0] for word in words))
    for name, template_bigrams, n_words in templates:
        for i in range(len(words) - n_words + 1):
            window = pairs[i : i + n_words - 1]
            shared_indices = [
                i + window.index(pair) for pair in template_bigrams.intersection(window)
            ]
            dice = 2 * len(shared_indices) / (len(set(window)) + len(template_bigrams))
            if dice >= min_dice:
                start = words[i].start()
                end = words[i + n_words - 1].end()
                matched_span = (
                    words[min(shared_indices)].start(),
                    words[max(shared_indices) + 1].end(),
                )
                candidates.append(
                    (
                        dice * len(shared_indices),
                        *matched_span,
                        (name, dice, start, end - start),
                    )
                )
    return candidates


def brute_force_license_matches(
    text: str, templates: list[tuple[str, set, int]], min_dice: float
) -> list[tuple]:
    delimiters = (r"\n\n", r"\n", r"(?<=[.!?])\s+|\n")
    candidates = []
    for passage in {
        text,
        *(piece for delimiter in delimiters for piece in re.split(delimiter, text)),
    }:
        pairs, start = bigrams(passage), text.index(passage)
        neg_dice, name, n_shared = min(
            (-2 * len(pairs & ref) / (len(pairs) + len(ref)), n, len(pairs & ref))
            for n, ref, _ in templates
        )
        if -neg_dice >= min_dice:
            match = name, -neg_dice, start, len(passage)
            candidates.append(
                (-neg_dice * n_shared, start, start + len(passage), match)
            )
    matches = {match for *_, match in candidates}
    covered = set()
    candidates += brute_force_window_matches(text, templates, min_dice)
    for _, start, end, match in sorted(
        candidates, key=lambda c: (-c[0], c[1], -c[2], c[3])
    ):
        if covered.isdisjoint(range(start, end)):
            covered.update(range(start, end))
            matches.add(match)
    return sorted(matches, key=lambda match: (-match[1], -match[3], match[2], match[0]))


def get_full_license_texts() -> dict[str, str]:
    by_length = sorted(build_common_templates(), key=lambda template: len(template[1]))
    return {name: text for name, text in by_length if "\n" in text}


def rewrap_text(text: str) -> str:
    return textwrap.fill(" ".join(text.split()), 60)


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    """License texts are deliberately corrupted so scores fall on both sides of the threshold."""
    rng, texts = random.Random(6), []
    for _, license_text in build_common_templates():
        noise_rate = rng.choice([0, 0.05, 0.1, 0.3, 0.6])
        words = [
            rng.choice(["", "x"]) if rng.random() < noise_rate else word
            for word in license_text.split()
        ]
        texts.append(
            generate_text(rng, 9)
            + rng.choice([" ", ". ", "\n", "\n\n"])
            + " ".join(words)
        )
    templates = [
        (name, bigrams(license_text), len(re.findall(r"[^\W_]+", license_text)))
        for name, license_text in build_common_templates()
    ]
    expected = [
        brute_force_license_matches(text, templates, min_dice) for text in texts
    ]

    scanned = scan_licenses(documents(spark, enumerate(texts)), min_dice=min_dice)
    actual = sorted(scanned.select("doc_id", "matches").collect())
    assert [list(map(tuple, matches)) for _, matches in actual] == expected
    assert 20 < sum(map(bool, expected)) < len(texts) - 20


def test_detects_wrapped_license_in_long_text_without_blank_lines(spark):
    rng = random.Random(8)
    prefix = f"« İzmir 😀 {generate_text(rng, 300)}\n"
    suffix = f"\n{generate_text(rng, 300)}"
    wrapped_texts = {
        name: rewrap_text(text) for name, text in get_full_license_texts().items()
    }
    docs = documents(
        spark, enumerate(prefix + text + suffix for text in wrapped_texts.values())
    )
    scanned = sorted(
        scan_licenses(docs).select("doc_id", "licenses", "matches").collect()
    )
    assert len(wrapped_texts) == 11
    assert [(names, [*map(tuple, matches[:1])]) for _, names, matches in scanned] == [
        ([name], [(name, 1.0, len(prefix), len(text.rstrip("./")))])
        for name, text in wrapped_texts.items()
    ]


def test_identifies_adjacent_and_modified_licenses(spark):
    """The license text edits and the copyright holder's name are synthetic test data."""
    full_texts = get_full_license_texts()
    filler = generate_text(random.Random(9), 300)
    custom_bsd = full_texts["BSD-3-Clause"].replace(
        "the copyright holder nor", "Made-Up Works nor"
    )
    shortened_mit = full_texts["MIT"].replace(
        "free of charge, to any person obtaining", ""
    )
    expected = [
        (custom_bsd, ["BSD-3-Clause"]),
        (
            f"{full_texts['BSD-3-Clause']} {full_texts['BSD-2-Clause']}",
            ["BSD-2-Clause", "BSD-3-Clause"],
        ),
        (
            f"released under the ISC License {shortened_mit} licensed under CC BY 4.0",
            ["CC-BY-4.0", "ISC", "MIT"],
        ),
    ]
    texts = [rewrap_text(f"{filler} {text} {filler}") for text, _ in expected]
    scanned = scan_licenses(documents(spark, enumerate(texts)))
    assert rows(scanned.select("doc_id", "licenses")) == [
        (doc_id, names) for doc_id, (_, names) in enumerate(expected)
    ]


def test_ignores_formatting_copyright_lines_and_spelling_differences(spark):
    mit_text = max(
        (text for name, text in build_common_templates() if name == "MIT"), key=len
    )
    commented = "\n".join(f" * {line.upper()}" for line in mit_text.splitlines())
    texts = [
        f"Copyright (c) 2020 A Made-Up Holder\r\n\r\n{mit_text}",
        f"/*\n{commented}\n */\n\n{generate_text(random.Random(7), 400)}",
        "Released under the MIT licence! Licensed under CC BY-SA 4.0",
    ]
    scanned = scan_licenses(documents(spark, enumerate(texts)))
    assert rows(scanned.select("doc_id", "dice", "licenses")) == [
        (0, 1.0, ["MIT"]),
        (1, 1.0, ["MIT"]),
        (2, 1.0, ["CC-BY-SA-4.0", "MIT"]),
    ]


def test_distinguishes_spdx_tags_and_creative_commons_versions(spark):
    cc_prefix = "This work is licensed under a Creative Commons Attribution-ShareAlike"
    expected = [
        ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
        (
            "/* SPDX-License-Identifier: GPL-2.0-only */\n#include <errno.h>",
            ["GPL-2.0"],
        ),
        ("# SPDX-License-Identifier: CC-BY-NC-3.0", ["CC-BY-NC-3.0"]),
        ("Start each file with an SPDX-License-Identifier line.", []),
        (f"{cc_prefix} 3.0 Unported License.", ["CC-BY-SA-3.0"]),
        (f"{cc_prefix} 4.0 International License.", ["CC-BY-SA-4.0"]),
    ]
    scanned = scan_licenses(documents(spark, enumerate(text for text, _ in expected)))
    assert rows(scanned.select("text", "licenses")) == rows(expected)


def test_handles_edge_case_rows_and_tied_templates(spark):
    templates = [("second", "Two words"), ("first", "two, WORDS"), ("too short", "one")]
    scanned = scan_licenses(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), templates
    )
    assert rows(scanned.select("doc_id", "license", "kept")) == rows(
        (doc_id, "first" if text == "Two words" else None, "mine")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        scan_licenses(documents(spark, EDGE_CASE_ROWS), []).where("dice > 0").isEmpty()
    )


def test_scan_plan_has_no_python_udf_shuffle_or_join(spark, data_dir):
    scanned = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|Join", get_physical_plan(scanned)
    )


def test_detects_license_notices_in_sample_corpus(spark, data_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    actual = dict(
        queries.document_licenses(spark, data_dir)
        .select("doc_id", "licenses")
        .collect()
    )
    for doc in read_sample_rows(data_dir):
        expected = [name for name, notice in notices.items() if notice in doc["text"]]
        if expected or "under" not in doc["text"].split():
            assert actual[doc["doc_id"]] == expected
    assert {name for names in actual.values() for name in names} == set(notices)
