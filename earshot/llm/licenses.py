"""Licence detection using the Dice coefficient of word bigrams between a passage and a template.

A licence may be a whole file or a single sentence, so the passages compared are the full text, its
paragraphs, its lines and its sentences. It may also be embedded in running text, so a sliding
window of each template's length moves one word at a time across line and sentence boundaries.
Two bounds prune comparisons without losing a match:

- A match shares a minimum fraction of the template's bigrams, so a template is a candidate only if
  the full text contains that many. Texts without candidates skip passage and window matching.
- Dice is at most 2 * min(a, b) / (a + b) for sets of a and b bigrams, so a passage is compared
  only with candidates of similar size.

The scan is a single projection of built-in expressions, with no join or shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    flatten,
    floor,
    from_json,
    get,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from earshot.llm.corpus import sanitized_text
from earshot.llm.license_templates import build_common_templates
from earshot.sources.literal import create_literal_dataframe

_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"(?<=[.!?])\s+|\n")
_COPYRIGHT_LINES = r"(?i)\A(?:[^\p{L}\p{N}]*+copyright +(?:\(c\)|©|\d{4}).*+)++"
_WORD = r"[\p{L}\p{N}]+"
_GAP_AND_WORD = r"\G[^\p{L}\p{N}]*+" + _WORD
_TEMPLATES_SCHEMA = (
    "array<struct<license: string, bigrams: array<string>, n_pairs: int>>"
)
_WORDS_PER_BLOCK = 256
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Match each text against (identifier, licence text) `templates` and add the result columns.

    - `matches`: the nearest template for each distinct passage that reaches `min_dice`, as
      (license, dice, start, length), where `start` is a 0-based code point offset. Sorted by Dice
      and length descending, then by start. Ties between templates are broken by identifier.
      Windows that reach `min_dice` are included too, unless they overlap a stronger match;
    - `license` and `dice`: the values of the first match, or null;
    - `licenses`: the distinct identifiers matched, in ascending order.

    Matching ignores case, punctuation, line breaks, leading copyright lines and the
    "licence"/"license" spelling. A null or empty text has no matches.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    prepared_templates = _prepare_templates(
        docs.sparkSession, build_common_templates() if templates is None else templates
    )
    text = sanitized_text()

    def find_matches(candidates: Column) -> Column:
        def add_window_matches(passage_matches: Column) -> Column:
            window_matches = _match_windows(text, candidates, min_dice)
            return array_union(
                passage_matches["match"],
                _resolve_overlaps(concat(passage_matches, window_matches))["match"],
            )

        all_matches = _let(
            _match_passages(text, candidates, min_dice), add_window_matches
        )
        return when(F.size(candidates) > 0, all_matches)

    def with_sort_key(match: Column) -> Column:
        return struct(-match.dice, -match.length, match.start, match.alias("match"))

    unsorted_matches = _let(
        _find_candidate_templates(text, prepared_templates, min_dice), find_matches
    )
    matches = coalesce(
        sort_array(transform(unsorted_matches, with_sort_key))["match"], array()
    )

    # Wrapping the matches in a generator (explode) evaluates them once for all four columns.
    scanned_df = docs.drop("matches", "license", "dice", "licenses").select(
        "*", explode(array(matches)).alias("matches")
    )
    best_match = get("matches", 0)
    license_ids = sort_array(array_distinct(col("matches.license")))
    return scanned_df.withColumns(
        {
            "license": best_match.license,
            "dice": best_match.dice,
            "licenses": license_ids,
        }
    )


def _find_candidate_templates(
    text: Column, templates: list[dict], min_dice: float
) -> Column:
    """Return the templates that share enough bigrams with the full text for a passage to match."""
    vocabulary = sorted(
        {bigram for template in templates for bigram in template["bigrams"]}
    )

    def filter_candidates(known_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            shared_count = F.size(array_intersect(template.bigrams, known_bigrams))
            return shared_count >= F.size(template.bigrams) * _min_overlap_ratio(
                min_dice
            )

        return F.filter(_json_literal(templates, _TEMPLATES_SCHEMA), has_min_overlap)

    return _let(
        array_intersect(
            _extract_word_pairs(text), _json_literal(vocabulary, "array<string>")
        ),
        filter_candidates,
    )


def _match_passages(text: Column, candidates: Column, min_dice: float) -> Column:
    """Return a ranked match for each distinct passage whose nearest template reaches `min_dice`."""
    passages = array_distinct(
        concat(
            array(text), *(split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS)
        )
    )

    def score_passage(passage: Column) -> Column:
        best_score = _let(
            _extract_distinct_bigrams(passage),
            lambda bigrams: _find_nearest_template(bigrams, candidates, min_dice),
        )
        return struct(best_score.alias("score"), passage.alias("passage"))

    def to_ranked_match(scored: Column) -> Column:
        def build_match_at(start: Column) -> Column:
            span = start, start + F.length(scored.passage)
            return _build_ranked_match(scored.score, span, span)

        return _let(instr(text, scored.passage) - 1, build_match_at)

    return transform(
        _filter_by_min_dice(transform(passages, score_passage), min_dice),
        to_ranked_match,
    )


def _match_windows(text: Column, candidates: Column, min_dice: float) -> Column:
    """Return a ranked match for each template-length window of words that reaches `min_dice`."""

    def match_template(template: Column, pairs: Column, word_index: Column) -> Column:
        def get_window(position: Column) -> Column:
            return F.slice(pairs, position + 1, template.n_pairs)

        def score_window(_: Column, position: Column) -> Column:
            score = _score_template(array_distinct(get_window(position)), template)
            return struct(score.alias("score"), position.alias("at"))

        def to_ranked_match(scored: Column) -> Column:
            # A window extends past a shortened licence and must not suppress adjacent matches.
            window_pairs = get_window(scored.at)
            shared_bigrams = array_intersect(window_pairs, template.bigrams)
            first, last = (
                array_position(window_pairs, element_at(shared_bigrams, i))
                for i in (1, -1)
            )
            span = _get_char_span(word_index, scored.at, scored.at + template.n_pairs)
            return _build_ranked_match(
                scored.score,
                span,
                _get_char_span(word_index, scored.at + first - 1, scored.at + last),
            )

        last_pairs = F.slice(pairs, template.n_pairs, F.size(pairs))
        return transform(
            _filter_by_min_dice(transform(last_pairs, score_window), min_dice),
            to_ranked_match,
        )

    def match_all_templates(tokenized: Column) -> Column:
        return flatten(
            transform(
                candidates,
                lambda template: match_template(
                    template, tokenized.pairs, tokenized.layout
                ),
            )
        )

    return _let(
        struct(
            _extract_word_pairs(text).alias("pairs"),
            _build_word_index(text).alias("layout"),
        ),
        match_all_templates,
    )


def _filter_by_min_dice(scored_items: Column, min_dice: float) -> Column:
    return F.filter(scored_items, lambda item: -item.score.minus_dice >= min_dice)


def _build_ranked_match(
    score: Column, span: tuple[Column, Column], overlap_span: tuple[Column, Column]
) -> Column:
    """Build a struct of the `match` at `span` and the range used for overlap checks.

    The structs sort strongest first, where strength is Dice times the shared bigram count. By Dice
    alone, a BSD-3-Clause text with one changed word would rank below its own first two clauses,
    which match BSD-2-Clause.
    """
    start, end = span
    match = struct(
        score.license.alias("license"),
        (-score.minus_dice).alias("dice"),
        start.alias("start"),
        (end - start).alias("length"),
    )
    return struct(
        (score.minus_dice * score.shared).alias("minus_strength"),
        overlap_span[0].alias("start"),
        (-overlap_span[1]).alias("minus_end"),
        match.alias("match"),
    )


def _resolve_overlaps(ranked_matches: Column) -> Column:
    """Greedily select non-overlapping matches, strongest first."""

    def append_if_disjoint(selected: Column, candidate: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other.start < -candidate.minus_end) & (
                candidate.start < -other.minus_end
            )

        return when(exists(selected, overlaps), selected).otherwise(
            array_append(selected, candidate)
        )

    return _let(
        sort_array(ranked_matches),
        lambda matches: aggregate(matches, F.slice(matches, 1, 0), append_if_disjoint),
    )


def _build_word_index(text: Column) -> Column:
    """Build the index for `_get_char_span`: words with leading separators, and block lengths."""

    def with_block_lengths(words: Column) -> Column:
        def get_block_length(start: Column) -> Column:
            return _joined_length(F.slice(words, start + 1, _WORDS_PER_BLOCK))

        block_starts = sequence(lit(0), F.size(words), lit(_WORDS_PER_BLOCK))
        return struct(
            words.alias("words"),
            transform(block_starts, get_block_length).alias("blocks"),
        )

    return _let(
        regexp_extract_all(_normalise_text(text), lit(_GAP_AND_WORD), 0),
        with_block_lengths,
    )


def _get_char_span(
    word_index: Column, first: Column, last: Column
) -> tuple[Column, Column]:
    """Return the code point offsets of the start of word `first` and the end of word `last`."""

    def get_end_offset(position: Column) -> Column:
        position_in_block = position % _WORDS_PER_BLOCK
        partial_length = _joined_length(
            F.slice(
                word_index.words,
                position - position_in_block + 1,
                position_in_block + 1,
            )
        )
        block_lengths = F.slice(
            word_index.blocks, 1, floor(position / _WORDS_PER_BLOCK)
        )
        return aggregate(
            block_lengths, partial_length, lambda acc, length: acc + length
        )

    return get_end_offset(first) - F.length(
        regexp_extract(word_index.words[first], _WORD, 0)
    ), get_end_offset(last)


def _joined_length(texts: Column) -> Column:
    return F.length(array_join(texts, ""))


def _find_nearest_template(
    bigrams: Column, templates: Column, min_dice: float
) -> Column:
    """Return the best `_score_template` result among templates of similar size, or null."""
    size = F.size(bigrams)
    min_ratio = _min_overlap_ratio(min_dice)
    candidates = F.filter(
        templates,
        lambda t: F.size(t.bigrams).between(size * min_ratio, size / min_ratio),
    )
    return array_min(
        transform(candidates, lambda template: _score_template(bigrams, template))
    )


def _score_template(bigrams: Column, template: Column) -> Column:
    """Score distinct bigrams against a template, returning (minus_dice, license, shared)."""

    def build_score(shared_count: Column) -> Column:
        dice = 2 * shared_count / (F.size(bigrams) + F.size(template.bigrams))
        return struct(
            (-dice).alias("minus_dice"),
            template.license.alias("license"),
            shared_count.alias("shared"),
        )

    return _let(F.size(array_intersect(bigrams, template.bigrams)), build_score)


def _min_overlap_ratio(min_dice: float) -> float:
    """Return the minimum fraction of either side's bigrams that a match must share."""
    return min_dice / (2 - min_dice) * (1 - _ROUNDING_TOLERANCE)


def _extract_word_pairs(text: Column) -> Column:
    """Return every pair of adjacent words in the normalised text."""

    def build_pairs(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return transform(next_words, lambda word, i: concat_ws(" ", words[i], word))

    return _let(regexp_extract_all(_normalise_text(text), lit(_WORD), 0), build_pairs)


def _normalise_text(text: Column) -> Column:
    """Lowercase the text and standardise the spelling of "licence", preserving offsets."""
    # This is the only letter that `lower` would expand to two code points.
    lowered = lower(replace(text, lit("İ"), lit("i")))
    return replace(lowered, lit("licenc"), lit("licens"))


def _extract_distinct_bigrams(passage: Column) -> Column:
    return array_distinct(_extract_pairs_without_copyright(passage))


def _extract_pairs_without_copyright(passage: Column) -> Column:
    return _extract_word_pairs(regexp_replace(passage, _COPYRIGHT_LINES, ""))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Extract bigrams with the same expression as for passages, dropping templates with none."""
    templates_df = create_literal_dataframe(
        spark, templates, {"license": "string", "text": "string"}
    )
    n_pairs = F.size(_extract_pairs_without_copyright(col("text"))).alias("n_pairs")
    template_rows = templates_df.select(
        "license", _extract_distinct_bigrams(col("text")).alias("bigrams"), n_pairs
    ).collect()
    return [template.asDict() for template in template_rows if template.bigrams]


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
