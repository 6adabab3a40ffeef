"""Test that fragment-based encoding produces the same token IDs as the reference libraries."""

import hashlib
import json
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.llm import byte_bpe, lexicon, queries
from earshot.llm.stages import resolve_tokenizer_path
from earshot.llm.tokenizing import Vocabulary, tokenize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    pack_token_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, rows

_SPLIT_BOUNDARY_TEXTS = [*"  \n\n\t.,'sdtAaé1-  　\u0085́\x1c\x7fΣ日", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tricky_rows():
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices(_SPLIT_BOUNDARY_TEXTS, k=rng.randrange(14)))
        for _ in range(4000)
    ]
    return EDGE_CASE_ROWS + list(enumerate(fuzz_texts, 100))


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def make_reference_encoding(
    ranks: dict, pattern: str = byte_bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(spark, tricky_rows, name):
    docs = with_conflicting_columns(documents(spark, tricky_rows))
    result = tokenize(docs, Vocabulary(resolve_tokenizer_path(name), end_id=7))
    expected = [
        (doc_id, text, [*reference_token_ids(name, text), 7], "mine")
        for doc_id, text in tricky_rows
    ]
    assert rows(result.select("doc_id", "text", "token_ids", "score")) == rows(expected)


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(
    spark, tricky_rows, tmp_path
):
    config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixing.json"
    path.write_text(json.dumps(config))
    reference = Tokenizer.from_file(str(path))
    reference.encode_special_tokens = True

    result = tokenize(
        documents(spark, tricky_rows), Vocabulary(str(path), specials_as_text=True)
    )
    assert rows(result) == rows(
        (doc_id, text, reference.encode(text or "").ids) for doc_id, text in tricky_rows
    )


def test_lexicon_cache_resets_when_full_without_changing_results(monkeypatch):
    cache_misses = []

    def encode_as_lengths(fragments):
        cache_misses.extend(fragments)
        return pa.array(
            [pack_token_ids([len(fragment)]) for fragment in fragments.to_pylist()],
            pa.large_binary(),
        )

    cache = lexicon.Lexicon(encode_as_lengths, cut=True)
    texts = pa.array(["ab ab ab, c", ""])
    for memory_limit, expected_misses in ((1 << 20, 4), (1 << 20, 4), (0, 8)):
        monkeypatch.setattr(lexicon, "_MEMORY_BYTES", memory_limit)
        assert cache.encode(texts).to_pylist() == [[2, 3, 3, 1, 2], []]
        assert len(cache_misses) == expected_misses


@pytest.mark.parametrize("pattern", [byte_bpe.SPLIT_PATTERN, r"(\S)+\s?|\s"])
def test_byte_bpe_matches_tiktoken_and_round_trips(spark, tricky_rows, ranks, pattern):
    docs = documents(spark, tricky_rows)
    reference = make_reference_encoding(ranks, pattern)
    result = byte_bpe.decode(
        byte_bpe.encode(with_conflicting_columns(docs), ranks, pattern), ranks
    )
    assert rows(result.select("doc_id", "token_ids", "decoded")) == rows(
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in tricky_rows
    )


def test_splitting_matches_tiktoken_for_new_unicode_letters_and_numbers(spark, ranks):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    new_codepoints = [
        ord(character) for character in alphanumerics if not character.isalnum()
    ]
    codepoints = sorted(
        {codepoint + offset for codepoint in new_codepoints for offset in (-1, 0, 1)}
    )
    text = "\n".join(
        f"a{chr(codepoint)}'s 1{chr(codepoint)}'ll" for codepoint in codepoints
    )
    ((ids,),) = (
        byte_bpe.encode(documents(spark, [(1, text)]), ranks)
        .select("token_ids")
        .collect()
    )
    assert ids == make_reference_encoding(ranks).encode_ordinary(text)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=6, max_size=30), min_size=1, max_size=8),
)
def test_bpe_merges_match_tiktoken_when_long_tokens_rank_before_their_parts(
    tokens, words
):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token_bytes: rank for rank, token_bytes in enumerate(vocabulary)}
    merged = byte_bpe.BpeMerger(ranks).apply([word.encode() for word in words])
    assert list(merged) == list(
        map(make_reference_encoding(ranks, ".+").encode_ordinary, words)
    )


def test_decode_accepts_nulls_and_partial_utf8_but_rejects_unknown_ids(spark, ranks):
    input_rows = [(None,), ([],), ([ranks[b"\xc3"], None],)]
    decoded = byte_bpe.decode(make_df(spark, "token_ids array<int>", input_rows), ranks)
    assert rows(decoded.select("decoded")) == rows([(b"",), (b"",), (b"\xc3",)])
    with pytest.raises(Exception, match="out of bounds"):
        byte_bpe.decode(
            make_df(spark, "token_ids array<int>", [([10**6],)]), ranks
        ).collect()


def test_sample_corpus_round_trips(spark, data_dir, ranks):
    reference = make_reference_encoding(ranks)
    expected = []
    for doc in read_sample_rows(data_dir):
        ids = reference.encode_ordinary(doc["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows(queries.bpe_round_trip(spark, data_dir)) == rows(expected)
