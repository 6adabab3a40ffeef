"""Small synthetic test corpora. The unusual texts are intentional edge cases."""

from __future__ import annotations

import random
import struct
import zlib
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from earshot.llm.stages import resolve_tokenizer_path
from tests.support import make_df

SYLLABLES = {
    "north": ["sk", "ul", "vik", "or", "hen", "fj", "ård"],
    "south": ["ma", "lo", "ción", "ri", "que", "ta", "ños"],
    "east": ["ка", "ло", "ми", "шу", "да", "ре", "ня"],
}

# Column names that operators use for output or might use for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "hash",
        "count",
        "name",
        "content",
        "row_no",
        "first",
        "root",
        "label",
        "language",
    ),
    *(
        "kept",
        "keep_id",
        "group_size",
        "score",
        "lang_pred",
        "fingerprint",
        "n_words",
        "license",
    ),
    *(
        "token_ids",
        "piece",
        "start",
        "length",
        "offset",
        "shard",
        "matches",
        "_page",
        "a.b c",
    ),
)


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate lines of random words built from the language's syllables."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "Two words",
    "ÀB Σς İß ǅ STRASSE",
    "it's  we'LL   I'd 've'.  x ,y. 12,5.",
    "a  b  　\nc\u0085 d\x1c e\x0b\x0cf \x00 g  ",
    "é. ́ é, è ß\n日本語のテキスト 😀👍🏽 ٣٤ ½",
    "before <|endoftext|> after  <|startoftext|>.<|endoftext|>",
    "same line\nsame line\n \n \nsame line \nsame line",
    "#*$%&|<> a b c a b c a b",
    "a" * 3001,
    " " * 70 + "." * 70 + "=" * 70,
    generate_text(random.Random(0), 40_000),
]

# The edge-case texts with IDs, plus a duplicate row, a duplicate ID, null IDs and min/max IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "one"),
    (4, "another text under a taken id"),
    (None, "Two words"),
    (None, "nameless and alone in this corpus"),
    (None, None),
    (-(2**63), "one"),
    (2**63 - 1, "one"),
]


def documents(spark, rows: Iterable[tuple], num_partitions: int = 3) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token IDs from encoding the whole text in one call to the tokenizers library."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def token_ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(pack_token_ids(ids))
