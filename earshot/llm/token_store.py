"""Parquet storage for a tokenized corpus, laid out for selective reads.

    <location>/documents/   one file per shard, in ascending `doc_id` order within and across files:
                            doc_id, shard, shard_start, shard_end, token_ids (a list column)
    <location>/shards/      one row per shard: its `doc_id` range, counts and starting token offset

Row groups and pages are small and have Parquet page indexes, so a filter on `doc_id` or token
position reads few pages. Column pruning skips `token_ids` in queries that don't use it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from earshot.llm.corpus import sanitized_text
from earshot.llm.lexicon import SLICE_BYTES
from earshot.llm.tasks import slice_batches
from earshot.llm.tokenizing import Vocabulary
from earshot.operators.sizes import estimate_partition_count
from earshot.storage.files import escape_glob

MAX_SHARDS = 1_000_000

_DOCUMENTS_SCHEMA = "doc_id bigint, shard int, shard_start bigint, shard_end bigint, token_ids array<int>"
_SHARDS_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint, "
    "position bigint"
)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings. Use `dictionary` encoding for subword ids, `delta` for sequential ids."""

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 1024
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding is 'dictionary' or 'delta', not {self.encoding!r}."
            )
        # The Parquet v2 writer delta-encodes every integer column that is not dictionary-encoded.
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 4,
            "parquet.page.size.row.check.max": 64,
        }


class TokenStore:
    """A tokenized corpus at `location`, readable once the shards table (written last) exists."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        layout: StorageLayout = StorageLayout(),
        num_shards: int | None = None,
    ) -> None:
        """Tokenize `docs` and write the store, which must not already exist.

        `doc_id` is the only input column kept, and nulls sort first. Rows with the same id are all
        stored, ordered by a hash of their text.
        """
        num_shards = num_shards or estimate_partition_count(docs)
        if num_shards > MAX_SHARDS:
            raise ValueError(f"A store has at most {MAX_SHARDS} shards.")
        lexicon = vocabulary.on_workers(self.spark)
        end_id = vocabulary.end_id

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in slice_batches(batches, SLICE_BYTES):
                token_ids = lexicon.get().encode(batch["text"], end_id)
                offsets = tokens_written + token_ids.offsets.to_numpy().astype(np.int64)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    [
                        batch["doc_id"],
                        batch["shard"],
                        offsets[:-1],
                        offsets[1:],
                        token_ids,
                    ],
                    ["doc_id", "shard", "shard_start", "shard_end", "token_ids"],
                )

        # Sort before tokenizing: texts are smaller than their token ids, and range partitioning
        # can then sample the input without triggering a second tokenization pass.
        sort_keys = ["doc_id", xxhash64("text")]
        (
            docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
            .repartitionByRange(num_shards, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select(
                "doc_id",
                spark_partition_id().alias("shard"),
                sanitized_text().alias("text"),
            )
            .mapInArrow(encode_shard, _DOCUMENTS_SCHEMA)
            .write.options(**layout.writer_options())
            .parquet(f"{self.location}/documents")
        )
        self._summarise_shards().write.parquet(f"{self.location}/shards")

    def shards(self) -> DataFrame:
        """Return one row per shard; `position` is the total token count of preceding shards."""
        return self._table("shards", _SHARDS_SCHEMA)

    def read(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, token_ids), where `start` is the global token offset."""
        return self._with_positions(self._table("documents", _DOCUMENTS_SCHEMA))

    def read_positions(self, start: int, stop: int) -> DataFrame:
        """Return the same columns as `read`, trimmed to the token range [`start`, `stop`)."""
        shards = self.shards().filter(
            f"position < {stop} AND position + tokens > {start}"
        )
        shard_position = struct("shard", "position")
        first, last = shards.agg(F.min(shard_position), F.max(shard_position)).first()
        if first is None or start >= stop:
            return self.read().limit(0)
        documents = self._table("documents", _DOCUMENTS_SCHEMA).filter(
            f"shard BETWEEN {first.shard} AND {last.shard}"
            f" AND (shard > {first.shard} OR shard_end > {start - first.position})"
            f" AND (shard < {last.shard} OR shard_start < {stop - last.position})"
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice("token_ids", slice_start - col("start") + 1, length)
        return self._with_positions(documents).select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("token_ids"),
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{escape_glob(self.location)}/{name}"
        )

    def _summarise_shards(self) -> DataFrame:
        totals = (
            self._table("documents", _DOCUMENTS_SCHEMA)
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("documents"),
                F.max("shard_end").alias("tokens"),
            )
        )
        cumulative_tokens = F.sum("tokens").over(Window.orderBy("shard"))
        return totals.withColumn("position", cumulative_tokens - col("tokens"))

    def _with_positions(self, documents: DataFrame) -> DataFrame:
        positions = broadcast(self.shards().select("shard", "position"))
        return documents.join(positions, "shard").selectExpr(
            "doc_id",
            "position + shard_start AS start",
            "shard_end - shard_start AS n_tokens",
            "token_ids",
        )
