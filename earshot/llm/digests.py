"""Checksums of token id lists, serialized as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def crc32_of_lists(id_lists: pa.Array) -> pa.Array:
    return pa.array(map(zlib.crc32, _iter_id_lists(id_lists)), pa.int64())


def ids_crc32(column: str) -> Column:
    return arrow_udf(crc32_of_lists, "bigint")(column)


def sha256_of_lists(id_lists: pa.Array) -> pa.Array:
    return pa.array(
        (hashlib.sha256(ids).hexdigest() for ids in _iter_id_lists(id_lists)),
        pa.string(),
    )


def _iter_id_lists(id_lists: pa.ListArray) -> Iterator[np.ndarray]:
    ids = id_lists.values.to_numpy().astype("<i4", copy=False)
    return (
        ids[start:stop]
        for start, stop in pairwise(id_lists.offsets.to_numpy().tolist())
    )
