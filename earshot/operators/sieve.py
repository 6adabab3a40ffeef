"""A Bloom filter that prunes most non-matching wide rows before a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

_BITS_PER_PAGE = 32_768
_BITS_PER_KEY = 32
_MIN_PAGES = 64
_MAX_PAGES = 16_384


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `keys` and all other rows.

    The bitmap is broadcast and capped at 64 MiB regardless of the number of keys. The false
    positive rate rises with hundreds of millions of keys, but there are no false negatives.
    """
    # Align the key types, since equal numbers of different widths hash differently.
    keys = keys.select(
        *(col(name).try_cast(df.schema[name].dataType).alias(name) for name in key_cols)
    )
    num_pages = min(
        max(keys.count() * _BITS_PER_KEY // _BITS_PER_PAGE, _MIN_PAGES), _MAX_PAGES
    )
    page = pmod(shiftright(xxhash64(*key_cols), 15), lit(num_pages))
    bit = pmod(xxhash64(*key_cols), lit(_BITS_PER_PAGE))
    bitmap = (
        keys.select(page.alias("_page"), bit.alias("_bit"))
        .groupBy("_page")
        .agg(bitmap_construct_agg("_bit").alias("_bits"))
    )
    byte = substring("_bits", shiftright(bit, 3).cast("int") + 1, 1)
    is_set = getbit(
        conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
    ).eqNullSafe(1)
    joined = df.join(broadcast(bitmap), page == col("_page"), "left")
    return joined.filter(is_set).drop("_page", "_bits"), joined.filter(~is_set).drop(
        "_page", "_bits"
    )
