"""Bloom filter pre-filtering to avoid shuffling large rows when few of them have a match in the join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, coalesce, expr, lit

# Maximum size of the Bloom filter in 64-bit words, regardless of the number of keys.
MAX_BLOOM_FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `on` value may be in `keys_df` and rows whose value definitely is not.

    The keys are aggregated into a broadcast Bloom filter of bounded size. The false positive rate is about
    2% at five million keys and rises beyond that, so follow this with an exact join.
    """
    hash_sql = f"xxhash64(`{on}`)"
    word_index = expr(
        f"shiftrightunsigned({hash_sql}, 12) % {MAX_BLOOM_FILTER_WORDS}"
    ).alias("_word")
    bitmask = expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftrightunsigned({hash_sql}, 6) & 63))"
    )
    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    joined = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bitmask) == bitmask
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)
