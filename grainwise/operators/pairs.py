"""Exact co-occurrence counts for item pairs, regardless of the size of the largest basket.

Pairs are generated only from blocks of bounded size. A small basket is a single block. Larger baskets
go through a prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006): two items that share at least two
baskets still share one after each is removed from its own largest basket. Removing every item from its
largest basket empties the biggest one, and the excluded basket is counted afterwards with one lookup per
pair. The remaining items of large baskets are split into blocks and distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from grainwise.operators.joins import lookup
from grainwise.session import materialize, materialize_with_aggregate

ITEMS_PER_BLOCK = 256


def count_cooccurrences(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    at_least: int = 2,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Find item pairs `a < b` that occur together in `at_least` baskets or more.

    Returns a, b, `shared` (the number of common baskets), and `baskets_a` and `baskets_b` (each item's basket count).
    """
    if at_least < 2:
        raise ValueError(
            "at_least must be 2 or more: every two items of a basket share that one"
        )
    non_null_df = df.select(
        col(basket_col).alias("basket"), col(item_col).alias("item")
    ).dropna()
    basket_items = materialize(non_null_df.distinct())
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets, large_count = materialize_with_aggregate(
        basket_sizes.filter(col("size") > block_size), count("*")
    )

    pair_counts = (
        _count_pairs_with_large_baskets(large_baskets, basket_items, block_size)
        if large_count
        else _count_pairs(_generate_small_basket_pairs(basket_items))
    )
    pairs = pair_counts.filter(col("shared") >= at_least)
    baskets_per_item = basket_items.groupBy("item").count()
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            baskets_per_item.toDF(side, f"baskets_{side}"),
            side,
            probe=basket_items.toDF("basket", side),
        )
    return pairs.select("a", "b", "shared", "baskets_a", "baskets_b")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(count("*").alias("shared"))


def _generate_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate item pairs from baskets that are known to fit in one block."""
    blocks = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = blocks.select("items", posexplode("items").alias("index", "a"))
    return exploded.select(
        "a", explode(F.slice("items", col("index") + 2, size("items"))).alias("b")
    )


def _generate_blocked_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs from baskets of any size. Each task processes two blocks of a basket at a time."""
    block_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    blocks = (
        lookup(basket_items, block_counts, "basket")
        .groupBy(
            "basket", "blocks", pmod(xxhash64("item"), col("blocks")).alias("number")
        )
        .agg(collect_list("item").alias("items"))
    )
    block_id = col("number")
    max_block_id = col("blocks") - 1
    low_blocks = blocks.select(
        "basket",
        block_id.alias("low"),
        explode(sequence(block_id, max_block_id)).alias("high"),
        "items",
    )
    high_blocks = blocks.select(
        "basket",
        explode(sequence(lit(0), block_id)).alias("low"),
        block_id.alias("high"),
        col("items").alias("others"),
    )
    return (
        low_blocks.join(high_blocks.hint("merge"), ["basket", "low", "high"])
        .withColumn("one", explode("items"))
        .withColumn("other", explode("others"))
        .filter((col("low") < col("high")) | (col("one") < col("other")))
        .select(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
    )


def _count_pairs_with_large_baskets(
    large_baskets: DataFrame, basket_items: DataFrame, block_size: int
) -> DataFrame:
    """Return exact counts for every pair that shares at least two baskets, and for some that share only one."""
    large_basket_items = materialize(
        lookup(basket_items, large_baskets, "basket").select(
            "item", struct("size", "basket").alias("rank")
        )
    )
    largest_per_item = large_basket_items.groupBy("item").agg(
        F.max("rank").alias("left")
    )
    remaining_items = materialize(
        lookup(large_basket_items, largest_per_item, "item")
        .filter(col("rank") < col("left"))
        .select("rank.basket", "item")
    )
    small_basket_items = lookup(basket_items, large_baskets, "basket", "left_anti")
    pair_counts = materialize(
        _count_pairs(
            _generate_small_basket_pairs(small_basket_items).union(
                _generate_blocked_pairs(remaining_items, block_size)
            )
        )
    )

    pairs = pair_counts
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            largest_per_item.toDF(side, f"left_{side}"),
            side,
            "left",
            probe=pair_counts,
        )
    # Of the two excluded baskets, only the smaller one can contain both items.
    a_basket_is_smaller = col("left_a") <= col("left_b")
    candidates = pairs.withColumns(
        {
            "rank": least("left_a", "left_b"),
            "item": when(a_basket_is_smaller, col("b")).otherwise(col("a")),
        }
    )
    candidates = materialize(
        candidates.filter(a_basket_is_smaller.isNotNull()).select(
            "a", "b", "item", "rank"
        )
    )
    extra_counts = lookup(
        candidates, large_basket_items, ["item", "rank"], "left_semi"
    ).select("a", "b", lit(1))
    return (
        pair_counts.union(extra_counts)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
