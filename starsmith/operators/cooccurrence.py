"""Exact co-occurrence counts for frequent item pairs, for baskets of any size.

Pairs are only generated from blocks of bounded size. Two techniques limit the cost of large baskets:

* Prefix filtering. A pair that shares k baskets still shares one after each item's k - 1 largest are deferred. The
  deferred entries generate no pairs; they are only looked up afterwards, for pairs that could still reach k.
* Blocking. The remaining items are hashed into blocks, and each pair of blocks is processed in its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    pmod,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from starsmith.operators.lookup import Lookup, join_lookup, join_lookups
from starsmith.runtime.scratch import land, materialize
from starsmith.runtime.sizes import get_shuffle_partitions

BLOCK_SIZE = 256

_PAIR_KEYS = ["item_a", "item_b"]


def _collect_block_items(basket_items: DataFrame, *block_keys: str) -> DataFrame:
    return basket_items.groupBy(*block_keys).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.selectExpr("items", "posexplode(items) AS (position, item_a)")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, position + 2, size(items))) AS item_b"
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    later_blocks = blocks.where("block > 0").selectExpr(
        "basket", "items AS others", "explode(sequence(0, block - 1)) block"
    )
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    # Set the partition count explicitly, because AQE would coalesce partitions based on their size before the explode.
    block_pairs = blocks.join(later_blocks, ["basket", "block"]).repartition(
        num_partitions, "items", "others"
    )
    pairs = block_pairs.selectExpr("explode(items) AS one", "others").selectExpr(
        "one", "explode(others) AS other"
    )
    return pairs.selectExpr(
        "least(one, other) AS item_a", "greatest(one, other) AS item_b"
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEYS).agg(count("*").alias("baskets"))


def _defer_largest_baskets(large_entries: DataFrame, max_deferred: int) -> DataFrame:
    """Collect each item's ``max_deferred`` largest baskets into the array column ``aside``."""
    size_rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), "basket")
    )
    largest = large_entries.withColumn("place", size_rank).where(
        col("place") <= max_deferred
    )
    return land(largest.groupBy("item").agg(collect_list("basket").alias("aside")))


def _add_deferred_counts(
    counts: DataFrame, deferred: DataFrame, basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    lookups = [Lookup(deferred.toDF(key, f"{key}_aside"), key) for key in _PAIR_KEYS]
    max_additional = least(size("item_a_aside"), size("item_b_aside"))
    candidates = join_lookups(counts, *lookups).where(
        col("baskets") + max_additional >= min_baskets
    )
    probes = candidates.select(
        *_PAIR_KEYS,
        explode(array_union("item_a_aside", "item_b_aside")).alias("basket"),
    )
    semi_joins = [
        Lookup(
            basket_items.selectExpr("basket", f"item AS {key}"), ["basket", key], "semi"
        )
        for key in _PAIR_KEYS
    ]
    deferred_counts = _count_pairs(join_lookups(land(probes), *semi_joins))
    return (
        counts.union(deferred_counts)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("baskets").alias("baskets"))
    )


def frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Count ``baskets`` per ``item`` from distinct (basket, item) rows, keeping items in at least ``min_baskets``."""
    return (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .where(col("baskets") >= min_baskets)
    )


def with_item_counts(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Add each item's count from ``frequent_items`` to ``frequent_pairs`` output, as ``baskets_a`` and ``baskets_b``."""
    lookups = [
        Lookup(item_counts.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}")
        for side in "ab"
    ]
    return join_lookups(materialize(pairs), *lookups)


def frequent_pairs(
    basket_items: DataFrame,
    basket_sizes: DataFrame,
    min_baskets: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each pair ``item_a`` < ``item_b`` that co-occurs in at least ``min_baskets``, with its ``baskets`` count.

    ``basket_items`` must contain distinct (basket, item) rows, and ``basket_sizes`` must give each basket a ``size``
    that is at least its item count. Both inputs are read several times.
    """
    large_baskets = basket_sizes.where(col("size") > block_size)
    if large_baskets.isEmpty():
        return _count_pairs(
            _pairs_within_blocks(_collect_block_items(basket_items, "basket"))
        ).where(col("baskets") >= min_baskets)

    sized_entries = land(join_lookup(basket_items, large_baskets, "basket", "left"))
    small_entries = sized_entries.where("size IS NULL")
    large_entries = sized_entries.where("size IS NOT NULL")
    deferred = _defer_largest_baskets(large_entries, min_baskets - 1)
    remaining = join_lookup(large_entries, deferred, "item", "left").where(
        "array_contains(aside, basket) IS NOT TRUE"
    )
    block_id = pmod(xxhash64("item"), ceil(col("size") / block_size))
    blocks = land(
        _collect_block_items(remaining.withColumn("block", block_id), "basket", "block")
    )
    pairs = (
        _pairs_within_blocks(_collect_block_items(small_entries, "basket"))
        .union(_pairs_within_blocks(blocks))
        .union(_pairs_across_blocks(blocks))
    )
    counts = _add_deferred_counts(
        land(_count_pairs(pairs)), deferred, large_entries, min_baskets
    )
    return counts.where(col("baskets") >= min_baskets)
