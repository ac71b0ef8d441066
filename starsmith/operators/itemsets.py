"""Mine exact frequent itemsets of any size by extending them one item at a time (Eclat: Zaki, IEEE TKDE 2000).

A prefix group is a ``prefix`` and the ``members`` that each extend it to a frequent itemset. An itemset can only be
extended by a later member of its group, so baskets are intersected with short lists and never expanded into subsets.
Members are sorted by ascending support, so an item found in most baskets comes last in every group and starts none.

Spark's built-in FP-growth is not used because one basket with a few hundred frequent items causes a stack overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    sort_array,
    struct,
)

from starsmith.operators.conform import union_all
from starsmith.operators.cooccurrence import (
    frequent_items,
    frequent_pairs,
    with_item_counts,
)
from starsmith.operators.lookup import join_lookup
from starsmith.runtime.scratch import land, materialize


def _group_by_prefix(itemsets: DataFrame) -> DataFrame:
    members = sort_array(collect_list(struct("baskets", "item")))
    return land(itemsets.groupBy("prefix").agg(members.alias("members")))


def _initial_prefix_groups(
    baskets: DataFrame, item_counts: DataFrame, min_baskets: int
) -> DataFrame:
    basket_items = baskets.selectExpr("basket", "explode(items) AS item")
    pairs = frequent_pairs(
        basket_items, baskets.selectExpr("basket", "size(items) AS size"), min_baskets
    )
    less_frequent = "IF(baskets_a <= baskets_b, item_a, item_b)"
    more_frequent = "IF(baskets_a <= baskets_b, item_b, item_a)"
    return _group_by_prefix(
        with_item_counts(pairs, item_counts).selectExpr(
            f"array({less_frequent}) prefix", f"{more_frequent} item", "baskets"
        )
    )


def _extension_candidates(prefix_groups: DataFrame) -> DataFrame:
    """Return each frequent itemset as a next-level ``prefix``, with the ``candidates`` that can extend it."""
    exploded = prefix_groups.selectExpr(
        "prefix", "members.item AS items", "posexplode(members.item) AS (place, item)"
    )
    return exploded.where("place + 1 < size(items)").selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(items, place + 2, size(items)) AS candidates",
    )


def _extend_prefixes(projected_baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Project baskets onto the next level, counting ``baskets`` per prefix and exact set of candidate ``items``."""
    extended = projected_baskets.selectExpr("*", "explode(items) AS item")
    extended = extended.withColumn("prefix", array_append("prefix", col("item")))
    matched = join_lookup(extended, candidates, "prefix").withColumn(
        "items", array_intersect("candidates", "items")
    )
    grouped = matched.where("size(items) > 0").groupBy("prefix", "items")
    return materialize(grouped.agg(F.sum("baskets").alias("baskets")))


def frequent_sets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each itemset found in at least ``min_baskets``, with its ``items`` sorted ascending and ``baskets`` count.

    ``basket_items`` must contain distinct (basket, item) rows and is read several times. Only frequent items are
    collected into arrays, and their number is bounded by the input row count divided by ``min_baskets``.
    """
    item_counts = land(frequent_items(basket_items, min_baskets))
    frequent_entries = join_lookup(
        basket_items, item_counts.select("item"), "item", "semi"
    )
    baskets = land(
        frequent_entries.groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .where("size(items) > 1")
    )
    levels = [_initial_prefix_groups(baskets, item_counts, min_baskets)]
    projected_baskets = baskets.selectExpr(
        "basket", "slice(items, 1, 0) AS prefix", "items", "1L AS baskets"
    )
    projected_baskets = _extend_prefixes(
        projected_baskets,
        levels[0]
        .where("size(members) > 1")
        .selectExpr("prefix", "members.item AS candidates"),
    )
    while not levels[-1].where("size(members) > 1").isEmpty():
        projected_baskets = _extend_prefixes(
            projected_baskets, _extension_candidates(levels[-1])
        )
        extensions = projected_baskets.selectExpr(
            "prefix", "explode(items) AS item", "baskets"
        ).groupBy("prefix", "item")
        levels.append(
            _group_by_prefix(
                extensions.agg(F.sum("baskets").alias("baskets")).where(
                    col("baskets") >= min_baskets
                )
            )
        )
    itemsets = union_all(levels).selectExpr("prefix", "inline(members)")
    itemsets = itemsets.selectExpr(
        "sort_array(array_append(prefix, item)) AS items", "baskets"
    )
    return item_counts.selectExpr("array(item) AS items", "baskets").unionByName(
        itemsets
    )
