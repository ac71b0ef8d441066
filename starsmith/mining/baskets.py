"""Market basket analysis. A basket is the set of distinct products in one order, with no size limit."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size

from starsmith.operators.cooccurrence import (
    frequent_items,
    frequent_pairs,
    with_item_counts,
)
from starsmith.operators.itemsets import frequent_sets
from starsmith.operators.lookup import join_lookup
from starsmith.runtime.scratch import land
from starsmith.runtime.steps import map_concurrently
from starsmith.sources.locations import SourceLocation, open_sources


def _basket_items(spark: SparkSession, source: SourceLocation) -> DataFrame:
    order_lines = open_sources(spark, source)["src_detail"].where(
        "productid IS NOT NULL"
    )
    return land(
        order_lines.selectExpr("salesorderid AS basket", "productid AS item").distinct()
    )


def product_pairs(
    spark: SparkSession, source: SourceLocation, min_baskets: int = 5
) -> DataFrame:
    """Find the product pairs that co-occur in at least ``min_baskets`` baskets.

    ``lift`` is the ratio of the observed co-occurrence count to the count expected if the products were independent.
    """
    entries = _basket_items(spark, source)
    aggregates = [
        entries.groupBy("basket").agg(count("*").alias("size")),
        frequent_items(entries, min_baskets),
    ]
    basket_sizes, item_counts = map_concurrently(spark, land, aggregates)
    pairs = frequent_pairs(
        join_lookup(entries, item_counts.select("item"), "item", "semi"),
        basket_sizes,
        min_baskets,
    )
    return with_item_counts(pairs, item_counts).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        f"double(baskets) * {basket_sizes.count()} / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_product_sets(
    spark: SparkSession,
    source: SourceLocation,
    min_baskets: int = 20,
    min_support: float = 0.001,
) -> DataFrame:
    """Find the product itemsets of any size that meet both the ``min_baskets`` count and the ``min_support`` fraction.

    Single-product itemsets are included. Regardless of order volume, the number of frequent products is at most the
    mean basket size divided by ``min_support``.
    """
    entries = _basket_items(spark, source)
    total_baskets = entries.select("basket").distinct().count()
    threshold = max(min_baskets, math.ceil(total_baskets * Fraction(str(min_support))))
    return frequent_sets(entries, threshold).select(
        col("items").alias("productids"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / total_baskets).alias("support"),
    )
