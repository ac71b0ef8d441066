"""Top-k product recommendations for each customer.

The model assumes a customer picks a taste group in proportion to past purchases, smoothed towards overall popularity,
and then picks a product in that group by popularity. A product's score is its probability of being bought next.

The top k are computed exactly, without scoring the full catalogue for each customer. If a customer owns n products
in a group, the k best unowned ones are among the group's k + n most popular, and the same holds for the whole
catalogue. The score at rank k + n is therefore a lower bound for the customer's top k, and any group whose most
popular product scores below the highest such bound can be pruned.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
)

from starsmith.functions.dates import start_of_day
from starsmith.models.tastes import affinities, taste_groups
from starsmith.operators.lookup import Lookup, join_lookup, join_lookups
from starsmith.operators.ordered import SMALL_GROUP_ROWS, OrderedGroups
from starsmith.plans.staging import join_header_detail
from starsmith.runtime.scratch import land, materialize
from starsmith.runtime.sizes import get_shuffle_partitions
from starsmith.runtime.steps import map_concurrently, run_concurrently
from starsmith.schemas import LAST_LOAD_DAY, ORDER_TABLES
from starsmith.sources.locations import SourceLocation, open_sources

# Weight of the overall popularity prior, in purchases.
_PRIOR_PURCHASES = 5.0
# Candidates are generated in pages of this size, so customers who own many products are spread across tasks.
_PAGE_SIZE = 1000
# A ranking orders products by popularity, either within one taste group or across the whole catalogue.
_RANKING_KEYS = ["whole_catalogue", "taste"]
_TASTE_RANKING = ["false AS whole_catalogue", "taste"]
_CATALOGUE_RANKING = ["true AS whole_catalogue", "0L AS taste"]


def _product_rankings(products: DataFrame) -> DataFrame:
    """Return each product's rank (``place``) in its taste group and the catalogue, and its share of group purchases."""
    group_totals = products.groupBy("taste").agg(F.sum("buyers").alias("group_buyers"))
    by_taste = join_lookup(products, group_totals, "taste")
    by_taste = by_taste.selectExpr(
        *_TASTE_RANKING, "productid", "buyers", "buyers / group_buyers AS group_share"
    )
    entries = by_taste.union(
        products.selectExpr(*_CATALOGUE_RANKING, "productid", "buyers", "0D")
    )
    entries = entries.withColumn("rarity", -col("buyers"))
    ordered = OrderedGroups.of(
        entries,
        _RANKING_KEYS,
        ["rarity", "productid"],
        split=products.count() > SMALL_GROUP_ROWS,
    )
    return land(ordered.with_row_number("place").rows().drop("rarity"))


def _owned_counts_by_ranking(
    purchases: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the products ``owned`` by each customer in every ranking they have bought from."""
    tastes = join_lookups(
        purchases,
        Lookup(products.select("productid", "taste"), "productid", stored=True),
    )
    by_taste = (
        tastes.groupBy("customerid", "taste")
        .count()
        .selectExpr("customerid", *_TASTE_RANKING, "count AS owned")
    )
    return land(
        by_taste.union(customers.selectExpr("customerid", *_CATALOGUE_RANKING, "owned"))
    )


def _promising(
    visits: DataFrame, rankings: DataFrame, weight: Column, top: int, discount: float
) -> DataFrame:
    """Keep customer-ranking pairs that can reach the top-k lower bound (``floor``), with the ``last`` rank to score."""
    is_monotonic = col("owned") >= discount
    cutoff_rank = col("owned") + top
    cutoffs = visits.where(is_monotonic).withColumn("place", cutoff_rank)
    at_cutoff = join_lookup(
        cutoffs,
        rankings.where(col("place") > top).drop("productid"),
        [*_RANKING_KEYS, "place"],
    )
    lower_bounds = at_cutoff.groupBy("customerid").agg(F.max(weight).alias("floor"))
    maxima = rankings.groupBy(*_RANKING_KEYS).agg(
        *(F.max(c).alias(c) for c in ("place", "buyers", "group_share"))
    )
    lower_bounds, maxima = map_concurrently(
        visits.sparkSession, land, [lower_bounds, maxima]
    )
    with_bounds = join_lookups(
        visits,
        Lookup(maxima, _RANKING_KEYS),
        Lookup(lower_bounds, "customerid", "left"),
    )
    lower_bound = coalesce("floor", lit(float("-inf")))
    eligible = with_bounds.where((weight >= lower_bound) | ~is_monotonic)
    return eligible.select(
        *visits.columns,
        lower_bound.alias("floor"),
        least(cutoff_rank, "place").alias("last"),
    )


def _places_to_try(visits: DataFrame) -> DataFrame:
    """Explode each customer-ranking pair into one row per rank (``place``), from 1 through ``last``."""
    last, page = col("last"), col("page")
    pages = visits.withColumn("page", explode(sequence(lit(1), last, lit(_PAGE_SIZE))))
    # Use a fixed partition count, because AQE would coalesce partitions based on their size before the explode.
    pages = materialize(
        pages.repartition(
            get_shuffle_partitions(pages.sparkSession), "customerid", "taste", "page"
        )
    )
    return pages.withColumn(
        "place", explode(sequence(page, least(page + _PAGE_SIZE - 1, last)))
    ).drop(page, last)


def product_recommendations(
    spark: SparkSession,
    source: SourceLocation,
    as_of: date = LAST_LOAD_DAY,
    top: int = 10,
    context: int = 10,
    min_links: int = 2,
    min_lift: float = 2.0,
    discount: float = 0.9,
) -> DataFrame:
    """Recommend ``top`` products that each customer has not bought, based on purchases before ``as_of``.

    Every customer with such a purchase gets a ranked list, which is shorter only if fewer products remain.

    Two products are linked for taste grouping if they are bought within ``context`` purchases of each other at least
    ``min_links`` times, with a lift of at least ``min_lift``. Each group a customer has bought from is weighted by
    their purchase count minus ``discount``, because a single purchase is more often noise than preference.
    """
    sources = open_sources(spark, source, *ORDER_TABLES)
    orders = sources["src_header"].where(
        (col("orderdate") < start_of_day(as_of)) & isnotnull("customerid")
    )
    order_lines = join_header_detail(
        orders, sources["src_detail"].where("productid IS NOT NULL")
    )
    purchases = land(
        order_lines.groupBy("customerid", "productid").agg(
            F.min("salesorderid").alias("first_order")
        )
    )
    counts = [
        purchases.groupBy("customerid").agg(count("*").alias("owned")),
        purchases.groupBy("productid").agg(count("*").alias("buyers")),
    ]
    customers, products = map_concurrently(spark, land, counts)
    total_purchases = purchases.count()
    products = land(
        taste_groups(
            affinities(purchases, products, context, min_links, min_lift), products
        )
    )
    steps = [
        lambda: _product_rankings(products),
        lambda: _owned_counts_by_ranking(purchases, customers, products),
    ]
    rankings, owned_counts = run_concurrently(spark, steps)

    weight = (col("owned") - discount) * col("group_share") + _PRIOR_PURCHASES * col(
        "buyers"
    ) / total_purchases
    candidate_ranks = _places_to_try(
        _promising(owned_counts, rankings, weight, top, discount)
    )
    candidates = join_lookup(candidate_ranks, rankings, [*_RANKING_KEYS, "place"])
    grouped = candidates.where(weight >= col("floor")).groupBy(
        "customerid", "productid"
    )
    unowned = grouped.agg(F.max(weight).alias("weight")).join(
        purchases, ["customerid", "productid"], "anti"
    )
    rank = row_number().over(
        Window.partitionBy("customerid").orderBy(desc("weight"), "productid")
    )
    top_products = unowned.withColumn("suggestion_rank", rank).where(
        col("suggestion_rank") <= top
    )
    score = (col("weight") / (col("owned") + _PRIOR_PURCHASES)).alias("score")
    return top_products.join(customers, "customerid").select(
        "customerid", "suggestion_rank", "productid", score
    )
