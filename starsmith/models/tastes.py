"""Taste groups: sets of products that the same customers tend to buy.

Each purchase is linked to the customer's next few purchases, so the product graph grows linearly with the purchase
count. Label propagation then detects communities without needing their number in advance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from starsmith.operators.lookup import Lookup, join_lookups
from starsmith.operators.ordered import transform_ordered_groups
from starsmith.runtime.scratch import land
from starsmith.runtime.sizes import get_shuffle_partitions

_LINKS_PER_TASK = 3_000_000


def purchase_links(
    purchases: DataFrame, window_size: int, chunk_size: int = 1000
) -> DataFrame:
    """Pair each purchase's ``productid`` with every ``other`` product in the customer's next ``window_size`` purchases.

    Purchase histories are processed in consecutive chunks, each overlapping the start of the next, so no task holds
    a long history in full and ``chunk_size`` does not affect the result.
    """
    chunk_size = max(chunk_size, window_size)
    hashed = purchases.withColumn("lot", xxhash64("customerid", "productid"))
    order_by = ["first_order", "lot", "productid"]
    numbered = transform_ordered_groups(
        hashed, ["customerid"], order_by, lambda groups: groups.with_row_number("place")
    )
    primary_chunk, overlap_chunk = (
        floor((col("place") - offset) / chunk_size) for offset in (0, window_size)
    )
    chunked = numbered.withColumn(
        "part", explode(sequence(greatest(overlap_chunk, lit(0)), primary_chunk))
    )
    sorted_purchases = sort_array(collect_list(struct("place", "productid"))).alias(
        "bought"
    )
    # Set the partition count explicitly, because AQE would coalesce partitions based on their size before the explode.
    num_partitions = max(
        get_shuffle_partitions(purchases.sparkSession),
        purchases.count() * window_size // _LINKS_PER_TASK,
    )
    histories = (
        chunked.repartition(num_partitions, "customerid", "part")
        .groupBy("customerid", "part")
        .agg(sorted_purchases)
    )
    histories = histories.selectExpr(
        "part", "bought.place AS places", "bought.productid AS products"
    )
    primary_rows = histories.select(
        "*", posexplode("places").alias("at", "place")
    ).where(col("part") == primary_chunk)
    next_products = F.slice("products", col("at") + 2, window_size)
    return primary_rows.select(
        get("products", "at").alias("productid"), explode(next_products).alias("other")
    )


def affinities(
    purchases: DataFrame,
    products: DataFrame,
    window_size: int,
    min_links: int,
    min_lift: float,
) -> DataFrame:
    """Build edges, weighted by ``links``, from each ``productid`` to every strongly associated, more popular ``neighbour``.

    Args:
        purchases: Distinct (customerid, productid) rows, with the id of the ``first_order`` containing the product.
        products: One row per productid, with its number of ``buyers``.
        window_size: Number of subsequent purchases by the same customer that each purchase is linked to.
        min_links: Minimum co-occurrence count for a pair of products.
        min_lift: Threshold that the ratio of observed to expected co-occurrences must exceed.
    """
    pair_columns = [
        least("productid", "other").alias("a"),
        greatest("productid", "other").alias("b"),
    ]
    pairs = (
        purchase_links(purchases, window_size)
        .groupBy(*pair_columns)
        .agg(count("*").alias("links"))
    )
    pairs = land(pairs.where(col("links") >= min_links))
    pairs = join_lookups(
        pairs,
        *(
            Lookup(products.toDF(side, f"buyers_{side}"), side, stored=True)
            for side in "ab"
        ),
    )
    expected_links = (
        2.0 * window_size * col("buyers_a") * col("buyers_b") / purchases.count()
    )
    high_lift_pairs = pairs.where(col("links") > min_lift * expected_links)
    edge_exprs = [
        "IF(buyers_a <= buyers_b, a, b) AS productid",
        "IF(buyers_a <= buyers_b, b, a) AS neighbour",
    ]
    return land(high_lift_pairs.selectExpr(*edge_exprs, "links"))


def propagate_labels(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each product the neighbouring ``taste`` with the most links. Unlabelled neighbours use their own id."""
    neighbour_labels = Lookup(
        labels.withColumnRenamed("productid", "neighbour"),
        "neighbour",
        "left",
        stored=True,
    )
    edges = join_lookups(graph, neighbour_labels)
    weights = edges.groupBy(
        "productid", coalesce("taste", "neighbour").alias("taste")
    ).agg(F.sum("links").alias("n"))
    return land(
        weights.groupBy("productid").agg(
            max_by("taste", struct("n", "taste")).alias("taste")
        )
    )


def taste_groups(graph: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``taste`` label to ``products`` by running label propagation on the ``affinities`` graph until convergence.

    Edges only point to more popular products, so labels converge from the bestsellers down and cannot oscillate.
    """
    labels = products.selectExpr("productid", "productid AS taste").limit(0)
    changed = True
    while changed:
        labels, previous_labels = propagate_labels(graph, labels), labels
        changed = not labels.join(previous_labels, labels.columns, "anti").isEmpty()
    return products.join(labels, "productid", "left").withColumn(
        "taste", coalesce("taste", "productid")
    )
