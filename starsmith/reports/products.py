"""Product reports: revenue rankings, price realization and Pareto analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from starsmith.functions.measures import line_totals
from starsmith.functions.numbers import default_zero, ratio
from starsmith.operators.ordered import OrderedRows
from starsmith.plans.sales import SalesLocation, open_sales, order_year
from starsmith.schemas import AMOUNT


def top_products_per_territory(
    spark: SparkSession, source: SalesLocation, top: int = 10
) -> DataFrame:
    """Return the ``top`` products by revenue per territory and year. Ties are broken by ascending product id."""
    sales = open_sales(spark, source)
    totals = (
        sales.by_line()
        .groupBy("territoryid", order_year(), "productid")
        .agg(*line_totals())
    )
    # Spark applies the rank filter within each task first, so only a few rows per group reach the window.
    rank_window = Window.partitionBy("territoryid", "calendar_year").orderBy(
        desc("revenue"), "productid"
    )
    top_products = totals.withColumn(
        "revenue_rank", row_number().over(rank_window)
    ).where(col("revenue_rank") <= top)
    return top_products.join(
        sales.products().select("productid", "productname"), "productid"
    ).select(
        "territoryid",
        "calendar_year",
        "revenue_rank",
        "productid",
        "productname",
        "units",
        "revenue",
    )


def price_realization(spark: SparkSession, source: SalesLocation) -> DataFrame:
    """Compare each product's annual revenue with the value of the same units at the current list price.

    The dimension has no price history, so the current price applies to all years. ``realization`` is revenue divided
    by ``list_value``. Lines with a null quantity or line total are excluded from both.
    """
    sales = open_sales(spark, source)
    lines = sales.by_line().where("orderqty IS NOT NULL AND linetotal IS NOT NULL")
    totals = lines.groupBy("productid", order_year()).agg(*line_totals())
    list_value = (col("units") * col("listprice")).cast(AMOUNT)
    return totals.join(
        sales.products().select("productid", "listprice"), "productid"
    ).select(
        "productid",
        "calendar_year",
        "units",
        "revenue",
        list_value.alias("list_value"),
        ratio("revenue", list_value).alias("realization"),
    )


def product_revenue_pareto(spark: SparkSession, source: SalesLocation) -> DataFrame:
    """Rank all products by revenue and compute the cumulative revenue share for Pareto analysis.

    Products without sales have zero revenue. Ties are broken by ascending product id.
    """
    sales = open_sales(spark, source)
    product_revenue = (
        sales.by_line().groupBy("productid").agg(F.sum("linetotal").alias("revenue"))
    )
    products = (
        sales.products().select("productid").join(product_revenue, "productid", "left")
    )
    ranked = OrderedRows.of(
        products.withColumn("revenue", default_zero("revenue")),
        [desc("revenue"), "productid"],
    )
    running_totals = ranked.with_columns(
        revenue_rank=ranked.row_number(),
        cumulative_revenue=ranked.running_total("revenue"),
    )
    return running_totals.withColumn(
        "cumulative_share", ratio("cumulative_revenue", ranked.grand_total("revenue"))
    )
