"""Revenue reports by time period, territory and product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    grouping_id,
    isnull,
    lag,
    sequence,
    when,
)

from starsmith.functions.dates import month_index, month_key_at
from starsmith.functions.measures import sum_measures
from starsmith.functions.numbers import default_zero, ratio
from starsmith.plans.sales import (
    CATEGORY_COLUMNS,
    SalesLocation,
    open_sales,
    order_year,
)
from starsmith.runtime.scratch import materialize


def revenue_by_year_territory(spark: SparkSession, source: SalesLocation) -> DataFrame:
    """Aggregate line count, units and revenue by year and territory name, combining territories with the same name."""
    sales = open_sales(spark, source)
    measures = sum_measures("line_count", "units", "revenue")
    totals_df = sales.by_order().groupBy(order_year(), "territoryid").agg(*measures)
    return (
        totals_df.join(sales.territories(), "territoryid")
        .groupBy("calendar_year", "territoryname")
        .agg(*measures)
    )


def revenue_rollup_by_category(spark: SparkSession, source: SalesLocation) -> DataFrame:
    """Roll up line count, order count and revenue by year, category and subcategory.

    ``depth`` ranges from 3 (subcategory) to 0 (grand total). Order counts are non-additive because an order can span
    categories. Flagging each order's first row per group makes them additive, which avoids a rollup that shuffles
    every order four times.
    """
    sales_df = open_sales(spark, source).by_order_and_category()
    # Each order has at most one row per subcategory here, so the window partitions stay small.
    prev_category = lag("categoryname").over(
        Window.partitionBy("salesorderid").orderBy(*CATEGORY_COLUMNS)
    )
    by_subcategory = sales_df.withColumn("previous", prev_category).groupBy(
        order_year(), *CATEGORY_COLUMNS
    )
    by_subcategory = by_subcategory.agg(
        *sum_measures("line_count", "revenue"),
        count("*").alias("orders_of_subcategory"),
        count_if(expr("previous IS DISTINCT FROM categoryname")).alias(
            "orders_of_category"
        ),
        count_if(isnull("previous")).alias("orders"),
    )
    rollup_df = by_subcategory.rollup("calendar_year", *CATEGORY_COLUMNS).agg(
        (3 - bit_count(grouping_id())).alias("depth"),
        *sum_measures(
            "line_count",
            "revenue",
            "orders_of_subcategory",
            "orders_of_category",
            "orders",
        ),
    )
    order_count_expr = "CASE depth WHEN 3 THEN orders_of_subcategory WHEN 2 THEN orders_of_category ELSE orders END"
    return rollup_df.selectExpr(
        "depth",
        "calendar_year",
        *CATEGORY_COLUMNS,
        "line_count",
        f"{order_count_expr} AS order_count",
        "revenue",
    )


def monthly_revenue_growth(spark: SparkSession, source: SalesLocation) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and year-over-year growth for each territory.

    All territories cover the same months, from the first sale to the last, with 0 for months without sales.
    ``prior_year_revenue`` is null for the first twelve months, and ``growth`` is null unless prior-year revenue is
    positive.
    """
    orders_df = open_sales(spark, source).by_order()
    monthly_df = orders_df.groupBy(
        "territoryid", month_index("order_day").alias("month")
    ).agg(*sum_measures("revenue"))
    monthly_df = materialize(monthly_df)
    all_months = monthly_df.agg(sequence(F.min("month"), F.max("month"))).scalar()
    territories_df = (
        monthly_df.select("territoryid").distinct().withColumn("months", all_months)
    )
    spine_df = territories_df.select("territoryid", explode("months").alias("month"))
    filled_df = spine_df.join(monthly_df, ["territoryid", "month"], "left").withColumn(
        "revenue", default_zero("revenue")
    )

    territory_window = Window.partitionBy("territoryid").orderBy("month")
    ytd_window = Window.partitionBy("territoryid", floor(col("month") / 12)).orderBy(
        "month"
    )
    prior_revenue = lag("revenue", 12).over(territory_window)
    return filled_df.select(
        "territoryid",
        month_key_at("month").alias("order_month"),
        "revenue",
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
        prior_revenue.alias("prior_year_revenue"),
        when(
            prior_revenue > 0, ratio(col("revenue") - prior_revenue, prior_revenue)
        ).alias("growth"),
    )
