"""Customer reports: lifetime value, cohort retention and order flows between territories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, first, lit

from starsmith.functions.dates import month_index, month_key_at
from starsmith.functions.measures import sum_measures
from starsmith.functions.numbers import default_zero, ratio
from starsmith.plans.sales import SalesLocation, open_sales
from starsmith.runtime.scratch import materialize


def summarize_purchases(orders: DataFrame) -> DataFrame:
    """Return the order count, revenue, first and last order dates, and recency for each customer.

    ``recency_days`` is relative to the latest order date across all customers.
    """
    summary = materialize(
        orders.groupBy("customerid").agg(
            count("*").alias("order_count"),
            *sum_measures("revenue"),
            F.min("order_day").alias("first_order_day"),
            F.max("order_day").alias("last_order_day"),
        )
    )
    latest_day = summary.agg(F.max("last_order_day")).first()[0]
    return summary.withColumn(
        "recency_days", datediff(lit(latest_day), "last_order_day")
    )


def customer_lifetime_value(spark: SparkSession, source: SalesLocation) -> DataFrame:
    """Return recency, order count and revenue for every customer, including those without sales.

    ``recency_days`` counts the days from the customer's last order to the latest sale date overall, not to today.
    """
    sales = open_sales(spark, source)
    customers = sales.customers().select("customerid", "fullname")
    customer_metrics = customers.join(
        summarize_purchases(sales.by_order()), "customerid", "left"
    )
    return customer_metrics.withColumns(
        {name: default_zero(name) for name in ("order_count", "revenue")}
    )


def cohort_retention(spark: SparkSession, source: SalesLocation) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each cohort.

    A customer's cohort is the month of their first sale. ``retention`` is the share of the cohort that is active.
    """
    orders = open_sales(spark, source).by_order()
    activity = orders.groupBy(
        "customerid", month_index("order_day").alias("month")
    ).agg(*sum_measures("revenue"))
    # In both windows, each partition has at most one row per calendar month, regardless of order volume.
    activity = activity.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customerid"))
    )
    cohort_metrics = activity.groupBy("cohort", "month").agg(
        count("*").alias("active_customers"), *sum_measures("revenue")
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return cohort_metrics.withColumn("cohort_size", cohort_size).select(
        month_key_at("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention"),
        "revenue",
    )


def home_territory_flows(spark: SparkSession, source: SalesLocation) -> DataFrame:
    """Aggregate orders, customers and revenue by customer home territory and order territory.

    Customers with no home territory are grouped under territory 0. ``order_share`` sums to 1 per home territory.
    """
    sales = open_sales(spark, source)
    customer_totals = sales.by_order().groupBy(
        "customerid", col("territoryid").alias("order_territoryid")
    )
    customer_totals = customer_totals.agg(
        count("*").alias("order_count"), *sum_measures("revenue")
    )
    home_territories = sales.customers().selectExpr(
        "customerid", "territoryid AS home_territoryid"
    )
    flows = customer_totals.join(home_territories, "customerid").groupBy(
        "home_territoryid", "order_territoryid"
    )
    flows = flows.agg(
        *sum_measures("order_count"),
        count("*").alias("customers"),
        *sum_measures("revenue"),
    )
    home_territory_total = F.sum("order_count").over(
        Window.partitionBy("home_territoryid")
    )
    return flows.withColumn("order_share", ratio("order_count", home_territory_total))
