"""Approximate reports that use bounded-size sketches where exact results would need a sort or a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    year,
)

from starsmith.functions.dates import month_key
from starsmith.functions.measures import sum_measures
from starsmith.operators.lookup import join_lookup
from starsmith.plans.sales import compute_order_totals
from starsmith.runtime.scratch import land, materialize
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_sources,
    open_warehouse,
)

CUSTOMER_SKETCH_TABLE = "monthly_customer_sketches"

# HyperLogLog with 2^14 buckets has a standard error of 0.8% and uses at most 16 KB.
_SKETCH_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into order and approximate customer counts per territory by month, year and all time."""
    periods = expr(
        "array(printf('%04d-%02d', order_month DIV 100, order_month % 100), printf('%04d', order_month DIV 100), 'all')"
    )
    approx_customers = hll_sketch_estimate(hll_union_agg("customers")).alias(
        "approx_customers"
    )
    by_period = sketches.withColumn("period", explode(periods)).groupBy(
        "territoryid", "period"
    )
    return by_period.agg(*sum_measures("order_count"), approx_customers)


def approx_distinct_customers(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Store one HyperLogLog sketch per territory and month, and use them to estimate active customers per period.

    ``period`` is formatted as '2024-03', '2024' or 'all'. Sketches are mergeable, so a customer active in several
    months is counted once per year, and orders are scanned only once. Estimates have a standard error of 0.8%.
    """
    orders = (
        open_sources(spark, source)["src_header"]
        .select("orderdate", "customerid", "territoryid")
        .dropna()
    )
    sketches = orders.groupBy(
        "territoryid", month_key("orderdate").alias("order_month")
    ).agg(
        count("*").alias("order_count"),
        hll_sketch_agg("customerid", _SKETCH_BITS).alias("customers"),
    )
    return estimate_active_customers(
        open_warehouse(spark, warehouse).publish(CUSTOMER_SKETCH_TABLE, sketches)
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per territory and year, with a rank error of at most 0.01%.

    The sketch uses doubles, so a second pass maps each estimate back to the exact decimal value of an order.
    """
    group_keys = ["territoryid", "calendar_year"]
    orders = compute_order_totals(open_sources(spark, source)).withColumn(
        "calendar_year", year("orderdate")
    )
    orders = materialize(orders.select(*group_keys, "revenue").dropna())
    revenue_double = col("revenue").cast("double")
    estimates = orders.groupBy(*group_keys).agg(
        count("*").alias("order_count"),
        percentile_approx(revenue_double, list(_QUANTILES.values())).alias("estimates"),
    )
    matched_orders = join_lookup(orders, land(estimates), group_keys).where(
        array_contains("estimates", revenue_double)
    )
    quantile_columns = [
        F.min(when(revenue_double == col("estimates")[index], col("revenue"))).alias(
            name
        )
        for index, name in enumerate(_QUANTILES)
    ]
    return matched_orders.groupBy(*group_keys, "order_count").agg(*quantile_columns)
