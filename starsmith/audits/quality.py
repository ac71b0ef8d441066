"""Data quality checks to run on the order system's source tables before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, inline

from starsmith.functions.sketches import frequent_values
from starsmith.operators.conform import union_all
from starsmith.operators.lookup import join_lookup
from starsmith.operators.ordered import OrderedRows
from starsmith.operators.profile import count_orphans, profile_columns
from starsmith.plans.staging import filter_dated_orders
from starsmith.schemas import (
    AMOUNT,
    DIMENSIONS,
    LINE_IDS,
    MEASURES,
    ORDER_SYSTEM_SCHEMAS,
    ORDER_TABLES,
)
from starsmith.sources.locations import SourceLocation, open_sources

# (child table, foreign key column, parent table). Each foreign key references the parent's first column.
FOREIGN_KEYS = (
    ("src_product", "productsubcategoryid", "src_subcategory"),
    ("src_subcategory", "productcategoryid", "src_category"),
    ("src_customer", "personid", "src_person"),
    ("src_customer", "territoryid", "src_territory"),
    ("src_header", "territoryid", "src_territory"),
    ("src_header", "customerid", "src_customer"),
    ("src_detail", "salesorderid", "src_header"),
    ("src_detail", "productid", "src_product"),
)


def source_orphans(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Count the null and orphaned values of every foreign key in the source tables.

    Each relationship is named after its foreign key column. A load applies a default to these rows or drops them.
    """
    sources = open_sources(spark, source, *ORDER_SYSTEM_SCHEMAS)
    parent_keys = {
        parent: sources[parent].select(ORDER_SYSTEM_SCHEMAS[parent].names[0])
        for _, _, parent in FOREIGN_KEYS
    }
    foreign_keys = {
        f"{table}.{column}": (sources[table].select(column), parent_keys[parent])
        for table, column, parent in FOREIGN_KEYS
    }
    return count_orphans(foreign_keys)


def source_column_profile(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Profile every source column to help choose target types and show where defaults will apply.

    Row, null and distinct counts are exact. String columns also report their blank count and maximum length.
    """
    sources = open_sources(spark, source, *ORDER_SYSTEM_SCHEMAS)
    return union_all(
        profile_columns(sources[name]).selectExpr(f"'{name}' AS table_name", "*")
        for name in ORDER_SYSTEM_SCHEMAS
    )


def linetotal_mismatches(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Find order lines whose ``linetotal`` differs from quantity times unit price. Loads copy it without validation.

    The arithmetic is exact, and ``difference`` is negative for a discount. Lines with a null measure are skipped.
    """
    computed = (col("orderqty") * col("unitprice")).cast(AMOUNT)
    lines = open_sources(spark, source)["src_detail"].select(
        *LINE_IDS, "linetotal", computed.alias("computed_total")
    )
    return lines.where("linetotal != computed_total").selectExpr(
        "*", "linetotal - computed_total AS difference"
    )


def repeated_order_lines(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Find duplicate lines within an order, which are indistinguishable in a fact table without line IDs.

    Return one row per group of lines that differ only by ID. ``excess_amount`` is the total of all but the first line.
    """
    grouped_lines = open_sources(spark, source)["src_detail"].groupBy(
        "salesorderid", "productid", *MEASURES
    )
    counts = grouped_lines.agg(
        F.min("salesorderdetailid").alias("first_detailid"),
        count("*").alias("line_count"),
    )
    excess = (col("linetotal") * (col("line_count") - 1)).alias("excess_amount")
    return counts.where("line_count > 1").select(
        "salesorderid", "first_detailid", "productid", "line_count", excess
    )


def backdated_orders(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Find late-arriving orders. The maximum delay is the lookback window that a date-based incremental load needs.

    Order IDs define the arrival sequence. ``days_late`` is the number of days from an order's date to the latest date
    among the preceding orders.
    """
    orders = filter_dated_orders(open_sources(spark, source)["src_header"]).select(
        "salesorderid", "order_day"
    )
    sorted_orders = OrderedRows.of(orders, ["salesorderid"])
    with_running_max = sorted_orders.with_columns(
        latest_day_before=sorted_orders.max_before("order_day")
    )
    return with_running_max.withColumn(
        "days_late", datediff("latest_day_before", "order_day")
    ).where("days_late > 0")


def approx_hot_keys(
    spark: SparkSession, source: SourceLocation, min_share: float = 0.01
) -> DataFrame:
    """Find the products, customers and territories on at least ``min_share`` of the staged lines, in one pass.

    Counts are approximate, so the threshold is lowered by 25% to avoid missing any hot keys.
    """
    sources = open_sources(spark, source, *ORDER_TABLES)
    orders = sources["src_header"].drop("orderdate")
    lines = join_lookup(
        sources["src_detail"].select(*LINE_IDS, "productid"), orders, "salesorderid"
    )
    sketches = [
        frequent_values(col(dimension.natural_id), 0.75 * min_share).alias(
            dimension.name
        )
        for dimension in DIMENSIONS
    ]
    hot_keys = lines.agg(count("*").alias("total_lines"), *sketches).unpivot(
        "total_lines", None, "dimension", "hot"
    )
    return hot_keys.select(
        "dimension", inline("hot").alias("member_id", "approx_lines"), "total_lines"
    )
