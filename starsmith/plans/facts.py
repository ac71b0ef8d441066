"""Build the sales fact table from order lines and existing dimensions, and query it as a star schema.

A line is loaded only if its order has a date and its product, customer and order territory all match a dimension
member. Any failed lookup drops the line, and null keys never match. Quantities and amounts are copied, not recomputed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from starsmith.functions.dates import date_key, to_day
from starsmith.operators.lookup import Lookup, join_lookups, prefilter_by_keys
from starsmith.plans.calendars import Calendar, add_order_days
from starsmith.plans.dimensions import open_load, update_dimension
from starsmith.plans.sales import SalesLocation, open_sales
from starsmith.plans.staging import filter_dated_orders, build_sales_rows
from starsmith.runtime.scratch import land
from starsmith.runtime.sizes import repartition_if_small
from starsmith.runtime.steps import map_concurrently, run_concurrently
from starsmith.schemas import (
    CALENDAR_TABLE,
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_TABLE,
    LINE_IDS,
    ORDER_TABLES,
    SALES_STAGING,
    Dimension,
)
from starsmith.sources.files import Sources
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_warehouse,
)
from starsmith.sources.tables import Warehouse

ORDER_FACT_TABLE = "factorders"


def build_key_lookups(warehouse: Warehouse, how: str = "inner") -> list[Lookup]:
    """Build the natural-to-surrogate key lookups for product, customer and territory, in that order."""

    def build_lookup(dimension: Dimension) -> Lookup:
        members = warehouse.read(dimension.table).select(
            dimension.natural_id, dimension.key
        )
        return Lookup(members, dimension.natural_id, how, stored=True)

    return map_concurrently(warehouse.spark, build_lookup, DIMENSIONS)


def lookup_dimension_keys(
    lines: DataFrame,
    warehouse: Warehouse,
    calendar: Calendar | None = None,
    without: Sequence[str] = (),
) -> DataFrame:
    """Add the four dimension keys to staged order lines and drop the columns listed in ``without``.

    Date keys come from ``calendar`` if provided, otherwise from the warehouse's calendar table.
    """
    calendar = calendar or Calendar(warehouse.read(CALENDAR_TABLE))
    date_keys = calendar.days.select(
        to_day(calendar.date_column).alias("order_day"), col("datekey").cast("int")
    )
    lines = lines.withColumn("order_day", to_day("orderdate"))
    product, customer, territory = build_key_lookups(warehouse)
    # Join the small dimensions first so that unmatched lines are dropped before any shuffle.
    lookups = [Lookup(date_keys, "order_day"), territory, customer, product]
    return join_lookups(lines, *lookups, packed=True, without=["order_day", *without])


def fact_rows(orders: DataFrame, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build fact rows from orders and lines without staging. The caller must add every order date to the calendar.

    Customer and territory are order-level attributes, so they are looked up once per order rather than once per line.
    """
    product, customer, territory = build_key_lookups(warehouse)
    order_keys = join_lookups(filter_dated_orders(orders), territory, customer)
    order_keys = land(
        order_keys.select(
            "salesorderid",
            date_key("order_day").alias("datekey"),
            "customerkey",
            "territorykey",
        )
    )
    lookups = [
        Lookup(order_keys, "salesorderid"),
        replace(
            product, members=prefilter_by_keys(product.members, lines, product.keys)
        ),
    ]
    return join_lookups(
        repartition_if_small(lines, *LINE_IDS), *lookups, packed=True
    ).select(*FACT_SCHEMA.names)


def stage_lines(sources: Sources, warehouse: Warehouse) -> None:
    """Overwrite the sales staging table."""
    warehouse.table(SALES_STAGING).replace(build_sales_rows(sources))


def stage_lines_and_load_calendar(sources: Sources, warehouse: Warehouse) -> None:
    """Concurrently stage the order lines and add the order dates to the calendar."""
    steps = [
        partial(stage_lines, sources, warehouse),
        partial(add_order_days, warehouse, sources["src_header"]),
    ]
    run_concurrently(warehouse.spark, steps)


def update_members_and_days(
    sources: Sources, warehouse: Warehouse, orders: DataFrame
) -> None:
    """Concurrently upsert the three dimensions and add the dates in ``orders`` to the calendar."""
    steps = [
        partial(update_dimension, sources, warehouse, dimension)
        for dimension in DIMENSIONS
    ]
    run_concurrently(
        warehouse.spark, [*steps, partial(add_order_days, warehouse, orders)]
    )


def load_fact(
    warehouse: Warehouse, calendar: Calendar | None = None, order_ids: bool = True
) -> None:
    """Overwrite the fact table from staging. Duplicates that result from ``order_ids=False`` are retained."""
    lines = warehouse.read(SALES_STAGING)
    output_cols = [
        name for name in FACT_SCHEMA.names if order_ids or name not in LINE_IDS
    ]
    fact_df = lookup_dimension_keys(
        lines, warehouse, calendar, lines.drop(*output_cols).columns
    )
    warehouse.table(FACT_TABLE).replace(fact_df.select(*output_cols))


def with_dimension_attributes(
    fact: DataFrame, warehouse: Warehouse, attributes: Mapping[Dimension, Sequence[str]]
) -> DataFrame:
    """Left join dimension attributes to the fact rows on their surrogate keys. Attributes can be aliased with AS."""

    def build_lookup(dimension: Dimension) -> Lookup:
        members = warehouse.read(dimension.table).selectExpr(
            dimension.key, *attributes[dimension]
        )
        return Lookup(members, dimension.key, "left", stored=True)

    lookups = map_concurrently(warehouse.spark, build_lookup, attributes)
    attribute_cols = [name for lookup in lookups for name in lookup.members.columns[1:]]
    return join_lookups(fact, *lookups, any_order=True, packed=True).select(
        *fact.columns, *attribute_cols
    )


def fact_sales(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Rebuild and return the fact table using the existing dimensions. Only the calendar is extended."""
    sources, target = open_load(spark, source, warehouse, reads=ORDER_TABLES)
    caching_target = target.keeping_copies()
    stage_lines_and_load_calendar(sources, caching_target)
    load_fact(caching_target)
    return target.read(FACT_TABLE)


def fact_sales_compact(
    spark: SparkSession,
    source: SourceLocation,
    warehouse: WarehouseLocation = None,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Rebuild the fact table without order IDs, using the existing dimensions and a supplied or stored calendar.

    The calendar is not extended, so sales on dates missing from it are dropped.
    """
    sources, target = open_load(spark, source, warehouse, reads=ORDER_TABLES)
    caching_target = target.keeping_copies()
    stage_lines(sources, caching_target)
    load_fact(caching_target, calendar, order_ids=False)
    return target.read(FACT_TABLE)


def fact_orders(
    spark: SparkSession, source: SalesLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Overwrite the order-level fact table, used for reporting on order counts and sizes.

    The grain is one row per order with a sale. Line counts, units and revenue reconcile with the line-level fact table.
    """
    order_totals = open_sales(spark, source).by_order(
        count_distinct("productid").alias("product_count")
    )
    fact_df = order_totals.withColumn("datekey", date_key("order_day")).select(
        "salesorderid",
        "datekey",
        "customerid",
        "territoryid",
        "line_count",
        "product_count",
        "units",
        "revenue",
    )
    return open_warehouse(spark, warehouse).publish(ORDER_FACT_TABLE, fact_df)
