"""Product tables outside the star schema: the price list and the last price paid by each customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from starsmith.functions.dates import start_of_day
from starsmith.functions.text import UNKNOWN
from starsmith.operators.conform import with_defaults
from starsmith.operators.lookup import find_new_rows
from starsmith.plans.dimensions import open_preview
from starsmith.plans.staging import join_header_detail
from starsmith.runtime.scratch import land
from starsmith.schemas import (
    ID,
    LAST_LOAD_DAY,
    LINE_IDS,
    ORDER_TABLES,
    PRICE,
    PRODUCT,
    TEXT,
    build_schema,
)
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_sources,
    open_warehouse,
)

PRICE_LIST_TABLE = "price_list"
PRICE_LIST_SCHEMA = with_defaults(
    build_schema(
        listprice=PRICE,
        productid=ID,
        productname=TEXT,
        productnumber=TEXT,
        categoryname=TEXT,
        subcategoryname=TEXT,
    ),
    categoryname=UNKNOWN,
)

LAST_PRICE_TABLE = "last_price_paid"
_CUSTOMER_PRODUCT_KEYS = ("customerid", "productid")


def price_list(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Append missing products to the price list for merchandisers to categorise. Existing rows are not updated.

    Current products include their number and list price. Discontinued products get only their id and name.
    """
    sources, stored_dimensions = open_preview(
        spark, source, warehouse, [PRODUCT], ["src_product"]
    )
    table = open_warehouse(spark, warehouse).table(PRICE_LIST_TABLE)
    table.create(PRICE_LIST_SCHEMA, keys=["productid"])
    current_products = sources["src_product"].withColumnRenamed("name", "productname")
    table.append(
        find_new_rows(table.read(), current_products, ["productid"]),
        ["productid", *PRODUCT.attributes],
    )
    table.append(
        find_new_rows(table.read(), stored_dimensions[PRODUCT], ["productid"]),
        ["productid", "productname"],
    )
    return table.read()


def get_latest_prices(orders: DataFrame, lines: DataFrame, period: Column) -> DataFrame:
    """Return the first and last order dates, latest price and line count per customer, product and ``period``."""
    purchases = join_header_detail(
        orders.dropna(subset=["orderdate", "customerid"]),
        lines.dropna(subset="productid"),
    )
    return purchases.groupBy(*_CUSTOMER_PRODUCT_KEYS, period).agg(
        F.min("orderdate").alias("first_orderdate"),
        F.max("orderdate").alias("last_orderdate"),
        max_by("unitprice", struct("orderdate", *LINE_IDS)).alias("last_unitprice"),
        count("*").alias("batch_lines"),
    )


def last_price_paid(
    spark: SparkSession,
    source: SourceLocation,
    warehouse: WarehouseLocation = None,
    cutoff: date = LAST_LOAD_DAY,
) -> DataFrame:
    """Upsert the last price that each customer paid for each product.

    Orders before ``cutoff`` are upserted first, followed by newer orders. Matched rows keep their first order date,
    while their last order date, last price and ``batch_lines`` are overwritten.
    """
    sources = open_sources(spark, source, *ORDER_TABLES)
    table = open_warehouse(spark, warehouse).table(LAST_PRICE_TABLE)
    is_history = (col("orderdate") < start_of_day(cutoff)).alias("is_history")
    batches = land(
        get_latest_prices(sources["src_header"], sources["src_detail"], is_history)
    )
    for batch in (batches.where("is_history"), batches.where("NOT is_history")):
        table.upsert(
            batch.drop("is_history"),
            _CUSTOMER_PRODUCT_KEYS,
            ["last_orderdate", "last_unitprice", "batch_lines"],
        )
    return table.read()
