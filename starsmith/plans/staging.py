"""Extract the source order system into five staging tables, each holding only the latest extract.

Each staging job overwrites its table, even if the extract is empty. If the write fails, the previous rows remain
readable. Strings keep their whitespace and case, and amounts keep their full precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsmith.functions.dates import calendar_parts, to_day
from starsmith.functions.numbers import default_zero
from starsmith.functions.text import default_text
from starsmith.operators.lookup import Lookup, join_hierarchy, join_lookup, join_lookups
from starsmith.plans.source_extracts import extracted_rows
from starsmith.runtime.sizes import repartition_if_small, fits_in_memory
from starsmith.schemas import (
    CUSTOMER,
    DATE_STAGING,
    LINE_IDS,
    ORDER_TABLES,
    PRODUCT,
    SALES_STAGING,
    STAGING_SCHEMAS,
    TERRITORY,
)
from starsmith.sources.files import Sources
from starsmith.sources.jdbc import Database
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_sources,
    open_warehouse,
)

SALES_COLUMNS = tuple(STAGING_SCHEMAS[SALES_STAGING].names)


def with_category_names(df: DataFrame, sources: Sources) -> DataFrame:
    """Look up ``subcategoryname`` and ``categoryname`` by ``productsubcategoryid``. Unmatched levels are null."""
    subcategories = sources["src_subcategory"].withColumnRenamed(
        "name", "subcategoryname"
    )
    categories = sources["src_category"].withColumnRenamed("name", "categoryname")
    return join_hierarchy(
        df, [(subcategories, "productsubcategoryid"), (categories, "productcategoryid")]
    )


def build_product_rows(sources: Sources) -> DataFrame:
    """Return all products with their flattened category hierarchy. Missing levels default to UNKNOWN."""
    return with_category_names(sources["src_product"], sources).select(
        "productid",
        col("name").alias("productname"),
        "productnumber",
        default_text("subcategoryname").alias("subcategoryname"),
        default_text("categoryname").alias("categoryname"),
        "listprice",
    )


def customer_rows(sources: Sources, keep_nulls: bool = False) -> DataFrame:
    """Return customers with a person record. Unless ``keep_nulls``, names default to UNKNOWN and the territory to 0."""
    persons = sources["src_person"].withColumnRenamed("businessentityid", "personid")
    customers = join_lookup(sources["src_customer"], persons, "personid")
    customers = customers.select("customerid", "firstname", "lastname", "territoryid")
    if keep_nulls:
        return customers
    name_columns = {name: default_text(name) for name in ("firstname", "lastname")}
    return customers.withColumns(
        {**name_columns, "territoryid": default_zero("territoryid")}
    )


def get_person_customers(sources: Sources) -> DataFrame:
    """Return the ids and home territories of customers with a person record, without reading the name columns."""
    persons = sources["src_person"].selectExpr("businessentityid AS personid")
    return join_lookup(sources["src_customer"], persons, "personid", "semi").drop(
        "personid"
    )


def territory_rows(sources: Sources, keep_nulls: bool = False) -> DataFrame:
    """Return all territories. Unless ``keep_nulls``, the name and country code default to UNKNOWN."""
    territories = sources["src_territory"].withColumnsRenamed(
        {"name": "territoryname", "countryregioncode": "countrycode"}
    )
    if keep_nulls:
        return territories
    return territories.withColumns(
        {name: default_text(name) for name in ("territoryname", "countrycode")}
    )


def join_header_detail(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join order lines to their headers, adding the order date, customer and territory."""
    # A shuffle join already redistributes the lines, so it needs no extra repartition.
    partitioned_lines = (
        repartition_if_small(lines, *LINE_IDS) if fits_in_memory(orders) else lines
    )
    return join_lookups(
        partitioned_lines, Lookup(orders, "salesorderid"), packed=True
    ).select(*SALES_COLUMNS)


def build_sales_rows(sources: Sources) -> DataFrame:
    """Return all order lines with a matching header, including those with a null order date."""
    return join_header_detail(sources["src_header"], sources["src_detail"])


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null ``orderdate`` and add its date part as ``order_day``."""
    return orders.where("orderdate IS NOT NULL").withColumn(
        "order_day", to_day("orderdate")
    )


def build_date_rows(orders: DataFrame) -> DataFrame:
    """Return one row per distinct order date, with its calendar attributes."""
    return (
        filter_dated_orders(orders)
        .select("order_day")
        .distinct()
        .select(*calendar_parts("order_day"))
    )


def stage_product(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Stage all products with their subcategory and category names, which default to UNKNOWN if unmatched or null."""
    products = build_product_rows(open_sources(spark, source, *PRODUCT.source_tables))
    return open_warehouse(spark, warehouse).publish(PRODUCT.staging_table, products)


def stage_customer(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Stage customers with a person record. Null names default to UNKNOWN and null territories to 0."""
    customers = customer_rows(open_sources(spark, source, *CUSTOMER.source_tables))
    return open_warehouse(spark, warehouse).publish(CUSTOMER.staging_table, customers)


def stage_customer_nullable(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Stage customers with a person record, preserving nulls."""
    customers = customer_rows(
        open_sources(spark, source, *CUSTOMER.source_tables), keep_nulls=True
    )
    return open_warehouse(spark, warehouse).publish(CUSTOMER.staging_table, customers)


def stage_territory(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Stage all territories. Null names and country codes default to UNKNOWN."""
    territories = territory_rows(open_sources(spark, source))
    return open_warehouse(spark, warehouse).publish(
        TERRITORY.staging_table, territories
    )


def stage_territory_nullable(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Stage all territories, preserving nulls."""
    territories = territory_rows(open_sources(spark, source), keep_nulls=True)
    return open_warehouse(spark, warehouse).publish(
        TERRITORY.staging_table, territories
    )


def stage_sales(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Stage every order line with its order's date, customer and territory. Amounts are copied, never recomputed."""
    sales = build_sales_rows(open_sources(spark, source, *ORDER_TABLES))
    return open_warehouse(spark, warehouse).publish(SALES_STAGING, sales)


def stage_date(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Stage distinct order dates and return them in ascending order. For JDBC sources, the query is pushed down."""
    if isinstance(source, Database):
        dates = extracted_rows(spark, source, DATE_STAGING)
    else:
        dates = build_date_rows(open_sources(spark, source)["src_header"])
    return (
        open_warehouse(spark, warehouse)
        .publish(DATE_STAGING, dates)
        .orderBy("full_date")
    )
