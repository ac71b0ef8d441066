"""Preview individual load steps on a full source table without writing anything.

Use these to debug an unexpected value by comparing a step's input and output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth, month, year
from pyspark.sql.types import StructType

from starsmith.functions.dates import date_key, month_name, to_day
from starsmith.functions.numbers import (
    default_zero,
    nan_to_null,
    round_to_int,
    to_decimal,
)
from starsmith.functions.text import concat_skip_nulls, concat_strict, default_text
from starsmith.operators.conform import conform_columns
from starsmith.operators.lookup import join_on_date
from starsmith.plans.calendars import Calendar, with_date_key
from starsmith.plans.dimensions import to_dimension_members, open_load, open_preview
from starsmith.plans.fact_maintenance import FACT_COLUMNS_WITH_IDS
from starsmith.plans.facts import lookup_dimension_keys
from starsmith.plans.staging import (
    customer_rows,
    build_date_rows,
    filter_dated_orders,
    build_sales_rows,
    with_category_names,
)
from starsmith.runtime.scratch import land
from starsmith.schemas import AMOUNT, CUSTOMER, LINE_IDS, ORDER_TABLES, PRODUCT
from starsmith.sources.locations import SourceLocation, WarehouseLocation, open_sources


def preview_stored_customers(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Return the customer dimension that the next load will start from."""
    _, dimension_dfs = open_preview(spark, source, warehouse, [CUSTOMER])
    return dimension_dfs[CUSTOMER]


def preview_customer_members(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Project staged customers onto the dimension's columns, with normalized IDs and a full name."""
    return to_dimension_members(customer_rows(open_sources(spark, source)), CUSTOMER)


def preview_conformed_products(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Conform source products to the dimension's column names, order and types."""
    member_schema = StructType(PRODUCT.schema.fields[1:])
    return conform_columns(
        open_sources(spark, source)["src_product"],
        member_schema,
        {"name": "productname"},
    )


def preview_dated_orders(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return orders with a non-null date. Only these are eligible for the fact table."""
    return filter_dated_orders(open_sources(spark, source)["src_header"])


def preview_product_hierarchy(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return each product's category hierarchy, with nulls from the first unmatched level onward."""
    sources = open_sources(spark, source)
    hierarchy_cols = (
        "productid",
        "productsubcategoryid",
        "subcategoryname",
        "productcategoryid",
        "categoryname",
    )
    return with_category_names(sources["src_product"], sources).select(*hierarchy_cols)


def preview_customers_with_persons(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Return customers with a matching person record, before defaults are applied."""
    return customer_rows(open_sources(spark, source), keep_nulls=True)


def preview_lines_with_orders(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return order lines with a matching order header."""
    return build_sales_rows(open_sources(spark, source))


def preview_orders_with_calendar(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Join each dated order to the calendar row for its order date."""
    orders = open_sources(spark, source)["src_header"]
    calendar_df = land(with_date_key(build_date_rows(orders)))
    joined_df = join_on_date(
        orders.select("salesorderid", "orderdate"),
        "orderdate",
        calendar_df,
        "full_date",
    )
    return joined_df.select("salesorderid", "orderdate", *calendar_df.columns)


def preview_lines_with_keys(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Return order lines that match all existing dimensions, with both natural and surrogate keys."""
    sources, target = open_load(spark, source, warehouse, reads=ORDER_TABLES)
    calendar = Calendar(land(with_date_key(build_date_rows(sources["src_header"]))))
    return lookup_dimension_keys(
        land(build_sales_rows(sources)), target, calendar
    ).select(*FACT_COLUMNS_WITH_IDS)


def preview_distinct_order_dates(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Return the distinct order dates with their calendar attributes."""
    return build_date_rows(open_sources(spark, source)["src_header"])


def sorted_order_days(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return the distinct order dates in ascending order."""
    return preview_distinct_order_dates(spark, source).orderBy("full_date")


def _preview_derived_columns(
    spark: SparkSession,
    source: SourceLocation,
    table: str,
    *input_cols: str,
    **derived_cols: Column,
) -> DataFrame:
    return open_sources(spark, source)[table].select(
        *input_cols, *(expr.alias(name) for name, expr in derived_cols.items())
    )


def preview_defaulted_names(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return each person's last name before and after applying the default."""
    return _preview_derived_columns(
        spark,
        source,
        "src_person",
        "businessentityid",
        "lastname",
        staged=default_text("lastname"),
    )


def preview_defaulted_territories(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Return each customer's home territory before and after applying the default."""
    return _preview_derived_columns(
        spark,
        source,
        "src_customer",
        "customerid",
        "territoryid",
        staged=default_zero("territoryid"),
    )


def preview_territories_without_nan(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Return each batch record's territory string before and after converting NaN to null."""
    return _preview_derived_columns(
        spark,
        source,
        "customer_batches",
        "recordid",
        "territoryid",
        cleared=nan_to_null("territoryid"),
    )


def preview_prices_as_amounts(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return each line's unit price before and after casting to the ``AMOUNT`` decimal type."""
    amount = to_decimal("unitprice", AMOUNT.precision, AMOUNT.scale)
    return _preview_derived_columns(
        spark, source, "src_detail", *LINE_IDS, "unitprice", amount=amount
    )


def preview_rounded_amounts(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return each line's total before and after rounding to whole currency units."""
    return _preview_derived_columns(
        spark,
        source,
        "src_detail",
        *LINE_IDS,
        "linetotal",
        whole=round_to_int("linetotal"),
    )


def preview_full_names(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return each person's full name in both modes: lenient (nulls are treated as empty) and strict (nulls propagate)."""
    lenient = concat_skip_nulls("firstname", "lastname")
    strict = concat_strict("firstname", "lastname")
    return _preview_derived_columns(
        spark,
        source,
        "src_person",
        "businessentityid",
        fullname_lenient=lenient,
        fullname_strict=strict,
    )


def preview_lenient_full_names(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Return each person's full name, treating a null first or last name as empty."""
    return preview_full_names(spark, source).drop("fullname_strict")


def preview_strict_full_names(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return each person's full name, or null if the first or last name is null."""
    return preview_full_names(spark, source).drop("fullname_lenient")


def _preview_order_date_columns(
    spark: SparkSession, source: SourceLocation, **derived_cols: Column
) -> DataFrame:
    return _preview_derived_columns(
        spark, source, "src_header", "salesorderid", "orderdate", **derived_cols
    )


def preview_order_dates(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return each order's date without the time component."""
    return _preview_order_date_columns(spark, source, full_date=to_day("orderdate"))


def preview_order_days_of_month(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Return each order's day of the month."""
    return _preview_order_date_columns(
        spark, source, day_number_of_month=dayofmonth("orderdate")
    )


def preview_order_month_names(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return each order's month name in English."""
    return _preview_order_date_columns(
        spark, source, month_name=month_name("orderdate")
    )


def preview_order_month_numbers(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Return each order's month number."""
    return _preview_order_date_columns(
        spark, source, month_number_of_year=month("orderdate")
    )


def preview_order_years(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return each order's calendar year."""
    return _preview_order_date_columns(spark, source, calendar_year=year("orderdate"))


def preview_order_date_keys(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return each order's date key."""
    return _preview_order_date_columns(spark, source, datekey=date_key("orderdate"))
