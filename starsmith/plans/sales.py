"""Sales data for reports, read from a published star schema or directly from the source tables.

Reading from the sources returns the lines that an initial load would write to the fact table: those with a known
product and an order that has a date, a known territory and a customer with a person record.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, year

from starsmith.functions.measures import line_totals
from starsmith.functions.text import default_text
from starsmith.operators.lookup import Lookup, join_lookups
from starsmith.plans.dimensions import to_dimension_members
from starsmith.plans.staging import (
    customer_rows,
    filter_dated_orders,
    get_person_customers,
    territory_rows,
    with_category_names,
)
from starsmith.schemas import (
    CALENDAR_TABLE,
    CUSTOMER,
    DIMENSIONS,
    FACT_TABLE,
    ORDER_TABLES,
    PRODUCT,
    TERRITORY,
)
from starsmith.sources.files import Sources
from starsmith.sources.locations import SourceLocation, open_sources
from starsmith.sources.tables import Warehouse

SalesLocation = SourceLocation | Warehouse

SALES_SOURCES = (
    "src_detail",
    "src_header",
    "src_product",
    "src_customer",
    "src_person",
    "src_territory",
)
ORDER_COLUMNS = ("salesorderid", "order_day", "customerid", "territoryid")
CATEGORY_COLUMNS = ("categoryname", "subcategoryname")


def order_year() -> Column:
    """Return the year of ``order_day``, aliased as ``calendar_year``."""
    return year("order_day").alias("calendar_year")


def compute_order_totals(sources: Sources) -> DataFrame:
    """Compute ``line_count``, ``units`` and ``revenue`` for every order with lines, even if a load would drop it."""
    sources.require(*ORDER_TABLES)
    return (
        sources["src_detail"]
        .groupBy("salesorderid")
        .agg(*line_totals())
        .join(sources["src_header"], "salesorderid")
    )


def _default_category_columns() -> list[Column]:
    return [default_text(name).alias(name) for name in CATEGORY_COLUMNS]


class Sales(ABC):
    """Interface to sales at three grains, each with ``ORDER_COLUMNS``, and their dimensions, joined by natural key."""

    @abstractmethod
    def by_line(self) -> DataFrame:
        """Return one row per order line, with ``productid``, ``orderqty`` and ``linetotal``."""

    @abstractmethod
    def by_order(self, *aggregates: Column) -> DataFrame:
        """Return one row per order, with ``line_count``, ``units``, ``revenue`` and any ``aggregates`` of its lines."""

    @abstractmethod
    def by_order_and_category(self) -> DataFrame:
        """Return one row per order and ``CATEGORY_COLUMNS``, with ``line_count``, ``units`` and ``revenue``."""

    @abstractmethod
    def products(self) -> DataFrame:
        """Return all products, with or without sales, using the product dimension's columns."""

    @abstractmethod
    def customers(self) -> DataFrame:
        """Return all customers, with or without sales, using the customer dimension's columns."""

    @abstractmethod
    def territories(self) -> DataFrame:
        """Return all territories, with or without sales, using the territory dimension's columns."""


class SourceSales(Sales):
    """Sales from the source tables. Lines are aggregated before the order join to reduce shuffle and avoid skew."""

    def __init__(self, sources: Sources) -> None:
        self._sources = sources.require(*SALES_SOURCES)

    def _orders(self) -> DataFrame:
        return join_lookups(
            filter_dated_orders(self._sources["src_header"]).select(*ORDER_COLUMNS),
            Lookup(
                self._sources["src_territory"].select("territoryid"),
                "territoryid",
                "semi",
            ),
            Lookup(
                get_person_customers(self._sources).select("customerid"),
                "customerid",
                "semi",
            ),
        )

    def _lines(self, *lookups: Lookup) -> DataFrame:
        return join_lookups(self._sources["src_detail"].drop("unitprice"), *lookups)

    def _listed_products(self) -> Lookup:
        return Lookup(
            self._sources["src_product"].select("productid"), "productid", "semi"
        )

    def by_line(self) -> DataFrame:
        return self._lines(
            self._listed_products(), Lookup(self._orders(), "salesorderid")
        )

    def by_order(self, *aggregates: Column) -> DataFrame:
        totals = (
            self._lines(self._listed_products())
            .groupBy("salesorderid")
            .agg(*line_totals(), *aggregates)
        )
        return totals.join(self._orders(), "salesorderid")

    def by_order_and_category(self) -> DataFrame:
        products = self._sources["src_product"].select(
            "productid", "productsubcategoryid"
        )
        lines = with_category_names(
            self._lines(Lookup(products, "productid")), self._sources
        )
        totals = lines.groupBy("salesorderid", *_default_category_columns()).agg(
            *line_totals()
        )
        return totals.join(self._orders(), "salesorderid")

    def products(self) -> DataFrame:
        return to_dimension_members(
            self._sources["src_product"].withColumnRenamed("name", "productname"),
            PRODUCT,
        )

    def customers(self) -> DataFrame:
        return to_dimension_members(customer_rows(self._sources), CUSTOMER)

    def territories(self) -> DataFrame:
        return to_dimension_members(territory_rows(self._sources), TERRITORY)


class WarehouseSales(Sales):
    """Sales from the published fact table, which must have order ids. Categories use the latest product extract."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._members = {
            dimension: warehouse.read(dimension.table) for dimension in DIMENSIONS
        }

    def _lines(self, products: DataFrame) -> DataFrame:
        dates = self._warehouse.read(CALENDAR_TABLE).select(
            "datekey", col("full_date").alias("order_day")
        )
        return join_lookups(
            self._warehouse.read(FACT_TABLE).drop("unitprice"),
            Lookup(dates, "datekey"),
            Lookup(
                self.territories().select(TERRITORY.key, TERRITORY.natural_id),
                TERRITORY.key,
            ),
            Lookup(products, PRODUCT.key),
            Lookup(
                self.customers().select(CUSTOMER.key, CUSTOMER.natural_id), CUSTOMER.key
            ),
        )

    def by_line(self) -> DataFrame:
        return self._lines(self.products().select(PRODUCT.key, PRODUCT.natural_id))

    def by_order(self, *aggregates: Column) -> DataFrame:
        return self.by_line().groupBy(*ORDER_COLUMNS).agg(*line_totals(), *aggregates)

    def by_order_and_category(self) -> DataFrame:
        staged_products = self._warehouse.read(PRODUCT.staging_table).select(
            "productid", *CATEGORY_COLUMNS
        )
        products = (
            self.products()
            .select(PRODUCT.key, "productid")
            .join(staged_products, "productid", "left")
        )
        return (
            self._lines(products)
            .groupBy(*ORDER_COLUMNS, *_default_category_columns())
            .agg(*line_totals())
        )

    def products(self) -> DataFrame:
        return self._members[PRODUCT]

    def customers(self) -> DataFrame:
        return self._members[CUSTOMER]

    def territories(self) -> DataFrame:
        return self._members[TERRITORY]


def open_sales(spark: SparkSession, location: SalesLocation) -> Sales:
    """Return the ``Sales`` for ``location``, which is either an open ``Warehouse`` or a source location."""
    if isinstance(location, Warehouse):
        return WarehouseSales(location)
    return SourceSales(open_sources(spark, location))
