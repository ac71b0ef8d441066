"""Quarantine and reconcile the order lines that a full load silently drops."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from starsmith.functions.dates import month_key
from starsmith.functions.numbers import default_zero, total
from starsmith.operators.lookup import Lookup, join_lookups
from starsmith.plans.dimensions import open_preview, get_staging_ids
from starsmith.plans.sales import SALES_SOURCES
from starsmith.schemas import CUSTOMER, LINE_IDS, PRODUCT, TERRITORY, Dimension
from starsmith.sources.files import Sources
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_warehouse,
)

REJECTED_SALES_TABLE = "sales_quarantine"
REASONS = ("no_order", "no_date", "no_product", "no_customer", "no_territory")


def _membership_lookups(
    sources: Sources, existing_dims: Mapping[Dimension, DataFrame]
) -> dict[Dimension, Lookup]:
    """Build lookups that add ``has_<dimension>``: true if the natural key exists after the next load, else null."""

    def build_lookup(dimension: Dimension) -> Lookup:
        ids = (
            existing_dims[dimension]
            .select(dimension.natural_id)
            .union(get_staging_ids(sources, dimension))
            .distinct()
        )
        return Lookup(
            ids.withColumn(f"has_{dimension.name}", lit(True)),
            dimension.natural_id,
            "left",
        )

    return {dimension: build_lookup(dimension) for dimension in existing_dims}


def _flagged_orders(sources: Sources, lookups: Mapping[Dimension, Lookup]) -> DataFrame:
    """Return every order with the rejection flags that apply to all of its lines."""
    orders = join_lookups(sources["src_header"], lookups[TERRITORY], lookups[CUSTOMER])
    return orders.select(
        "salesorderid",
        month_key("orderdate").alias("order_month"),
        isnull("orderdate").alias("no_date"),
        isnull("has_customer").alias("no_customer"),
        isnull("has_territory").alias("no_territory"),
    )


def _lines(sources: Sources) -> DataFrame:
    return sources["src_detail"].select(*LINE_IDS, "productid", "linetotal")


def rejected_sales(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Quarantine the order lines that a full load drops, with one flag per rejection reason.

    The quarantine and fact tables together cover all source lines. A line with no order header is not also flagged
    for a missing date, customer or territory, since those come from the header.
    """
    sources, existing_dims = open_preview(spark, source, warehouse, reads=SALES_SOURCES)
    lookups = _membership_lookups(sources, existing_dims)
    order_lookup = Lookup(_flagged_orders(sources, lookups), "salesorderid", "left")
    lines = join_lookups(_lines(sources), lookups[PRODUCT], order_lookup)
    flagged = lines.withColumns(
        {"no_order": isnull("no_date"), "no_product": isnull("has_product")}
    ).fillna(False)
    rejected = flagged.where(" OR ".join(REASONS)).select(
        *LINE_IDS, *REASONS, "linetotal"
    )
    return open_warehouse(spark, warehouse).publish(REJECTED_SALES_TABLE, rejected)


def load_reconciliation(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Reconcile line counts and amounts by order month across source, staging and fact, without running a load.

    A line is staged if it has an order header, and loaded if it also has a date and matches every dimension. Dropped
    totals are source minus loaded. Lines with no order header or date are grouped under month 0.
    """
    sources, existing_dims = open_preview(spark, source, warehouse, reads=SALES_SOURCES)
    lookups = _membership_lookups(sources, existing_dims)
    lines = join_lookups(_lines(sources), lookups[PRODUCT])
    order_totals = lines.groupBy("salesorderid", "has_product").agg(
        count("*").alias("lines"), F.sum("linetotal").alias("amount")
    )
    stage_conditions = {
        "source": lit(True),
        "staged": isnotnull("no_date"),
        "loaded": expr("has_product AND NOT (no_date OR no_customer OR no_territory)"),
    }
    agg_exprs = []
    for measure in ("lines", "amount"):
        sums = {
            stage: total(when(condition, col(measure)))
            for stage, condition in stage_conditions.items()
        }
        sums["dropped"] = sums["source"] - sums["loaded"]
        agg_exprs += [
            value.alias(f"{stage}_{measure}") for stage, value in sums.items()
        ]
    flagged = order_totals.join(
        _flagged_orders(sources, lookups), "salesorderid", "left"
    )
    return flagged.groupBy(default_zero("order_month").alias("order_month")).agg(
        *agg_exprs
    )
