"""Preview the next load's dimension changes. Overwrites keep no history (SCD Type 1), so run these audits first.

Member comparisons are null-safe and sensitive to case and whitespace.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starsmith.functions.dates import start_of_day, to_day
from starsmith.functions.measures import sum_measures
from starsmith.functions.numbers import default_zero
from starsmith.operators.conform import union_all
from starsmith.operators.lookup import Lookup, join_lookups
from starsmith.operators.upsert import CHANGE_KINDS, compare_rows
from starsmith.plans.dimensions import (
    to_dimension_members,
    open_preview,
    get_staging_ids,
    build_staging_rows,
)
from starsmith.plans.overwrites import OVERWRITE_PREVIEW_TABLE, all_overwritten_values
from starsmith.plans.sales import SALES_SOURCES, compute_order_totals
from starsmith.plans.staging import get_person_customers
from starsmith.schemas import (
    CUSTOMER,
    DIMENSIONS,
    LAST_LOAD_DAY,
    LINE_IDS,
    ORDER_TABLES,
    PRODUCT,
    TERRITORY,
    Dimension,
)
from starsmith.sources.files import Sources
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_warehouse,
)

_MEMBER_SOURCES = tuple(
    name for dimension in DIMENSIONS for name in dimension.source_tables
)


def _incoming_members(sources: Sources) -> dict[Dimension, DataFrame]:
    return {
        dimension: to_dimension_members(
            build_staging_rows(sources, dimension), dimension
        )
        for dimension in DIMENSIONS
    }


def dimension_change_counts(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Count the members that each upsert would insert, update, leave unchanged or retain without a source match.

    The four counts sum to the dimension's row count after the load.
    """
    sources, existing_dims = open_preview(
        spark, source, warehouse, reads=_MEMBER_SOURCES
    )
    count_exprs = [f"count_if(change = '{kind}') AS {kind}" for kind in CHANGE_KINDS]

    def count_member_changes(dimension: Dimension, members: DataFrame) -> DataFrame:
        comparison = compare_rows(
            existing_dims[dimension],
            members,
            [dimension.natural_id],
            dimension.attributes,
        )
        return comparison.selectExpr(f"'{dimension.name}' AS dimension", *count_exprs)

    return union_all(
        count_member_changes(dim, members)
        for dim, members in _incoming_members(sources).items()
    )


def dimension_overwrite_log(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Record the old and new values, as strings, of every attribute that the next load would overwrite.

    Each call replaces the previous preview. The permanent log is written by the load itself, when enabled.
    """
    target = open_warehouse(spark, warehouse)
    sources, existing_dims = open_preview(spark, source, target, reads=_MEMBER_SOURCES)
    return target.publish(
        OVERWRITE_PREVIEW_TABLE,
        all_overwritten_values(existing_dims, _incoming_members(sources)),
    )


def retained_members(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """List the dimension members that are no longer in the sources but are retained for historical sales.

    Each row includes the number of staged lines that still reference the member and their latest order date.
    """
    sources, existing_dims = open_preview(spark, source, warehouse, reads=SALES_SOURCES)
    retained = {
        dim: members.select(dim.natural_id, dim.key).join(
            get_staging_ids(sources, dim), dim.natural_id, "anti"
        )
        for dim, members in existing_dims.items()
    }
    lines = join_lookups(
        sources["src_detail"].select(*LINE_IDS, "productid"),
        Lookup(retained[PRODUCT], "productid", "semi"),
        Lookup(
            sources["src_header"].select("salesorderid", "orderdate"), "salesorderid"
        ),
    )
    orders = compute_order_totals(sources)
    sales_by_dim = {
        PRODUCT: lines.withColumn("line_count", lit(1)),
        CUSTOMER: orders,
        TERRITORY: orders,
    }

    def get_retained_usage(dimension: Dimension) -> DataFrame:
        last_order_day = to_day(F.max("orderdate")).alias("last_order_day")
        usage = (
            sales_by_dim[dimension]
            .groupBy(dimension.natural_id)
            .agg(*sum_measures("line_count"), last_order_day)
        )
        members = retained[dimension].join(usage, dimension.natural_id, "left")
        return members.selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.natural_id} AS member_id",
            f"{dimension.key} AS member_key",
            "coalesce(line_count, 0) AS line_count",
            "last_order_day",
        )

    return union_all(map(get_retained_usage, DIMENSIONS))


def territory_restatement(
    spark: SparkSession,
    source: SourceLocation,
    warehouse: WarehouseLocation = None,
    last_load: date = LAST_LOAD_DAY,
) -> DataFrame:
    """Compute the reported revenue that the next load's customer updates would reassign between home territories.

    For each (old, new) territory pair, count the reassigned customers and sum their lines and revenue before
    ``last_load``.
    """
    sources, existing_dims = open_preview(
        spark, source, warehouse, [CUSTOMER], [*CUSTOMER.source_tables, *ORDER_TABLES]
    )
    old = existing_dims[CUSTOMER].selectExpr(
        "customerid", "territoryid AS old_territoryid"
    )
    new = get_person_customers(sources).select(
        "customerid", default_zero("territoryid").alias("new_territoryid")
    )
    reassigned_customers = old.join(new, "customerid").where(
        "old_territoryid != new_territoryid"
    )
    measures = sum_measures("line_count", "revenue")
    reported_orders = compute_order_totals(sources).where(
        col("orderdate") < start_of_day(last_load)
    )
    totals = reassigned_customers.join(
        reported_orders.groupBy("customerid").agg(*measures), "customerid", "left"
    )
    return totals.groupBy("old_territoryid", "new_territoryid").agg(
        count("*").alias("customers"), *measures
    )
