"""Partition the fact table by order month so that corrections rewrite only the affected months."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, struct

from starsmith.functions.dates import start_of_day
from starsmith.functions.measures import line_totals
from starsmith.functions.numbers import default_zero
from starsmith.functions.sketches import checksum
from starsmith.operators.lookup import prefilter_by_id_range
from starsmith.plans.calendars import add_order_days
from starsmith.plans.dimensions import open_load
from starsmith.plans.facts import fact_rows, update_members_and_days
from starsmith.runtime.scratch import land, materialize
from starsmith.runtime.steps import run_concurrently
from starsmith.schemas import (
    FACT_SCHEMA,
    FACT_TABLE,
    ORDER_SYSTEM_SCHEMAS,
    ORDER_TABLES,
)
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_warehouse,
)
from starsmith.sources.parquet import ParquetWarehouse
from starsmith.sources.tables import Partitioning

MONTH_PARTITIONING = Partitioning("order_month", "CAST(datekey DIV 100 AS INT)")


def get_month_keys(first_month: int, last_month: int) -> list[int]:
    """Return the yyyyMM keys from ``first_month`` to ``last_month``, inclusive."""
    months = [
        month for month in range(first_month, last_month + 1) if 1 <= month % 100 <= 12
    ]
    if first_month not in months or last_month not in months:
        raise ValueError(
            f"Not a period of yyyyMM months: {first_month} through {last_month}"
        )
    return months


def _get_month_start(month_key: int, months_later: int = 0) -> date:
    year, month_index = divmod(
        month_key // 100 * 12 + month_key % 100 - 1 + months_later, 12
    )
    return date(year, month_index + 1, 1)


def _open_parquet_warehouse(
    spark: SparkSession, location: WarehouseLocation
) -> ParquetWarehouse:
    warehouse = open_warehouse(spark, location)
    if not isinstance(warehouse, ParquetWarehouse):
        raise TypeError("Only a warehouse in a folder can keep its fact by month")
    return warehouse


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_PARTITIONING.name, expr(MONTH_PARTITIONING.expression))


def fact_sales_by_month(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Rebuild the fact table using the existing dimensions, partitioned by month to support backfills.

    Subsequent loads and appends preserve this partitioning.
    """
    target = _open_parquet_warehouse(spark, warehouse)
    sources, _ = open_load(spark, source, target, reads=ORDER_TABLES)
    orders = sources["src_header"]
    lines = sources["src_detail"]
    steps = [
        partial(fact_rows, orders, lines, target),
        partial(add_order_days, target, orders),
    ]
    fact_df, _ = run_concurrently(spark, steps)
    target.table(FACT_TABLE).replace_partitions(fact_df, MONTH_PARTITIONING)
    return target.read(FACT_TABLE)


def fact_month_backfill(
    spark: SparkSession,
    source: SourceLocation,
    warehouse: WarehouseLocation,
    first_month: int,
    last_month: int,
) -> DataFrame:
    """Update the dimensions and backfill a range of yyyyMM months in a fact table partitioned by month.

    Only orders in that range are joined, and other partitions are left untouched. Returns the line count, units
    and revenue for every month in the table, with a ``rebuilt`` flag.
    """
    months = get_month_keys(first_month, last_month)
    target = _open_parquet_warehouse(spark, warehouse)
    sources, _ = open_load(spark, source, target, reads=ORDER_SYSTEM_SCHEMAS)
    start = start_of_day(_get_month_start(first_month))
    end = start_of_day(_get_month_start(last_month, months_later=1))
    orders = sources["src_header"].where(
        (col("orderdate") >= start) & (col("orderdate") < end)
    )
    update_members_and_days(sources, target, orders)
    lines = prefilter_by_id_range(sources["src_detail"], orders, "salesorderid")
    target.table(FACT_TABLE).replace_partitions(
        fact_rows(orders, lines, target), MONTH_PARTITIONING, only=months
    )
    is_rebuilt = col("order_month").between(first_month, last_month).alias("rebuilt")
    return (
        _with_month(target.read(FACT_TABLE))
        .groupBy("order_month", is_rebuilt)
        .agg(*line_totals())
    )


def _compute_month_checksums(df: DataFrame, output_col: str) -> DataFrame:
    summary = struct(
        count("*").alias("lines"), checksum(*FACT_SCHEMA.names).alias("checksum")
    )
    return _with_month(df).groupBy("order_month").agg(summary.alias(output_col))


def fact_sales_corrections(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Update the dimensions and rebuild only the monthly fact partitions that differ from the sources.

    Months are compared by checksum, which detects inserted, updated and deleted lines as well as date changes. Returns
    ``lines_before``, ``lines_after`` and a ``rebuilt`` flag for each month. Existing lines with a null date belong to a
    separate partition, which the rebuild clears.
    """
    target = _open_parquet_warehouse(spark, warehouse)
    sources, _ = open_load(spark, source, target, reads=ORDER_SYSTEM_SCHEMAS)
    orders = sources["src_header"]
    lines = sources["src_detail"]
    update_members_and_days(sources, target, orders)
    fact_df = land(fact_rows(orders, lines, target))
    existing_checksums = _compute_month_checksums(
        target.table(FACT_TABLE).read_or_empty(FACT_SCHEMA), "before"
    )
    comparison_df = materialize(
        existing_checksums.join(
            _compute_month_checksums(fact_df, "after"), "order_month", "full"
        ).select(
            "order_month",
            default_zero("before.lines").alias("lines_before"),
            default_zero("after.lines").alias("lines_after"),
            expr("before IS DISTINCT FROM after").alias("rebuilt"),
        )
    )
    stale_months = [row.order_month for row in comparison_df.where("rebuilt").collect()]
    if stale_months:
        target.table(FACT_TABLE).replace_partitions(
            fact_df, MONTH_PARTITIONING, only=stale_months
        )
    return comparison_df
