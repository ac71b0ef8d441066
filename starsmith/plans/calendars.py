"""Build and load the insert-only calendar (date) dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, explode, lit, sequence

from starsmith.functions.dates import calendar_parts, date_key
from starsmith.functions.numbers import default_zero
from starsmith.plans.staging import build_date_rows, filter_dated_orders
from starsmith.runtime.scratch import materialize
from starsmith.schemas import CALENDAR_SCHEMA, CALENDAR_TABLE, DATE_STAGING
from starsmith.sources.files import Sources
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_sources,
    open_warehouse,
)
from starsmith.sources.tables import Warehouse


@dataclass(frozen=True)
class Calendar:
    """An externally managed calendar: one row per date, with ``datekey`` and the date in ``date_column``."""

    days: DataFrame
    date_column: str = "full_date"


def with_date_key(dates_df: DataFrame) -> DataFrame:
    """Add ``datekey`` to staged dates and select the calendar schema's columns."""
    return dates_df.withColumn("datekey", date_key("full_date")).select(
        *CALENDAR_SCHEMA.names
    )


def _expand_date_range(bounds_df: DataFrame) -> DataFrame:
    """Generate calendar rows from ``first_day`` through ``last_day`` of a single-row DataFrame."""
    offsets_df = bounds_df.select(
        "first_day",
        explode(sequence(lit(0), datediff("last_day", "first_day"))).alias("n"),
    )
    return with_date_key(offsets_df.select(*calendar_parts(date_add("first_day", "n"))))


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a calendar row for every date from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The calendar ends on {end_date}, before it starts on {start_date}"
        )
    return _expand_date_range(
        spark.sql("SELECT ? AS first_day, ? AS last_day", [start_date, end_date])
    )


def insert_missing_dates(warehouse: Warehouse, dates_df: DataFrame) -> None:
    """Insert the dates that are missing from the calendar table."""
    warehouse.table(CALENDAR_TABLE).insert_if_absent(
        with_date_key(dates_df), ["datekey"]
    )


def add_order_days(warehouse: Warehouse, orders: DataFrame) -> None:
    """Insert the dates in ``orders`` that are missing from the calendar table."""
    insert_missing_dates(warehouse, build_date_rows(orders))


def stage_calendar(sources: Sources, warehouse: Warehouse) -> None:
    """Overwrite the date staging table with the source order dates."""
    warehouse.table(DATE_STAGING).replace(build_date_rows(sources["src_header"]))


def load_calendar(warehouse: Warehouse) -> None:
    """Insert the staged dates that are missing from the calendar table."""
    insert_missing_dates(warehouse, warehouse.read(DATE_STAGING))


def dim_date(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Insert missing order dates into the calendar and return it.

    The date key is an integer in yyyyMMdd format. Existing rows are never updated; dates without orders are not added.
    """
    target = open_warehouse(spark, warehouse)
    stage_calendar(open_sources(spark, source), target)
    load_calendar(target)
    return target.read(CALENDAR_TABLE)


def dim_date_dense(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Fill the calendar with every date from the first order to the last, as required by loads without a date step.

    Returns the calendar with each date's ``order_count``, which is 0 for dates without orders.
    """
    orders = filter_dated_orders(open_sources(spark, source)["src_header"])
    counts_df = materialize(orders.groupBy(col("order_day").alias("full_date")).count())
    target = open_warehouse(spark, warehouse)
    insert_missing_dates(
        target,
        _expand_date_range(
            counts_df.selectExpr(
                "min(full_date) AS first_day", "max(full_date) AS last_day"
            )
        ),
    )
    calendar_df = target.read(CALENDAR_TABLE).join(counts_df, "full_date", "left")
    return calendar_df.select(
        *CALENDAR_SCHEMA.names, default_zero("count").alias("order_count")
    )
