"""Resolve job location arguments to sources and warehouses."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starsmith.runtime.scratch import new_scratch_folder
from starsmith.sources.database import DatabaseWarehouse
from starsmith.sources.files import Sources
from starsmith.sources.jdbc import Database
from starsmith.sources.parquet import ParquetWarehouse, ScratchWarehouse
from starsmith.sources.snapshot import DatabaseSources
from starsmith.sources.tables import Warehouse

SourceLocation = str | Database | Sources
WarehouseLocation = str | Database | Warehouse | None


def open_sources(
    spark: SparkSession, location: SourceLocation, *tables: str
) -> Sources:
    """Return the sources in a folder or database, eagerly opening and validating ``tables``."""
    if isinstance(location, Database):
        location = DatabaseSources(
            spark, location, new_scratch_folder(spark, "extract")
        )
    elif not isinstance(location, Sources):
        location = Sources(spark, location)
    return location.require(*tables)


def open_warehouse(
    spark: SparkSession, location: WarehouseLocation = None
) -> Warehouse:
    """Open a warehouse in a folder or database. Defaults to a temporary one that lasts until the application exits."""
    if isinstance(location, Warehouse):
        return location
    if isinstance(location, Database):
        return DatabaseWarehouse(spark, location)
    if location is None:
        return ScratchWarehouse(spark, new_scratch_folder(spark, "warehouse"))
    return ParquetWarehouse(spark, str(location))
