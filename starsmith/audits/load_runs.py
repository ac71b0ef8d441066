"""Audit load idempotency and dimension member usage in a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from starsmith.operators.conform import empty_frame, union_all
from starsmith.operators.profile import count_changes
from starsmith.plans.dimensions import open_load
from starsmith.plans.refresh import LOADED_TABLES, load_warehouse
from starsmith.runtime.steps import map_concurrently
from starsmith.schemas import (
    DIMENSIONS,
    FACT_TABLE,
    LINE_ID,
    ORDER_SYSTEM_SCHEMAS,
    Dimension,
)
from starsmith.sources.locations import SourceLocation, WarehouseLocation
from starsmith.sources.tables import Warehouse

# An order's lines compress well when colocated. Very large orders are split into buckets of this many consecutive IDs.
_LINE_ID_BUCKET_SIZE = 4096


def _stored_tables(warehouse: Warehouse) -> dict[str, DataFrame | None]:
    tables = map_concurrently(
        warehouse.spark,
        lambda name: warehouse.table(name).read_if_exists(),
        LOADED_TABLES,
    )
    return dict(zip(LOADED_TABLES, tables, strict=True))


def refresh_warehouse_rerun(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Check idempotency by running a full load twice and counting each run's row changes per table.

    The second run should change nothing. Entire rows are compared, so an updated member counts as one removal and
    one addition.
    """
    sources, target = open_load(spark, source, warehouse, reads=ORDER_SYSTEM_SCHEMAS)
    snapshots = [_stored_tables(target)]
    for _ in range(2):
        load_warehouse(spark, sources, target)
        snapshots.append(_stored_tables(target))

    def count_table_changes(name: str) -> DataFrame:
        empty_df = empty_frame(spark, snapshots[-1][name].schema)
        versions = [
            empty_df if snapshot[name] is None else snapshot[name]
            for snapshot in snapshots
        ]
        partition_exprs = [
            col("salesorderid"),
            expr(f"{LINE_ID} DIV {_LINE_ID_BUCKET_SIZE}"),
        ]
        counts = count_changes(
            versions, partition_exprs if LINE_ID in empty_df.columns else ()
        )
        return counts.selectExpr(
            "step AS run_number", f"'{name}' AS table_name", "* EXCEPT (step)"
        )

    return union_all(map(count_table_changes, LOADED_TABLES))


def member_usage(warehouse: Warehouse) -> DataFrame:
    """Return every member of the three dimensions with the number of fact rows that reference it."""
    fact = warehouse.read(FACT_TABLE)

    def count_references(dimension: Dimension) -> DataFrame:
        counts = fact.groupBy(dimension.key).agg(count("*").alias("fact_rows"))
        members = warehouse.read(dimension.table).join(counts, dimension.key, "left")
        return members.selectExpr(
            f"'{dimension.name}' AS dimension",
            f"{dimension.natural_id} AS member_id",
            f"{dimension.key} AS member_key",
            f"{dimension.label} AS member_name",
            "coalesce(fact_rows, 0) AS fact_rows",
        )

    return union_all(map(count_references, DIMENSIONS))
