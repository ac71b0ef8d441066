"""Validate the star schema's key constraints, which file storage, unlike a database, does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsmith.operators.conform import union_all
from starsmith.operators.keys import count_key_violations
from starsmith.operators.profile import count_orphans
from starsmith.plans.refresh import load_warehouse
from starsmith.schemas import CALENDAR_TABLE, DIMENSIONS, FACT_TABLE, LINE_IDS
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_warehouse,
)
from starsmith.sources.tables import Warehouse

# Maps each dimension table to (surrogate key referenced by the fact table, natural key).
_KEYS = {
    **{
        dimension.table: (dimension.key, dimension.natural_id)
        for dimension in DIMENSIONS
    },
    CALENDAR_TABLE: ("datekey", "full_date"),
}


def _check_unique(table: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    labels = [
        f"'{table}' AS table_name",
        f"'{', '.join(columns)}' AS column_names",
        "'unique' AS rule",
    ]
    return count_key_violations(df, columns).selectExpr(*labels, "*")


def check_integrity(warehouse: Warehouse) -> DataFrame:
    """Return one row per constraint, with the table's ``row_count`` and the number of violations in ``bad_rows``.

    The 'unique' rule requires surrogate keys, natural keys and the fact table's line IDs to be unique and non-null.
    The 'listed' rule checks referential integrity: each non-null foreign key in the fact table must match a member.
    """
    fact = warehouse.read(FACT_TABLE)
    dims = {table: warehouse.read(table) for table in _KEYS}
    checks = [
        _check_unique(table, dims[table], [column])
        for table, columns in _KEYS.items()
        for column in columns
    ]
    if set(LINE_IDS) <= set(fact.columns):
        checks.append(_check_unique(FACT_TABLE, fact, LINE_IDS))
    foreign_keys = {
        key: (fact.select(key), dims[table].select(key).distinct())
        for table, (key, _) in _KEYS.items()
    }
    labels = [
        f"'{FACT_TABLE}' AS table_name",
        "link AS column_names",
        "'listed' AS rule",
    ]
    return union_all(
        [
            *checks,
            count_orphans(foreign_keys).selectExpr(
                *labels, "row_count", "orphan_rows AS bad_rows"
            ),
        ]
    )


def refresh_warehouse_checked(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Run a full load, then count the rows in the published tables that violate each key constraint."""
    target = open_warehouse(spark, warehouse)
    load_warehouse(spark, source, target)
    return check_integrity(target)
