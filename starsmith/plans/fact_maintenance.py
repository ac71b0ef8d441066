"""Handle late-arriving dimensions, either by loading the affected sales later or by creating inferred members."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BooleanType, StructField

from starsmith.functions.dates import date_key
from starsmith.functions.text import UNKNOWN
from starsmith.operators.conform import conform_columns
from starsmith.operators.keys import new_surrogate_keys
from starsmith.operators.lookup import join_lookups
from starsmith.plans.dimensions import INFERRED, open_load
from starsmith.plans.facts import (
    fact_rows,
    build_key_lookups,
    stage_lines_and_load_calendar,
    update_members_and_days,
    with_dimension_attributes,
)
from starsmith.plans.missing_lines import MissingLines
from starsmith.runtime.steps import map_concurrently, run_concurrently
from starsmith.schemas import (
    CUSTOMER,
    DIMENSIONS,
    FACT_SCHEMA,
    FACT_KEYS,
    FACT_TABLE,
    ID,
    LAST_LOAD_DAY,
    LINE_IDS,
    MEASURES,
    ORDER_SYSTEM_SCHEMAS,
    ORDER_TABLES,
    SALES_STAGING,
    Dimension,
)
from starsmith.sources.locations import SourceLocation, WarehouseLocation
from starsmith.sources.tables import Warehouse

NATURAL_IDS = tuple(dimension.natural_id for dimension in DIMENSIONS)
FACT_COLUMNS_WITH_IDS = (*LINE_IDS, *FACT_KEYS, *NATURAL_IDS, *MEASURES)


def fact_sales_incremental(
    spark: SparkSession,
    source: SourceLocation,
    warehouse: WarehouseLocation = None,
    last_load: date = LAST_LOAD_DAY,
) -> DataFrame:
    """Update the dimensions, then append order lines missing from the fact table. Existing rows are not rewritten.

    Lines are matched by ID rather than by date, so the load is idempotent and also picks up backdated orders and sales
    with late-arriving dimension members. Only order ID ranges that changed since the last run are joined. Returns the
    full fact table with natural keys and an ``origin`` column: 'stored' (loaded before this run), 'recovered' (loaded
    in this run but dated before ``last_load``) or 'new'.
    """
    sources, target = open_load(spark, source, warehouse, reads=ORDER_SYSTEM_SCHEMAS)
    fact_table = target.table(FACT_TABLE)
    orders = sources["src_header"]
    existing_df = conform_columns(fact_table.read_or_empty(FACT_SCHEMA), FACT_SCHEMA)
    steps = [
        partial(MissingLines, target, existing_df, sources["src_detail"]),
        partial(update_members_and_days, sources, target, orders),
    ]
    missing_lines, _ = run_concurrently(spark, steps)
    affected_orders = orders.join(
        missing_lines.rows.select("salesorderid").distinct(), "salesorderid", "semi"
    )
    added_df = conform_columns(
        fact_table.append(fact_rows(affected_orders, missing_lines.rows, target)),
        FACT_SCHEMA,
    )
    missing_lines.record(added_df)

    origin = when(col("datekey") < date_key(lit(last_load)), "recovered").otherwise(
        "new"
    )
    fact_df = existing_df.withColumn("origin", lit("stored")).unionByName(
        added_df.withColumn("origin", origin)
    )
    natural_keys = {dimension: [dimension.natural_id] for dimension in DIMENSIONS}
    return with_dimension_attributes(fact_df, target, natural_keys).select(
        *FACT_COLUMNS_WITH_IDS, "origin"
    )


def add_placeholders(
    warehouse: Warehouse, lines: DataFrame, dimension: Dimension
) -> None:
    """Append an inferred member named UNKNOWN for each natural key in ``lines`` that is missing from the dimension."""
    table = warehouse.table(dimension.table)
    natural_key_cols = [dimension.natural_id]
    table.create(dimension.schema, natural_key_cols)
    if INFERRED not in table.schema().names:
        table.add_column(StructField(INFERRED, BooleanType()))
    source_ids = lines.select(*natural_key_cols).dropna().distinct()
    defaults = {dimension.label: lit(UNKNOWN), INFERRED: lit(True)}
    if dimension is CUSTOMER:
        defaults["territoryid"] = lit(0).cast(ID)
    table.append(
        new_surrogate_keys(
            table.read(), source_ids, natural_key_cols, dimension.key
        ).withColumns(defaults)
    )


def fact_sales_inferred_members(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Rebuild the fact table without dropping lines, adding inferred members for a later upsert to populate.

    A null natural key or date yields a null foreign key. Returns the fact table with natural keys and
    ``inferred_members``, the number of inferred members each line references.
    """
    sources, target = open_load(spark, source, warehouse, reads=ORDER_TABLES)
    stage_lines_and_load_calendar(sources, target)
    lines = target.read(SALES_STAGING)
    map_concurrently(spark, partial(add_placeholders, target, lines), DIMENSIONS)
    dated_lines = lines.withColumn("datekey", date_key("orderdate")).drop("orderdate")
    product, customer, territory = build_key_lookups(target, "left")
    # Join product last, because an order's lines compress well as long as they stay co-located.
    lines_with_keys = join_lookups(
        dated_lines, territory, customer, product, packed=True, without=NATURAL_IDS
    )
    fact_df = target.publish(FACT_TABLE, lines_with_keys.select(*FACT_SCHEMA.names))

    flag_cols = {dimension: f"{dimension.name}_{INFERRED}" for dimension in DIMENSIONS}
    attributes = {
        dimension: [dimension.natural_id, f"{INFERRED} AS {flag}"]
        for dimension, flag in flag_cols.items()
    }
    count_expr = " + ".join(f"IF({flag}, 1, 0)" for flag in flag_cols.values())
    return with_dimension_attributes(fact_df, target, attributes).selectExpr(
        *FACT_COLUMNS_WITH_IDS, f"{count_expr} AS inferred_members"
    )
