"""Load the product, customer and territory dimensions as SCD Type 1.

New members are inserted with new surrogate keys, staged values (including nulls) overwrite existing ones, and members
missing from the source are retained. Surrogate keys never change, so published facts remain valid. A null or
duplicate natural key rejects the entire batch. Loads are idempotent.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from starsmith.functions.numbers import clean_id, default_zero
from starsmith.functions.text import concat_skip_nulls, concat_strict
from starsmith.operators.keys import new_surrogate_keys
from starsmith.plans.staging import (
    customer_rows,
    get_person_customers,
    build_product_rows,
    territory_rows,
)
from starsmith.runtime.steps import map_concurrently
from starsmith.schemas import CUSTOMER, DIMENSIONS, ID, PRODUCT, TERRITORY, Dimension
from starsmith.sources.files import Sources
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_sources,
    open_warehouse,
)
from starsmith.sources.tables import Table, Warehouse

# Flag column on dimensions that support inferred (placeholder) members. True until the member's real values arrive.
INFERRED = "inferred"


def _get_dimensions_to_seed(
    sources: Sources, warehouse: Warehouse, dimensions: Sequence[Dimension]
) -> list[Dimension]:
    return [
        dim
        for dim in dimensions
        if dim.export in sources and not warehouse.table(dim.table).exists()
    ]


def open_load(
    spark: SparkSession,
    source: SourceLocation,
    warehouse: WarehouseLocation,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    reads: Collection[str] = (),
) -> tuple[Sources, Warehouse]:
    """Open the sources and warehouse for a load, and validate the source tables listed in ``reads``.

    Any of ``dimensions`` missing from the warehouse is seeded from its export in the source directory, if one exists.
    """
    sources = open_sources(spark, source)
    target = open_warehouse(spark, warehouse)
    dimensions_to_seed = _get_dimensions_to_seed(sources, target, dimensions)
    sources.require(*reads, *(dimension.export for dimension in dimensions_to_seed))

    def seed_dimension(dimension: Dimension) -> None:
        target.adopt(
            dimension.table,
            sources[dimension.export],
            sources.location(dimension.export),
        )

    map_concurrently(spark, seed_dimension, dimensions_to_seed)
    return sources, target


def open_preview(
    spark: SparkSession,
    source: SourceLocation,
    warehouse: WarehouseLocation,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    reads: Collection[str] = (),
) -> tuple[Sources, dict[Dimension, DataFrame]]:
    """Return the sources and the dimension rows the next load would start from. Read-only variant of ``open_load``."""
    sources = open_sources(spark, source)
    target = open_warehouse(spark, warehouse)
    dimensions_to_seed = _get_dimensions_to_seed(sources, target, dimensions)
    sources.require(*reads, *(dimension.export for dimension in dimensions_to_seed))

    def read_dimension(dimension: Dimension) -> DataFrame:
        if dimension in dimensions_to_seed:
            return sources[dimension.export]
        return target.table(dimension.table).read_or_empty(dimension.schema)

    return sources, {dimension: read_dimension(dimension) for dimension in dimensions}


def build_staging_rows(
    sources: Sources, dimension: Dimension, keep_nulls: bool = False
) -> DataFrame:
    """Build the rows for the dimension's staging table."""
    if dimension is PRODUCT:
        return build_product_rows(sources)
    return (customer_rows if dimension is CUSTOMER else territory_rows)(
        sources, keep_nulls
    )


def get_staging_ids(sources: Sources, dimension: Dimension) -> DataFrame:
    """Return the natural keys that ``build_staging_rows`` would produce, reading as few columns as possible."""
    source_df = (
        get_person_customers(sources)
        if dimension is CUSTOMER
        else sources[dimension.source_tables[0]]
    )
    return source_df.select(dimension.natural_id)


def _normalize_id(staged_df: DataFrame, col_name: str) -> Column:
    return (
        default_zero(col_name)
        if staged_df.schema[col_name].dataType == ID
        else clean_id(col_name)
    )


def to_dimension_members(
    staged_df: DataFrame,
    dimension: Dimension,
    keep_nulls: bool = False,
    passthrough_cols: Collection[str] = (),
) -> DataFrame:
    """Project staged rows onto the dimension's natural key and attributes, plus any ``passthrough_cols`` present.

    For customers, ``customerid`` and ``territoryid`` are normalized from integers, floats or strings, and a malformed
    ID fails the job. With ``keep_nulls``, a null first or last name makes the full name null.
    """
    if dimension is CUSTOMER:
        concat_fn = concat_strict if keep_nulls else concat_skip_nulls
        normalized_ids = {
            name: _normalize_id(staged_df, name)
            for name in ("customerid", "territoryid")
        }
        staged_df = staged_df.withColumns(
            {**normalized_ids, "fullname": concat_fn("firstname", "lastname")}
        )
    elif dimension is TERRITORY:
        staged_df = staged_df.withColumnRenamed("countrycode", "countryregioncode")
    extra_cols = [
        name
        for name in staged_df.columns
        if name in passthrough_cols and name not in dimension.schema.names
    ]
    return staged_df.select(dimension.natural_id, *dimension.attributes, *extra_cols)


def read_staged_members(
    warehouse: Warehouse, dimension: Dimension, keep_nulls: bool = False
) -> DataFrame:
    """Read the staging table as dimension members, keeping columns added to the dimension by schema evolution."""
    target_schema = warehouse.table(dimension.table).schema() or dimension.schema
    return to_dimension_members(
        warehouse.read(dimension.staging_table),
        dimension,
        keep_nulls,
        target_schema.names,
    )


def _build_merge_args(table: Table, dimension: Dimension, members: DataFrame) -> tuple:
    if (
        INFERRED in (table.schema() or dimension.schema).names
        and INFERRED not in members.columns
    ):
        members = members.withColumn(INFERRED, lit(False))
    attributes = [name for name in members.columns if name != dimension.natural_id]
    return members, [dimension.natural_id], attributes, dimension.key


def merge_members(
    warehouse: Warehouse, dimension: Dimension, members: DataFrame
) -> None:
    """Upsert members whose natural keys are known to be unique. New columns are added to the table schema."""
    table = warehouse.table(dimension.table)
    table.merge(*_build_merge_args(table, dimension, members))


def upsert_members(
    warehouse: Warehouse, dimension: Dimension, members: DataFrame
) -> None:
    """Upsert members, rejecting the entire batch if any natural key is null or duplicated."""
    table = warehouse.table(dimension.table)
    table.upsert(*_build_merge_args(table, dimension, members))


def stage_dimension(
    sources: Sources,
    warehouse: Warehouse,
    dimension: Dimension,
    keep_nulls: bool = False,
) -> None:
    """Overwrite the dimension's staging table."""
    warehouse.table(dimension.staging_table).replace(
        build_staging_rows(sources, dimension, keep_nulls)
    )


def load_dimension(
    warehouse: Warehouse, dimension: Dimension, keep_nulls: bool = False
) -> None:
    """Upsert the staged rows into the dimension table."""
    upsert_members(
        warehouse, dimension, read_staged_members(warehouse, dimension, keep_nulls)
    )


def update_dimension(
    sources: Sources,
    warehouse: Warehouse,
    dimension: Dimension,
    keep_nulls: bool = False,
) -> None:
    """Stage the dimension, then load it."""
    stage_dimension(sources, warehouse, dimension, keep_nulls)
    load_dimension(warehouse, dimension, keep_nulls)


def _load_and_read_dimension(
    spark: SparkSession,
    source: SourceLocation,
    warehouse: WarehouseLocation,
    dimension: Dimension,
    keep_nulls: bool = False,
) -> DataFrame:
    sources, target = open_load(
        spark, source, warehouse, [dimension], dimension.source_tables
    )
    update_dimension(sources, target, dimension, keep_nulls)
    return target.read(dimension.table)


def dim_product(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Stage the products and upsert their name, number and list price. Returns the published dimension."""
    return _load_and_read_dimension(spark, source, warehouse, PRODUCT)


def dim_customer(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Stage the customers and upsert their full name and home territory. Returns the published dimension.

    A missing first or last name defaults to UNKNOWN and a missing territory to 0. A customer that no longer has a
    matching person record is not staged, and its existing row is retained.
    """
    return _load_and_read_dimension(spark, source, warehouse, CUSTOMER)


def dim_customer_strict(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Stage the customers and upsert them without name defaults. Returns the published dimension.

    A missing first or last name makes the full name null, which overwrites any existing name.
    """
    return _load_and_read_dimension(spark, source, warehouse, CUSTOMER, keep_nulls=True)


def dim_territory(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Stage the territories and upsert their name and country. Returns the published dimension."""
    return _load_and_read_dimension(spark, source, warehouse, TERRITORY)


def dim_product_add_hierarchy(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Upsert the products with their category names, evolving the dimension's schema in the same write.

    Members missing from the source keep their values and get nulls in the two new columns. Subsequent loads keep
    both columns up to date.
    """
    sources, target = open_load(
        spark, source, warehouse, [PRODUCT], PRODUCT.source_tables
    )
    upsert_members(
        target,
        PRODUCT,
        target.publish(PRODUCT.staging_table, build_product_rows(sources)),
    )
    return target.read(PRODUCT.table)


def customer_key_map(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Map each customer to its existing surrogate key, or to the next available key in customer ID order.

    Includes customers without a person record. ``is_new`` flags newly assigned keys. Nothing is written.
    """
    sources, dimension_dfs = open_preview(
        spark, source, warehouse, [CUSTOMER], ["src_customer"]
    )
    existing_keys = dimension_dfs[CUSTOMER].select(CUSTOMER.natural_id, CUSTOMER.key)
    customer_ids = sources["src_customer"].select(CUSTOMER.natural_id)
    new_keys = new_surrogate_keys(
        existing_keys, customer_ids, [CUSTOMER.natural_id], CUSTOMER.key
    )
    return existing_keys.withColumn("is_new", lit(False)).unionByName(
        new_keys.withColumn("is_new", lit(True))
    )
