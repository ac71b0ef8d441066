"""Compare two star schemas with independent surrogate keys, such as a legacy warehouse and its replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    greatest,
    lit,
    when,
    xxhash64,
)

from starsmith.functions.numbers import total
from starsmith.functions.sketches import frequent_values
from starsmith.operators.conform import union_all
from starsmith.operators.lookup import SAMPLE_FRACTION
from starsmith.plans.dimensions import open_load
from starsmith.plans.facts import with_dimension_attributes
from starsmith.plans.refresh import LoadOptions, load_warehouse
from starsmith.runtime.sizes import get_shuffle_partitions
from starsmith.schemas import (
    DIMENSIONS,
    EXPORT_SCHEMAS,
    FACT_EXPORT,
    FACT_TABLE,
    LINE_IDS,
    MEASURES,
)
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_warehouse,
)
from starsmith.sources.tables import Warehouse

_COMPARED_COLUMNS = sorted(
    ["datekey", *MEASURES, *(dimension.natural_id for dimension in DIMENSIONS)]
)
_SALES_PER_TASK = 1_000_000


def _tagged_sales(warehouse: Warehouse, side: str) -> DataFrame:
    natural_keys = {dimension: [dimension.natural_id] for dimension in DIMENSIONS}
    sales = with_dimension_attributes(
        warehouse.read(FACT_TABLE), warehouse, natural_keys
    )
    return sales.select(*LINE_IDS, *_COMPARED_COLUMNS, lit(side).alias("side"))


def _side_value(side: str, name: str) -> Column:
    return when(col("side") == side, col(name))


def _split_sales(old: Warehouse, new: Warehouse) -> list[DataFrame]:
    """Union the sales of both warehouses and split them into DataFrames with disjoint order line keys.

    A line usually appears once per warehouse, so map-side aggregation would only use memory and widen the rows.
    It is reserved for hot keys (heavily duplicated lines), which are detected by sampling.
    """
    sales = _tagged_sales(old, "old").unionByName(_tagged_sales(new, "new"))
    line_hash = xxhash64(*LINE_IDS)
    line_ids = union_all(
        warehouse.read(FACT_TABLE).select(*LINE_IDS) for warehouse in (old, new)
    )
    num_partitions = max(
        get_shuffle_partitions(new.spark), line_ids.count() // _SALES_PER_TASK
    )
    (hot_keys,) = (
        line_ids.sample(SAMPLE_FRACTION, seed=0)
        .agg(frequent_values(line_hash, 0.5 / num_partitions))
        .first()
    )
    if not hot_keys:
        return [sales.repartition(num_partitions, *LINE_IDS)]
    is_hot = line_hash.isin([key for key, _ in hot_keys])
    return [
        sales.where(~is_hot).repartition(num_partitions, *LINE_IDS),
        sales.where(is_hot),
    ]


def _aggregate_by_line(sales: DataFrame) -> DataFrame:
    diff_exprs = [
        when(
            ~F.max(_side_value("old", name)).eqNullSafe(
                F.max(_side_value("new", name))
            ),
            name,
        )
        for name in _COMPARED_COLUMNS
    ]
    return sales.groupBy(*LINE_IDS).agg(
        *(
            count_if(col("side") == side).alias(f"{side}_rows")
            for side in ("old", "new")
        ),
        concat_ws(",", *diff_exprs).alias("differing"),
        (
            total(_side_value("new", "linetotal"))
            - total(_side_value("old", "linetotal"))
        ).alias("amount_change"),
    )


def compare_stars(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return one row per order line that differs between two warehouses, without modifying either.

    ``difference`` is the first match among 'only_old', 'only_new', 'repeated' and 'changed'. For 'changed' rows,
    ``changed_columns`` lists the differing columns. Comparisons are null-safe, and dimension members are compared by
    natural key, which is null for an orphaned surrogate key. The facts are aggregated rather than joined, so duplicate
    lines cannot cause join fan-out.
    """
    comparison = union_all(map(_aggregate_by_line, _split_sales(old, new)))
    difference = (
        when(col("new_rows") == 0, "only_old")
        .when(col("old_rows") == 0, "only_new")
        .when(greatest("old_rows", "new_rows") > 1, "repeated")
        .when(col("differing") != "", "changed")
    )
    changed_columns = when(col("difference") == "changed", col("differing")).alias(
        "changed_columns"
    )
    mismatches = comparison.withColumn("difference", difference).dropna(
        subset="difference"
    )
    return mismatches.select(
        *LINE_IDS,
        "old_rows",
        "new_rows",
        "difference",
        changed_columns,
        "amount_change",
    )


def compare_warehouses(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Load a new warehouse from the order system and return the sales that differ from the exported warehouse.

    The old warehouse's exported fact and dimension tables are read in place from the source directory.
    """
    sources, old = open_load(spark, source, None, reads=[*EXPORT_SCHEMAS, FACT_EXPORT])
    old.adopt(FACT_TABLE, sources[FACT_EXPORT], sources.location(FACT_EXPORT))
    new = open_warehouse(spark, warehouse)
    load_warehouse(spark, sources, new, LoadOptions(use_exports=False))
    return compare_stars(old, new)
