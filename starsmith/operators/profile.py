"""Exact data profiling: column statistics, referential integrity, and row changes between table versions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField

from starsmith.operators.conform import union_all
from starsmith.operators.packed import count_rows_by_counter_sums

ROWS_PER_PART = 500_000

# Above this limit, a task has too few rows per partition to benefit from compression.
_MAX_PARTITIONS = 5000


def _profile_column(df: DataFrame, column: StructField) -> DataFrame:
    is_string = isinstance(column.dataType, StringType)
    blank_count = (
        "coalesce(sum(IF(trim(value) = '', copies, 0)), 0)"
        if is_string
        else "bigint(NULL)"
    )
    max_length = "max(char_length(value))" if is_string else "int(NULL)"
    value_counts_df = df.groupBy(col(f"`{column.name}`").alias("value")).agg(
        count("*").alias("copies")
    )
    return value_counts_df.selectExpr(
        f"'{column.name}' AS column_name",
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(IF(value IS NULL, copies, 0)), 0) AS null_count",
        "count(value) AS distinct_count",
        f"{blank_count} AS blank_count",
        f"{max_length} AS max_length",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, null and distinct counts.

    String columns also get a count of blank values (empty or only spaces) and the maximum length in code points.
    Each column is scanned separately so that a task holds only one column's values. Pass a scan of columnar files.
    """
    return union_all(_profile_column(df, column) for column in df.schema)


def _count_id_references(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    # Pre-aggregate to one row per id so that hot keys cannot skew the join.
    counts_df = child_df.toDF("id").groupBy("id").agg(count("*").alias("uses"))
    return counts_df.join(
        parent_df.toDF("id").withColumn("listed", lit(True)), "id", "left"
    )


def count_orphans(
    relationships: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Count total rows, null-key rows, orphan rows and distinct orphan ids for each named relationship (``link``).

    A relationship is a pair of single-column DataFrames: the foreign keys and the unique parent keys they reference.
    """
    counts_df = union_all(
        _count_id_references(*dfs).withColumn("link", lit(name))
        for name, dfs in relationships.items()
    )
    # Add a zero-count row per relationship so that empty child tables still appear in the result.
    defaults_df = counts_df.sparkSession.range(1).select(
        explode(lit(list(relationships))).alias("link"), lit(0).alias("uses")
    )
    is_orphan = "id IS NOT NULL AND listed IS NULL"
    agg_exprs = [
        "sum(uses) AS row_count",
        "sum(IF(id IS NULL, uses, 0)) AS null_rows",
        f"sum(IF({is_orphan}, uses, 0)) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_ids",
    ]
    return (
        counts_df.unionByName(defaults_df, allowMissingColumns=True)
        .groupBy("link")
        .agg(*map(expr, agg_exprs))
    )


def _count_occurrences_by_version(
    versions: Sequence[DataFrame], partition_by: Sequence[Column]
) -> DataFrame:
    """Return per-version occurrence counts, with ``_rows`` as the number of distinct rows each result represents."""
    counters = [f"_copies{i}" for i in range(len(versions))]
    tagged_df = union_all(
        version_df.withColumns(
            {name: lit(name == version_counter).cast("tinyint") for name in counters}
        )
        for version_counter, version_df in zip(counters, versions)
    )
    num_partitions = math.ceil(tagged_df.count() / ROWS_PER_PART) if partition_by else 1
    if 1 < num_partitions <= _MAX_PARTITIONS:
        return count_rows_by_counter_sums(
            tagged_df, counters, pmod(xxhash64(*partition_by), num_partitions)
        )
    counts_df = tagged_df.groupBy(*versions[0].columns).agg(
        *(F.sum(name).alias(name) for name in counters)
    )
    return counts_df.withColumn("_rows", lit(1))


def count_changes(
    versions: Sequence[DataFrame], partition_by: Sequence[Column] = ()
) -> DataFrame:
    """Count the rows before, after, added and removed for each ``step`` between consecutive table versions.

    Entire rows are compared with null-safe equality, and duplicates are counted. All versions share one shuffle.
    ``partition_by`` should give values shared by small groups of similar rows. When it is set, a large table is
    shuffled in compressed blocks, which requires flat, non-floating-point columns.
    """
    step_structs = ", ".join(
        f"""struct(
            {step} AS step,
            coalesce(sum(_rows * _copies{step - 1}), 0) AS rows_before,
            coalesce(sum(_rows * _copies{step}), 0) AS rows_after,
            coalesce(sum(_rows * greatest(_copies{step} - _copies{step - 1}, 0)), 0) AS rows_added,
            coalesce(sum(_rows * greatest(_copies{step - 1} - _copies{step}, 0)), 0) AS rows_removed)"""
        for step in range(1, len(versions))
    )
    return (
        _count_occurrences_by_version(versions, partition_by)
        .selectExpr(f"array({step_structs}) AS steps")
        .select(inline("steps"))
    )
