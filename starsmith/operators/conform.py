"""Conform DataFrames to a target schema by column name, without silently changing values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, lit, regexp_replace, when
from pyspark.sql.types import DataType, NumericType, StringType, StructField, StructType

from starsmith.errors import MissingColumns
from starsmith.functions.columns import fail_on

_DEFAULT_METADATA_KEY = "default_value"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer that it is empty, so joins against it are pruned."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def require_columns(
    available: Iterable[str], required: Iterable[str], table: str
) -> None:
    """Raise ``MissingColumns`` if any required column is missing. Matching is case-insensitive."""
    available_names = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_names]
    if missing:
        raise MissingColumns(f"{table} lacks the columns: {', '.join(missing)}")


def _significant_digits(numeric_string: Column) -> Column:
    return btrim(regexp_replace(numeric_string, "[eE].*|[^0-9]", ""), lit("0"))


def _checked_cast(value: Column, source_type: DataType, target: StructField) -> Column:
    converted = value.try_cast(target.dataType)
    if isinstance(source_type, NumericType):
        is_valid = converted.try_cast(source_type).eqNullSafe(value)
    elif isinstance(source_type, StringType) and isinstance(
        target.dataType, NumericType
    ):
        is_valid = _significant_digits(converted.cast("string")).eqNullSafe(
            _significant_digits(value)
        )
    else:
        is_valid = value.isNull() | converted.isNotNull()
    error_message = f"Value does not fit {target.name} {target.dataType.simpleString()}"
    return when(is_valid, converted).otherwise(fail_on(value, error_message))


def conform_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns that appear in ``schema`` to their target types, leaving other columns unchanged.

    The job fails on malformed strings, and on numbers or numeric strings that would overflow or lose precision.
    """
    target_fields = {field.name.lower(): field for field in schema}
    casts = {}
    for field in df.schema:
        target = target_fields.get(field.name.lower(), field)
        if target.dataType != field.dataType:
            casts[field.name] = _checked_cast(df[field.name], field.dataType, target)
    return df.withColumns(casts) if casts else df


def conform_columns(
    df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename, reorder and cast columns to match ``schema``, dropping extra columns. Fail fast if one is missing."""
    if renames:
        df = df.withColumnsRenamed(dict(renames))
    require_columns(df.columns, schema.names, "The input")
    return conform_types(df.select(*schema.names), schema)


def with_defaults(schema: StructType, **defaults: object) -> StructType:
    """Return a copy of ``schema`` with the given default values stored in the field metadata."""
    require_columns(schema.names, defaults, "The schema")
    return StructType(
        [
            (
                StructField(
                    field.name,
                    field.dataType,
                    metadata={_DEFAULT_METADATA_KEY: str(defaults[field.name])},
                )
                if field.name in defaults
                else field
            )
            for field in schema
        ]
    )


def default_of(field: StructField) -> str | None:
    """Return the default value set by ``with_defaults`` as a string, or None if the field has no default."""
    return field.metadata.get(_DEFAULT_METADATA_KEY)


def _default_value(field: StructField) -> Column:
    default = default_of(field)
    return lit(None).cast(field.dataType) if default is None else lit(default)


def fill_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``, filling each missing column with its default value, or null if it has none."""
    require_columns(schema.names, df.columns, "The target")
    input_names = {name.lower() for name in df.columns}
    defaults = {
        field.name: _default_value(field)
        for field in schema
        if field.name.lower() not in input_names
    }
    return conform_columns(df.withColumns(defaults), schema)
