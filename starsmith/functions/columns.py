"""Helpers shared by the column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, raise_error

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def fail_on(value: ColumnOrName, message: str) -> Column:
    """Return an expression that fails the job with ``message`` and the offending value."""
    return raise_error(
        concat(lit(f"{message}: '"), as_column(value).cast("string"), lit("'"))
    )
