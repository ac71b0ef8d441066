"""Standard sales measures: line count, units and revenue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import count

from starsmith.functions.numbers import total


def line_totals() -> list[Column]:
    """Return the line count, units and revenue aggregates over order lines."""
    return [
        count("*").alias("line_count"),
        total("orderqty").alias("units"),
        total("linetotal").alias("revenue"),
    ]


def sum_measures(*measures: str) -> list[Column]:
    """Sum pre-aggregated measures, preserving their column names."""
    return [total(measure).alias(measure) for measure in measures]
