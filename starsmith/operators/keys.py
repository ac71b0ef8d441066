"""Natural key validation and surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from starsmith.errors import BatchRejected
from starsmith.operators.lookup import find_new_rows
from starsmith.operators.ordered import add_row_numbers

_EXAMPLES_IN_ERROR = 5


def _is_violation(keys: Sequence[str]) -> str:
    return " OR ".join(["row_count > 1", *(f"`{key}` IS NULL" for key in keys)])


def key_violations(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key that is duplicated or contains a null, with its ``row_count`` and any ``extra_aggs``."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), *extra_aggs)
        .where(_is_violation(keys))
    )


def count_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the total ``row_count`` and the number of ``bad_rows`` whose key is duplicated or has a null."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    bad_rows_expr = (
        f"coalesce(sum(row_count) FILTER (WHERE {_is_violation(keys)}), 0) AS bad_rows"
    )
    return key_counts.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count", bad_rows_expr
    )


def require_unique_keys(batch: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise ``BatchRejected`` if any key is null or duplicated, even if the duplicate rows are identical."""
    # Without orderBy, take() scans a few partitions at a time, which is slow when there are no violations.
    examples = key_violations(batch, keys).orderBy(*keys).take(_EXAMPLES_IN_ERROR)
    if examples:
        examples_text = "; ".join(str(example.asDict()) for example in examples)
        raise BatchRejected(
            f"The batch for {table} has null or repeated keys, such as {examples_text}"
        )


def with_next_keys(
    df: DataFrame, stored: DataFrame, natural_keys: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Assign a new ``surrogate_key`` to each row of ``df``, which must be unique on ``natural_keys``.

    Keys are consecutive in natural-key order and continue from the maximum stored key, or start at 1. They don't
    depend on row order or partitioning.
    """
    return add_row_numbers(
        df,
        natural_keys,
        surrogate_key,
        after=stored.selectExpr(f"coalesce(max(`{surrogate_key}`), 0)").scalar(),
    )


def new_surrogate_keys(
    stored: DataFrame,
    incoming: DataFrame,
    natural_keys: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Return the ``incoming`` rows whose natural key is not in ``stored``, with keys assigned by ``with_next_keys``."""
    return with_next_keys(
        find_new_rows(stored, incoming, natural_keys),
        stored,
        natural_keys,
        surrogate_key,
    )
