"""Defaults, concatenation and normalisation of names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    trim,
)

from starsmith.functions.columns import ColumnOrName

UNKNOWN = "UNKNOWN"


def default_text(text: ColumnOrName) -> Column:
    """Replace null with ``UNKNOWN``. Empty strings are preserved."""
    return coalesce(text, lit(UNKNOWN))


def concat_skip_nulls(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Concatenate two columns with a space, treating nulls as empty strings. The space is always included."""
    return concat_ws("", first, lit(" "), last)


def concat_strict(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Concatenate two columns with a space, returning null if either is null."""
    return concat(first, lit(" "), last)


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase, trim and collapse repeated spaces. No accent folding or Unicode normalisation is applied."""
    return lower(trim(regexp_replace(name, " {2,}", " ")))
