"""Column expressions for splitting text into words and shingles."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    contains,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sequence,
    size,
    split,
    transform,
    when,
)

from starsmith.functions.columns import ColumnOrName, as_column

_OTHER_WHITE_SPACE = "\n\t\r\v\f"


def whole_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def words(text: ColumnOrName, lower: bool = False, one_line: bool = False) -> Column:
    """Split ``text`` into words on ASCII whitespace. With ``one_line``, skip the check for line feeds."""
    # Splitting on a single literal character is several times faster than using a regex character class.
    other_whitespace = (
        _OTHER_WHITE_SPACE.replace("\n", "") if one_line else _OTHER_WHITE_SPACE
    )
    has_other_whitespace = reduce(
        or_, (contains(text, lit(char)) for char in other_whitespace)
    )
    normalised = when(
        has_other_whitespace, regexp_replace(text, f"[{other_whitespace}]", " ")
    ).otherwise(as_column(text))
    return array_remove(split(F.lower(normalised) if lower else normalised, " "), "")


def has_words(text: ColumnOrName) -> Column:
    """Check whether ``text`` contains any ``words``, stopping at the first match."""
    return rlike(text, lit(f"[^ {_OTHER_WHITE_SPACE}]"))


def plain_words(text: ColumnOrName) -> Column:
    """Extract lowercase alphanumeric tokens, ignoring differences in case, punctuation and whitespace."""
    return regexp_extract_all(F.lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def encode_shingles(
    tokens: Column, length: int, encode: Callable[[Column], Column]
) -> Column:
    """Apply ``encode`` to each shingle of ``length`` tokens. Shorter arrays give one shingle, and empty arrays none."""

    def build_shingles(token_array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(token_array) - length + 1, lit(1)))
        return transform(
            F.slice(starts, 1, size(token_array)),
            lambda start: encode(F.slice(token_array, start, length)),
        )

    return let(tokens, build_shingles)
