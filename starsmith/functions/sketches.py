"""Bounded-memory aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    call_function,
    coalesce,
    count,
    isnull,
    lit,
    xxhash64,
)

# With this many counters, a frequent-items sketch has an error below 0.05% of the row count.
_MIN_COUNTERS = 6000
# With this many counters per top-k item, the error is below half of the minimum share.
_COUNTERS_PER_ITEM = 8
_MAX_COUNTERS = 1_000_000


def frequent_values(value: Column, min_share: float) -> Column:
    """Aggregate the non-null values that occur in at least ``min_share`` of the rows into an array of (item, count).

    Counts are estimated with a mergeable sketch whose size is independent of cardinality.
    """
    # Null is ranked too, so reserve an extra slot for it.
    k = math.ceil(1 / min_share) + 1
    num_counters = min(max(_MIN_COUNTERS, _COUNTERS_PER_ITEM * k), _MAX_COUNTERS)
    top_k = call_function("approx_top_k", value, lit(k), lit(num_counters))
    return F.filter(
        top_k,
        lambda entry: entry["item"].isNotNull()
        & (entry["count"] >= count("*") * min_share),
    )


def checksum(*columns: str) -> Column:
    """Compute a 64-bit checksum of ``columns`` that is independent of row order. Rows must be distinct."""
    # xxhash64 skips nulls, so hash each column's null flag too.
    return coalesce(bit_xor(xxhash64(*columns, *map(isnull, columns))), lit(0))
