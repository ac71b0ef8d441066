"""Row numbers, running totals and lag/lead over a total order, without a single-partition window.

Rows are range-partitioned into ranges of roughly equal size. Each range is processed independently, and one summary
row per range carries state across partition boundaries. ``order_by`` must not produce ties.
"""

from __future__ import annotations

import decimal
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from starsmith.functions.columns import ColumnOrName
from starsmith.functions.numbers import default_zero
from starsmith.operators.lookup import join_lookup
from starsmith.runtime.scratch import land, materialize

# Groups with at most this many rows are processed by a single task.
SMALL_GROUP_ROWS = 10_000

_RANGE = "_range"
_CARRIED = "_carried"
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition ``df`` and add the range id. Bounds are sampled, so materialize before reading it twice."""
    return df.repartitionByRange(*order_by).withColumn(_RANGE, spark_partition_id())


def _combine_preceding_ranges(
    ranges: DataFrame, agg_expr: Column, combine: Callable[[list[Any]], Any]
) -> Column:
    """Combine the aggregates of all ranges preceding each row's range, returning null if there are none.

    Only one value per shuffle partition is collected to the driver.
    """

    def combine_non_null(acc: Any, value: Any) -> Any:
        non_null = [x for x in (acc, value) if x is not None]
        return combine(non_null) if non_null else None

    summary_df = ranges.groupBy(_RANGE).agg(agg_expr)
    by_range = dict(summary_df.collect())
    with decimal.localcontext(prec=decimal.MAX_PREC):
        prefix_aggs = [
            None,
            *accumulate(
                (by_range.get(i) for i in range(max(by_range, default=0))),
                combine_non_null,
            ),
        ]
    prefix_array = from_json(
        lit(json.dumps(prefix_aggs, default=str)),
        ArrayType(summary_df.schema[1].dataType),
    )
    return get(prefix_array, _RANGE)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, after: int | Column = 0
) -> DataFrame:
    """Add consecutive row numbers as column ``name``, starting at ``after`` + 1. Requires a single shuffle."""
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    ranges = materialize(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(name, position)
    )
    offset = default_zero(_combine_preceding_ranges(ranges, count("*"), sum))
    return ranges.withColumn(name, col(name) + offset + after + 1).drop(_RANGE)


@dataclass(frozen=True)
class OrderedRows:
    """Window functions over a globally ordered DataFrame."""

    ranges: DataFrame
    window: WindowSpec

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[ColumnOrName]) -> OrderedRows:
        """Range-partition ``df`` by ``order_by``."""
        return cls(
            land(_range_partition(df, order_by)),
            Window.partitionBy(_RANGE).orderBy(*order_by),
        )

    def with_columns(self, **columns: Column) -> DataFrame:
        """Return the DataFrame with additional columns built by the methods below."""
        # Each range is one file and gets one task. The window's hash partitioning would give some tasks several.
        repartitioned_df = self.ranges.repartitionById(
            len(self.ranges.inputFiles()), _RANGE
        )
        return repartitioned_df.withColumns(columns).drop(_RANGE)

    def row_number(self) -> Column:
        """Return the 1-based global row number."""
        offset = _combine_preceding_ranges(self.ranges, count("*"), sum)
        return default_zero(offset) + F.row_number().over(self.window)

    def running_total(self, measure: str) -> Column:
        """Return the cumulative sum through the current row, treating nulls as 0."""
        offset = _combine_preceding_ranges(self.ranges, F.sum(measure), sum)
        local_sum = F.sum(measure).over(
            self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return default_zero(offset) + default_zero(local_sum)

    def grand_total(self, measure: str) -> Column:
        """Return the sum over all rows."""
        return self.ranges.agg(F.sum(measure)).scalar()

    def max_before(self, column: str) -> Column:
        """Return the maximum of ``column`` over all preceding rows."""
        prefix_max = _combine_preceding_ranges(self.ranges, F.max(column), max)
        return greatest(
            prefix_max,
            F.max(column).over(self.window.rowsBetween(Window.unboundedPreceding, -1)),
        )


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions over ordered groups that may be too large for one task. Group keys must not be null."""

    ranges: DataFrame
    group_by: Sequence[str]
    order_by: Sequence[str]
    split: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        split: bool = True,
    ) -> OrderedGroups:
        """Range-partition ``df``. If no group is large, pass ``split=False`` for plain windows and a single shuffle."""
        ranges = (
            land(_range_partition(df, [*group_by, *order_by]))
            if split
            else df.withColumn(_RANGE, lit(0))
        )
        return cls(ranges, group_by, order_by, split)

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.ranges.drop(_RANGE)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter by ``condition``. Subsequent window functions see only the remaining rows."""
        filtered_df = self.ranges.where(condition)
        return replace(self, ranges=land(filtered_df) if self.split else filtered_df)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value`` (lag), or null for a group's first row."""
        last_value = max_by(struct(value.alias("value")), struct(*self.order_by))
        return self._with_neighbour(name, value, last_value, lag)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value`` (lead), or null for a group's last row."""
        first_value = min_by(struct(value.alias("value")), struct(*self.order_by))
        return self._with_neighbour(name, value, first_value, lead)

    def with_latest(self, name: str, value: Column) -> OrderedGroups:
        """Add the group's last non-null ``value`` up to and including the current row (forward fill)."""
        last_non_null = max_by(value, when(value.isNotNull(), struct(*self.order_by)))
        window = self._within_range().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carry_in = last(last_non_null, ignorenulls=True).over(self._earlier_ranges())
        return self._with_carried(
            name,
            carry_in,
            coalesce(last(value, ignorenulls=True).over(window), _CARRIED),
        )

    def with_row_number(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        offset = F.sum(count("*")).over(self._earlier_ranges())
        row_number = default_zero(_CARRIED).cast("bigint") + F.row_number().over(
            self._within_range()
        )
        return self._with_carried(name, offset, row_number)

    def with_running_total(self, name: str, measure: str) -> OrderedGroups:
        """Add the group's cumulative sum through the current row, treating nulls as 0."""
        offset = F.sum(F.sum(measure)).over(self._earlier_ranges())
        local_sum = F.sum(measure).over(
            self._within_range().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
        )
        return self._with_carried(
            name, offset, default_zero(_CARRIED) + default_zero(local_sum)
        )

    def _within_range(self) -> WindowSpec:
        return Window.partitionBy(_RANGE, *self.group_by).orderBy(*self.order_by)

    def _across_ranges(self) -> WindowSpec:
        return Window.partitionBy(*self.group_by).orderBy(_RANGE)

    def _earlier_ranges(self) -> WindowSpec:
        return self._across_ranges().rowsBetween(Window.unboundedPreceding, -1)

    def _with_neighbour(
        self, name: str, value: Column, boundary: Column, shift: Callable[..., Column]
    ) -> OrderedGroups:
        # The struct distinguishes an adjacent row with a null value from a missing row.
        adjacent = coalesce(
            shift(struct(value.alias("value"))).over(self._within_range()), _CARRIED
        )
        return self._with_carried(
            name, shift(boundary).over(self._across_ranges()), adjacent["value"]
        )

    def _with_carried(
        self, name: str, carry_in: Column, result: Column
    ) -> OrderedGroups:
        if self.split:
            join_keys = [_RANGE, *self.group_by]
            # Only groups that span a range boundary carry state, so this has fewer rows than there are ranges.
            carry_in_df = (
                self.ranges.groupBy(*join_keys)
                .agg(carry_in.alias(_CARRIED))
                .dropna(subset=_CARRIED)
            )
            joined_df = self.ranges.join(broadcast(carry_in_df), join_keys, "left")
        else:
            joined_df = self.ranges.withColumn(_CARRIED, lit(None))
        return replace(self, ranges=joined_df.withColumn(name, result).drop(_CARRIED))


def transform_ordered_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[OrderedGroups], OrderedGroups],
    merge_copies: bool = False,
) -> DataFrame:
    """Apply ``transform`` to the ordered groups. Only large groups incur the cost of range partitioning.

    Identical rows cannot be split across ranges. If duplicates do not affect the result of ``transform``, set
    ``merge_copies`` to deduplicate the large groups first and avoid that skew.
    """
    large_keys_df = land(
        df.groupBy(*group_by)
        .count()
        .where(col("count") > SMALL_GROUP_ROWS)
        .select(*group_by)
    )
    if large_keys_df.isEmpty():
        return transform(OrderedGroups.of(df, group_by, order_by, split=False)).rows()
    small_df, large_df = (
        join_lookup(df, large_keys_df, group_by, how) for how in ("anti", "semi")
    )
    small_groups = OrderedGroups.of(small_df, group_by, order_by, split=False)
    large_groups = OrderedGroups.of(
        large_df.distinct() if merge_copies else large_df, group_by, order_by
    )
    return transform(small_groups).rows().unionByName(transform(large_groups).rows())
