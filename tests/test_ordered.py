"""Ordered operations match the equivalent single-task window functions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, expr, lag, lead, row_number

from starsmith.operators import ordered
from starsmith.operators.as_of import join_as_of
from starsmith.operators.ordered import (
    OrderedGroups,
    OrderedRows,
    transform_ordered_groups,
    add_row_numbers,
)
from tests.comparison import largest_partition_share, collect_rows
from tests.samples import create_dataframe


@pytest.fixture
def rows(spark, as_if_large):
    """Half of the rows share a group, and amounts are null over whole ranges or need more than 28 digits."""
    return spark.range(3000).selectExpr(
        "id",
        "IF(id % 2 = 0, 500, id DIV 5) AS grp",
        "CAST(IF(id < 900 OR id % 7 = 0, NULL, (id * 7919 % 101 - 50) * 1000000000000000000000000.000001BD)"
        " AS DECIMAL(38, 6)) AS amount",
    )


def test_rows_are_numbered_in_order(rows):
    order_by = [desc("grp"), "id"]
    expected = rows.withColumn("n", row_number().over(Window.orderBy(*order_by)) + 10)
    assert collect_rows(add_row_numbers(rows, order_by, "n", after=10)) == collect_rows(
        expected
    )


def test_running_aggregates_span_partition_boundaries(rows):
    by_id = OrderedRows.of(rows, ["id"])
    actual = by_id.with_columns(
        n=by_id.row_number(),
        so_far=by_id.running_total("amount"),
        record=by_id.max_before("amount"),
    )
    expected = rows.selectExpr(
        "*",
        "id + 1",
        "coalesce(sum(amount) OVER (ORDER BY id), 0)",
        "max(amount) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    assert collect_rows(actual) == collect_rows(expected)
    assert largest_partition_share(actual) < 0.2


@pytest.mark.parametrize("split", [True, False])
def test_lag_and_lead_match_window_functions_for_skewed_group(rows, split):
    amount = col("amount")
    predicate = ~col("id").between(1000, 2700)
    groups = OrderedGroups.of(rows, ["grp"], ["id"], split)
    actual = (
        groups.with_previous("before", amount)
        .where(predicate)
        .with_row_number("n")
        .with_next("after", amount)
    )
    window = Window.partitionBy("grp").orderBy("id")
    expected = rows.withColumn("before", lag(amount).over(window)).where(predicate)
    expected = expected.withColumns(
        {"n": row_number().over(window), "after": lead(amount).over(window)}
    )
    assert collect_rows(actual.rows().select(*expected.columns)) == collect_rows(
        expected
    )
    assert largest_partition_share(groups.rows()) < 0.25


def test_running_total_spans_partitions_of_skewed_group(rows):
    actual = (
        OrderedGroups.of(rows, ["grp"], ["id"])
        .with_running_total("so_far", "amount")
        .rows()
    )
    expected = rows.withColumn(
        "so_far", expr("coalesce(sum(amount) OVER (PARTITION BY grp ORDER BY id), 0)")
    )
    assert collect_rows(actual.select(*expected.columns)) == collect_rows(expected)


@pytest.mark.parametrize("small_group_rows", [0, 100, 10_000])
def test_result_is_independent_of_group_size_threshold(
    rows, monkeypatch, small_group_rows
):
    monkeypatch.setattr(ordered, "SMALL_GROUP_ROWS", small_group_rows)
    actual = transform_ordered_groups(
        rows, ["grp"], ["id"], lambda groups: groups.with_row_number("n")
    )
    expected = rows.withColumn(
        "n", row_number().over(Window.partitionBy("grp").orderBy("id"))
    )
    assert collect_rows(actual.select(*expected.columns)) == collect_rows(expected)


def test_as_of_join_finds_effective_version_across_range_partitions(spark, rows):
    changes = [
        (500, 10, 1, "first"),
        (500, 10, 2, "tie"),
        (500, 2500, 3, None),
        (1, 7, 1, "a"),
        (1, 99, 2, "late"),
    ]
    versions = create_dataframe(
        spark, "grp bigint, since bigint, version int, label string", changes
    )
    events = rows.selectExpr("id", "grp", "id AS moment")

    def append_effective_version(row):
        candidates = [
            change[1:]
            for change in changes
            if change[0] == row.grp and change[1] <= row.moment
        ]
        return (*row, *max(candidates, default=(None, None, None)))

    actual = join_as_of(
        events, versions, ["grp"], ("moment", "id"), ("since", "version")
    )
    assert collect_rows(actual) == Counter(
        map(append_effective_version, events.collect())
    )
