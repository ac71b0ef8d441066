"""When dimensions are too large to broadcast, order lines are shuffled as compressed blocks with the same results."""

import re
from datetime import date

import pytest

from starsmith.operators.lookup import Lookup, join_lookups
from starsmith.plans import fact_maintenance, facts
from starsmith.plans import sql as load_sql
from starsmith.plans.calendars import build_calendar
from tests.comparison import assert_matches_sql, get_physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_packed")


def get_packed_columns(plans, required_column="linetotal"):
    """Return the column names of each DataFrame that is packed for a shuffle and contains `required_column`."""
    calls = re.findall(r"MapInArrow pack\((.*?)\)", "".join(plans))
    return [
        set(re.findall(r"(\w+)#", call)) for call in calls if required_column in call
    ]


def get_row_shuffle_join_keys(plans):
    """Return the first join key of each row-level shuffle join in the plans that process order lines."""
    line_plans = "".join(plan for plan in plans if "linetotal" in plan)
    return set(re.findall(r"(?:SortMerge|ShuffledHash)Join \[(\w+)", line_plans))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_packed_lookup_matches_plain_join_with_hot_null_and_duplicate_keys(spark, how):
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 20 END AS key",
        "IF(id % 5 = 0, NULL, CAST(99999999999999999999999999999999.999999 - id AS decimal(38, 6))) AS linetotal",
        "TIMESTAMP_NTZ '2025-03-09 02:30:00.000001' AS moment",
    )
    lookup_df = spark.range(12).selectExpr(
        "nullif(id % 10, 4) AS key", "nullif(repeat('é ', int(id)), 'é ') AS name"
    )
    actual = join_lookups(df, Lookup(lookup_df, "key", how), packed=True)
    expected = df.join(lookup_df, "key", how)
    assert "_salt" in get_packed_columns([get_physical_plan(actual)])[0]
    assert actual.dtypes == expected.dtypes
    assert collect_rows(actual) == collect_rows(expected)


def test_compact_fact_does_not_shuffle_order_ids(spark, tables, warehouse, plans):
    warehouse.table("dimdate").replace(
        build_calendar(spark, date(2023, 1, 1), date(2024, 12, 31))
    )
    result = facts.fact_sales_compact(spark, tables("sf0.001"), warehouse)
    shuffled_columns = set().union(*get_packed_columns(plans[-1:]))
    assert "customerkey" in shuffled_columns and not shuffled_columns & {
        "salesorderid",
        "salesorderdetailid",
    }
    filtered_sql = f"FROM ({load_sql.FACT_ON_STORED_DIMENSIONS}) WHERE datekey BETWEEN 20230101 AND 20241231"
    assert_matches_sql(
        result,
        f"SELECT * EXCLUDE (salesorderid, salesorderdetailid) {filtered_sql}",
        tables("sf0.001"),
    )


def test_incremental_load_avoids_row_level_shuffle_joins(
    spark, tables, warehouse, plans
):
    facts.fact_sales(spark, tables("sf0.001"), warehouse)
    plans.clear()
    result = fact_maintenance.fact_sales_incremental(
        spark, tables("sf0.001"), warehouse
    )
    assert_matches_sql(
        result.drop("origin"), load_sql.LINES_WITH_UPDATED_KEYS, tables("sf0.001")
    )
    assert not get_row_shuffle_join_keys(plans)


def test_inferred_member_load_avoids_row_level_shuffle_joins(spark, tables, plans):
    result = fact_maintenance.fact_sales_inferred_members(spark, tables("sf0.001"))
    assert_matches_sql(result, load_sql.FACT_WITH_INFERRED_MEMBERS, tables("sf0.001"))
    assert not get_row_shuffle_join_keys(plans)
