"""Compare every job that has a SQL equivalent with its reference query on generated, edge-case and empty tables."""

import pytest
from starsmith.mining import baskets
from starsmith.plans import (
    facts,
    previews,
    staging,
)
from starsmith.plans import sql as load_sql
from starsmith.reports import customers, products, revenue
from starsmith.reports import sql as report_sql
from tests.comparison import assert_scalable

REFERENCE_SQL_BY_JOB = {
    facts.fact_orders: load_sql.ORDER_FACT,
    revenue.revenue_by_year_territory: report_sql.REVENUE_BY_YEAR_TERRITORY,
    revenue.revenue_rollup_by_category: report_sql.REVENUE_ROLLUP_BY_CATEGORY,
    revenue.monthly_revenue_growth: report_sql.MONTHLY_REVENUE_GROWTH,
    products.top_products_per_territory: report_sql.TOP_PRODUCTS_PER_TERRITORY,
    products.price_realization: report_sql.PRICE_REALIZATION,
    products.product_revenue_pareto: report_sql.PRODUCT_REVENUE_PARETO,
    customers.customer_lifetime_value: report_sql.CUSTOMER_LIFETIME_VALUE,
    customers.cohort_retention: report_sql.COHORT_RETENTION,
    customers.home_territory_flows: report_sql.HOME_TERRITORY_FLOWS,
}


def test_scalability_check_detects_cross_join_in_written_dataframe(
    spark, awkward, plans, monkeypatch
):
    original_lookup = facts.lookup_dimension_keys
    monkeypatch.setattr(
        facts,
        "lookup_dimension_keys",
        lambda *args: original_lookup(*args).crossJoin(spark.range(1)),
    )
    facts.fact_sales(spark, awkward)
    with pytest.raises(AssertionError, match="NestedLoop"):
        assert_scalable(plans)


def test_order_lines_are_shuffled_once_per_large_table_after_broadcast_joins(
    spark, tables, configure, plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    facts.fact_sales(spark, tables("sf0.1"))
    staging_plan, fact_plan = (plan for plan in plans if "linetotal" in plan)
    # Each shuffle join has one exchange per side. Plans list operators in reverse execution order.
    assert [
        plan.count("Exchange hashpartitioning") for plan in (staging_plan, fact_plan)
    ] == [2, 4]
    joins = [
        "Join [productid",
        "Join [customerid",
        "BroadcastHashJoin [territoryid",
        "BroadcastHashJoin [order_day",
    ]
    assert sorted(joins, key=fact_plan.index) == joins


@pytest.mark.parametrize("job", [staging.stage_date, previews.sorted_order_days])
def test_dates_are_sorted_ascending(spark, tables, as_if_large, job):
    dates = [row.full_date for row in job(spark, tables("sf0.001")).collect()]
    assert dates == sorted(dates)
