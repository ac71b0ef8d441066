"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from starsmith.audits.quality import approx_hot_keys
from starsmith.plans import sql as load_sql
from starsmith.plans.sampling import sample_star
from starsmith.reports.estimates import (
    CUSTOMER_SKETCH_TABLE,
    approx_distinct_customers,
    approx_order_value_quantiles,
)
from starsmith.schemas import ORDER_SYSTEM_SCHEMAS
from tests.comparison import run_sql, assert_matches_sql, collect_rows


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def source(request, tables):
    return (
        tables(request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def test_approx_distinct_customers_are_within_five_percent(spark, source, warehouse):
    exact_sql = """
        SELECT territoryid, period, count(*), count(DISTINCT customerid)
        FROM (SELECT *, unnest([strftime(orderdate, '%Y-%m'), strftime(orderdate, '%Y'), 'all']) AS period
              FROM src_header WHERE orderdate IS NOT NULL AND customerid IS NOT NULL AND territoryid IS NOT NULL)
        GROUP BY 1, 2 ORDER BY 1, 2
    """
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in run_sql(source, exact_sql)
    ]
    assert (
        sorted(
            map(tuple, approx_distinct_customers(spark, source, warehouse).collect())
        )
        == expected
    )
    assert (
        warehouse.read(CUSTOMER_SKETCH_TABLE)
        .where("length(customers) > 17000")
        .isEmpty()
    )


def test_approx_quantiles_are_actual_order_values_within_rank_tolerance(spark, source):
    exact_sql = f"""
        SELECT territoryid, year(orderdate), list(value ORDER BY value)
        FROM (SELECT salesorderid, orderdate, territoryid, coalesce(sum(linetotal), 0) AS value
              FROM ({load_sql.STAGED_SALES}) WHERE orderdate IS NOT NULL AND territoryid IS NOT NULL GROUP BY ALL)
        GROUP BY 1, 2 ORDER BY 1, 2
    """
    actual = sorted(approx_order_value_quantiles(spark, source).collect())
    for row, (territory, year, values) in zip(
        actual, run_sql(source, exact_sql), strict=True
    ):
        assert row[:3] == (territory, year, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = len(values) / 200 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_approx_hot_keys_finds_all_hot_keys_and_excludes_infrequent_keys(spark, source):
    line_count = run_sql(source, f"SELECT count(*) FROM ({load_sql.STAGED_SALES})")[0][
        0
    ]
    exact_counts = {
        (dimension, member_id): count
        for dimension in ("product", "customer", "territory")
        for member_id, count in run_sql(
            source,
            f"SELECT {dimension}id, count(*) FROM ({load_sql.STAGED_SALES}) GROUP BY 1",
        )
        if member_id is not None
    }
    hot_keys = {row[:2]: row for row in approx_hot_keys(spark, source).collect()}
    assert hot_keys.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * line_count
    }
    for key, row in hot_keys.items():
        assert exact_counts[key] >= 0.005 * line_count
        assert row[2:] == (
            pytest.approx(exact_counts[key], abs=0.002 * line_count),
            line_count,
        )


def test_sample_is_deterministic_and_keeps_all_sales_for_ten_percent_of_customers(
    spark, source, tmp_path
):
    sample_df = sample_star(spark, source, str(tmp_path / "sample"))
    sampled_ids = [
        row.customerid for row in sample_df.select("customerid").distinct().collect()
    ]
    customer_count = run_sql(
        source, f"SELECT count(DISTINCT customerid) FROM ({load_sql.STAGED_SALES})"
    )[0][0]
    assert (
        abs(len(sampled_ids) - customer_count / 10)
        <= 1.2 * math.sqrt(customer_count) + 1
    )
    assert_matches_sql(
        sample_df,
        f"FROM ({load_sql.STAGED_SALES}) WHERE customerid IN {sampled_ids}::BIGINT[]",
        source,
    )
    assert collect_rows(sample_star(spark, source)) == collect_rows(sample_df)
    for table in ("src_header", "src_detail"):
        assert (
            spark.read.parquet(str(tmp_path / "sample" / f"{table}.parquet")).schema
            == ORDER_SYSTEM_SCHEMAS[table]
        )
