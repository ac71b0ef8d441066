"""Tests for jobs that update or build on existing warehouse tables."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import upper

from starsmith.errors import InvalidData
from starsmith.plans import (
    batches,
    calendars,
    dimensions,
    fact_maintenance,
    facts,
    history,
    missing_lines,
    monthly_fact,
)
from starsmith.plans import sql as load_sql
from starsmith.schemas import FACT_SCHEMA
from tests.comparison import assert_matches_sql, collect_rows
from tests.samples import EDGE_CASE_ROWS, write_sources


def test_existing_calendar_rows_are_not_updated(spark, awkward, warehouse):
    existing = calendars.build_calendar(spark, date(2024, 12, 30), date(2024, 12, 30))
    warehouse.table("dimdate").replace(
        existing.withColumn("month_name", upper("month_name"))
    )
    name_expr = (
        "CASE WHEN datekey = 20241230 THEN 'DECEMBER' ELSE month_name END AS month_name"
    )
    for _ in range(2):
        calendar = calendars.dim_date(spark, awkward, warehouse)
        assert_matches_sql(
            calendar,
            f"SELECT * REPLACE ({name_expr}) FROM ({load_sql.ORDER_CALENDAR})",
            awkward,
        )


def test_compact_fact_keeps_duplicates_and_supports_dense_calendar(
    spark, awkward, warehouse
):
    calendars.dim_date_dense(spark, awkward, warehouse)
    fact = facts.fact_sales_compact(spark, awkward, warehouse)
    expected = f"SELECT * EXCLUDE (salesorderid, salesorderdetailid) FROM ({load_sql.FACT_ON_STORED_DIMENSIONS})"
    assert_matches_sql(fact, expected, awkward)
    assert max(collect_rows(fact).values()) == 2


def test_incremental_load_matches_rebuild_and_is_append_only(
    spark, awkward, warehouse, tmp_path
):
    older_source = write_sources(
        tmp_path / "older",
        **{**EDGE_CASE_ROWS, "src_detail": EDGE_CASE_ROWS["src_detail"][1:8]},
    )
    facts.fact_sales(spark, older_source, warehouse)
    folders_before = warehouse.table("factsales").folders()
    for origin_counts in ({"stored": 4, "recovered": 5, "new": 4}, {"stored": 13}):
        fact = fact_maintenance.fact_sales_incremental(spark, awkward, warehouse)
        assert_matches_sql(
            fact.drop("origin"), load_sql.LINES_WITH_UPDATED_KEYS, awkward
        )
        assert dict(fact.groupBy("origin").count().collect()) == origin_counts
    assert set(folders_before) < set(warehouse.table("factsales").folders())


def test_incremental_load_without_new_data_does_not_join_existing_lines(
    spark, awkward, warehouse, as_if_large, plans
):
    fact_maintenance.fact_sales_incremental(spark, awkward, warehouse)
    large_table_paths = [*warehouse.table("factsales").folders(), "src_detail"]
    plans.clear()
    fact_maintenance.fact_sales_incremental(spark, awkward, warehouse)
    scan_plans = " ".join(
        plan for plan in plans if any(path in plan for path in large_table_paths)
    )
    assert "Join" not in scan_plans
    assert set(re.findall(r"Exchange \w+\((\w+)", scan_plans)) == {"order_range"}


def test_incremental_load_recovers_late_members_corrected_lines_and_missing_rows(
    spark, faulty, tmp_path, monkeypatch
):
    monkeypatch.setattr(missing_lines, "id_range_width", lambda *args: 2)
    later_rows = {
        **EDGE_CASE_ROWS,
        "src_header": [*EDGE_CASE_ROWS["src_header"], (99, "2024-01-01", 1, 1)],
    }
    later_rows["src_detail"] = [
        line if line[:2] != (1, 4) else (1, 4, 1, 1, "1", "1")
        for line in EDGE_CASE_ROWS["src_detail"]
    ]
    fact_maintenance.fact_sales_incremental(
        spark, write_sources(tmp_path / "first", **EDGE_CASE_ROWS), faulty
    )
    faulty.table("factsales").replace(
        faulty.read("factsales").where("salesorderid != 8")
    )
    source = write_sources(tmp_path / "later", **later_rows)
    faulty.failures[missing_lines.PENDING_TABLE] = 1
    with pytest.raises(OSError, match="storage lost"):
        fact_maintenance.fact_sales_incremental(spark, source, faulty)
    fact = fact_maintenance.fact_sales_incremental(spark, source, faulty)
    assert_matches_sql(
        fact,
        f"SELECT *, 'stored' AS origin FROM ({load_sql.LINES_WITH_UPDATED_KEYS})",
        source,
    )


def test_corrections_remove_stored_lines_without_a_date(spark, awkward, warehouse):
    monthly_fact.fact_sales_by_month(spark, awkward, warehouse)
    fact_maintenance.fact_sales_inferred_members(spark, awkward, warehouse)
    assert (None, 1, 0, True) in collect_rows(
        monthly_fact.fact_sales_corrections(spark, awkward, warehouse)
    )
    assert warehouse.read("factsales").where("datekey IS NULL").isEmpty()


def test_scd2_ignores_mistyped_year_and_rejects_backdated_effective_date(
    spark, warehouse, tmp_path
):
    orders = [(1, "2205-01-01", 1, 1), (2, "2025-03-01", 1, 1)]
    source = write_sources(tmp_path / "typo", **EDGE_CASE_ROWS | {"src_header": orders})
    versions = collect_rows(history.dim_customer_versioned(spark, source, warehouse))
    assert {row[4] for row in versions} == {None, date(2025, 3, 1)}
    with pytest.raises(InvalidData, match="cannot start on 2025-02-28"):
        history.dim_customer_versioned(
            spark, source, warehouse, effective=date(2025, 2, 28)
        )
    assert collect_rows(warehouse.read(history.VERSIONED_CUSTOMERS_TABLE)) == versions


def test_later_loads_update_added_dimension_columns(
    spark, awkward, warehouse, tmp_path
):
    dimensions.dim_product_add_hierarchy(spark, awkward, warehouse)
    products = [(1, "Rake", "R-1", None, "10.5"), (50, "New rake", "R-50", 10, "1")]
    later_source = write_sources(
        tmp_path / "later", **EDGE_CASE_ROWS | {"src_product": products}
    )
    members = dimensions.dim_product(spark, later_source, warehouse).where(
        "productid IN (1, 50)"
    )
    assert {(row[1], *row[-2:]) for row in members.collect()} == {
        (1, "UNKNOWN", "UNKNOWN"),
        (50, "Rakes", "Garden"),
    }


@pytest.mark.parametrize(
    "load", [batches.replay_customer_batches, batches.dim_customer_quarantine]
)
def test_late_arriving_batch_does_not_overwrite_newer_batch(
    spark, warehouse, tmp_path, load
):
    newer = [(90, 9, "2025-09-01", 1, "New", "Name", "1")]
    delayed = [
        (30, 3, "2025-07-21", 1, "Old", "Name", "1"),
        (31, 3, "2025-07-21", 2, "Only", "Here", "1"),
    ]
    for name, records in [("newer", newer), ("delayed", delayed)]:
        load(spark, write_sources(tmp_path / name, customer_batches=records), warehouse)
    customers = warehouse.read("dimcustomer").select("fullname", "last_batchid")
    assert dict(customers.collect()) == {"New Name": 9, "Only Here": 3}


def test_backfill_rebuilds_only_requested_months(spark, tables, warehouse):
    source = tables("sf0.001")
    period_filter = "datekey // 100 BETWEEN 202411 AND 202502"
    monthly_fact.fact_sales_by_month(spark, source, warehouse)
    folders_before = set(warehouse.table("factsales").folders())
    expected = f"""
        SELECT {", ".join(FACT_SCHEMA.names)} FROM ({load_sql.REFRESHED_STAR}) WHERE {period_filter}
        UNION ALL FROM ({load_sql.FACT_ON_STORED_DIMENSIONS}) WHERE NOT {period_filter}
    """
    for _ in range(2):
        months = monthly_fact.fact_month_backfill(
            spark, source, warehouse, 202411, 202502
        )
        assert_matches_sql(warehouse.read("factsales"), expected, source)
    replaced_months = {
        int(folder[-6:])
        for folder in folders_before - set(warehouse.table("factsales").folders())
    }
    assert (
        replaced_months
        == {row.order_month for row in months.collect() if row.rebuilt}
        == {202411, 202412, 202501, 202502}
    )


def test_corrections_rewrite_months_with_updated_moved_or_deleted_lines(
    spark, awkward, warehouse, tmp_path
):
    monthly_fact.fact_sales_corrections(spark, awkward, warehouse)
    folders_before = set(warehouse.table("factsales").folders())
    lines = [line for line in EDGE_CASE_ROWS["src_detail"] if line[0] not in (7, 8)] + [
        (7, 1, -6, 4, "3", "12")
    ]
    orders = [order for order in EDGE_CASE_ROWS["src_header"] if order[0] != 12] + [
        (12, "2025-11-30 10:00", 1, 1)
    ]
    corrected_source = write_sources(
        tmp_path / "corrected",
        **{**EDGE_CASE_ROWS, "src_detail": lines, "src_header": orders},
    )
    for stale_months in ({202312, 202508, 202511, 202512}, set()):
        months = monthly_fact.fact_sales_corrections(spark, corrected_source, warehouse)
        assert {
            row.order_month for row in months.collect() if row.rebuilt
        } == stale_months
    expected = f"SELECT {', '.join(FACT_SCHEMA.names)} FROM ({load_sql.REFRESHED_STAR})"
    assert_matches_sql(warehouse.read("factsales"), expected, corrected_source)
    unchanged_months = {
        int(folder[-6:])
        for folder in folders_before & set(warehouse.table("factsales").folders())
    }
    assert unchanged_months == {202412, 202505, 202506, 202510}


def test_scd2_preserves_customer_history_and_is_idempotent(
    spark, awkward, warehouse, tmp_path
):
    for _ in range(2):
        versions = history.dim_customer_versioned(spark, awkward, warehouse)
        assert_matches_sql(versions, load_sql.VERSIONED_CUSTOMERS, awkward)
    reverted_rows = {
        "src_customer": [(1, 1, 2)],
        "src_header": [(1, "2026-02-01 09:00", 1, 1)],
    }
    updated = history.dim_customer_versioned(
        spark,
        write_sources(tmp_path / "later", **EDGE_CASE_ROWS | reverted_rows),
        warehouse,
    )
    assert updated.count() == versions.count() + 1
    assert [row[3:] for row in sorted(updated.where("customerid = 1").collect())] == [
        (2, None, date(2025, 12, 30)),
        (1, date(2025, 12, 30), date(2026, 2, 1)),
        (2, date(2026, 2, 1), None),
    ]


@pytest.mark.parametrize(
    "period", [(202503, 202502), (202500, 202502), (202511, 202513)]
)
def test_backfill_rejects_invalid_period(period):
    with pytest.raises(ValueError, match="yyyyMM"):
        monthly_fact.get_month_keys(*period)


def test_upsert_populates_inferred_member_and_preserves_surrogate_key(
    spark, awkward, warehouse
):
    fact_maintenance.fact_sales_inferred_members(spark, awkward, warehouse)
    placeholder = warehouse.read("dimproduct").where("productid = -6").first()
    assert (placeholder.productname, placeholder.inferred) == ("UNKNOWN", True)
    upserted = (
        dimensions.dim_product(spark, awkward, warehouse)
        .where("productid = -6")
        .first()
    )
    assert (upserted.productkey, upserted.productname, upserted.inferred) == (
        placeholder.productkey,
        "Spade",
        False,
    )

    line = (
        fact_maintenance.fact_sales_inferred_members(spark, awkward, warehouse)
        .where("productid = -6")
        .first()
    )
    assert (line.productkey, line.inferred_members) == (placeholder.productkey, 2)


def test_inferred_members_are_appended_to_copy_of_export(spark, awkward, warehouse):
    dimensions.open_load(spark, awkward, warehouse)
    (copied_folder,) = warehouse.table("dimproduct").folders()
    assert warehouse.location in copied_folder
    fact_maintenance.fact_sales_inferred_members(spark, awkward, warehouse)
    assert copied_folder in warehouse.table("dimproduct").folders()


def test_inferred_members_work_with_database_warehouse(spark, awkward, new_database):
    fact = fact_maintenance.fact_sales_inferred_members(spark, awkward, new_database())
    assert_matches_sql(fact, load_sql.FACT_WITH_INFERRED_MEMBERS, awkward)


def test_rejected_batches_are_recorded_with_reasons(spark, awkward, warehouse):
    for _ in range(2):
        dimension = batches.replay_customer_batches(spark, awkward, warehouse)
        assert_matches_sql(dimension, load_sql.REPLAYED_CUSTOMERS, awkward)
    reasons = dict(
        warehouse.read(batches.REJECTED_BATCHES_TABLE)
        .select("batchid", "reason")
        .collect()
    )
    assert reasons == {
        2: "malformed_id, repeated_id",
        3: "repeated_id",
        4: "repeated_id",
        6: "malformed_id",
    }


def test_invalid_records_are_quarantined_unchanged_and_valid_records_applied(
    spark, awkward, warehouse
):
    batches.dim_customer_quarantine(spark, awkward, warehouse)
    quarantine_sql = f"""
        SELECT DISTINCT b.*, outcome AS reason
        FROM customer_batches b JOIN ({load_sql.RECORD_OUTCOMES}) USING (recordid) WHERE outcome LIKE '%_id'
    """
    assert_matches_sql(
        warehouse.read(batches.QUARANTINE_TABLE), quarantine_sql, awkward
    )
    members = {
        row.customerid: tuple(row) for row in warehouse.read("dimcustomer").collect()
    }
    expected = [
        (3, 0, " ", 0, 1),
        (30, 1, "Ada Byron", 4, 5),
        (33, 41, "Good Id", -5, 2),
    ]
    assert [members[customer_id] for customer_id in (0, 1, 41)] == expected
    assert {
        customer_id: key for key, customer_id, *_ in members.values() if key > 30
    } == {39: 31, 40: 32, 41: 33, 42: 34}
    assert 43 not in members


def test_register_customers_is_idempotent(spark, awkward, warehouse):
    batches.register_customers(spark, awkward, warehouse)
    assert_matches_sql(
        batches.register_customers(spark, awkward, warehouse),
        load_sql.CUSTOMER_REGISTER,
        awkward,
    )
