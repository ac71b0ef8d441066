"""Tests for the command-line interface."""

import json

import pytest

from starsmith.cli import JOBS, build_parser, main
from starsmith.plans import sql as load_sql
from starsmith.reports import sql as report_sql
from starsmith.sources.locations import open_warehouse
from tests.comparison import assert_matches_sql
from tests.samples import EDGE_CASE_ROWS, write_table


def test_every_job_has_help(capsys):
    for command in [[], *([job.__name__.replace("_", "-")] for job in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([*command, "--help"])
    assert "--first-month" in capsys.readouterr().out


def test_report_with_option_runs_on_loaded_warehouse(spark, awkward, tmp_path):
    warehouse_path = str(tmp_path / "warehouse")
    output_path = str(tmp_path / "best")
    main(["initial-warehouse-load", "--source", awkward, "--warehouse", warehouse_path])
    main(
        [
            "top-products-per-territory",
            "--source",
            warehouse_path,
            "--from-warehouse",
            "--top",
            "1",
            "--output",
            output_path,
        ]
    )
    expected_sql = (
        f"FROM ({report_sql.TOP_PRODUCTS_PER_TERRITORY}) WHERE revenue_rank = 1"
    )
    assert_matches_sql(spark.read.parquet(output_path), expected_sql, awkward)


def test_missing_source_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no source table .*src_territory"):
        main(["stage-territory", "--source", str(tmp_path)])


def test_check_fails_on_constraint_violation(awkward, warehouse, caplog):
    main(["fact-sales", "--source", awkward, "--warehouse", warehouse.location])
    main(["check", "--warehouse", warehouse.location])
    warehouse.table("dimdate").replace(warehouse.read("dimdate").limit(0))
    with pytest.raises(SystemExit, match="1"):
        main(["check", "--warehouse", warehouse.location])
    assert "factsales (datekey)" in caplog.text


def test_accepts_custom_calendar_and_date_column(spark, awkward, warehouse, tmp_path):
    calendar_path = str(tmp_path / "calendar")
    spark.sql("SELECT 1 AS datekey, DATE '2024-12-30' AS day").write.parquet(
        calendar_path
    )
    location_args = ["--source", awkward, "--warehouse", warehouse.location]
    main(
        [
            "fact-sales-compact",
            *location_args,
            "--calendar",
            calendar_path,
            "--date-column",
            "day",
        ]
    )
    assert {row.datekey for row in warehouse.read("factsales").collect()} == {1}


def test_existing_date_dimension_supports_custom_date_column(spark, awkward, warehouse):
    warehouse.table("dimdate").replace(
        spark.sql("SELECT 1 AS datekey, DATE '2024-12-30' AS fulldate")
    )
    main(
        [
            "refresh",
            "--compact",
            "--source",
            awkward,
            "--warehouse",
            warehouse.location,
            "--date-column",
            "fulldate",
        ]
    )
    assert {row.datekey for row in warehouse.read("factsales").collect()} == {1}


def test_logs_when_default_cutoff_date_is_used(spark, awkward, caplog):
    main(["territory-restatement", "--source", awkward, "--last-load", "2025-07-01"])
    assert "--last-load" not in caplog.text
    main(["territory-restatement", "--source", awkward])
    assert (
        "Without --last-load, past and new orders are split at 2025-07-01"
        in caplog.text
    )


def test_compare_reports_differences_between_published_warehouses(
    spark, awkward, tmp_path
):
    old_path, new_path, output_path = (
        str(tmp_path / name) for name in ("old", "new", "differences")
    )
    main(["refresh", "--source", awkward, "--warehouse", old_path])
    main(["initial-warehouse-load", "--source", awkward, "--warehouse", new_path])
    main(["compare", "--old", old_path, "--new", new_path, "--output", output_path])
    diff_df = spark.read.parquet(output_path).select("salesorderid", "difference")
    assert sorted(diff_df.collect()) == [(2, "only_old"), (6, "only_old")]


def test_compaction_preserves_rows_and_leaves_appended_folders_unused(
    spark, warehouse, capsys
):
    table = warehouse.table("numbers")
    for _ in range(3):
        table.append(spark.range(2))
    appended_folders = table.folders()
    table_args = ["--warehouse", warehouse.location, "--table", "numbers"]
    main(["compact", *table_args])
    main(["folders", *table_args, "--unused"])
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(appended_folders)
    assert (len(table.folders()), table.read().count()) == (1, 6)


def test_direct_and_compact_loads_reuse_date_dimension_from_full_load(
    awkward, warehouse
):
    location_args = ["--source", awkward, "--warehouse", warehouse.location]
    with pytest.raises(SystemExit, match="calendar"):
        main(["refresh-direct", *location_args])
    main(["refresh", *location_args, "--retries", "0"])
    sales_count = warehouse.read("factsales").count()
    main(["refresh-direct", *location_args])
    assert (
        warehouse.read("factsales").count(),
        len(warehouse.read("factsales").columns),
    ) == (sales_count, 9)
    main(["refresh", *location_args, "--compact"])
    assert (
        warehouse.read("factsales").count(),
        len(warehouse.read("factsales").columns),
    ) == (sales_count, 7)


def test_warehouse_option_accepts_database_config_file(
    spark, awkward, new_database, tmp_path
):
    database = new_database()
    config_path = tmp_path / "warehouse.json"
    config_path.write_text(json.dumps({"url": database.url, "connections": 2}))
    main(["dim-territory", "--source", awkward, "--warehouse", str(config_path)])
    assert_matches_sql(
        open_warehouse(spark, database).read("dimsalesterritory"),
        load_sql.UPDATED_TERRITORIES,
        awkward,
    )


def test_stream_processes_available_input_and_stops(awkward, warehouse, tmp_path):
    for table in ("src_header", "src_detail"):
        write_table(tmp_path / table / "0.parquet", table, EDGE_CASE_ROWS[table])
    feed_args = [
        "--feed",
        str(tmp_path / "src_detail"),
        "--orders",
        str(tmp_path / "src_header"),
    ]
    checkpoint_args = ["--progress-dir", str(tmp_path / "progress")]
    main(
        [
            "stream-stage-sales",
            *feed_args,
            *checkpoint_args,
            "--warehouse",
            warehouse.location,
        ]
    )
    assert_matches_sql(warehouse.read("sales_raw"), load_sql.STAGED_SALES, awkward)
