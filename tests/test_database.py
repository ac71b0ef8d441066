"""Tests for database-specific behavior, run on embedded Derby. The credentials in this file are dummy values."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

import pytest

from starsmith.errors import MissingColumns, WriteConflict
from starsmith.plans import sql as load_sql
from starsmith.plans.dimensions import dim_territory
from starsmith.plans.staging import stage_date, stage_territory
from starsmith.runtime.steps import map_concurrently
from starsmith.schemas import ORDER_SYSTEM_SCHEMAS
from starsmith.sources import database as database_tables
from starsmith.sources import snapshot
from starsmith.sources.database import DatabaseTable
from starsmith.sources.files import Sources
from starsmith.sources.jdbc import (
    Database,
    Transaction,
    scan_query,
    scan_table,
    send_rows,
    transaction,
)
from tests.comparison import assert_matches_sql, largest_partition_share, collect_rows
from tests.samples import create_dataframe

INT_KEY_TERRITORY_MEMBERS = f"SELECT * REPLACE (territoryid::INT AS territoryid) FROM ({load_sql.TERRITORY_MEMBERS})"


def execute(spark, database, *statements):
    with transaction(spark, database) as session:
        for statement in statements:
            session.execute(statement)


def count_leaked_resources(spark, database):
    """Return the number of work tables and the number of other open connections."""
    with transaction(spark, database) as session:
        work_tables = session.first_row(
            "SELECT COUNT(*) FROM sys.systables WHERE tablename LIKE 'WORK%'"
        )
        connections = session.first_row(
            "SELECT COUNT(*) - 1 FROM syscs_diag.transaction_table WHERE type LIKE 'User%'"
        )
    return work_tables + connections


@pytest.fixture
def database(new_database):
    return new_database()


@pytest.fixture
def order_system(spark, awkward, new_database):
    database = new_database()
    sources = Sources(spark, awkward)
    map_concurrently(
        spark,
        lambda name: DatabaseTable(spark, database, name).replace(sources[name]),
        ORDER_SYSTEM_SCHEMAS,
    )
    return database


def test_query_results_are_independent_of_partitioning(spark, awkward, order_system):
    for partition_column, connections in [
        (None, 4),
        ("customerid", 3),
        ("territoryid", 5),
    ]:
        database = replace(order_system, connections=connections)
        df = scan_query(
            spark, database, load_sql.STAGED_CUSTOMERS_NULLABLE, partition_column
        )
        assert df.rdd.getNumPartitions() == (connections if partition_column else 1)
        assert_matches_sql(df, load_sql.STAGED_CUSTOMERS_NULLABLE, awkward)
    assert scan_query(
        spark, order_system, "SELECT * FROM src_customer WHERE 1 = 0", "customerid"
    ).isEmpty()


def test_skewed_ids_are_read_into_balanced_partitions(spark, database):
    ids_df = spark.range(-500, 1500).union(
        create_dataframe(
            spark, "id bigint", [(-(2**63),), (2**40,), (2**63 - 1,), (None,)]
        )
    )
    DatabaseTable(spark, database, "numbers").replace(ids_df)
    result_df = scan_table(
        spark, replace(database, connections=4, batch_size=100), "numbers"
    )
    assert collect_rows(result_df) == collect_rows(ids_df)
    assert largest_partition_share(result_df) < 0.3


def test_timestamp_ntz_is_independent_of_jvm_time_zone(spark, database):
    # A DST gap, a DST overlap when interpreted as UTC, and an end-of-day timestamp.
    timestamps = [
        "2024-03-10 02:30:00.5",
        "2023-11-05 05:30:00.5",
        "2024-12-30 23:59:59.997",
        None,
    ]
    df = create_dataframe(
        spark, "id int, moment timestamp_ntz", list(enumerate(timestamps))
    )
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone("America/New_York"))
    try:
        table = DatabaseTable(spark, database, "moments")
        table.replace(df.where("id < 2"))
        table.upsert(df, ["id"], ["moment"])
        assert collect_rows(table.read()) == collect_rows(df)
        # Derby formats timestamps in the JVM time zone, so check the stored values in UTC, which has no DST gaps.
        time_zone_class.setDefault(time_zone_class.getTimeZone("UTC"))
        stored_df = scan_query(
            spark,
            database,
            "SELECT id, CAST(moment AS VARCHAR(40)) AS moment FROM moments",
        )
        assert collect_rows(stored_df) == Counter(enumerate(timestamps))
    finally:
        time_zone_class.setDefault(original_zone)


def test_failed_reload_rolls_back_and_preserves_table_definition(spark, database):
    execute(
        spark,
        database,
        "CREATE TABLE items (id INT PRIMARY KEY, name VARCHAR(9), kind CHAR(1) DEFAULT 'k')",
    )
    table = DatabaseTable(spark, database, "items")
    table.replace(create_dataframe(spark, "id bigint, name string", [(1, None)]))
    for invalid_row in [(None, "b"), (2, "again"), (3, "far too long")]:
        with pytest.raises(Exception, match="SQL"):
            table.replace(
                create_dataframe(
                    spark, "id bigint, name string", [(2, "a"), invalid_row]
                )
            )
    assert collect_rows(table.read()) == Counter([(1, None, "k")])
    assert count_leaked_resources(spark, database) == (0, 0)


def test_dimension_load_preserves_identity_key_and_extra_columns(
    spark, awkward, database
):
    execute(
        spark,
        database,
        """CREATE TABLE dimsalesterritory (
               territorykey INT GENERATED ALWAYS AS IDENTITY (START WITH 100, INCREMENT BY 10), territoryid INT UNIQUE,
               territoryname VARCHAR(50), countryregioncode VARCHAR(10), origin VARCHAR(10) NOT NULL DEFAULT 'load')""",
        "INSERT INTO dimsalesterritory (territoryid, origin) VALUES (1, 'by hand')",
    )
    territories_df = dim_territory(spark, awkward, database)
    assert_matches_sql(
        territories_df.drop("territorykey", "origin"),
        INT_KEY_TERRITORY_MEMBERS,
        awkward,
    )
    origins = dict(territories_df.select("territorykey", "origin").collect())
    assert origins == {100: "by hand", 110: "load", 120: "load", 130: "load"}


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    duplicate_counts = iter([1, 0])

    def append_with_duplicates(df, target, table):
        send_rows(df.union(df.limit(next(duplicate_counts))), target, table)

    monkeypatch.setattr(database_tables, "send_rows", append_with_duplicates)
    table = DatabaseTable(spark, replace(database, batch_size=2), "numbers")
    table.create(spark.range(5).schema, keys=["id"])
    table.append(spark.range(5))
    assert collect_rows(table.read()) == collect_rows(spark.range(5))

    duplicate_counts = iter([1, 1, 1])
    with pytest.raises(WriteConflict, match="twice"):
        table.replace(spark.range(2))
    assert collect_rows(table.read()) == collect_rows(spark.range(5))
    assert count_leaked_resources(spark, database) == (0, 0)


def test_job_extracts_only_required_tables(spark, awkward, database):
    DatabaseTable(spark, database, "src_territory").replace(
        Sources(spark, awkward)["src_territory"]
    )
    assert_matches_sql(
        stage_territory(spark, database), load_sql.STAGED_TERRITORIES, awkward
    )


def test_table_names_can_be_overridden(spark, database):
    mapped_database = replace(database, table_names={"sales_raw": "stg.sales"})
    assert not DatabaseTable(spark, mapped_database, "sales_raw").exists()
    for _ in range(2):
        DatabaseTable(spark, mapped_database, "sales_raw").append(spark.range(1))
    assert scan_table(spark, database, "stg.sales").count() == 2
    with pytest.raises(ValueError, match="Not a plain SQL name"):
        DatabaseTable(spark, database, "two words")


def test_config_reads_secrets_from_environment_and_hides_them_in_repr(
    tmp_path, monkeypatch
):
    monkeypatch.setenv("ORDERS_PASSWORD", "made-up")
    path = tmp_path / "orders.json"
    path.write_text(
        json.dumps(
            {
                "url": "jdbc:postgresql:orders",
                "properties": {"password": "${ORDERS_PASSWORD}"},
            }
        )
    )
    database = Database.from_file(str(path))
    assert database.connection_properties == {
        "loginTimeout": "30",
        "password": "made-up",
    }
    assert "made-up" not in repr(database)


def test_jdbc_driver_class_is_configurable(spark, database):
    database_with_driver = replace(
        database, properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    )
    table = DatabaseTable(spark, database_with_driver, "numbers")
    table.replace(spark.range(3))
    assert table.read().count() == 3


def test_reload_truncates_unless_table_is_referenced_by_foreign_key(
    spark, database, monkeypatch
):
    execute(spark, database, "CREATE TABLE parent (id INT PRIMARY KEY)")
    execute(spark, database, "CREATE TABLE child (id INT REFERENCES parent)")
    statements = []
    original_execute = Transaction.execute
    monkeypatch.setattr(
        Transaction,
        "execute",
        lambda session, sql: statements.append(sql) or original_execute(session, sql),
    )
    for name in ("parent", "child"):
        DatabaseTable(spark, database, name).replace(spark.range(2))
    assert {"DELETE FROM parent", "TRUNCATE TABLE child"} < set(statements)


def test_readers_share_exported_snapshot(
    spark, awkward, order_system, tmp_path, monkeypatch
):
    # Derby cannot export snapshots, so stub the export and join statements to record the snapshot each reader uses.
    execute(spark, order_system, "CREATE TABLE joined (name VARCHAR(9))")
    snapshot_sql = {
        "export_snapshot": "VALUES 'moment'",
        "join_snapshot": "INSERT INTO joined VALUES ('{}')",
    }
    monkeypatch.setattr(
        Database, "dialect", replace(order_system.dialect, **snapshot_sql)
    )
    extract = snapshot.extract_snapshot(spark, order_system, str(tmp_path / "extract"))
    assert collect_rows(snapshot.describe_extract(extract)) == collect_rows(
        snapshot.describe_extract(Sources(spark, awkward))
    )
    num_readers = len(ORDER_SYSTEM_SCHEMAS) * order_system.connections
    assert collect_rows(scan_table(spark, order_system, "joined")) == {
        ("moment",): num_readers
    }


def test_snapshot_excludes_concurrently_inserted_order(
    spark, awkward, order_system, tmp_path, monkeypatch
):
    order_inserts = [
        "INSERT INTO src_header (salesorderid) VALUES (500)",
        "INSERT INTO src_detail (salesorderid, salesorderdetailid) VALUES (500, 1)",
    ]
    original_execute = Transaction.execute

    with ThreadPoolExecutor(1) as pool:

        def execute_with_concurrent_insert(session, sql, *parameters):
            if sql.endswith("FROM src_detail"):
                wait(
                    [pool.submit(execute, spark, order_system, *order_inserts)],
                    timeout=1,
                )
            return original_execute(session, sql, *parameters)

        monkeypatch.setattr(Transaction, "execute", execute_with_concurrent_insert)
        extract = snapshot.extract_snapshot(
            spark, order_system, str(tmp_path / "extract")
        )

    assert (
        scan_table(spark, order_system, "src_detail")
        .where("salesorderid = 500")
        .count()
        == 1
    )
    assert collect_rows(snapshot.describe_extract(extract)) == collect_rows(
        snapshot.describe_extract(Sources(spark, awkward))
    )
    assert count_leaked_resources(spark, order_system) == (0, 0)


@pytest.mark.parametrize(
    "extract", [snapshot.extract_sources, snapshot.extract_snapshot]
)
def test_extract_fails_on_missing_column(spark, order_system, tmp_path, extract):
    execute(spark, order_system, "ALTER TABLE src_detail DROP COLUMN linetotal")
    with pytest.raises(MissingColumns, match="linetotal"):
        extract(spark, order_system, str(tmp_path / "extract"))
