"""Tests for the SQL text generated for PostgreSQL and SQL Server. No database server is required."""

import duckdb
import pytest
from starsmith.schemas import AMOUNT, ID, TEXT, TIMESTAMP_NTZ, build_schema
from starsmith.sources.dialects import REPEATABLE_READ, SNAPSHOT
from starsmith.sources.jdbc import Database
from starsmith.sources.statements import StatementBuilder

POSTGRESQL = Database("jdbc:postgresql:warehouse", table_names={"items": "stg.items"})
SQL_SERVER = Database(
    "jdbc:sqlserver://orders",
    table_names={"items": "stg.items", "src_header": "sales.orders"},
)
ITEMS_SCHEMA = build_schema(code=TEXT, name=TEXT, amount=AMOUNT, seen=TIMESTAMP_NTZ)


def test_postgresql_statements():
    builder = StatementBuilder.on(POSTGRESQL, "items")
    assert builder.create(ITEMS_SCHEMA, ["code"]) == (
        "CREATE TABLE stg.items (code TEXT, name TEXT, amount DECIMAL(38,6), seen TIMESTAMP, PRIMARY KEY (code))"
    )
    assert builder.empty() == "TRUNCATE TABLE stg.items"
    assert builder.upsert("work", ITEMS_SCHEMA, ["code"], ["name", "amount"]) == (
        "INSERT INTO stg.items (code, name, amount, seen)"
        " SELECT w.code, w.name, w.amount, CAST(NULLIF(w.seen, '') AS TIMESTAMP) FROM work w"
        " ON CONFLICT (code) DO UPDATE SET name = EXCLUDED.name, amount = EXCLUDED.amount"
    )
    assert builder.upsert("work", ITEMS_SCHEMA, ["code"], []).endswith(
        "FROM work w ON CONFLICT (code) DO NOTHING"
    )


def test_sql_server_statements():
    builder = StatementBuilder.on(SQL_SERVER, "items")
    assert builder.create(ITEMS_SCHEMA, ["code"]) == (
        "CREATE TABLE stg.items"
        " (code NVARCHAR(200), name NVARCHAR(MAX), amount DECIMAL(38,6), seen DATETIME2, PRIMARY KEY (code))"
    )
    assert (
        builder.widen(ITEMS_SCHEMA["name"])
        == "ALTER TABLE stg.items ADD name NVARCHAR(MAX)"
    )
    assert builder.upsert("work", ITEMS_SCHEMA, ["code"], ["name"]) == (
        "MERGE INTO stg.items t USING work w ON t.code = CAST(w.code AS NVARCHAR(200))"
        " WHEN MATCHED THEN UPDATE SET name = w.name WHEN NOT MATCHED THEN INSERT (code, name, amount, seen)"
        " VALUES (w.code, w.name, w.amount, CONVERT(DATETIME2, NULLIF(w.seen, ''), 121));"
    )


def test_snapshots_use_non_blocking_isolation_levels():
    assert (
        POSTGRESQL.dialect.snapshot_isolation,
        SQL_SERVER.dialect.snapshot_isolation,
    ) == (REPEATABLE_READ, SNAPSHOT)
    assert POSTGRESQL.dialect.join_snapshot.format("3-1B-1").endswith(
        "SET TRANSACTION SNAPSHOT '3-1B-1'"
    )


def test_postgresql_upsert_runs_on_duckdb():
    builder = StatementBuilder.on(POSTGRESQL, "members")
    schema = build_schema(id=ID, name=TEXT)
    with duckdb.connect() as connection:
        connection.execute(builder.create(schema, ["id"]))
        connection.execute("INSERT INTO members VALUES (1, 'a'), (2, 'b')")
        connection.execute(
            "CREATE TABLE batch AS FROM (VALUES (2, NULL), (3, 'c')) given(id, name)"
        )
        connection.execute(builder.upsert("batch", schema, ["id"], ["name"]))
        assert connection.sql("FROM members ORDER BY id").fetchall() == [
            (1, "a"),
            (2, None),
            (3, "c"),
        ]
