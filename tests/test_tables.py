"""Contract tests for warehouse tables, run against both the Parquet and database backends."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, raise_error, when

from starsmith.errors import BatchRejected, MissingColumns, TableNotFound
from starsmith.operators.conform import with_defaults
from starsmith.schemas import ID, PRICE, TEXT, build_schema
from starsmith.sources.files import Sources
from starsmith.sources.locations import open_warehouse
from starsmith.sources.tables import CommitMarker, Partitioning
from tests.comparison import collect_rows
from tests.samples import create_dataframe

STORED_ROWS = Counter([(1, "a"), (2, "b")])


@pytest.fixture(params=["folder", "database"])
def target(request, spark, tmp_path, new_database):
    return open_warehouse(
        spark,
        str(tmp_path / "a folder") if request.param == "folder" else new_database(),
    )


@pytest.fixture
def batch(spark):
    return lambda *rows: create_dataframe(spark, "id bigint, name string", rows)


@pytest.fixture
def table(target, batch):
    target.table("members").replace(batch(*STORED_ROWS))
    return target.table("members")


def test_missing_table_raises_unless_using_read_or_empty(target, batch):
    with pytest.raises(TableNotFound):
        target.read("members")
    assert target.table("members").read_or_empty(batch().schema).columns == [
        "id",
        "name",
    ]


@pytest.mark.parametrize(
    "name", ["customer_batches", "src_header", "src_detail", "src_product"]
)
def test_round_trip_preserves_values_and_types(spark, awkward, target, name):
    source_df = Sources(spark, awkward)[name]
    stored_df = target.publish(name, source_df)
    assert stored_df.dtypes == source_df.dtypes
    assert collect_rows(stored_df) == collect_rows(source_df)


def test_replace_supports_self_overwrite_and_empty_input(table):
    snapshot_df = table.read()
    table.replace(table.read().where("id = 2"))
    assert collect_rows(table.read()) == Counter([(2, "b")])
    table.replace(table.read().limit(0))
    assert table.read().isEmpty()
    assert collect_rows(snapshot_df) == STORED_ROWS


def test_failed_write_leaves_table_unchanged_and_writable(spark, table, batch):
    name_expr = when(col("id") == 999, raise_error("broken row")).otherwise("new")
    failing_df = spark.range(0, 1000, numPartitions=4).withColumn("name", name_expr)
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="broken row"):
            write(failing_df)
        assert collect_rows(table.read()) == STORED_ROWS
    table.replace(batch((3, "c")))
    assert collect_rows(table.read()) == Counter([(3, "c")])


def test_upsert_applies_case_whitespace_and_null_changes(table, batch):
    table.upsert(batch((1, "a "), (3, "c"), (4, "d")), ["id"], ["name"])
    table.upsert(batch((3, "C"), (4, None)), ["id"], ["name"])
    table.upsert(batch(), ["id"], ["name"])
    assert collect_rows(table.read()) == Counter(
        [(1, "a "), (2, "b"), (3, "C"), (4, None)]
    )


def test_upsert_with_string_key_creates_table_and_evolves_schema(spark, target):
    table = target.table("codes")
    table.upsert(
        create_dataframe(spark, "code string, n int", [("x", 1), ("y", 2)]),
        ["code"],
        ["n"],
    )
    table.upsert(
        create_dataframe(spark, "code string, flag boolean", [("y", True)]),
        ["code"],
        ["flag"],
    )
    assert collect_rows(table.read()) == Counter([("x", 1, None), ("y", 2, True)])


def test_upsert_assigns_surrogate_keys_and_preserves_column_types(spark, target, batch):
    table = target.table("keyed")
    table.upsert(
        batch((20, "b"), (10, "a")), ["id"], ["name"], surrogate_key="member_key"
    )
    table.upsert(
        create_dataframe(spark, "id double, name string", [(20.0, "B"), (5.0, "c")]),
        ["id"],
        ["name"],
        "member_key",
    )
    assert table.read().dtypes == [
        ("member_key", "bigint"),
        ("id", "bigint"),
        ("name", "string"),
    ]
    assert collect_rows(table.read()) == Counter(
        [(1, 10, "a"), (2, 20, "B"), (3, 5, "c")]
    )


@pytest.mark.parametrize("bad_row", [(None, "x"), (3, "c")])
def test_upsert_rejects_entire_batch_on_null_or_duplicate_key(table, batch, bad_row):
    with pytest.raises(BatchRejected):
        table.upsert(batch((1, "changed"), (3, "c"), bad_row), ["id"], ["name"])
    assert collect_rows(table.read()) == STORED_ROWS


def test_insert_if_absent_never_updates_existing_rows(table, batch):
    for _ in range(2):
        table.insert_if_absent(batch((1, "x"), (3, "d"), (3, "c")), ["id"])
    assert collect_rows(table.read()) == STORED_ROWS + Counter([(3, "c")])


def test_appended_columns_are_matched_by_name(spark, table):
    table.append(
        create_dataframe(spark, "name string, other int, id int", [("c", 0, 3)]),
        ["id", "name"],
    )
    table.append(create_dataframe(spark, "id string", [("4",)]))
    assert collect_rows(table.read()) == STORED_ROWS + Counter([(3, "c"), (4, None)])


def test_defaults_fill_only_omitted_columns_and_persist_after_replace(target, batch):
    table = target.table("items")
    table.create(
        with_defaults(
            build_schema(id=ID, name=TEXT, price=PRICE),
            name="it's none",
            price=Decimal("1.5"),
        )
    )
    table.append(batch((1, None)))
    table.replace(table.read().selectExpr("id", "upper(name) AS name", "price"))
    table.append(batch((2, "ignored")), ["id"])
    assert collect_rows(table.read()) == Counter(
        [(1, None, Decimal("1.5")), (2, "it's none", Decimal("1.5"))]
    )


def test_append_rejects_unknown_columns_and_unsafe_casts(spark, table):
    with pytest.raises(MissingColumns, match="other"):
        table.append(create_dataframe(spark, "id int, other int", [(3, 0)]))
    with pytest.raises(MissingColumns, match="name"):
        table.append(create_dataframe(spark, "id int", [(3,)]), ["id", "name"])
    for data_type, value in [
        ("string", "x"),
        ("string", "2.5"),
        ("double", 2.5),
        ("decimal(30,0)", 10**25),
    ]:
        with pytest.raises(Exception, match="does not fit id"):
            table.append(create_dataframe(spark, f"id {data_type}", [(value,)]))
    assert collect_rows(table.read()) == STORED_ROWS


def test_append_accepts_numeric_strings_only_without_precision_loss(spark, target):
    table = target.table("prices")
    table.create(build_schema(price=PRICE))
    table.append(
        create_dataframe(
            spark,
            "price string",
            [(" 1.234500 ",), ("-12e-4",), ("0.0",), ("100",), (None,)],
        )
    )
    for value in ["1.23456", "0.00001", "1." + "0" * 50 + "1"]:
        with pytest.raises(Exception, match="does not fit price"):
            table.append(create_dataframe(spark, "price string", [(value,)]))
    assert {row.price for row in table.read().collect()} == {
        Decimal("1.2345"),
        Decimal("-0.0012"),
        0,
        100,
        None,
    }


def test_selected_partitions_can_be_read_and_replaced(table, batch):
    parity_partitioning = Partitioning("parity", "CAST(id % 2 AS INT)")
    table.arrange(batch().schema, parity_partitioning)
    table.replace_partitions(
        batch((3, "c"), (4, "ignored")), parity_partitioning, only=[1]
    )
    assert collect_rows(table.read()) == Counter([(2, "b"), (3, "c")])
    assert collect_rows(table.read_partitions(parity_partitioning, [0])) == Counter(
        [(2, "b")]
    )


def test_write_with_commit_marker_is_idempotent(target, table, batch):
    for writer, batch_id, name in [
        ("feed", 0, "c"),
        ("other", 0, "d"),
        ("feed", 0, "again"),
        ("feed", 1, "e"),
    ]:
        target.marked(CommitMarker(writer, batch_id)).table("members").append(
            batch((9, name))
        )
    assert collect_rows(table.read()) == STORED_ROWS + Counter(
        [(9, "c"), (9, "d"), (9, "e")]
    )
    assert [table.last_mark(writer) for writer in ("feed", "other", "nobody")] == [
        1,
        0,
        None,
    ]
