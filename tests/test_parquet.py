"""Tests for Parquet source directories and Parquet-specific table behavior."""

from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsmith.errors import InvalidData, MissingColumns, WriteConflict
from starsmith.operators.conform import conform_columns
from starsmith.schemas import ID, PRICE, build_schema
from starsmith.sources.files import Sources
from starsmith.sources.parquet import ParquetTable
from starsmith.sources.tables import Partitioning
from tests.comparison import collect_rows
from tests.samples import create_dataframe

MONTH_PARTITIONING = Partitioning("month", "id DIV 100")


def test_sources_conform_to_declared_schema(spark, tmp_path):
    source_table = pa.table(
        {
            "extra": [0],
            "Name": ["Garden"],
            "ProductCategoryID": pa.array([1], pa.int32()),
        }
    )
    pq.write_table(source_table, tmp_path / "src_category.parquet")
    categories_df = Sources(spark, str(tmp_path))["src_category"]
    assert categories_df.dtypes == [("productcategoryid", "bigint"), ("name", "string")]
    assert collect_rows(categories_df) == Counter([(1, "Garden")])


def test_missing_source_column_raises(spark, tmp_path):
    pq.write_table(
        pa.table({"productcategoryid": [1]}), tmp_path / "src_category.parquet"
    )
    with pytest.raises(MissingColumns, match="name"):
        Sources(spark, str(tmp_path))["src_category"]


def test_conform_columns_renames_reorders_and_casts(spark):
    df = create_dataframe(
        spark, "cost double, spare int, ID int", [(0.5, 0, 1), (None, 0, None)]
    )
    conformed_df = conform_columns(
        df, build_schema(id=ID, price=PRICE), {"cost": "price"}
    )
    assert conformed_df.dtypes == [("id", "bigint"), ("price", "decimal(19,4)")]
    assert collect_rows(conformed_df) == Counter([(1, Decimal("0.5")), (None, None)])


def test_replace_partitions_overwrites_or_clears_only_selected_partitions(
    spark, warehouse
):
    table = warehouse.table("monthly")
    table.replace_partitions(
        create_dataframe(spark, "id int", [(101,), (201,), (301,), (1201,)]),
        MONTH_PARTITIONING,
    )
    original_dirs = set(table.folders())
    table.replace_partitions(
        create_dataframe(spark, "id int", [(220,), (199,)]),
        MONTH_PARTITIONING,
        only=[2, 3],
    )
    assert collect_rows(table.read()) == Counter([(101,), (220,), (1201,)])
    assert {path.rsplit("/")[-1] for path in original_dirs & set(table.folders())} == {
        "month=1",
        "month=12",
    }
    assert set(table.unused_folders()) == original_dirs - set(table.folders())


def test_subsequent_writes_preserve_partitioning(spark, warehouse):
    table = warehouse.table("monthly")
    table.replace_partitions(spark.range(0), MONTH_PARTITIONING)
    table.replace(spark.range(199, 201))
    table.compact()
    assert collect_rows(table.append(spark.range(299, 301))) == Counter(
        [(299,), (300,)]
    )
    table.replace_partitions(spark.range(250, 251), MONTH_PARTITIONING, only=[2])
    assert collect_rows(table.read()) == Counter([(199,), (250,), (300,)])


def test_replace_partitions_rejects_unpartitioned_table(spark, warehouse):
    df = create_dataframe(spark, "id int", [(101,)])
    warehouse.table("flat").replace(df)
    with pytest.raises(InvalidData, match="not stored by month"):
        warehouse.table("flat").replace_partitions(df, MONTH_PARTITIONING, only=[1])


def test_concurrent_commit_aborts_in_progress_write(spark, warehouse):
    class ConcurrentlyModifiedTable(ParquetTable):
        def _write(self, df, partitioning):
            warehouse.table("contested").append(spark.range(1))
            return super()._write(df, partitioning)

    with pytest.raises(WriteConflict):
        ConcurrentlyModifiedTable(spark, f"{warehouse.location}/contested").append(
            spark.range(5, 6)
        )
    assert collect_rows(warehouse.read("contested")) == Counter([(0,)])


def test_write_from_stale_snapshot_is_aborted(spark, warehouse):
    table = warehouse.table("contested")
    table.replace(spark.range(1))
    stale_df = table.read().union(table.read())
    warehouse.table("contested").append(spark.range(5, 6))
    with pytest.raises(WriteConflict):
        table.replace(stale_df)
    assert collect_rows(table.read()) == Counter([(0,), (5,)])


def test_null_partition_can_be_read_and_replaced(spark, warehouse):
    table = warehouse.table("monthly")
    table.replace_partitions(
        create_dataframe(spark, "id int, v int", [(None, 1), (101, 1)]),
        MONTH_PARTITIONING,
    )
    table.replace_partitions(
        create_dataframe(spark, "id int, v int", [(None, 2), (101, 2)]),
        MONTH_PARTITIONING,
        only=[None],
    )
    assert collect_rows(table.read()) == Counter([(None, 2), (101, 1)])
    assert collect_rows(table.read_partitions(MONTH_PARTITIONING, [None])) == Counter(
        [(None, 2)]
    )


@pytest.mark.parametrize("partitioned", [False, True])
def test_upsert_rewrites_only_files_with_changed_rows(
    spark, tmp_path, configure, partitioned
):
    configure({"spark.sql.files.maxRecordsPerFile": "50"})
    table = ParquetTable(spark, str(tmp_path / "a 50% folder"))
    df = spark.range(0, 200, 1, 1).selectExpr("id", "0 v")
    if partitioned:
        table.arrange(df.schema, MONTH_PARTITIONING)
    table.replace(df)
    original_files = set(table.read().inputFiles())

    def upsert_and_get_files(*rows):
        table.upsert(create_dataframe(spark, "id bigint, v int", rows), ["id"], ["v"])
        return set(table.read().inputFiles())

    assert upsert_and_get_files((5, 0), (150, 0)) == original_files
    assert len(list(tmp_path.rglob("part-*.parquet"))) == len(original_files) == 4
    assert upsert_and_get_files((5, 0), (200, 1)) > original_files
    assert (
        len(original_files - upsert_and_get_files((5, 1), (150, 0)))
        == len(table.unused_folders())
        == 1
    )
    assert len(original_files - upsert_and_get_files((5, 2), (60, 1), (201, 1))) == 2
    assert collect_rows(table.read()) == Counter(
        {**dict.fromkeys(range(200), 0), 5: 2, 60: 1, 200: 1, 201: 1}.items()
    )
    if partitioned:
        upsert_and_get_files((150, 1))
        table.replace_partitions(df.limit(0), MONTH_PARTITIONING, only=[0, 1])
        assert table.read().count() == 2
