"""Extract the order system's tables from a live database into a source folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starsmith.functions.sketches import checksum
from starsmith.operators.conform import conform_columns, require_columns, union_all
from starsmith.schemas import LINE_ID, ORDER_SYSTEM_SCHEMAS, SOURCE_SCHEMAS
from starsmith.sources.database import work_table
from starsmith.sources.files import Sources
from starsmith.sources.jdbc import Database, scan_query, scan_table, transaction


class DatabaseSources(Sources):
    """Database source tables. Each is extracted once, in parallel, into the new ``folder`` on first access."""

    def __init__(self, spark: SparkSession, database: Database, folder: str) -> None:
        super().__init__(spark, folder)
        self._database = database

    def _open(self, name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[name]
        df = scan_table(
            self.spark, self._database, name, prefer=[LINE_ID, schema.names[0]]
        )
        conform_columns(df, schema).write.parquet(self.location(name))
        return self.spark.read.schema(schema).parquet(self.location(name))


def extract_sources(
    spark: SparkSession, database: Database, target_dir: str
) -> Sources:
    """Extract the eight order system tables into the new folder ``target_dir``.

    Requires only read access, but does not guarantee consistency across tables that change during the extract.
    """
    return DatabaseSources(spark, database, target_dir).require(*ORDER_SYSTEM_SCHEMAS)


@contextmanager
def _shared_snapshot(spark: SparkSession, database: Database) -> Iterator[Database]:
    """Export a snapshot from an open transaction and yield settings that make every reader use it."""
    dialect = database.dialect
    with transaction(spark, database, dialect.snapshot_isolation) as txn:
        init_statement = dialect.join_snapshot.format(
            *txn.first_row(dialect.export_snapshot)
        )
        yield replace(
            database,
            properties={**database.properties, "sessionInitStatement": init_statement},
        )


@contextmanager
def _copied_snapshot(spark: SparkSession, database: Database) -> Iterator[Database]:
    """Copy the sources to staging tables in one isolated transaction and yield settings that point to the copies."""
    for name, schema in ORDER_SYSTEM_SCHEMAS.items():
        source_df = scan_query(
            spark, database, f"SELECT * FROM {database.name_of(name)}"
        )
        require_columns(source_df.columns, schema.names, name)
    with ExitStack() as stack:
        staging_tables = {
            name: stack.enter_context(work_table(spark, database, schema))
            for name, schema in ORDER_SYSTEM_SCHEMAS.items()
        }
        with transaction(spark, database, database.dialect.snapshot_isolation) as txn:
            for name, staging_table in staging_tables.items():
                columns = ", ".join(ORDER_SYSTEM_SCHEMAS[name].names)
                txn.execute(
                    f"INSERT INTO {staging_table} ({columns}) SELECT {columns} FROM {database.name_of(name)}"
                )
        yield replace(database, table_names=staging_tables)


def extract_snapshot(
    spark: SparkSession, database: Database, target_dir: str
) -> Sources:
    """Run ``extract_sources`` against a consistent snapshot, so there are no orphaned order lines.

    On PostgreSQL, the parallel readers share an exported snapshot, which requires only read access. Other databases
    cannot share snapshots, so the tables are first copied in the database, which requires CREATE TABLE permission.
    SQL Server copies them under snapshot isolation, which must be enabled and does not block new orders.
    """
    open_snapshot = (
        _shared_snapshot if database.dialect.export_snapshot else _copied_snapshot
    )
    with open_snapshot(spark, database) as snapshot:
        return extract_sources(spark, snapshot, target_dir)


def describe_extract(sources: Sources) -> DataFrame:
    """Return the row count, maximum id and order-independent checksum of each extracted table."""
    return union_all(
        sources[name].select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.max(schema.names[0]).alias("greatest_id"),
            checksum(*schema.names).alias("checksum"),
        )
        for name, schema in ORDER_SYSTEM_SCHEMAS.items()
    )
