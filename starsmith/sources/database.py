"""Warehouse tables backed by a relational database.

Spark commits each partition independently, so it never writes directly to a target table. Executors load a work table
in parallel, and one transaction then applies the rows to the target with a single set-based statement.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType, VarcharType

from starsmith.errors import WriteConflict
from starsmith.operators.conform import conform_types, require_columns
from starsmith.operators.upsert import scd1_changes
from starsmith.runtime.scratch import land, new_scratch_folder
from starsmith.schemas import ID, LINE_ID, TEXT, build_schema
from starsmith.sources.jdbc import (
    Database,
    Transaction,
    scan_query,
    scan_table,
    send_rows,
    transaction,
)
from starsmith.sources.statements import StatementBuilder
from starsmith.sources.tables import CommitMarker, Table, UpsertSpec, Warehouse

logger = logging.getLogger(__name__)

_COMMIT_MARKERS_TABLE = "load_marks"
_COMMIT_MARKERS_SCHEMA = build_schema(table_name=TEXT, writer=TEXT, last_number=ID)
_MAX_WRITE_ATTEMPTS = 3
_TIMESTAMP_TEXT = VarcharType(40)


@contextmanager
def work_table(
    spark: SparkSession, database: Database, schema: StructType
) -> Iterator[str]:
    """Create an empty work table, yield its unique name and drop it on exit."""
    name = f"work_{uuid4().hex}"
    with transaction(spark, database) as txn:
        txn.execute(StatementBuilder.on(database, name).create(schema))
    try:
        yield name
    finally:
        # A cleanup failure must not mask an earlier error or make a committed write appear to have failed.
        try:
            with transaction(spark, database) as txn:
                txn.execute(f"DROP TABLE {name}")
        except Py4JJavaError:
            logger.warning("Could not drop the work table %s", name, exc_info=True)


@contextmanager
def _populated_work_table(database: Database, rows: DataFrame) -> Iterator[str]:
    """Load ``rows`` into a work table exactly once and yield the table's name.

    Timestamps are stored as strings, with an empty string for null. A task that loses its executor after committing
    is retried and writes duplicates. A row count check detects this, and the load is retried with a new work table.
    """
    spark = rows.sparkSession
    expected_count = rows.count()
    column_types = {column.name: column.dataType for column in rows.schema}
    timestamp_columns = [
        name
        for name, data_type in column_types.items()
        if data_type == TimestampNTZType()
    ]
    encoded_df = rows.withColumns(
        {name: coalesce(rows[name].cast(TEXT), lit("")) for name in timestamp_columns}
    )
    for _ in range(_MAX_WRITE_ATTEMPTS):
        with work_table(
            spark,
            database,
            build_schema(
                **column_types | dict.fromkeys(timestamp_columns, _TIMESTAMP_TEXT)
            ),
        ) as work_name:
            send_rows(encoded_df, database, work_name)
            with transaction(spark, database) as txn:
                (actual_count,) = txn.first_row(
                    f"SELECT {database.dialect.row_count} FROM {work_name}"
                )
            if actual_count == expected_count:
                yield work_name
                return
        logger.warning("%d rows were sent but %d arrived", expected_count, actual_count)
    raise WriteConflict(
        f"Rows arrived twice in each of {_MAX_WRITE_ATTEMPTS} attempts. Is spark.speculation on?"
    )


@dataclass(frozen=True)
class TableCache:
    """Parquet copies in ``folder`` of the ``tables`` overwritten during a run, to avoid re-reading them over JDBC."""

    folder: str
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def write(self, rows: DataFrame) -> DataFrame:
        return land(rows, f"{self.folder}/{uuid4().hex}")


class DatabaseTable(Table):
    """A database table, created if missing. An existing table keeps its column types, defaults and constraints.

    If the surrogate key is an identity column, the database generates the keys for new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        mark: CommitMarker | None = None,
        copies: TableCache | None = None,
    ) -> None:
        super().__init__(spark, name, mark)
        self._database = database
        self._copies = copies
        self._statements = StatementBuilder.on(database, name)
        self._target = database.name_of(name)
        self._marks = database.name_of(_COMMIT_MARKERS_TABLE)

    def exists(self) -> bool:
        with transaction(self.spark, self._database) as txn:
            return txn.has_table(self._target)

    def schema(self) -> StructType | None:
        return (
            scan_query(
                self.spark, self._database, f"SELECT * FROM {self._target}"
            ).schema
            if self.exists()
            else None
        )

    def create(self, schema: StructType, keys: Sequence[str] = ()) -> None:
        with transaction(self.spark, self._database) as txn:
            self._create_if_missing(txn, schema, keys)

    def add_column(self, column: StructField) -> None:
        with transaction(self.spark, self._database) as txn:
            txn.execute(self._statements.widen(column))
        self._forget_copy()

    def last_mark(self, writer: str) -> int | None:
        with transaction(self.spark, self._database) as txn:
            if not txn.has_table(self._marks):
                return None
            query = f"SELECT last_number FROM {self._marks} WHERE table_name = ? AND writer = ?"
            row = txn.first_row(query, self.name, writer)
        return row[0] if row else None

    def read_if_exists(self) -> DataFrame | None:
        """Snapshot the table, if it exists, to shared storage so later stages and task retries do not re-query it."""
        if self._copies and self.name in self._copies.tables:
            return self._copies.tables[self.name]
        if not self.exists():
            return None
        rows = scan_table(self.spark, self._database, self.name, prefer=[LINE_ID])
        column_types = {
            column.name: self._database.dialect.spark_type(column.dataType)
            for column in rows.schema
        }
        return land(rows.to(build_schema(**column_types)))

    def _replace(self, rows: DataFrame) -> None:
        with transaction(self.spark, self._database) as txn:
            clear_sql = self._statements.empty(txn.is_referenced(self._target))
        staged_df = self._copies.write(rows) if self._copies else land(rows)
        self._load(
            staged_df,
            lambda work_name: [
                clear_sql,
                self._statements.insert(work_name, rows.schema),
            ],
        )
        if self._copies:
            self._copies.tables[self.name] = staged_df

    def _insert(self, rows: DataFrame) -> DataFrame:
        target_schema = self.schema()
        if target_schema is not None:
            require_columns(target_schema.names, rows.columns, self.name)
            rows = conform_types(rows, target_schema)
        return self._load(
            land(rows),
            lambda work_name: [self._statements.insert(work_name, rows.schema)],
        )

    def _plan_merge(
        self, stored: DataFrame, batch: DataFrame, spec: UpsertSpec
    ) -> Callable[[], None]:
        return partial(self._merge, stored, batch, spec)

    def _merge(self, stored: DataFrame, batch: DataFrame, spec: UpsertSpec) -> None:
        if spec.surrogate_key and self._generates(spec.surrogate_key):
            spec = spec._replace(surrogate_key=None)
        # Omit all other columns from the statement so that inserted rows get their default values.
        write_columns = {
            name.lower() for name in (*batch.columns, spec.surrogate_key) if name
        }
        stored = stored.select(
            *(name for name in stored.columns if name in write_columns)
        )
        # Detect changes in Spark, which compares values exactly. A database may ignore case or trailing spaces.
        changes_df = scd1_changes(stored, batch, *spec)
        alter_statements = [
            self._statements.widen(column)
            for column in changes_df.schema.fields[len(stored.columns) :]
        ]
        build_upsert = partial(
            self._statements.upsert, keys=spec.keys, update_columns=spec.update_columns
        )
        self._load(
            land(changes_df),
            lambda work_name: [
                *alter_statements,
                build_upsert(work_name, changes_df.schema),
            ],
            spec.keys,
        )

    def _generates(self, column: str) -> bool:
        with transaction(self.spark, self._database) as txn:
            return txn.has_table(self._target) and txn.generates(self._target, column)

    def _create_if_missing(
        self, txn: Transaction, schema: StructType, keys: Sequence[str]
    ) -> None:
        if not txn.has_table(self._target):
            txn.execute(self._statements.create(schema, keys))

    def _load(
        self,
        rows: DataFrame,
        build_statements: Callable[[str], list[str]],
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Load ``rows`` into a work table, run the SQL from ``build_statements`` in one transaction and return ``rows``.

        ``build_statements`` receives the work table's name. ``rows`` must already be materialized with ``land``, so
        that they are computed once at full cluster parallelism, regardless of the number of JDBC connections.
        """
        self._forget_copy()
        with _populated_work_table(self._database, rows) as work_name, transaction(
            self.spark, self._database
        ) as txn:
            self._create_if_missing(txn, rows.schema, keys)
            for statement in build_statements(work_name):
                txn.execute(statement)
            if self.mark:
                self._record_mark(txn)
        return rows

    def _forget_copy(self) -> None:
        if self._copies:
            self._copies.tables.pop(self.name, None)

    def _record_mark(self, txn: Transaction) -> None:
        params = (self.mark.number, self.name, self.mark.writer)
        update_sql = f"UPDATE {self._marks} SET last_number = ? WHERE table_name = ? AND writer = ?"
        if not txn.execute(update_sql, *params):
            txn.execute(
                f"INSERT INTO {self._marks} (last_number, table_name, writer) VALUES (?, ?, ?)",
                *params,
            )


@dataclass(frozen=True)
class DatabaseWarehouse(Warehouse):
    """A warehouse backed by a single relational database."""

    spark: SparkSession
    database: Database
    mark: CommitMarker | None = None
    copies: TableCache | None = None

    def table(self, name: str) -> DatabaseTable:
        return DatabaseTable(self.spark, self.database, name, self.mark, self.copies)

    def keeping_copies(self) -> DatabaseWarehouse:
        return replace(
            self, copies=TableCache(new_scratch_folder(self.spark, "copies"))
        )

    def marked(self, mark: CommitMarker) -> DatabaseWarehouse:
        self.table(_COMMIT_MARKERS_TABLE).create(
            _COMMIT_MARKERS_SCHEMA, keys=["table_name", "writer"]
        )
        return replace(self, mark=mark)
