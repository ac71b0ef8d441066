"""Parallel JDBC reads, and transactions for statements executed in the database.

Timestamps without a time zone are transferred as strings. As JDBC timestamps they would shift by the JVM's time zone
offset, which can change an order's date.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from itertools import accumulate, chain, pairwise
from pathlib import Path
from string import Template
from threading import Lock
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType, TimestampNTZType

from starsmith.errors import MissingColumns
from starsmith.sources.dialects import Dialect, dialect_for

_HISTOGRAM_BUCKETS = 64
# Derby recompiles its catalog queries after tables change, and concurrent recompilations block each other.
_CATALOG_LOCK = Lock()


class _HistogramBucket(NamedTuple):
    """The minimum, maximum and row count for a range of column values."""

    least: int
    greatest: int
    rows: int


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` are JDBC properties such as ``user`` and ``password``.

    ``connections`` limits how many tasks read or write a table concurrently, and ``batch_size`` is the number of rows
    sent or fetched per request. ``table_names`` maps logical table names to physical names in the database.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connect_timeout: int = 30
    connections: int = 8
    batch_size: int = 10_000
    table_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> Database:
        """Load settings from a JSON file, expanding ``${NAME}`` environment variables in ``properties``."""
        settings = json.loads(Path(path).read_text())
        raw_properties = settings.pop("properties", {})
        properties = {
            name: Template(value).substitute(os.environ)
            for name, value in raw_properties.items()
        }
        return cls(**settings, properties=properties)

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect for the JDBC URL."""
        return dialect_for(self.url)

    @property
    def connection_properties(self) -> dict[str, str]:
        """The JDBC properties, including the connection timeout in seconds."""
        return {"loginTimeout": str(self.connect_timeout), **self.properties}

    def name_of(self, table: str) -> str:
        """Resolve a logical table name to its physical name."""
        return identifier(self.table_names.get(table, table))


def identifier(name: str) -> str:
    """Validate that ``name`` is a safe SQL identifier, optionally schema-qualified, and return it."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", name, re.ASCII):
        raise ValueError(f"Not a plain SQL name: {name!r}")
    return name


class Transaction:
    """Executes statements in a single JDBC transaction. Table data is never transferred over this connection."""

    def __init__(self, connection: Any) -> None:
        self._connection = connection

    def execute(self, sql: str, *parameters: object) -> int:
        """Execute a statement and return the number of affected rows."""
        with self._prepared(sql, parameters) as statement:
            return statement.executeLargeUpdate()

    def rows(self, sql: str, *parameters: object) -> list[tuple]:
        """Run a query and fetch all rows. Intended for small results, such as counts."""
        rows = []
        with self._prepared(sql, parameters) as statement, closing(
            statement.executeQuery()
        ) as result:
            column_count = result.getMetaData().getColumnCount()
            while result.next():
                rows.append(
                    tuple(result.getObject(index + 1) for index in range(column_count))
                )
        return rows

    def first_row(self, sql: str, *parameters: object) -> tuple | None:
        """Return the first row of a query, or ``None`` if the result is empty."""
        return next(iter(self.rows(sql, *parameters)), None)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        schema, table = self._catalog_name(name)
        with _CATALOG_LOCK, closing(
            self._connection.getMetaData().getTables(None, schema, table, None)
        ) as result:
            # getTables treats the name as a LIKE pattern, where '_' matches any character.
            while result.next():
                if result.getString("TABLE_NAME").lower() == table.lower():
                    return True
        return False

    def is_referenced(self, name: str) -> bool:
        """Return whether any foreign key references the table."""
        schema, table = self._catalog_name(name)
        with _CATALOG_LOCK, closing(
            self._connection.getMetaData().getExportedKeys(None, schema, table)
        ) as result:
            return result.next()

    def generates(self, table: str, column: str) -> bool:
        """Return whether the column is auto-incremented."""
        query = f"SELECT {identifier(column)} FROM {identifier(table)} WHERE 1 = 0"
        with self._prepared(query, ()) as statement, closing(
            statement.executeQuery()
        ) as result:
            return result.getMetaData().isAutoIncrement(1)

    def _catalog_name(self, name: str) -> tuple[str, str]:
        """Return the schema and table names, normalized to the catalog's identifier case."""
        metadata = self._connection.getMetaData()
        if metadata.storesUpperCaseIdentifiers():
            name = name.upper()
        elif metadata.storesLowerCaseIdentifiers():
            name = name.lower()
        schema, _, table = name.rpartition(".")
        return schema or self._connection.getSchema(), table

    @contextmanager
    def _prepared(self, sql: str, parameters: tuple) -> Iterator[Any]:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for index, parameter in enumerate(parameters, start=1):
                statement.setObject(index, parameter)
            yield statement


def _connect(spark: SparkSession, database: Database) -> Any:
    java = spark._jvm.java
    properties = java.util.Properties()
    properties.update(database.connection_properties)
    if "driver" not in database.properties:
        return java.sql.DriverManager.getConnection(database.url, properties)
    # A JDBC driver added with --jars is visible only to Spark's class loader.
    driver_class = (
        java.lang.Thread.currentThread()
        .getContextClassLoader()
        .loadClass(database.properties["driver"])
    )
    return driver_class.newInstance().connect(database.url, properties)


@contextmanager
def transaction(
    spark: SparkSession, database: Database, isolation: int | None = None
) -> Iterator[Transaction]:
    """Open a transaction that commits on success, rolls back on error, and always closes its connection."""
    with closing(_connect(spark, database)) as connection:
        connection.setAutoCommit(False)
        if isolation is not None:
            connection.setTransactionIsolation(isolation)
        try:
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            # The database rolls back automatically on a broken connection. Don't mask the original error.
            with suppress(Py4JJavaError):
                connection.rollback()
            raise


def _read_jdbc(
    spark: SparkSession,
    database: Database,
    relation: str,
    predicates: list[str] | None = None,
) -> DataFrame:
    options = {
        "fetchsize": str(database.batch_size),
        "preferTimestampNTZ": "true",
        **database.connection_properties,
    }
    return spark.read.jdbc(
        database.url, relation, predicates=predicates, properties=options
    )


def _build_histogram(
    txn: Transaction,
    stats_query: str,
    column: str,
    bucket: _HistogramBucket,
    max_rows: int,
) -> list[_HistogramBucket]:
    """Recursively split ``bucket`` into ascending buckets, each with at most ``max_rows`` rows or a single value."""
    if bucket.rows <= max_rows or bucket.least == bucket.greatest:
        return [bucket]
    width = (bucket.greatest - bucket.least) // _HISTOGRAM_BUCKETS + 1
    query = f"{stats_query} WHERE {column} BETWEEN {bucket.least} AND {bucket.greatest} GROUP BY {column} / {width}"
    sub_buckets = (
        _build_histogram(txn, stats_query, column, _HistogramBucket(*row), max_rows)
        for row in sorted(txn.rows(query))
    )
    return list(chain.from_iterable(sub_buckets))


def _build_partition_predicates(
    spark: SparkSession, database: Database, relation: str, column: str
) -> list[str] | None:
    """Build one predicate per connection, covering every row exactly once. Nulls go to the first partition.

    Boundaries are based on row counts from the database. Equal-width ranges would skew clustered ids into one task.
    """
    stats_query = f"SELECT MIN({column}), MAX({column}), {database.dialect.row_count} FROM {relation}"
    with transaction(spark, database) as txn:
        full_range = _HistogramBucket(*txn.first_row(stats_query))
        if full_range.least is None:
            return None
        max_rows = max(
            full_range.rows // (2 * database.connections), database.batch_size
        )
        buckets = _build_histogram(txn, stats_query, column, full_range, max_rows) or [
            full_range
        ]
    cumulative_counts = list(accumulate(bucket.rows for bucket in buckets))
    target_counts = (
        cumulative_counts[-1] * index // database.connections
        for index in range(1, database.connections)
    )
    bounds = [
        buckets[bisect_left(cumulative_counts, target_count)].greatest
        for target_count in target_counts
    ]
    inner_predicates = [
        f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} <= {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} > {bounds[-1]}",
    ]


def _scan(
    spark: SparkSession,
    database: Database,
    relation: str,
    schema: StructType,
    partition_column: str | None,
) -> DataFrame:
    predicates = None
    if partition_column is not None and database.connections > 1:
        if partition_column.lower() not in map(str.lower, _get_integer_columns(schema)):
            raise MissingColumns(
                f"There is no integer column {partition_column} to split the read by"
            )
        predicates = _build_partition_predicates(
            spark, database, relation, identifier(partition_column)
        )
    timestamp_columns = [
        column.name for column in schema if column.dataType == TimestampNTZType()
    ]
    if timestamp_columns:
        quoted = {name: f'"{name}"' for name in schema.names}
        casts = {
            name: f"{database.dialect.timestamp_as_text.format(quoted[name])} {quoted[name]}"
            for name in timestamp_columns
        }
        relation = f"(SELECT {', '.join({**quoted, **casts}.values())} FROM {relation}) with_text"
    df = _read_jdbc(spark, database, relation, predicates)
    df = df.withColumns(
        {name: df[name].cast(TimestampNTZType()) for name in timestamp_columns}
    )
    return df.toDF(*(name.lower() for name in df.columns))


def _get_integer_columns(schema: StructType) -> list[str]:
    return [
        column.name for column in schema if isinstance(column.dataType, IntegralType)
    ]


def scan_query(
    spark: SparkSession,
    database: Database,
    query: str,
    partition_column: str | None = None,
) -> DataFrame:
    """Push a query down to the database and return its result with lowercase column names.

    If ``partition_column`` is set, each connection reads one range of that integer column. The choice of column does
    not affect the result, but rows with the same value share a partition, so a unique id minimizes skew.
    """
    relation = f"({query}) query_result"
    return _scan(
        spark,
        database,
        relation,
        _read_jdbc(spark, database, relation).schema,
        partition_column,
    )


def scan_table(
    spark: SparkSession, database: Database, table: str, prefer: Sequence[str] = ()
) -> DataFrame:
    """Read a table in parallel, partitioned by the first integer column in ``prefer``, or else in the table."""
    name = database.name_of(table)
    schema = _read_jdbc(spark, database, name).schema
    integer_columns = [column.lower() for column in _get_integer_columns(schema)]
    partition_column = next(
        (column for column in (*prefer, *integer_columns) if column in integer_columns),
        None,
    )
    return _scan(spark, database, name, schema, partition_column)


def send_rows(df: DataFrame, database: Database, table: str) -> None:
    """Batch-insert rows from the executors. Tasks commit independently, so a failure can leave a partial write."""
    df.write.format("jdbc").options(
        **database.connection_properties,
        url=database.url,
        dbtable=database.name_of(table),
        batchsize=database.batch_size,
        numPartitions=database.connections,
    ).mode("append").save()
