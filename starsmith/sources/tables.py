"""Storage-independent interfaces for warehouses and their tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when
from pyspark.sql.types import LongType, StructField, StructType

from starsmith.errors import TableNotFound
from starsmith.operators.conform import conform_types, empty_frame, require_columns
from starsmith.operators.keys import require_unique_keys
from starsmith.operators.upsert import get_rows_to_insert
from starsmith.runtime.steps import run_concurrently


class CommitMarker(NamedTuple):
    """A writer id and the sequence number of its current unit of work, such as a load run or a micro-batch."""

    writer: str
    number: int


class UpsertSpec(NamedTuple):
    """The merge keys, columns to update and optional surrogate key column for an upsert."""

    keys: Sequence[str]
    update_columns: Sequence[str]
    surrogate_key: str | None


class Partitioning(NamedTuple):
    """A partition spec with one ``<name>=<value>`` partition per value of the integer SQL ``expression``."""

    name: str
    expression: str

    def among(self, values: Collection[int | None]) -> Column:
        """Return a null-safe predicate matching rows in the given partitions."""
        value = expr(self.expression)
        return when(value.isNull(), None in values).otherwise(
            value.isin(list(set(values) - {None}))
        )


class Table(ABC):
    """A warehouse table. Writes are atomic and may read from the table they modify.

    A table opened with a commit marker (``mark``) commits it together with the data, and skips writes whose marker is
    already committed. This makes retries after a crash idempotent.
    """

    def __init__(
        self, spark: SparkSession, name: str, mark: CommitMarker | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self.mark = mark

    @abstractmethod
    def schema(self) -> StructType | None:
        """Return the schema without reading any rows, or ``None`` if the table does not exist."""

    @abstractmethod
    def create(self, schema: StructType, keys: Sequence[str] = ()) -> None:
        """Create an empty table if it does not exist. Database tables use ``keys`` as the primary key.

        The schema may include column defaults from ``with_defaults``. Tables are otherwise created on first write.
        """

    @abstractmethod
    def add_column(self, column: StructField) -> None:
        """Add a column without rewriting the table. It is null for existing rows."""

    @abstractmethod
    def last_mark(self, writer: str) -> int | None:
        """Return the sequence number of the writer's last commit."""

    @abstractmethod
    def read_if_exists(self) -> DataFrame | None:
        """Read a snapshot that is unaffected by later writes, or return ``None`` if the table does not exist."""

    @abstractmethod
    def _replace(self, df: DataFrame) -> None: ...

    @abstractmethod
    def _insert(self, df: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _plan_merge(
        self, target_df: DataFrame, batch_df: DataFrame, spec: UpsertSpec
    ) -> Callable[[], object]:
        """Plan a merge without writing, and return a callable that applies it."""

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self.schema() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Raises ``TableNotFound`` if the table does not exist."""
        df = self.read_if_exists()
        if df is None:
            raise TableNotFound(f"The warehouse has no table {self.name}")
        return df

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame with ``schema`` if the table does not exist."""
        df = self.read_if_exists()
        return empty_frame(self.spark, schema) if df is None else df

    def layout(self) -> Partitioning | None:
        """Return the partition spec, or ``None`` if the table is unpartitioned."""
        return None

    def arrange(self, schema: StructType, partitioning: Partitioning) -> None:
        """Create the table if needed, and apply ``partitioning`` if the storage backend supports it."""
        self.create(schema)

    def read_partitions(
        self, partitioning: Partitioning, only: Collection[int | None]
    ) -> DataFrame:
        """Read the partitions listed in ``only``."""
        return self.read().where(partitioning.among(only))

    def replace_partitions(
        self,
        df: DataFrame,
        partitioning: Partitioning,
        only: Collection[int | None] | None = None,
    ) -> None:
        """Overwrite the table, or just the partitions in ``only``, even if ``df`` has no rows for them."""
        if only is not None:
            df = (
                self.read()
                .where(~partitioning.among(only))
                .unionByName(df.where(partitioning.among(only)))
            )
        self.replace(df)

    def holds_mark(self) -> bool:
        """Return whether the write for this table's commit marker is already committed."""
        last_committed = self.last_mark(self.mark.writer) if self.mark else None
        return last_committed is not None and last_committed >= self.mark.number

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, even if ``df`` is empty."""
        if not self.holds_mark():
            self._replace(df)

    def append(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Append the given ``columns`` of ``df`` (all by default) and return the inserted rows.

        Omitted columns get their defaults. A requested column missing from the input or the table fails before
        writing, and a value that does not fit its column type fails the write.
        """
        if columns:
            require_columns(df.columns, columns, "The input")
            df = df.select(*columns)
        return df.limit(0) if self.holds_mark() else self._insert(df)

    def upsert(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        update_columns: Sequence[str],
        surrogate_key: str | None = None,
    ) -> None:
        """Insert new keys and overwrite ``update_columns`` on matched rows, even with null. Other rows are unchanged.

        If ``surrogate_key`` is set, new rows get the next available values in that column. A null or duplicate key
        rejects the whole batch before anything is written.
        """
        plan_merge = partial(
            self._planned_merge,
            batch_df,
            UpsertSpec(keys, update_columns, surrogate_key),
        )
        _, apply = run_concurrently(
            self.spark,
            [partial(require_unique_keys, batch_df, keys, self.name), plan_merge],
        )
        apply()

    def merge(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        update_columns: Sequence[str],
        surrogate_key: str | None = None,
    ) -> None:
        """Upsert without key validation. The batch's keys must already be unique and non-null."""
        self._planned_merge(batch_df, UpsertSpec(keys, update_columns, surrogate_key))()

    def _planned_merge(
        self, batch_df: DataFrame, spec: UpsertSpec
    ) -> Callable[[], object]:
        if self.holds_mark():
            return lambda: None
        generated_fields = (
            [StructField(spec.surrogate_key, LongType())] if spec.surrogate_key else []
        )
        target_df = self.read_or_empty(
            StructType([*generated_fields, *batch_df.schema])
        )
        return self._plan_merge(
            target_df, conform_types(batch_df, target_df.schema), spec
        )

    def insert_if_absent(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] | None = None,
        columns: Sequence[str] | None = None,
    ) -> None:
        """Append the first row for each new key. Existing rows are neither updated nor rewritten."""
        self.append(
            get_rows_to_insert(self.read_or_empty(df.schema), df, keys, order_by),
            columns,
        )


class Warehouse(ABC):
    """A collection of named tables. Only one job at a time may write to a given table."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""

    @abstractmethod
    def marked(self, mark: CommitMarker) -> Warehouse:
        """Return a view of this warehouse that opens tables with the given commit marker."""

    def keeping_copies(self) -> Warehouse:
        """Return a view of this warehouse that caches a single run's writes to avoid reading them back."""
        return self

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored result."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def adopt(self, name: str, df: DataFrame, location: str) -> None:
        """Initialize a table with a copy of ``df``, which must exactly match the Parquet files at ``location``."""
        self.table(name).replace(df)
