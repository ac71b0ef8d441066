"""Build DDL and DML statements without a connection, so they can be inspected before execution."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from starsmith.operators.conform import default_of
from starsmith.sources.dialects import Dialect
from starsmith.sources.jdbc import Database, identifier


@dataclass(frozen=True)
class StatementBuilder:
    """Builds SQL for the ``target`` table. Rows are loaded from a staging table that stores timestamps as strings."""

    dialect: Dialect
    target: str

    @classmethod
    def on(cls, database: Database, table: str) -> StatementBuilder:
        """Create a builder for a logical table, resolving its physical name."""
        return cls(database.dialect, database.name_of(table))

    def create(self, schema: StructType, keys: Sequence[str] = ()) -> str:
        definitions = [
            self._definition(column, column.name in keys) for column in schema
        ]
        if keys:
            definitions.append(f"PRIMARY KEY ({', '.join(map(identifier, keys))})")
        return f"CREATE TABLE {self.target} ({', '.join(definitions)})"

    def widen(self, column: StructField) -> str:
        return f"ALTER TABLE {self.target} ADD {self._definition(column)}"

    def empty(self, is_referenced: bool = False) -> str:
        """Build a TRUNCATE (transactional in all three databases), or a DELETE if a foreign key prevents it."""
        return f"{'DELETE FROM' if is_referenced else 'TRUNCATE TABLE'} {self.target}"

    def insert(self, staging_table: str, schema: StructType) -> str:
        return f"INSERT INTO {self.target} ({', '.join(schema.names)}) SELECT {self._values(schema)} FROM {staging_table} w"

    def upsert(
        self,
        staging_table: str,
        schema: StructType,
        keys: Sequence[str],
        update_columns: Sequence[str],
    ) -> str:
        """Build an upsert that inserts rows with new ``keys`` and sets any ``update_columns`` on matched rows."""
        if self.dialect.upserts_on_conflict:
            assignments = ", ".join(
                f"{name} = EXCLUDED.{name}" for name in update_columns
            )
            action = f"UPDATE SET {assignments}" if assignments else "NOTHING"
            return f"{self.insert(staging_table, schema)} ON CONFLICT ({', '.join(keys)}) DO {action}"
        condition = " AND ".join(
            f"t.{key} = {self._value(schema[key], compared=True)}" for key in keys
        )
        assignments = ", ".join(
            f"{name} = {self._value(schema[name])}" for name in update_columns
        )
        update = f" WHEN MATCHED THEN UPDATE SET {assignments}" if assignments else ""
        insert = f" WHEN NOT MATCHED THEN INSERT ({', '.join(schema.names)}) VALUES ({self._values(schema)})"
        return f"MERGE INTO {self.target} t USING {staging_table} w ON {condition}{update}{insert}{self.dialect.merge_terminator}"

    def _definition(self, column: StructField, is_key: bool = False) -> str:
        definition = f"{identifier(column.name)} {self.dialect.column_type(column.dataType, is_key)}"
        if (default := default_of(column)) is None:
            return definition
        return f"{definition} DEFAULT {self.dialect.literal(default, column.dataType)}"

    def _value(self, column: StructField, compared: bool = False) -> str:
        """Return the SQL for a staging column, cast for the target. Long text types need a cast to be compared."""
        value = f"w.{column.name}"
        if column.dataType == TimestampNTZType():
            return self.dialect.text_as_timestamp.format(f"NULLIF({value}, '')")
        return (
            f"CAST({value} AS {self.dialect.key_text})"
            if compared and column.dataType == StringType()
            else value
        )

    def _values(self, schema: StructType) -> str:
        return ", ".join(map(self._value, schema))
