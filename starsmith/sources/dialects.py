"""SQL dialect definitions for the supported databases."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql.types import DataType, DecimalType, NumericType, VarcharType

# JDBC transaction isolation level constants.
REPEATABLE_READ = 4
SERIALIZABLE = 8
# SQL Server-specific level that uses row versioning instead of blocking writers.
SNAPSHOT = 4096

_SPARK_MAX_PRECISION = 38
_COMMON_TYPES = {
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific column types and SQL syntax.

    ``snapshot_isolation`` is the weakest isolation level that provides a consistent snapshot. Where supported, a
    transaction exports its snapshot with ``export_snapshot`` and other connections import it with ``join_snapshot``.
    """

    text: str
    key_text: str
    timestamp: str = "TIMESTAMP"
    timestamp_as_text: str = "CAST({} AS VARCHAR(40))"
    text_as_timestamp: str = "CAST({} AS TIMESTAMP)"
    boolean: str = "BOOLEAN"
    row_count: str = "COUNT(*)"
    max_precision: int = _SPARK_MAX_PRECISION
    merge_terminator: str = ""
    date_part: str = "{}({})"
    upserts_on_conflict: bool = False
    snapshot_isolation: int = SERIALIZABLE
    export_snapshot: str | None = None
    join_snapshot: str | None = None

    def column_type(self, data_type: DataType, is_key: bool = False) -> str:
        """Map a Spark type to a database type. Decimals keep their scale, so a value that overflows raises an error."""
        if isinstance(data_type, DecimalType):
            return f"DECIMAL({min(data_type.precision, self.max_precision)},{data_type.scale})"
        if isinstance(data_type, VarcharType):
            return f"VARCHAR({data_type.length})"
        string_type = self.key_text if is_key else self.text
        type_mapping = {
            **_COMMON_TYPES,
            "string": string_type,
            "timestamp_ntz": self.timestamp,
            "boolean": self.boolean,
        }
        if data_type.simpleString() not in type_mapping:
            raise TypeError(
                f"Cannot store {data_type.simpleString()} in a database column"
            )
        return type_mapping[data_type.simpleString()]

    def literal(self, value: str, data_type: DataType) -> str:
        """Format the string ``value`` as a safely escaped SQL literal."""
        return (
            str(Decimal(value))
            if isinstance(data_type, NumericType)
            else "'" + value.replace("'", "''") + "'"
        )

    def spark_type(self, inferred_type: DataType) -> DataType:
        """Return the Spark type to read a column as, widening the database's maximum decimal precision to Spark's."""
        if (
            isinstance(inferred_type, DecimalType)
            and inferred_type.precision == self.max_precision
        ):
            return DecimalType(_SPARK_MAX_PRECISION, inferred_type.scale)
        return inferred_type


# Derby's casts between string and timestamp use the JVM time zone, which shifts times that fall in a DST gap.
_DERBY_TIMESTAMP_AS_TEXT = (
    "SUBSTR(CHAR(10000 + YEAR({0})), 2, 4) || '-' || TRIM(CHAR(MONTH({0}))) || '-' || TRIM(CHAR(DAY({0})))"
    " || ' ' || TRIM(CHAR(HOUR({0}))) || ':' || TRIM(CHAR(MINUTE({0}))) || SUBSTR(CAST({0} AS VARCHAR(40)), 17)"
)

_DIALECTS = {
    "postgresql": Dialect(
        text="TEXT",
        key_text="TEXT",
        date_part="CAST(EXTRACT({} FROM {}) AS INTEGER)",
        upserts_on_conflict=True,
        snapshot_isolation=REPEATABLE_READ,
        export_snapshot="SELECT pg_export_snapshot()",
        join_snapshot="SET TRANSACTION ISOLATION LEVEL REPEATABLE READ; SET TRANSACTION SNAPSHOT '{}'",
    ),
    "sqlserver": Dialect(
        text="NVARCHAR(MAX)",
        key_text="NVARCHAR(200)",
        timestamp="DATETIME2",
        timestamp_as_text="CONVERT(VARCHAR(40), {}, 121)",
        text_as_timestamp="CONVERT(DATETIME2, {}, 121)",
        boolean="BIT",
        row_count="COUNT_BIG(*)",
        merge_terminator=";",
        snapshot_isolation=SNAPSHOT,
    ),
    "derby": Dialect(
        text="CLOB",
        key_text="VARCHAR(200)",
        timestamp_as_text=_DERBY_TIMESTAMP_AS_TEXT,
        text_as_timestamp="TIMESTAMP({})",
        max_precision=31,
    ),
}


def dialect_for(url: str) -> Dialect:
    """Return the dialect for a JDBC URL."""
    for name, dialect in _DIALECTS.items():
        if url.startswith(f"jdbc:{name}:"):
            return dialect
    raise ValueError(
        f"The JDBC URL must be of one of these kinds: {', '.join(_DIALECTS)}"
    )
