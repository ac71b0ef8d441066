"""Small source tables for tests. All names and amounts are synthetic, and some are intentionally malformed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsmith.schemas import SOURCE_SCHEMAS


def _to_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table. Decimals and timestamps may be passed as strings."""

    def parse_value(value: object, data_type: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(value)
        return (
            datetime.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_timestamp(data_type)
            else value
        )

    arrow_schema = to_arrow_schema(schema)
    columns = [
        [parse_value(row[i], field.type) for row in rows]
        for i, field in enumerate(arrow_schema)
    ]
    return pa.table(columns, schema=arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, spark_schema), spark_schema)


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SOURCE_SCHEMAS[table]), path)


def write_sources(source_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write all source tables as Parquet and return the directory path. Omitted tables are written empty."""
    for table in SOURCE_SCHEMAS:
        write_table(
            source_dir / f"{table}.parquet", table, rows_by_table.get(table, [])
        )
    return str(source_dir)


BIG_ID = 2**62
LONG_NAME = "Ab" * 1600

EDGE_CASE_ROWS = {
    "src_category": [(1, "Garden"), (2, None), (3, "Unused")],
    "src_subcategory": [
        (10, "Rakes", 1),
        (11, None, 1),
        (12, "Rakes", 1),
        (13, "", 2),
        (14, "Lost", 9),
        (15, "X", None),
    ],
    "src_product": [
        (1, "Rake", "R-1", 10, "10.5000"),
        (2, None, None, None, None),
        (3, " rake ", "R-1", 11, "0"),
        (4, "Höhe\t'x'\n", "", 99, "0.5000"),
        (5, "Twin rake", "R-5", 12, "999999999999999.9999"),
        (-6, "Spade", "S-6", 14, "3"),
        (BIG_ID, LONG_NAME, "L", 13, "1"),
    ],
    "prior_dimproduct": [
        (40, 1, "RAKE", "R-1", "10.5000"),
        (7, 2, "Old name", "O-2", "2"),
        (12, 3, " rake ", "R-1", "0"),
        (13, 4, "Höhe\t'x'\n ", None, "0.2500"),
        (9, 8, "Withdrawn", None, None),
    ],
    "src_person": [
        (1, "Ada", "Byron"),
        (2, "Ada", None),
        (3, None, None),
        (4, "", " "),
        (5, " ADA ", " byrn"),
        (6, LONG_NAME, "Zoë"),
        (7, LONG_NAME, "Zoe"),
        (8, "Not", "Customer"),
    ],
    "src_customer": [
        (1, 1, 1),
        (2, 2, None),
        (3, 3, 77),
        (4, 4, 2),
        (5, 5, 1),
        (6, 6, 2),
        (7, 7, 2),
        (8, None, 1),
        (9, 99, 1),
        (BIG_ID, 1, 2),
    ],
    "prior_dimcustomer": [
        (30, 1, "Ada Byron", 2),
        (5, 2, "Ada UNKNOWN", 0),
        (6, 3, None, 1),
        (11, 8, "ada  byron ", 1),
        (2, 20, "Gone Away", 3),
        (3, 0, "Placeholder", 0),
    ],
    "src_territory": [
        (1, "North", "XA"),
        (2, None, None),
        (4, "North", "xa"),
        (5, "", " "),
    ],
    "prior_dimterritory": [
        (101, 1, "North ", "XA"),
        (105, 2, "UNKNOWN", "UNKNOWN"),
        (103, 3, "Retired", None),
    ],
    "src_header": [
        (1, "2024-12-30 00:00", 1, 1),
        (2, "2024-12-30 23:59:59.997", 1, 2),
        (3, None, 2, 1),
        (4, "2023-11-05 01:30", None, 1),
        (5, "2025-07-01 00:00", 2, None),
        (6, "2025-06-30 23:59:59.997", 8, 3),
        (7, "2025-08-15 12:00", 5, 4),
        (8, "2023-12-31 08:00", 3, 1),
        (9, "2025-10-02 08:00", BIG_ID, 1),
        (10, "2024-03-10 02:30", 9, 0),
        (11, "2024-02-29 10:00", 1, 1),
        (12, "2025-12-30 10:00", 1, 1),
        (BIG_ID, "2025-05-20 10:00", 6, 5),
    ],
    "src_detail": [
        (1, 1, 1, 2, "10.5", "21"),
        (1, 2, 1, 2, "10.5", "21"),
        (1, 3, 5, 1, "999999999999999.9999", "999999999999999.999901"),
        (1, 4, None, None, None, None),
        (1, 5, None, None, None, None),
        (2, 1, 2, -1, "2", "-2"),
        (2, 2, 3, None, "0", None),
        (2, 3, 8, 1, "4", "3.999999"),
        (3, 1, 1, 1, "10.5", "10.5"),
        (4, 1, 1, 1, "10.5", "10.5"),
        (5, 1, 77, 0, "1", "0"),
        (6, 1, 4, 3, "0.5", "1.5"),
        (7, 1, -6, 4, "3", "11"),
        (8, 1, 1, 1, "9", "9"),
        (9, BIG_ID, BIG_ID, 2147483647, "1", "2147483647"),
        (9, 2, BIG_ID, 2147483647, "1", "2147483647"),
        (10, 1, 1, 1, "10.5", "10.5"),
        (12, 1, 1, 1, None, "12"),
        (BIG_ID, 1, 4, 1, "0.5", "0.5"),
        (99, 1, 1, 1, "10.5", "10"),
    ],
    "prior_factsales": [
        (20241230, 40, 30, 101, 1, 1, 2, "10.5", "21"),
        (20241230, 40, 30, 101, 1, 2, 2, "10.5", "21"),
        (20241230, 40, 30, 101, 1, 2, 2, "10.5", "21"),
        (20241230, None, 30, 101, 1, 4, None, None, None),
        (22041230, 7, 5, 105, 2, 1, -1, "2", "-2.000001"),
        (20241230, 12, 30, 105, 2, 2, None, "0", "0"),
        (None, 999, 6, None, 8, 1, 1, "9", "9"),
    ],
    "customer_batches": [
        (50, 5, "2025-10-06 02:00", 1, "Ada", "Byron", "4e0"),
        (10, 1, "2025-07-07 02:00", 1, "Ada", "Byron", " 4 "),
        (11, 1, "2025-07-07 02:01", None, None, None, None),
        (12, 1, "2025-07-07 02:02", 40, "New", None, "NaN"),
        (20, 2, "2025-07-14 02:00", 1, "Ada", "King", "4.5"),
        (21, 2, "2025-07-14 02:01", 41, "Bad", "Id", "4,0"),
        (22, 2, "2025-07-14 02:02", 41, "Good", "Id", "-4.5"),
        (30, 3, "2025-07-21 02:00", None, "One", "", "1"),
        (31, 3, "2025-07-21 02:01", 0, "Two", "", "1"),
        (40, 4, "2025-07-28 02:00", 42, LONG_NAME, "O'Twice", "007"),
        (51, 5, "2025-10-06 02:01", 40, "New", None, "0"),
        (40, 4, "2025-07-28 02:00", 42, LONG_NAME, "O'Twice", "007"),
        (60, 6, "2025-10-13 02:00", 43, "Too", "Big", "99999999999999999999"),
        (70, 7, "2025-10-20 02:00", 39, "Late", "Comer", "+2"),
    ],
}
