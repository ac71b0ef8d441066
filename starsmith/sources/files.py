"""Read Parquet source tables with their declared schemas."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsmith.errors import TableNotFound
from starsmith.operators.conform import require_columns
from starsmith.runtime.folders import Folder
from starsmith.runtime.steps import map_concurrently
from starsmith.schemas import SOURCE_SCHEMAS


def read_with_schema(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read Parquet with ``schema``, raising on missing columns that Spark would otherwise fill with nulls."""
    inferred_df = spark.read.parquet(location)
    if inferred_df.schema == schema:
        return inferred_df
    require_columns(inferred_df.columns, schema.names, location)
    return spark.read.schema(schema).parquet(location)


class Sources:
    """A directory that stores each source table as ``<name>.parquet``, either a single file or a directory of files.

    ``sources[name]`` caches the table's file listing, so all steps of a job see the same rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in SOURCE_SCHEMAS}

    def location(self, name: str) -> str:
        """Return the table's path, whether or not it exists."""
        return f"{self.folder}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return Folder(self.spark, self.folder).contains(f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._opened:
                self._opened[name] = self._open(name)
        return self._opened[name]

    def require(self, *table_names: str) -> Sources:
        """Open and validate the given tables concurrently, so that a job fails fast before processing any data."""
        map_concurrently(
            self.spark, self.__getitem__, sorted(set(table_names) - self._opened.keys())
        )
        return self

    def _open(self, name: str) -> DataFrame:
        if name not in self:
            raise TableNotFound(f"There is no source table {self.location(name)}")
        return read_with_schema(self.spark, self.location(name), SOURCE_SCHEMAS[name])
