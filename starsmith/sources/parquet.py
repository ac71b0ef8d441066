"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode clears a folder before writing, so a failure loses the table and a query cannot read its own
target. Instead, every write goes to a new folder, then commits a numbered manifest listing the folders that make up
the table::

    factsales/data/<random name>/part-*.parquet
    factsales/_versions/0000000002.json

Upserts are copy-on-write: only files with changed rows are rewritten, and the manifest lists the remaining files in
those folders individually. Nothing is overwritten or deleted, so running queries keep a consistent snapshot.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from starsmith.errors import InvalidData, WriteConflict
from starsmith.operators.conform import empty_frame, fill_missing_columns
from starsmith.operators.upsert import (
    new_rows,
    find_affected_locations,
    get_scd1_changes,
    apply_updates,
)
from starsmith.runtime.folders import Folder
from starsmith.runtime.steps import run_concurrently
from starsmith.sources.tables import (
    CommitMarker,
    Partitioning,
    Table,
    UpsertSpec,
    Warehouse,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Every load writes the order lines twice and old versions are retained, so use a stronger codec than Spark's default.
_CODEC = "zstd"


def _get_version_path(version: int) -> str:
    return f"_versions/{version:010}.json"


def _get_partition_suffixes(
    partitioning: Partitioning, values: Collection[int | None]
) -> tuple[str, ...]:
    return tuple(
        f"/{partitioning.name}={_NULL_PARTITION if value is None else value}"
        for value in values
    )


def _get_entry_folder(entry: str) -> str:
    """Return the parent folder if the manifest entry is a file, otherwise the entry itself."""
    return re.sub(r"/part-[^/]*$", "", entry)


def _get_uri_path(uri: str) -> str:
    return re.sub(r"^[\w+.-]+:(//[^/]*)?", "", uri)


@dataclass(frozen=True)
class _VersionManifest:
    """The metadata for one table version. Version 0 means the table does not exist yet."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    partitioning: Sequence[str] = ()


class ParquetTable(Table):
    """A versioned Parquet table stored in its own folder.

    Writes use optimistic concurrency against the version this instance last read. If another job has committed since,
    the write raises ``WriteConflict`` to prevent lost updates and duplicate surrogate keys.
    """

    def __init__(
        self, spark: SparkSession, location: str, mark: CommitMarker | None = None
    ) -> None:
        self._folder = Folder(spark, location)
        self._last_read: _VersionManifest | None = None
        super().__init__(spark, self._folder.uri.rsplit("/", 1)[-1], mark)

    def schema(self) -> StructType | None:
        manifest = self._latest()
        return StructType.fromJson(manifest.schema) if manifest.number else None

    def create(self, schema: StructType, keys: Sequence[str] = ()) -> None:
        if not self.exists():
            self._publish(_VersionManifest(1, schema.jsonValue()))
        self._last_read = None

    def add_column(self, column: StructField) -> None:
        base = self._base()
        new_schema = StructType.fromJson(base.schema).add(column)
        self._publish(
            replace(base, number=base.number + 1, schema=new_schema.jsonValue())
        )

    def last_mark(self, writer: str) -> int | None:
        return self._latest().marks.get(writer)

    def read_if_exists(self) -> DataFrame | None:
        manifest = self._last_read = self._latest()
        return (
            self._scan(StructType.fromJson(manifest.schema), manifest.folders)
            if manifest.number
            else None
        )

    def link(self, schema: StructType, location: str) -> None:
        """Point the table at the Parquet files in ``location``. The files are never copied or modified."""
        self._commit(self._base(), schema, [Folder(self.spark, location).uri])

    def layout(self) -> Partitioning | None:
        partitioning = self._latest().partitioning
        return Partitioning(*partitioning) if partitioning else None

    def arrange(self, schema: StructType, partitioning: Partitioning) -> None:
        if not self.exists():
            self._publish(
                _VersionManifest(1, schema.jsonValue(), partitioning=partitioning)
            )
        elif self.layout() != partitioning:
            self.replace_partitions(self.read(), partitioning)

    def read_partitions(
        self, partitioning: Partitioning, only: Collection[int | None]
    ) -> DataFrame:
        manifest = self._last_read = self._latest()
        if tuple(manifest.partitioning) != partitioning:
            return super().read_partitions(partitioning, only)
        suffixes = _get_partition_suffixes(partitioning, only)
        entries = [
            entry
            for entry in manifest.folders
            if _get_entry_folder(entry).endswith(suffixes)
        ]
        return self._scan(StructType.fromJson(manifest.schema), entries)

    def replace_partitions(
        self,
        df: DataFrame,
        partitioning: Partitioning,
        only: Collection[int | None] | None = None,
    ) -> None:
        """Overwrite the table with ``df`` using ``partitioning``, which also applies to subsequent writes.

        If ``only`` is set, overwrite just those partitions, even if ``df`` has no rows for them.
        """
        if self.holds_mark():
            return
        base, retained = self._base(), []
        if only is not None:
            if base.folders and tuple(base.partitioning) != partitioning:
                raise InvalidData(
                    f"{self.name} is not stored by {partitioning.name}; rebuild it that way first"
                )
            suffixes = _get_partition_suffixes(partitioning, only)
            retained = [
                entry
                for entry in base.folders
                if not _get_entry_folder(entry).endswith(suffixes)
            ]
            df = df.where(partitioning.among(only))
        self._extend(replace(base, partitioning=partitioning), retained, df)

    def compact(self) -> None:
        """Rewrite the table into evenly sized files. Streaming targets need this because each append adds folders."""
        self.replace(self.read().hint("rebalance"))

    def folders(self) -> list[str]:
        """List the folders and individual files in the current version, for external readers."""
        return [self._locate(entry) for entry in self._latest().folders]

    def unused_folders(self) -> list[str]:
        """List folders and files left by old versions and failed writes. Also includes in-progress writes."""
        used = set(self._latest().folders)
        partly_used = {_get_entry_folder(entry) for entry in used} - used

        def glob(folder: str, pattern: str) -> list[str]:
            return [
                f"{folder}/{name}"
                for name in self._folder.matches(f"{folder}/{pattern}")
            ]

        folders = [
            leaf
            for folder in glob("data", "*")
            for leaf in glob(folder, "*=*") or [folder]
        ]
        entries = [
            entry
            for name in folders
            for entry in (glob(name, "part-*") if name in partly_used else [name])
        ]
        return [self._locate(entry) for entry in entries if entry not in used]

    def _replace(self, df: DataFrame) -> None:
        self._extend(self._base(), [], df)

    def _insert(self, df: DataFrame) -> DataFrame:
        base = self._base()
        if base.number:
            df = fill_missing_columns(df, StructType.fromJson(base.schema))
        new_folders = self._write(df, base.partitioning)
        self._commit(base, df.schema, base.folders + new_folders)
        return self._scan(df.schema, new_folders)

    def _plan_merge(
        self, target_df: DataFrame, batch_df: DataFrame, spec: UpsertSpec
    ) -> Callable[[], None]:
        def find_changed_files() -> list[str | None]:
            with_file_df = target_df.withColumn("_file", col("_metadata.file_path"))
            files_df = find_affected_locations(
                with_file_df, batch_df, spec.keys, spec.update_columns, "_file"
            )
            return [file for (file,) in files_df.collect()]

        def rewrite_table() -> None:
            self._extend(base, [], get_scd1_changes(target_df, batch_df, *spec))

        base = self._base()
        if not base.folders:
            return rewrite_table
        build_inserts = partial(
            new_rows, target_df, batch_df, spec.keys, spec.surrogate_key
        )
        files, inserts_df = run_concurrently(
            self.spark, [find_changed_files, build_inserts]
        )
        changed_files = {_get_uri_path(unquote(file)) for file in files if file}
        to_rewrite, retained = self._split(
            base.folders, target_df.schema, changed_files
        )
        if not (retained or spec.surrogate_key):
            return rewrite_table
        rewrite_df = self._scan(target_df.schema, to_rewrite) if retained else target_df
        df = apply_updates(rewrite_df, batch_df, spec.keys, spec.update_columns)
        if None in files:
            df = df.unionByName(inserts_df, allowMissingColumns=True)
        return (
            partial(self._extend, base, retained, df)
            if files
            else partial(self._commit, base, df.schema, retained)
        )

    def _extend(
        self, base: _VersionManifest, retained: list[str], df: DataFrame
    ) -> None:
        self._commit(base, df.schema, retained + self._write(df, base.partitioning))

    def _split(
        self, entries: Sequence[str], schema: StructType, changed_files: set[str]
    ) -> tuple[list[str], list[str]]:
        """Return the manifest entries to rewrite and to retain, expanding affected folders into individual files."""
        affected_paths = changed_files | {
            file.rpartition("/")[0] for file in changed_files
        }
        to_rewrite, retained = [], []
        for entry in entries:
            path = _get_uri_path(self._locate(entry))
            files = (
                self._scan(schema, [entry]).inputFiles()
                if path in affected_paths
                else []
            )
            for file in [_get_uri_path(unquote(file)) for file in files] or [path]:
                (to_rewrite if file in changed_files else retained).append(
                    entry + file.removeprefix(path)
                )
        if len(to_rewrite) != len(changed_files):
            raise WriteConflict(
                f"The files of {self.name} changed while it was being read"
            )
        return to_rewrite, retained

    def _latest(self) -> _VersionManifest:
        """Load the latest manifest. Versions are contiguous, so exponential search keeps long histories cheap."""

        def is_missing(version: int) -> bool:
            return not self._folder.contains(_get_version_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            _VersionManifest(
                **json.loads(self._folder.read_text(_get_version_path(version)))
            )
            if version
            else _VersionManifest()
        )

    def _base(self) -> _VersionManifest:
        """Return the base manifest for a new write and clear the last-read version."""
        base, self._last_read = self._last_read or self._latest(), None
        return base

    def _locate(self, entry: str) -> str:
        """Resolve a manifest entry to a URI. Table-owned paths are relative so the warehouse can be moved."""
        return f"{self._folder.uri}/{entry}" if entry.startswith("data/") else entry

    def _scan(self, schema: StructType, entries: Sequence[str]) -> DataFrame:
        if not entries:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._locate, entries))

    def _write(self, df: DataFrame, partitioning: Sequence[str]) -> list[str]:
        """Write ``df`` to new, uncommitted folders and return their relative paths."""
        folder = f"data/{uuid4().hex}"
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", _CODEC)
        if not partitioning:
            df.write.parquet(self._locate(folder), compression=codec)
            return [folder]
        name, expression = partitioning
        # Rebalance to split skewed partitions across tasks and avoid writing small partitions as many small files.
        rebalanced_df = df.withColumn(name, expr(expression)).hint("rebalance", name)
        rebalanced_df.write.parquet(
            self._locate(folder), partitionBy=name, compression=codec
        )
        return [
            f"{folder}/{partition}"
            for partition in self._folder.matches(f"{folder}/{name}=*")
        ]

    def _commit(
        self, base: _VersionManifest, schema: StructType, entries: list[str]
    ) -> None:
        markers = (
            {**base.marks, self.mark.writer: self.mark.number}
            if self.mark
            else base.marks
        )
        schema_json = schema.jsonValue()
        # Column defaults are part of the table definition, so preserve them across writes.
        defaults = {
            column["name"]: column["metadata"]
            for column in base.schema.get("fields", [])
        }
        for column in schema_json["fields"]:
            column["metadata"] = defaults.get(column["name"]) or column["metadata"]
        self._publish(
            _VersionManifest(
                base.number + 1, schema_json, entries, markers, base.partitioning
            )
        )

    def _publish(self, manifest: _VersionManifest) -> None:
        if not self._folder.publish_text(
            _get_version_path(manifest.number), json.dumps(asdict(manifest))
        ):
            raise WriteConflict(
                f"Another job published {self.name} while this one was writing it"
            )


@dataclass(frozen=True)
class ParquetWarehouse(Warehouse):
    """A Parquet warehouse with one subfolder per table."""

    spark: SparkSession
    location: str
    mark: CommitMarker | None = None

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.location}/{name}", self.mark)

    def marked(self, mark: CommitMarker) -> ParquetWarehouse:
        return replace(self, mark=mark)


class ScratchWarehouse(ParquetWarehouse):
    """A temporary warehouse. It does not outlive the application, so it can reference external files in place."""

    def adopt(self, name: str, df: DataFrame, location: str) -> None:
        self.table(name).link(df.schema, location)
