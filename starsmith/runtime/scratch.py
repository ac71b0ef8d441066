"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starsmith.runtime.folders import Folder

# Per-application scratch directories, keyed by (application ID, checkpoint root).
_APP_FOLDERS: dict[tuple[str, str], str] = {}
_SCOPE_FOLDER: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = Folder(
            spark, f"file:{tempfile.gettempdir()}"
        ).child_until_exit("starsmith")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_app_folder(spark: SparkSession) -> str:
    checkpoint_root = _get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_root)
    if cache_key not in _APP_FOLDERS:
        _APP_FOLDERS[cache_key] = Folder(spark, checkpoint_root).child_until_exit(
            "starsmith"
        )
    return _APP_FOLDERS[cache_key]


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is deleted when the application or ``scratch_scope`` exits."""
    return f"{_SCOPE_FOLDER.get() or _get_app_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch directories on exit, so that they do not accumulate during a long run."""
    with Folder(spark, _get_app_folder(spark)).temporary_child("scope") as scope_dir:
        token = _SCOPE_FOLDER.set(scope_dir)
        try:
            yield
        finally:
            _SCOPE_FOLDER.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint and truncate the lineage. The fastest option for aggregates."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def land(
    rows: DataFrame, location: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, enabling column pruning and accurate size statistics.

    Use this instead of ``materialize`` in loops: a checkpoint inherits the optimizer's size estimate, which grows
    multiplicatively with each join.
    """
    location = location or new_scratch_folder(rows.sparkSession, "landed")
    rows.write.parquet(location, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as each query finishes instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def materialize_step(
    transform: Callable[..., DataFrame],
    rows: DataFrame,
    *args: object,
    compression: str | None = None,
) -> DataFrame:
    """Materialize ``transform(rows, *args)`` as Parquet, then delete its intermediate tables and shuffle files.

    This limits a multi-step job's peak disk usage to that of its largest step rather than the sum of all steps.
    """
    spark = rows.sparkSession
    location = new_scratch_folder(spark, "landed")
    with scratch_scope(spark), _eager_shuffle_cleanup(spark):
        return land(transform(rows, *args), location, compression)
