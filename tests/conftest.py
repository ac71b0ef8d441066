"""Shared pytest fixtures, including the Spark session and source data folders."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import settings as hypothesis_settings
from pyspark.sql import DataFrameWriter, SparkSession

from starsmith.operators import ordered
from starsmith.runtime import sizes
from starsmith.runtime.session import build_session
from starsmith.sources.jdbc import Database
from starsmith.sources.parquet import ParquetWarehouse
from tests.comparison import get_physical_plan
from tests.faults import FaultyWarehouse
from tests.samples import EDGE_CASE_ROWS, write_sources

hypothesis_settings.register_profile(
    "spark", max_examples=6, deadline=None, derandomize=True, database=None
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "starsmith-tests",
        {
            # Allow one retry per task to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(folder / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def tables() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as 'sf0.01' to its folder of generated tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def faulty(warehouse: ParquetWarehouse) -> FaultyWarehouse:
    """Return a fault-injecting warehouse backed by the same tables as ``warehouse``."""
    return FaultyWarehouse(warehouse.spark, warehouse.location)


@pytest.fixture
def new_database(spark: SparkSession) -> Callable[[], Database]:
    """Return a factory for empty in-memory Derby databases in the Spark session's JVM."""

    def create_database() -> Database:
        url = f"jdbc:derby:memory:{uuid4().hex}"
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
        return Database(url, connections=2)

    return create_database


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[dict[str, str]], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force the large-table code paths: disable auto-broadcast and partition coalescing, and split groups."""
    monkeypatch.setattr(ordered, "SMALL_GROUP_ROWS", 1)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def as_if_packed(
    configure: Callable[[dict[str, str]], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Shuffle small line-item tables in compressed blocks, as if their dimensions were too large to broadcast."""
    monkeypatch.setattr(sizes, "_LEAST_PACKED_BYTES", 0)
    monkeypatch.setattr(sizes, "_ROWS_PER_PART", 200)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every DataFrame written, checkpointed or collected during the test."""
    captured_plans = []

    def patch_action(cls: type, action: str) -> None:
        original = getattr(cls, action)

        def wrapper(target: object, *args: object, **kwargs: object) -> object:
            captured_plans.append(
                get_physical_plan(target._df if cls is DataFrameWriter else target)
            )
            return original(target, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    patch_action(DataFrameWriter, "parquet")
    for action in ("checkpoint", "collect"):
        patch_action(type(spark.range(0)), action)
    return captured_plans
