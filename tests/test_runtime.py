"""Tests for shared scratch storage, size checks, step concurrency and retries."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from starsmith.errors import InvalidData
from starsmith.runtime.scratch import (
    land,
    materialize_step,
    new_scratch_folder,
    scratch_scope,
)
from starsmith.runtime.sizes import repartition_if_small, fits_in_memory
from starsmith.runtime.steps import Retry, map_concurrently
from starsmith.schemas import LINE_IDS
from starsmith.sources.files import Sources


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = land(spark.range(3)).inputFiles()
    assert files
    assert all(
        Path(urlparse(file).path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in files
    )


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    def write_scratch_file(num_rows):
        return Path(urlparse(land(spark.range(num_rows)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file(1)
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(1),
            *map_concurrently(spark, write_scratch_file, [2, 3]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_file.exists()
    assert write_scratch_file(1).parents[1] == unscoped_file.parents[1]


def test_materialize_step_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def transform(df):
        intermediate_dfs.append(land(df.repartition(2)))
        return intermediate_dfs[0].where("id > 0")

    assert materialize_step(transform, spark.range(3)).count() == 2
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(session, "anything")


def test_fits_in_memory_uses_broadcast_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    assert fits_in_memory(spark.range(100))
    assert not fits_in_memory(spark.range(200))
    assert fits_in_memory(spark.range(200), tasks=2)


def test_tiny_and_large_tables_are_not_repartitioned(spark, tables):
    tiny_df = Sources(spark, tables("sf0.001"))["src_detail"]
    large_df = spark.range(10**12)
    assert repartition_if_small(tiny_df, *LINE_IDS) is tiny_df
    assert repartition_if_small(large_df, "id") is large_df


@pytest.mark.parametrize(("error", "attempts"), [(OSError, 3), (InvalidData, 1)])
def test_only_transient_failures_are_retried(error, attempts):
    step = Mock(side_effect=error)
    with pytest.raises(error):
        Retry(times=2, delay=0).run("A step", step)
    assert step.call_count == attempts


def test_pending_steps_are_skipped_after_failure(spark):
    step = Mock(side_effect=[None, OSError, None])
    with pytest.raises(OSError):
        map_concurrently(spark, step, range(3), at_once=1)
    assert step.call_count == 2
