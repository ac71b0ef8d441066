"""Exact joins and aggregations on large tables, shuffling compressed Arrow blocks instead of individual rows."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 500_000
_SUPPORTED_KEY_TYPES = ("int", "bigint", "date", "string")
_ARROW_JOIN_TYPES = {
    "inner": "inner",
    "left": "left outer",
    "semi": "left semi",
    "anti": "left anti",
}


def coalesce_batches(
    min_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Combine consecutive ``batches`` into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            row_count = 0
            yield table
    if row_count:
        yield pa.Table.from_batches(buffer).combine_chunks()


def serialize_block(table: pa.Table) -> bytes:
    """Serialize ``table`` to a compressed Arrow IPC stream for storage in a binary column."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_blocks(blocks: pa.ChunkedArray) -> pa.Table:
    """Deserialize and concatenate one or more blocks produced by ``serialize_block``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(block.as_py(), options=options).read_all()
        for block in blocks
    )


def _pack_rows(df: DataFrame, partition_id: Column) -> DataFrame:
    """Serialize ``df`` into ``(part, block)`` rows, where each block holds rows with the same ``partition_id``."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(_ROWS_PER_BATCH, batches):
            table = chunk.sort_by("_part")
            part_ids, starts, lengths = np.unique(
                table["_part"].to_numpy(), return_index=True, return_counts=True
            )
            table = table.drop_columns("_part")
            blocks = [
                serialize_block(table.slice(start, length))
                for start, length in zip(starts, lengths)
            ]
            yield pa.record_batch(
                [part_ids, pa.array(blocks, pa.binary())], ["part", "block"]
            )

    return df.withColumn("_part", partition_id.cast("bigint")).mapInArrow(
        pack_batches, "part bigint, block binary"
    )


def can_join_packed(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> bool:
    """Check that an Arrow join would match Spark: flat, uniquely named columns and matching, supported key types."""
    key_types = left_df.select(*keys).dtypes
    column_types = [*left_df.dtypes, *right_df.drop(*keys).dtypes]
    return (
        key_types == right_df.select(*keys).dtypes
        and all(dtype in _SUPPORTED_KEY_TYPES for _, dtype in key_types)
        and len({name for name, dtype in column_types if "<" not in dtype})
        == len(column_types)
    )


def join_packed(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    num_partitions: int,
) -> DataFrame:
    """Compute ``left_df.join(right_df, keys, how)`` for an inner, left, semi or anti join with a much smaller shuffle.

    Join keys are hashed into ``num_partitions`` partitions, and a task holds one partition of both sides at a time.
    The inputs must pass ``can_join_packed``. All columns are shuffled, as downstream column pruning does not apply.
    """
    inputs = [df.select(*keys, *df.drop(*keys).columns) for df in (left_df, right_df)]
    schema = inputs[0].join(inputs[1], list(keys), how).schema
    empty_left, empty_right = (df.limit(0).toArrow() for df in inputs)

    def join_partition(left_blocks: pa.Table, right_blocks: pa.Table) -> pa.Table:
        left = (
            deserialize_blocks(left_blocks["block"]) if len(left_blocks) else empty_left
        )
        right = (
            deserialize_blocks(right_blocks["block"])
            if len(right_blocks)
            else empty_right
        )
        return left.join(
            right, list(keys), join_type=_ARROW_JOIN_TYPES[how], use_threads=False
        )

    left_groups, right_groups = (
        _pack_rows(df, pmod(xxhash64(*keys), lit(num_partitions))).groupBy("part")
        for df in inputs
    )
    return left_groups.cogroup(right_groups).applyInArrow(join_partition, schema)


def count_rows_by_counter_sums(
    df: DataFrame, counters: Sequence[str], partition_id: Column
) -> DataFrame:
    """Sum ``counters`` grouped by all other columns, then count the groups per combination of sums as ``_rows``.

    ``partition_id`` must be the same integer for all rows of a group, and a task holds one partition at a time. The
    same sums may appear once per partition. Grouping is null-safe. Columns must be flat and not floating-point, since
    floats would be compared bitwise.
    """
    group_columns = [name for name in df.columns if name not in counters]

    def aggregate_partition(blocks: pa.Table) -> pa.Table:
        table = deserialize_blocks(blocks["block"])
        summed = table.group_by(group_columns, use_threads=False).aggregate(
            [(name, "sum") for name in counters]
        )
        sum_columns = [f"{name}_sum" for name in counters]
        group_counts = summed.group_by(sum_columns, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return group_counts.select([*sum_columns, "count_all"]).rename_columns(
            [*counters, "_rows"]
        )

    schema = ", ".join(f"{name} bigint" for name in [*counters, "_rows"])
    return (
        _pack_rows(df, partition_id)
        .groupBy("part")
        .applyInArrow(aggregate_partition, schema)
    )
