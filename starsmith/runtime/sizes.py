"""Size estimates for choosing a join strategy.

Only ``estimate_hash_table_bytes`` and ``estimate_packed_partitions`` trigger a Spark job. The other checks use the plan
statistics behind Spark's broadcast decisions: the total file size for a scan, or an overestimate for a join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, lit, octet_length

# Below this input size, task startup overhead outweighs the gain in parallelism.
_MIN_TASK_BYTES = 512 * 1024
_DEFAULT_BROADCAST_THRESHOLD = 10 * 2**20
# Building a hash table takes up to three times its size, and a plan may hold the hash tables of two joins.
_HEAP_PER_BROADCAST_BYTE = 8
_MAX_BROADCAST_BYTES = 2**30
# Per-row hash table overhead: a one-word null bitmap, a pointer and two index slots.
_HASH_TABLE_ROW_BYTES = 32
# Below this table size, the shuffle savings do not justify starting Python workers.
_LEAST_PACKED_BYTES = 128 * 2**20
_ROWS_PER_PART = 500_000
# With more partitions, each shuffle block has too few rows to compress well.
_MAX_PARTITIONS = 2000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_in_memory(df: DataFrame, tasks: int = 1) -> bool:
    """Return whether ``df``, split evenly across ``tasks`` tasks, is within the broadcast threshold per task.

    With one task, this indicates whether Spark will broadcast ``df`` in a join.
    """
    return (
        _estimate_size_bytes(df)
        <= tasks * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_allowance(spark: SparkSession) -> int:
    """Return the memory budget in bytes for one join's broadcast tables, on the driver and on each executor.

    The budget applies to their combined measured size. A broadcast threshold below Spark's default is treated as a
    request for fewer broadcasts, so the budget is then 0.
    """
    if spark._jconf.autoBroadcastJoinThreshold() < _DEFAULT_BROADCAST_THRESHOLD:
        return 0
    jsc = spark.sparkContext._jsc
    conf = jsc.getConf()
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if not jsc.isLocal():
        heap_bytes = min(
            heap_bytes, conf.getSizeAsMb("spark.executor.memory", "1g") * 2**20
        )
    max_result_bytes = (
        conf.getSizeAsBytes("spark.driver.maxResultSize", "1g") or heap_bytes
    )
    return min(
        heap_bytes // _HEAP_PER_BROADCAST_BYTE, max_result_bytes, _MAX_BROADCAST_BYTES
    )


def estimate_hash_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory hash table size of ``df``, regardless of file compression. Assumes a flat schema."""
    var_width_columns = [
        f"`{name}`" for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = _HASH_TABLE_ROW_BYTES + sum(
        24 if dtype.startswith("decimal") else 8 for _, dtype in df.dtypes
    )
    padded_sizes = [
        coalesce(ceil(octet_length(name) / 8) * 8, lit(0)) for name in var_width_columns
    ]
    return df.agg(F.sum(sum(padded_sizes, lit(fixed_bytes)))).first()[0] or 0


def estimate_packed_partitions(df: DataFrame, *members: DataFrame) -> int:
    """Estimate the partition count for a packed join of ``df`` and ``members``, or return 0 if it is not worthwhile."""
    if (
        _estimate_size_bytes(df) < _LEAST_PACKED_BYTES
        or fits_in_memory(df)
        or (row_count := df.count()) < _ROWS_PER_PART
    ):
        return 0
    num_partitions = math.ceil(
        max([row_count, *(lookup_df.count() for lookup_df in members)]) / _ROWS_PER_PART
    )
    return num_partitions if num_partitions <= _MAX_PARTITIONS else 0


def is_larger_by_factor(df: DataFrame, other: DataFrame, times: int) -> bool:
    """Return whether the estimated size of ``df`` is at least that of ``other`` multiplied by ``times``."""
    return _estimate_size_bytes(df) >= times * _estimate_size_bytes(other)


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a DataFrame that is too small to be read in parallel, before expensive work such as a write.

    Return ``df`` unchanged if it already has enough input splits or files.
    """
    spark = df.sparkSession
    size_bytes = _estimate_size_bytes(df)
    target_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    num_splits = math.ceil(size_bytes / max(spark._jconf.filesOpenCostInBytes(), 1))
    if (
        2 * num_splits >= target_partitions
        or 2 * len(df.inputFiles()) >= target_partitions
    ):
        return df
    return df.repartition(target_partitions, *unique_key)
