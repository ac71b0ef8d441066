"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the smallest hash. This shrinks any graph, including long
chains, by a constant factor, so the number of iterations is logarithmic and the total work is linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from starsmith.operators.lookup import Lookup, join_lookup, join_lookups
from starsmith.runtime.scratch import land

# 8 MB of edges. At this size, finishing in a single task is faster than scheduling another iteration.
FINAL_TASK_EDGES = 500_000


def _simple_graph(edges: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    undirected = edges.select(
        least(src_column, dst_column).alias("low"),
        greatest(src_column, dst_column).alias("high"),
    )
    return land(undirected.where("low != high").distinct())


def _choose_leaders(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``: the node with the smallest hash among itself and its neighbours."""
    low, high = (
        struct(xxhash64(lit(seed), name).alias("lot"), col(name).alias("node"))
        for name in graph.columns
    )
    candidates = graph.select(
        explode(array("low", "high")).alias("node"), least(low, high).alias("offer")
    )
    return land(
        candidates.groupBy("node").agg(
            min_by("offer.node", "offer.lot").alias("leader")
        )
    )


def _contract(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    lookups = [
        Lookup(leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
        for endpoint in graph.columns
    ]
    return _simple_graph(join_lookups(graph, *lookups), "low_leader", "high_leader")


def _solve_in_single_task(graph: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package installed.
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch([nodes, nodes[root]], names=["node", "component"])

    return graph.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )


def connected_components(
    edges: DataFrame,
    src_column: str,
    dst_column: str,
    final_task_edges: int = FINAL_TASK_EDGES,
) -> DataFrame:
    """Return each ``node`` connected to another node, with its ``component``, identified by one of its nodes.

    Node ids are bigints. Distributed contraction runs at least once and repeats until at most ``final_task_edges``
    edges remain. Only the remaining graph is solved in a single task.
    """
    graph = _simple_graph(edges, src_column, dst_column)
    leader_mappings = []
    while not leader_mappings or graph.count() > final_task_edges:
        leader_mappings.append(_choose_leaders(graph, seed=len(leader_mappings)))
        graph = _contract(graph, leader_mappings[-1])
    labels = land(_solve_in_single_task(graph))
    for leaders in reversed(leader_mappings):
        joined = join_lookup(
            leaders, labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = land(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return labels
