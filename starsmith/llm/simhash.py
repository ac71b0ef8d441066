"""Cluster near-duplicates using SimHash fingerprints (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

When split into blocks, two fingerprints within Hamming distance d differ in at most d blocks. Each combination of all
but d blocks is therefore used as a join key, and only fingerprints that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
)

from starsmith.llm.corpus import select_texts
from starsmith.operators.components import connected_components
from starsmith.operators.lookup import join_lookup
from starsmith.runtime.scratch import land, materialize_step

_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
# Extra key bits beyond those needed to index all fingerprints, to keep random collisions rare.
_SPARE_KEY_BITS = 3
_BUCKET_KEYS = ["mask", "key"]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed 64-bit integer: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("bigint")
    def compute_fingerprints(batch: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in batch], pa.int64()
        )

    return texts.select(
        "doc_id", compute_fingerprints(col("text").cast("binary")).alias("fingerprint")
    )


def _key_masks(base_mask: int, num_blocks: int, max_distance: int) -> list[int]:
    """Split the bits outside ``base_mask`` into blocks and add each combination of all but ``max_distance`` to it."""
    free_bits = [
        bit
        for bit in [*(1 << i for i in range(_BITS - 1)), -(1 << _BITS - 1)]
        if not base_mask & bit
    ]
    block_masks = [sum(free_bits[offset::num_blocks]) for offset in range(num_blocks)]
    return [
        base_mask | sum(selected)
        for selected in combinations(block_masks, num_blocks - max_distance)
    ]


def _initial_masks(fingerprints: int, max_distance: int) -> list[int]:
    """Build masks from the fewest blocks that keep random collisions rare. More blocks give longer but more keys."""
    key_bits = min(fingerprints.bit_length() + _SPARE_KEY_BITS, 40)
    num_blocks = max_distance + 1
    while _BITS * (num_blocks - max_distance) < key_bits * num_blocks:
        num_blocks += 1
    return _key_masks(0, num_blocks, max_distance)


def _refine_masks(max_distance: int) -> Column:
    @arrow_udf("array<bigint>")
    def refine(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined = [
            _key_masks(mask, max_distance + 1, max_distance)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined, pa.list_(pa.int64())).take(encoded.indices)

    return refine("mask")


def _spanning_edges(
    unvisited: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a breadth-first spanning forest linking a bucket's fingerprints within ``max_distance``."""
    while len(unvisited) > 1:
        frontier, unvisited = unvisited[:1], unvisited[1:]
        while len(frontier) and len(unvisited):
            adjacency = (
                np.bitwise_count((frontier[:, None] ^ unvisited).view(np.uint64))
                <= max_distance
            )
            reached = adjacency.any(axis=0)
            yield from zip(
                frontier[adjacency.argmax(axis=0)[reached]].tolist(),
                unvisited[reached].tolist(),
            )
            frontier = unvisited[reached]
            unvisited = unvisited[~reached]


def _verified_edges(members: DataFrame, max_distance: int) -> DataFrame:
    @arrow_udf("array<struct<one: bigint, other: bigint>>")
    def find_edges(buckets: pa.Array) -> pa.Array:
        edges = [
            list(_spanning_edges(np.sort(bucket.values.to_numpy()), max_distance))
            for bucket in buckets
        ]
        return pa.array(
            edges, pa.list_(pa.struct({"one": pa.int64(), "other": pa.int64()}))
        )

    buckets = members.groupBy(*_BUCKET_KEYS).agg(
        collect_list("fingerprint").alias("fingerprints")
    )
    return buckets.select(inline(find_edges("fingerprints")))


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_size: int = 1024
) -> DataFrame:
    """Return edges (``one``, ``other``) between ``fingerprint`` values within Hamming distance ``max_distance``.

    The edges give the same connected components as the full set of such pairs. Buckets larger than ``bucket_size`` are
    never collected. Their members agree on the key bits, so the same pigeonhole argument is applied to the remaining
    bits until the buckets are small enough.
    """
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in _initial_masks(distinct_fingerprints.count(), max_distance)
        )
    )
    entries = distinct_fingerprints.select("fingerprint", explode(masks).alias("mask"))
    is_oversized = col("count") > max(bucket_size, 2**max_distance)
    edge_dfs = []
    while not edge_dfs or not entries.isEmpty():
        keyed = entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        members = land(
            join_lookup(
                keyed,
                land(keyed.groupBy(*_BUCKET_KEYS).count().where("count > 1")),
                _BUCKET_KEYS,
            )
        )
        edge_dfs.append(_verified_edges(members.where(~is_oversized), max_distance))
        refined = members.where(is_oversized).select(
            "fingerprint", explode(_refine_masks(max_distance)).alias("mask")
        )
        entries = land(refined.distinct())
    return reduce(DataFrame.union, edge_dfs)


def _linked_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign a ``component_id`` to fingerprints shared by several documents or within ``max_distance`` of another."""
    distinct_fingerprints = land(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance), "one", "other"
    )
    joined = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    linked = joined.where("n > 1 OR component IS NOT NULL")
    labelled = land(
        linked.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    return join_lookup(labelled, component_ids, "component").select(
        "fingerprint", "component_id"
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the lowest ``doc_id`` in its near-duplicate cluster.

    Text is split on ASCII whitespace, with A to Z lowercased. A text of fewer than ``shingle_words`` words forms one
    shingle. Null or blank text has fingerprint 0, which is matched like any other, and a tied bit count gives a 0 bit.
    Rows sharing a ``doc_id`` are treated as one document, rows without one are dropped, and other columns are ignored.
    """
    fingerprints = land(_fingerprints(select_texts(documents), shingle_words))
    components = materialize_step(_linked_components, fingerprints, max_distance)
    labelled = join_lookup(fingerprints, components, "fingerprint", "left")
    return labelled.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )
