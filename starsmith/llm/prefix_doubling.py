"""Rank the suffixes of phrase sequences by prefix doubling with discarding (Dementiev et al., 2008).

Each pass pairs a prefix's rank with the rank at its end offset, then sorts the pairs to rank prefixes of twice the
length. A suffix is discarded as soon as its prefix is unique or exceeds the maximum required length.

Suffixes are batched by whole sequence, so pairing needs no join. Each pass has one row per distinct prefix in a batch,
plus one row with the batch's suffixes as a serialized block. Spark sorts only the prefix rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from starsmith.operators.packed import deserialize_blocks, serialize_block
from starsmith.runtime.scratch import materialize_step

_PREFIX_COLUMNS = {
    "batch": pa.int64(),
    "slot": pa.int32(),
    "prefix": pa.binary(),
    "copies": pa.int64(),
}
_PASS_COLUMNS = pa.schema(
    {**_PREFIX_COLUMNS, "open": pa.binary(), "finished": pa.binary()}
)
PASS_SCHEMA = from_arrow_schema(_PASS_COLUMNS)
# Big-endian, so lexicographic byte order matches numeric order.
_PAIR = np.dtype([("head_rank", ">i8"), ("tail_rank", ">i8"), ("phrases", ">i4")])


def _to_block_row(batch_id: int, column: str, suffixes: pa.Table) -> pa.Table:
    return pa.Table.from_pylist(
        (
            [{"batch": batch_id, column: serialize_block(suffixes)}]
            if len(suffixes)
            else []
        ),
        _PASS_COLUMNS,
    )


def _build_pass_rows(
    batch_id: int, suffixes: pa.Table, prefixes: pa.Array, phrases: np.ndarray
) -> pa.Table:
    """Build a row per distinct prefix, plus a block of suffixes with their prefix ``slot`` and length (``phrases``)."""
    encoded = prefixes.dictionary_encode()
    count = len(encoded.dictionary)
    frequencies = np.bincount(encoded.indices.to_numpy())
    columns = [
        np.full(count, batch_id),
        np.arange(count),
        encoded.dictionary,
        frequencies,
        pa.nulls(count),
        pa.nulls(count),
    ]
    pending = suffixes.append_column("slot", encoded.indices).append_column(
        "phrases", pa.array(phrases, pa.int32())
    )
    return pa.concat_tables(
        [
            pa.table(columns, schema=_PASS_COLUMNS),
            _to_block_row(batch_id, "open", pending),
        ]
    )


def first_pass(batch_id: int, suffixes: pa.Table) -> pa.Table:
    """Build the input rows for ``rank_repeated_prefixes`` from whole sequences. ``batch_id`` must be unique.

    ``suffixes`` has one row per ``phrase``, in order. ``depth`` is 0 for rows that only other suffixes need, and
    ``reach`` is the maximum number of phrases that any suffix needs from that position. Other columns pass through.
    """
    indexed = suffixes.drop_columns("phrase").append_column(
        "position", pa.array(np.arange(len(suffixes), dtype="i4"))
    )
    return _build_pass_rows(
        batch_id,
        indexed,
        suffixes["phrase"].combine_chunks(),
        np.ones(len(suffixes), int),
    )


def _rank_prefixes(rows: DataFrame) -> DataFrame:
    """Assign an order-preserving ``rank`` to each prefix that occurs more than once.

    Identical prefixes are pre-aggregated before the sort, so each takes one row per batch however often it occurs.
    """
    prefixes = rows.where("slot IS NOT NULL").select(*_PREFIX_COLUMNS)
    ordered = prefixes.repartitionByRange("prefix").sortWithinPartitions("prefix")
    prefix_window = Window.partitionBy("prefix")
    ranked = ordered.withColumn("place", monotonically_increasing_id()).withColumns(
        {
            "rank": F.min("place").over(prefix_window),
            "total": F.sum("copies").over(prefix_window),
        }
    )
    return ranked.where("total > 1").select(
        col("batch").alias("of_batch"), "slot", "rank"
    )


def _pair_ranks(batch_id: int, ranked: pa.Table, phrases: int) -> pa.Table:
    """Pair the head and tail ranks of each prefix of length ``2 * phrases``. Halves overlap at intermediate depths."""
    position, depth, reach, rank = (
        ranked[name].to_numpy() for name in ("position", "depth", "reach", "rank")
    )
    partial = np.flatnonzero((depth > phrases) & (depth < 2 * phrases))
    full = np.flatnonzero(reach >= 2 * phrases)
    heads = np.concatenate([partial, full])
    lengths = np.concatenate([depth[partial], np.full(len(full), 2 * phrases)])
    tail_pos = position[heads] + lengths - phrases
    both_repeat = np.isin(tail_pos, position)
    heads = heads[both_repeat]
    lengths = lengths[both_repeat]
    tails = np.searchsorted(position, tail_pos[both_repeat])
    pairs = np.rec.fromarrays([rank[heads], rank[tails], lengths], dtype=_PAIR)
    prefixes = pa.Array.from_buffers(
        pa.binary(_PAIR.itemsize), len(pairs), [None, pa.py_buffer(pairs.tobytes())]
    )
    return _build_pass_rows(
        batch_id,
        ranked.drop_columns(["phrases", "rank"]).take(heads),
        prefixes.cast(pa.binary()),
        lengths,
    )


def _run_doubling_pass(rows: DataFrame, phrases: int) -> DataFrame:
    """Rank prefixes up to length ``phrases`` and return the next pass's rows, including newly ``finished`` suffixes."""

    def process_batch(blocks: pa.Table, ranks: pa.Table) -> pa.Table:
        batch_id = blocks["batch"][0].as_py()
        suffixes = deserialize_blocks(blocks["open"])
        rank = ranks["rank"].take(
            pc.index_in(suffixes["slot"], ranks["slot"].combine_chunks())
        )
        ranked = (
            suffixes.drop_columns("slot")
            .append_column("rank", rank)
            .filter(rank.is_valid())
        )
        finished = _to_block_row(
            batch_id,
            "finished",
            ranked.filter(pc.equal(ranked["phrases"], ranked["depth"])),
        )
        full_length = ranked.filter(pc.equal(ranked["phrases"], phrases))
        if not (full_length["depth"].to_numpy() > phrases).any():
            return finished
        return pa.concat_tables([_pair_ranks(batch_id, full_length, phrases), finished])

    blocks = rows.where("open IS NOT NULL").select("batch", "open")
    return (
        blocks.groupBy("batch")
        .cogroup(_rank_prefixes(rows).groupBy("of_batch"))
        .applyInArrow(process_batch, PASS_SCHEMA)
    )


def rank_repeated_prefixes(rows: DataFrame) -> DataFrame:
    """Rank the suffixes whose first ``depth`` phrases are repeated, returning ``finished`` blocks per ``batch``.

    ``rows`` is the output of ``first_pass``. Two suffixes of equal depth are both returned with the same ``rank`` if
    and only if their first ``depth`` phrases match.
    """
    passes, phrases = [rows], 1
    while not passes[-1].where("open IS NOT NULL").isEmpty():
        passes.append(materialize_step(_run_doubling_pass, passes[-1], phrases))
        phrases *= 2
    return (
        reduce(DataFrame.union, passes)
        .where("finished IS NOT NULL")
        .select("batch", "finished")
    )
