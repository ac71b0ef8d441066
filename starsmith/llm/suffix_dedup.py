"""Remove long duplicate substrings from a corpus (Lee et al., 2022) using a sparse suffix array.

Sorting one suffix per byte would shuffle on the order of a hundred times the corpus size. Equal substrings have their
``anchors`` at the same offset, so only suffixes starting at anchors are sorted, using ``prefix_doubling`` over phrases.
This identifies anchors that share a core. Comparing the bytes on both sides of the core then determines exactly which
substrings are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    substring,
    transform,
    zip_with,
)

from starsmith.llm.anchors import MIN_STRING_BYTES, find_anchors
from starsmith.llm.corpus import select_texts
from starsmith.llm.prefix_doubling import (
    PASS_SCHEMA,
    first_pass,
    rank_repeated_prefixes,
)
from starsmith.llm.text import let
from starsmith.operators.lookup import join_lookup
from starsmith.operators.packed import coalesce_batches, deserialize_blocks
from starsmith.runtime.scratch import land, materialize_step
from starsmith.runtime.sizes import get_shuffle_partitions

# Cores with more distinct contexts than this are treated as skewed and compared across the cluster, not in one task.
CONTEXTS_PER_TASK = 10_000

_SUFFIXES_PER_BATCH = 2**16
# Tables containing text dominate the job's disk usage, so they use a stronger compression codec.
_TEXT_CODEC = "zstd"
_CORE_KEYS = ["depth", "rank"]
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
# A core spans bytes ``start`` to ``end`` and is shared by ``strings`` consecutive substrings starting at ``first``.
_MEASURES = ["depth", "reach", "first", "strings", "start", "end"]
_CORES_TYPE = "array<struct<depth: int, rank: bigint, first: int, strings: int, start: int, end: int>>"


def _unique_phrases(texts: DataFrame, length: int) -> DataFrame:
    """Return, per document, the indices of phrases whose hash occurs once. Their suffixes are known to be unique."""

    def hash_phrases(text: bytes) -> list[int]:
        bounds = pairwise(find_anchors(text, length).positions.tolist())
        return [xxhash.xxh3_64_intdigest(text[start:end]) >> 1 for start, end in bounds]

    @arrow_udf("array<bigint>")
    def hash_phrases_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [hash_phrases(text.as_py()) for text in batch], pa.list_(pa.int64())
        )

    phrases = texts.select(
        "doc_id", posexplode(hash_phrases_udf("text")).alias("place", "hash")
    )
    unique_hashes = (
        phrases.groupBy("hash")
        .agg(count("*").alias("n"), F.min("doc_id"), F.min("place"))
        .where("n = 1")
    )
    unique_indices = unique_hashes.drop("hash", "n").toDF("doc_id", "place")
    return (
        unique_indices.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("place").alias("unique"))
    )


def _list_to_numpy(listed: pa.ListScalar) -> np.ndarray:
    return listed.values.to_numpy() if listed.is_valid else np.empty(0, int)


def _extract_suffixes(
    doc_id: int, text: bytes, unique_indices: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield a batch with one row per phrase of the cores that contain no unique phrase, if there are any."""
    positions, first_offsets, substring_counts, depths = find_anchors(text, length)
    indices = np.arange(len(positions))
    num_unique_before = np.searchsorted(np.sort(unique_indices), indices)
    depths = depths * (
        (substring_counts > 0)
        & (num_unique_before[indices + depths] == num_unique_before)
    )
    reaches = np.maximum.accumulate(indices + depths) - indices
    selected = np.flatnonzero(reaches)
    if len(selected):
        buffers = [None, pa.py_buffer(positions), pa.py_buffer(text)]
        phrases = pa.Array.from_buffers(pa.binary(), len(indices) - 1, buffers).take(
            selected
        )
        measures = np.array(
            [
                depths,
                reaches,
                first_offsets,
                substring_counts,
                positions,
                positions[indices + depths],
            ],
            np.int32,
        )
        columns = [
            np.full(len(selected), doc_id),
            phrases,
            *measures.take(selected, axis=1),
        ]
        yield pa.record_batch(columns, ["doc_id", "phrase", *_MEASURES])


def _candidate_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Run ``first_pass`` on the suffixes that may be duplicates. Each batch is keyed by its first ``doc_id``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        suffix_batches = chain.from_iterable(
            _extract_suffixes(
                doc_id.as_py(), text.as_py(), _list_to_numpy(unique_indices), length
            )
            for batch in batches
            for doc_id, text, unique_indices in zip(*batch.columns)
        )
        for coalesced in coalesce_batches(_SUFFIXES_PER_BATCH, suffix_batches):
            yield from first_pass(
                coalesced["doc_id"][0].as_py(), coalesced
            ).to_batches()

    return texts.join(
        materialize_step(_unique_phrases, texts, length), "doc_id", "left"
    ).mapInArrow(process_partition, PASS_SCHEMA)


def _cores_by_document(blocks: pa.Table) -> pa.Table:
    suffixes = deserialize_blocks(blocks["finished"]).sort_by("doc_id")
    doc_ids, starts = np.unique(suffixes["doc_id"].to_numpy(), return_index=True)
    cores = (
        suffixes.select([*_CORE_KEYS, "first", "strings", "start", "end"])
        .to_struct_array()
        .combine_chunks()
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "cores": pa.ListArray.from_arrays(np.append(starts, len(cores)), cores),
        }
    )


def _repeated_cores(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's ``cores`` that occur more than once in the corpus, with their ranks."""
    ranked = rank_repeated_prefixes(
        materialize_step(_candidate_suffixes, texts, length, compression=_TEXT_CODEC)
    )
    return ranked.groupBy("batch").applyInArrow(
        _cores_by_document, f"doc_id bigint, cores {_CORES_TYPE}"
    )


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return text.substr(start + 1, end - start)


def _with_cores(texts: DataFrame, cores: DataFrame) -> DataFrame:
    """Join texts to their cores, materialising a semi join first to avoid shuffling all texts and cores at once."""
    matched_texts = materialize_step(
        lambda df: df.join(cores, "doc_id", "semi"), texts, compression=_TEXT_CODEC
    )
    return matched_texts.join(cores, "doc_id")


def _contexts(texts: DataFrame, cores: DataFrame, length: int) -> DataFrame:
    """Return the distinct contexts of each repeated core, with their count (``copies``) and, if unique, their location.

    ``flanks`` holds the bytes of the anchor's substrings outside the core; its first ``lead`` bytes precede the core.
    """

    def with_flanks(text: Column, core: Column) -> Column:
        right_flank = _slice_text(
            text, core["end"], core["first"] + core["strings"] - 1 + length
        )
        return core.withField(
            "flanks",
            concat(_slice_text(text, core["first"], core["start"]), right_flank),
        )

    contexts = let(
        "text", lambda text: transform("cores", lambda core: with_flanks(text, core))
    )
    occurrences = materialize_step(
        _with_cores, texts, cores, compression=_TEXT_CODEC
    ).select("doc_id", inline(contexts))
    grouped = occurrences.groupBy(
        *_CORE_KEYS, (col("start") - col("first")).alias("lead"), "strings", "flanks"
    )
    return grouped.agg(
        count("*").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
    )


def _strings_seen_once(contexts: DataFrame) -> DataFrame:
    substrings = contexts.withColumn(
        "shift", explode(sequence(lit(0), col("strings") - 1))
    )
    core_offset = col("lead") - col("shift")
    flanks = substring(
        "flanks", col("shift") + 1, F.length("flanks") - col("strings") + 1
    )
    counts = substrings.groupBy(*_CORE_KEYS, core_offset, flanks).agg(
        F.sum("copies").alias("n"),
        F.min("doc_id").alias("doc_id"),
        F.min(col("start") - core_offset).alias("first"),
    )
    return counts.where("n = 1").select("doc_id", "first")


def _unique_strings(texts: DataFrame, cores: DataFrame, length: int) -> DataFrame:
    """Find each document's unique substrings that have a repeated core. These occur at the edges of duplicate spans."""
    contexts = materialize_step(
        _contexts, texts, cores, length, compression=_TEXT_CODEC
    )
    core_stats = contexts.groupBy(*_CORE_KEYS).agg(
        count("*").alias("contexts"), F.min("copies").alias("fewest")
    )
    candidates = land(
        join_lookup(contexts, land(core_stats.where("fewest = 1")), _CORE_KEYS)
    )
    is_skewed = col("contexts") > CONTEXTS_PER_TASK
    # Use a fixed partition count, because AQE would coalesce partitions based on their size before the explode.
    by_core = candidates.where(~is_skewed).repartition(
        get_shuffle_partitions(texts.sparkSession), *_CORE_KEYS
    )
    unique_offsets = _strings_seen_once(by_core).union(
        _strings_seen_once(candidates.where(is_skewed))
    )
    return unique_offsets.groupBy("doc_id").agg(collect_list("first").alias("unique"))


def _merge_strings(
    first_offsets: np.ndarray,
    counts: np.ndarray,
    unique_offsets: np.ndarray,
    length: int,
) -> list[tuple[int, int]]:
    """Merge runs of substrings into maximal byte ranges, excluding substrings that start at ``unique_offsets``."""
    is_duplicate = np.zeros((first_offsets + counts).max(), bool)
    is_duplicate[
        np.arange(counts.sum())
        + np.repeat(first_offsets + counts - np.cumsum(counts), counts)
    ] = True
    is_duplicate[unique_offsets] = False
    starts = np.flatnonzero(is_duplicate)
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1)
    return [(int(run[0]), int(run[-1]) + length) for run in runs if len(run)]


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    @arrow_udf(_SPANS_TYPE)
    def merge_spans(
        first_offsets: pa.Array, counts: pa.Array, unique_offsets: pa.Array
    ) -> pa.Array:
        spans = [
            _merge_strings(*map(_list_to_numpy, row), length)
            for row in zip(first_offsets, counts, unique_offsets)
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    texts = texts.where(F.length("text") >= length)
    cores = materialize_step(_repeated_cores, texts, length)
    joined = cores.join(
        materialize_step(_unique_strings, texts, cores, length), "doc_id", "left"
    )
    return joined.select(
        "doc_id", merge_spans("cores.first", "cores.strings", "unique").alias("spans")
    )


def remove_repeated_strings(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return each document's ``n_bytes``, removed byte ranges (``spans``, end exclusive) and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position, in
    the same or another document, overlapping or not. All occurrences are removed, and a span boundary may split a
    multi-byte character. Null is treated as empty, and shorter texts are unchanged. Rows sharing a ``doc_id`` are
    treated as one document rather than as duplicates, rows without one are dropped, and other columns are ignored.
    """
    if min_bytes < MIN_STRING_BYTES:
        raise ValueError(
            f"Repeats must be at least {MIN_STRING_BYTES} bytes long, not {min_bytes}"
        )
    texts = select_texts(documents).withColumn("text", col("text").cast("binary"))
    with_spans = texts.join(
        materialize_step(_repeated_spans, texts, min_bytes), "doc_id", "left"
    )
    with_spans = with_spans.withColumns(
        {
            "n_bytes": F.length("text").cast("bigint"),
            "spans": coalesce("spans", array().cast(_SPANS_TYPE)),
        }
    )
    starts = array_prepend("spans.end", lit(0).cast("bigint"))
    ends = array_append("spans.start", col("n_bytes"))
    retained_segments = let(
        "text",
        lambda text: zip_with(
            starts,
            ends,
            lambda start, end: _slice_text(text, start, end).cast("string"),
        ),
    )
    return with_spans.select(
        "doc_id",
        "n_bytes",
        "spans",
        concat_ws("", retained_segments).cast("binary").alias("kept"),
    )
