"""Compute per-line signatures for ``set_join`` using NumPy on Arrow batches.

Words are hashed directly from a byte buffer. Spark's built-in functions allocate a string per word and iterate over
arrays without code generation, which costs more than the join itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from starsmith.llm.set_join import HASH_BITS, LEVELS_PER_DOUBLING, JaccardJoin

# All lines in a slice are sorted together. Sort keys drop their low hash bits to store the line index in the high bits.
_TEXT_INDEX_BITS = 8
_SLICE_BYTES = 2**17
_COUNTERS_PER_PAGE = 2**9
_BLOCK_BYTES = 8
# The multipliers of the SplitMix64 generator.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_SIGNATURE_SCHEMA = "doc_id bigint, line_no int, digest binary, size int, parity bigint, prefix array<bigint>"


def _lengths(texts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64)


def _slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Split texts into slices small enough to bound memory usage and fit each text's index in a sort key."""
    size_buckets = np.cumsum(_lengths(texts)) // _SLICE_BYTES
    starts = np.union1d(
        np.arange(0, len(texts), 2**_TEXT_INDEX_BITS),
        np.flatnonzero(np.diff(size_buckets)) + 1,
    )
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def _concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each length in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _block_hashes(blocks: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    """Hash each block with the number of bytes remaining in its word, ignoring bytes past the end of the word."""
    remaining_bytes = remaining_bytes.view(np.uint64)
    hashes = blocks << 8 * (_BLOCK_BYTES - np.minimum(remaining_bytes, _BLOCK_BYTES))
    for multiplier in _MULTIPLIERS:
        hashes ^= hashes >> 32
        hashes *= multiplier
        hashes += remaining_bytes
    return hashes ^ hashes >> 32


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace and return the 64-bit word hashes and the word count of each text."""
    buffer = b" ".join([b"", *texts, b" " * _BLOCK_BYTES])
    codes = np.frombuffer(buffer, np.uint8)
    is_whitespace = (codes == ord(" ")) | (codes >= ord("\t")) & (codes <= ord("\r"))
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    lengths = ends - starts
    blocks = np.ndarray(len(buffer) - _BLOCK_BYTES + 1, "<u8", buffer, strides=(1,))
    hashes = _block_hashes(blocks[starts], lengths)
    long_word_idx = np.flatnonzero(lengths > _BLOCK_BYTES)
    extra_blocks = (lengths[long_word_idx] - 1) // _BLOCK_BYTES
    word_idx = np.repeat(long_word_idx, extra_blocks)
    offsets = _BLOCK_BYTES * (1 + _concat_ranges(extra_blocks))
    np.add.at(
        hashes,
        word_idx,
        _block_hashes(blocks[starts[word_idx] + offsets], lengths[word_idx] - offsets),
    )
    return hashes, np.diff(
        np.searchsorted(starts, np.cumsum(_lengths(texts) + 1)), prepend=0
    )


def _counter_indices(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return hashes.view(np.int64) & num_counters - 1


def frequency_levels(texts: DataFrame, num_counters: int) -> np.ndarray:
    """Return log-scaled word frequencies of the binary ``text`` column as ``num_counters`` bytes, indexed by hash.

    The table size is independent of the corpus. Each task computes partial counts, which are then merged by page.
    """
    page_starts = np.arange(0, num_counters + _COUNTERS_PER_PAGE, _COUNTERS_PER_PAGE)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in batches:
            for chunk in _slices(batch["text"].to_pylist()):
                np.add.at(
                    counts, _counter_indices(hash_words(chunk)[0], num_counters), 1
                )
        nonzero_idx = np.flatnonzero(counts)
        offsets = np.searchsorted(nonzero_idx, page_starts).astype(np.int32)
        page_columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (nonzero_idx, counts[nonzero_idx])
        ]
        pages = pa.record_batch(
            [np.arange(len(offsets) - 1), *page_columns], ["page", "used", "counts"]
        )
        yield pages.filter(np.diff(offsets) > 0)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(page_starts[-1], np.int64)
        pages = np.empty(0, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                batch["used"].flatten().to_numpy(),
                batch["counts"].flatten().to_numpy(),
            )
            pages = np.union1d(pages, batch["page"])
        log_freqs = (
            LEVELS_PER_DOUBLING
            * np.log2(totals.reshape(-1, _COUNTERS_PER_PAGE)[pages] + 1)
        ).astype(np.uint8)
        yield pa.record_batch(
            [pages, pa.array(map(bytes, log_freqs), pa.binary())], ["page", "levels"]
        )

    partials = texts.select("text").mapInArrow(
        count_words, "page bigint, used array<bigint>, counts array<bigint>"
    )
    levels = np.zeros((len(page_starts), _COUNTERS_PER_PAGE), np.uint8)
    for page, buffer in (
        partials.repartition("page")
        .mapInArrow(merge_counts, "page bigint, levels binary")
        .collect()
    ):
        levels[page] = np.frombuffer(buffer, np.uint8)
    return levels.ravel()[:num_counters]


def _signatures(
    lines: list[bytes], levels: np.ndarray, prefix_length: Callable
) -> pa.RecordBatch:
    """Compute ``digest``, ``size``, ``parity`` and ``prefix`` for a slice of lines, all of which must be non-blank."""
    hashes, word_counts = hash_words(lines)
    keys = (
        levels[_counter_indices(hashes, len(levels))].astype(np.uint64) << HASH_BITS
    ) | (hashes >> 64 - HASH_BITS)
    line_keys = np.arange(len(lines), dtype=np.uint64) << 64 - _TEXT_INDEX_BITS
    keys = np.sort(np.repeat(line_keys, word_counts) | (keys >> _TEXT_INDEX_BITS))
    keys = keys[np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))]
    line_starts = np.searchsorted(keys, line_keys)
    sizes = np.diff(line_starts, append=len(keys))
    lengths = np.minimum(prefix_length(sizes), sizes)
    tokens = (
        keys[np.repeat(line_starts, lengths) + _concat_ranges(lengths)]
        << _TEXT_INDEX_BITS
    ).view(np.int64)
    return pa.record_batch(
        {
            "digest": pa.array([sha256(line).digest() for line in lines], pa.binary()),
            "size": sizes.astype(np.int32),
            "parity": np.bitwise_xor.reduceat(1 << (keys & 63), line_starts).view(
                np.int64
            ),
            "prefix": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(lengths)).astype(np.int32), tokens
            ),
        }
    )


def compute_line_signatures(
    texts: DataFrame, join: JaccardJoin, num_counters: int
) -> DataFrame:
    """Return one row per non-blank line, with a ``digest`` of its lowercased text and the signature of its word set."""
    lowercased = texts.select(
        col("doc_id").cast("bigint"), lower("text").cast("binary").alias("text")
    )
    levels = frequency_levels(lowercased, num_counters)
    prefix_length = join.prefix_length

    def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbered_lines = [
                (doc_id, line_no, line)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                for line_no, line in enumerate(text.as_py().split(b"\n"))
                if line.strip()
            ]
            if numbered_lines:
                doc_ids, line_nos, lines = map(list, zip(*numbered_lines))
                signatures = pa.concat_batches(
                    [
                        _signatures(chunk, levels, prefix_length)
                        for chunk in _slices(lines)
                    ]
                )
                id_cols = [
                    pa.array(doc_ids, pa.int64()),
                    pa.array(line_nos, pa.int32()),
                ]
                yield pa.record_batch(
                    [*id_cols, *signatures.columns],
                    ["doc_id", "line_no", *signatures.column_names],
                )

    return lowercased.mapInArrow(build_signatures, _SIGNATURE_SCHEMA)
