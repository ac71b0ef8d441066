"""Anchors for content-defined chunking, which splits identical substrings the same way wherever they occur.

The anchor of a substring is its minimizer (Schleimer et al., 2003): the position in its first quarter whose 8-byte
n-gram has the smallest hash. Consecutive substrings usually share an anchor, and anchors split a text into phrases.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MIN_STRING_BYTES = 16

_GRAM_BYTES = 8
# Hash long texts in blocks of this many positions to bound memory usage.
_BLOCK_SIZE = 2**14
# 2**64 divided by the golden ratio, which gives a well-distributed multiplicative hash (Fibonacci hashing).
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_BITS = np.uint64(2**32 - 1)


class Anchors(NamedTuple):
    """The anchors of a text, ordered by position.

    The ``strings[i]`` consecutive substrings starting from byte ``first[i]`` share the anchor at ``positions[i]``.
    Each contains the anchor's core (the next ``core_phrases[i]`` phrases), and any identical substring has the same
    core at the same offset. Anchors near the end of the text have no substrings.
    """

    positions: np.ndarray
    first: np.ndarray
    strings: np.ndarray
    core_phrases: np.ndarray


def _minimizers(text: bytes, window: int) -> np.ndarray:
    """Return the leftmost position with the smallest hash in each sliding window of ``window`` positions."""
    ngrams = np.ndarray(len(text) - _GRAM_BYTES + 1, "<u8", text, strides=(1,))
    packed_keys = (ngrams * _MULTIPLIER) & ~_POSITION_BITS | np.arange(
        len(ngrams), dtype=np.uint64
    )
    span = 1
    while span < window:
        step = min(span, window - span)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        span += step
    return (packed_keys & _POSITION_BITS).astype(np.int32)


def find_anchors(text: bytes, length: int) -> Anchors:
    """Find the anchors of all ``length``-byte substrings of ``text``, which must be at least ``length`` bytes long."""
    window = length // 4
    overlap = window + _GRAM_BYTES - 2
    block_starts = range(0, len(text) - overlap, _BLOCK_SIZE)
    minimizers = np.concatenate(
        [
            i + _minimizers(text[i : i + _BLOCK_SIZE + overlap], window)
            for i in block_starts
        ]
    )
    bounds = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)]]
    )
    run_starts = bounds[:-1]
    positions = minimizers[bounds[:-1]]
    substring_counts = np.maximum(
        np.minimum(bounds[1:], len(text) - length + 1) - run_starts, 0
    )
    # Every substring extends at least length - window + 1 bytes from its anchor. The core ends at the last anchor
    # that is fully determined by those bytes.
    last_windows = np.minimum(
        positions + length - 2 * window - _GRAM_BYTES + 2, len(minimizers) - 1
    )
    core_ends = np.searchsorted(positions, minimizers[last_windows])
    return Anchors(
        positions, run_starts, substring_counts, core_ends - np.arange(len(positions))
    )
