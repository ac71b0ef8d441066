"""Generate candidates for an exact Jaccard self-join using prefix, length and positional filters (Xiao et al., 2008).

Tokens are ordered globally by ascending frequency. Two sets with enough overlap then share a token in their prefixes,
so only prefixes are joined. Large sets use extended prefixes and must share correspondingly more tokens (Wang et al.,
2012), and a 64-bit parity bitmap gives a lower bound on the size of the symmetric difference (Sandes et al., 2020).
None of the filters produces false negatives.

Sets are identified and ordered by ``doc_id`` and ``line_no``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starsmith.llm.text import let
from starsmith.operators.lookup import join_lookup
from starsmith.runtime.scratch import land
from starsmith.runtime.sizes import fits_in_memory

SET_ID = ["doc_id", "line_no"]
# A token's sort key is its frequency level followed by this many bits of its hash.
HASH_BITS = 56
LEVELS_PER_DOUBLING = 2

# Hash bits dropped from the join key. This makes rows smaller and can only add candidates.
_UNJOINED_BITS = 16
# The frequency table is assembled from pages, each packed into one bigint.
_COUNTERS_PER_PAGE = 8
_TOKENS_PER_EXTRA_HIT = 24
# Lower bound on the sort key of tokens that occur at least 2**8 times.
_MIN_FREQUENT_KEY = 8 * LEVELS_PER_DOUBLING << HASH_BITS
_LARGE_GROUP_SIZE = 32

_Sizes = TypeVar("_Sizes", Column, np.ndarray)


def _counter_index(token_hash: Column, num_counters: int) -> Column:
    return token_hash.bitwiseAND(num_counters - 1)


def token_hashes(tokens: Column) -> Column:
    """Return the distinct hashes of an array of tokens."""
    return array_distinct(transform(tokens, lambda token: xxhash64(token)))


def frequency_table(sets: DataFrame, num_counters: int) -> DataFrame:
    """Return one row with an array of ``num_counters`` bytes: the log-scaled count of ``hashes`` in each bucket.

    Its size is independent of the corpus. Collisions only overestimate token frequencies and never lose a match.
    """
    spark = sets.sparkSession
    # Each task emits at most one row per counter, so using fewer tasks reduces the shuffle.
    tokens = sets.coalesce(spark.sparkContext.defaultParallelism).select(
        explode("hashes").alias("hash")
    )
    counts = tokens.groupBy(
        _counter_index(col("hash"), num_counters).alias("id")
    ).count()
    level = floor(LEVELS_PER_DOUBLING * log2(col("count") + 1))
    shifted_level = call_function(
        "shiftleft", level, (col("id") % _COUNTERS_PER_PAGE * 8).cast("int")
    )
    page_entries = counts.select(
        floor(col("id") / _COUNTERS_PER_PAGE).alias("page"),
        shifted_level.alias("bytes"),
    )
    zero_pages = spark.range(math.ceil(num_counters / _COUNTERS_PER_PAGE)).withColumn(
        "bytes", lit(0)
    )
    pages = (
        page_entries.union(zero_pages)
        .groupBy("page")
        .agg(bit_or("bytes").alias("bytes"))
    )

    def unpack_page(page: Column) -> Column:
        return array(
            *(
                (shiftright(page, 8 * i) % 256).cast("tinyint")
                for i in range(_COUNTERS_PER_PAGE)
            )
        )

    return pages.agg(
        flatten(
            transform(
                sort_array(collect_list(struct("page", "bytes")))["bytes"], unpack_page
            )
        )
    )


def _flip_bit(bits: Column, key: Column) -> Column:
    return bits.bitwiseXOR(
        call_function(
            "shiftleft", lit(1).cast("bigint"), key.bitwiseAND(63).cast("int")
        )
    )


def _floor_multiply(size: _Sizes, ratio: Fraction) -> _Sizes:
    """Compute ``floor(size * ratio)`` using integer arithmetic."""
    if isinstance(size, np.ndarray):
        return size * ratio.numerator // ratio.denominator
    return call_function(
        "div", size.cast("bigint") * ratio.numerator, lit(ratio.denominator)
    ).cast("int")


def _extra_hits(threshold: Fraction, size: _Sizes) -> _Sizes:
    return _floor_multiply(size, threshold / _TOKENS_PER_EXTRA_HIT)


def _prefix_length(threshold: Fraction, shared: Fraction, size: _Sizes) -> _Sizes:
    return _floor_multiply(size, 1 - shared) + 1 + _extra_hits(threshold, size)


def _meets_threshold(count: Column, total: Column, min_ratio: Fraction) -> Column:
    return (
        count.cast("bigint") * min_ratio.denominator
        >= total.cast("bigint") * min_ratio.numerator
    )


def _precedes(left: str, right: str) -> Column:
    left_id, right_id = (col(f"{side}.doc_id") for side in (left, right))
    return (left_id < right_id) | (
        (left_id == right_id) & (col(f"{left}.line_no") < col(f"{right}.line_no"))
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Candidate filters for a Jaccard self-join at a given similarity ``threshold``."""

    threshold: Fraction

    @property
    def prefix_length(self) -> Callable[[_Sizes], _Sizes]:
        """A function mapping set size to prefix length that can be serialised to executors without this class."""
        return partial(_prefix_length, self.threshold, self.threshold)

    def is_match(self, left: Column, right: Column) -> Column:
        """Check whether two arrays of distinct elements meet the similarity threshold."""
        return _meets_threshold(
            F.size(array_intersect(left, right)),
            F.size(left) + F.size(right),
            self._overlap_share,
        )

    def signatures(
        self, sets: DataFrame, frequencies: DataFrame, num_counters: int
    ) -> DataFrame:
        """Replace each set's ``hashes`` array (from ``token_hashes``) with its ``size``, ``parity`` and ``prefix``."""

        def build_sort_keys(levels: Column) -> Column:
            def sort_key(token_hash: Column) -> Column:
                level = get(
                    levels, _counter_index(token_hash, num_counters).cast("int")
                ).cast("bigint")
                return shiftleft(level, HASH_BITS).bitwiseOR(
                    shiftrightunsigned(token_hash, 64 - HASH_BITS)
                )

            # Make the elements non-nullable so that Spark sorts the array without boxing.
            return transform(
                "hashes", lambda token_hash: coalesce(sort_key(token_hash), lit(0))
            )

        # Reference the frequency table only once, so Spark uses one copy per task instead of copying it into each row.
        keys = sort_array(let("levels", build_sort_keys))
        keyed = (
            sets.withColumn("levels", frequencies.scalar())
            .withColumn("keys", keys)
            .drop("levels")
        )
        size = F.size("keys")
        parity = aggregate("keys", lit(0).cast("bigint"), _flip_bit)
        prefix = F.slice("keys", 1, self.prefix_length(size))
        return keyed.withColumns(
            {"size": size, "parity": parity, "prefix": prefix}
        ).drop("hashes", "keys")

    def likely_pairs(self, signatures: DataFrame) -> DataFrame:
        """Pair each set (``later``) with the first sets (``earlier``) to share two adjacent prefix tokens with it.

        This resolves most sets in a large group of template variants with one or two comparisons each. Even the rarest
        tokens of such a template are frequent, so only frequent tokens are considered.
        """
        tokens = signatures.select("*", posexplode("prefix").alias("position", "token"))
        # The last token has no successor, so fall back to the set size.
        next_token = coalesce(get("prefix", col("position") + 1), "size")
        frequent_tokens = tokens.where(col("token") >= _MIN_FREQUENT_KEY)
        sets = frequent_tokens.select(
            xxhash64("token", next_token).alias("family"), *SET_ID, "size", "parity"
        )
        large_groups = land(
            sets.groupBy("family")
            .count()
            .where(col("count") >= _LARGE_GROUP_SIZE)
            .select("family")
        )
        members = land(sets.join(large_groups, "family", "semi"))
        representatives = members.groupBy("family").agg(
            F.min(struct(*SET_ID, "size", "parity")).alias("first")
        )
        pairs = join_lookup(members, land(representatives), "family").alias("set")
        candidates = pairs.where(
            _precedes("first", "set") & self._may_match("first", "set")
        )
        earlier = struct(*(f"first.{name}" for name in SET_ID))
        return candidates.select(
            earlier.alias("earlier"), struct(*SET_ID).alias("later")
        ).distinct()

    def candidate_pairs(
        self, signatures: DataFrame, resolved_ids: DataFrame
    ) -> DataFrame:
        """Return all (``earlier``, ``later``) pairs that pass the filters, unless ``later`` is in ``resolved_ids``.

        Resolved sets are excluded from the probe side, so they are never compared with each other. For two unresolved
        sets the larger one probes, so the smaller can be indexed by a prefix of half the length.
        """
        flags = resolved_ids.withColumn("settled", lit(True))
        signatures = signatures.join(flags, SET_ID, "left").fillna({"settled": False})
        if not fits_in_memory(flags):
            signatures = land(signatures)
        short_prefix = F.slice(
            "prefix",
            1,
            _prefix_length(self.threshold, 2 * self._overlap_share, col("size")),
        )
        index_prefix = when(col("settled"), col("prefix")).otherwise(short_prefix)
        set_columns = [*SET_ID, "size", "parity"]
        index = signatures.select(
            *set_columns, "settled", posexplode(index_prefix).alias("position", "token")
        )
        probes = signatures.where("NOT settled").select(
            *set_columns, posexplode("prefix").alias("position", "token")
        )
        probes, index = (
            side.withColumn("token", shiftright("token", _UNJOINED_BITS))
            for side in (probes, index)
        )
        probe_size = col("probe.size")
        index_size = col("index.size")
        extra_hits = _extra_hits(self.threshold, least(probe_size, index_size))
        max_overlap = least(
            probe_size - col("probe.position"), index_size - col("index.position")
        )
        positional_filter = _meets_threshold(
            max_overlap + extra_hits, probe_size + index_size, self._overlap_share
        )
        order_by_id = col("settled") | (index_size == probe_size)
        order_filter = when(order_by_id, _precedes("index", "probe")).otherwise(
            index_size < probe_size
        )
        hits = probes.alias("probe").join(index.alias("index"), "token")
        hits = hits.where(
            self._may_match("probe", "index") & order_filter & positional_filter
        )
        set_ids = [
            struct(*(f"{side}.{name}" for name in SET_ID))
            for side in ("probe", "index")
        ]
        pair = [least(*set_ids).alias("earlier"), greatest(*set_ids).alias("later")]
        return (
            hits.groupBy(*pair, extra_hits.alias("extra"))
            .count()
            .where("count > extra")
            .select("earlier", "later")
        )

    @property
    def _overlap_share(self) -> Fraction:
        """The minimum overlap of two matching sets, as a fraction of the sum of their sizes."""
        return self.threshold / (1 + self.threshold)

    def _may_match(self, left: str, right: str) -> Column:
        """Apply the length and parity filters. Each gives a lower bound on the size of the symmetric difference."""
        sizes, parities = (
            [col(f"{side}.{name}") for side in (left, right)]
            for name in ("size", "parity")
        )
        min_difference = greatest(
            F.abs(sizes[0] - sizes[1]), bit_count(parities[0].bitwiseXOR(parities[1]))
        )
        return _meets_threshold(
            sizes[0] + sizes[1] - min_difference,
            sizes[0] + sizes[1],
            2 * self._overlap_share,
        )
