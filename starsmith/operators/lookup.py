"""Many-to-one joins that handle skewed join keys.

Lookups within Spark's broadcast threshold need no special handling. Larger stored tables are measured and still
broadcast if memory allows and doing so avoids a much larger shuffle. Otherwise, hot keys are detected by sampling; their
rows are salted across tasks and the matching lookup row is replicated per salt. Sampling only affects the plan: every
row is joined. Large inputs with flat columns can be shuffled as compressed blocks, greatly reducing disk and network I/O.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from starsmith.functions.dates import to_day
from starsmith.functions.sketches import frequent_values
from starsmith.operators.packed import can_join_packed, join_packed
from starsmith.runtime.scratch import land
from starsmith.runtime.sizes import (
    broadcast_allowance,
    fits_in_memory,
    estimate_hash_table_bytes,
    is_larger_by_factor,
    estimate_packed_partitions,
    get_shuffle_partitions,
)

SAMPLE_FRACTION = 0.01
SALTS_PER_TASK = 8

_SALT = "_salt"
# The input must be this many times the size of the lookup table for a large broadcast to be worthwhile.
_BROADCAST_GAIN = 4
_JOIN_TYPES = ("inner", "left", "semi", "anti")


@dataclass(frozen=True, eq=False)
class Lookup:
    """A join to the lookup table ``members``, which must be unique on the join keys ``on``.

    ``stored`` indicates that ``members`` consists of flat columns of a stored table, so measuring it only takes a scan.
    """

    members: DataFrame
    on: str | Sequence[str]
    how: str = "inner"
    stored: bool = False

    def __post_init__(self) -> None:
        if self.how not in _JOIN_TYPES:
            raise ValueError(f"A lookup is one of {_JOIN_TYPES}, not {self.how!r}")

    @property
    def keys(self) -> list[str]:
        return [self.on] if isinstance(self.on, str) else list(self.on)

    @property
    def fingerprint(self) -> Column:
        """Integer hash of a join key of any type or width. Null keys are hashed too, since they can cause skew."""
        return xxhash64(*self.keys)


def _select_broadcast_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> list[Lookup]:
    """Select stored lookups above Spark's threshold, smallest first, that together fit the ``broadcast_allowance``."""
    large_lookups = [
        lookup
        for lookup in lookups
        if lookup.stored and not fits_in_memory(lookup.members)
    ]
    candidates = [
        lookup
        for lookup in large_lookups
        if is_larger_by_factor(df, lookup.members, _BROADCAST_GAIN)
    ]
    if not candidates or not (max_bytes := broadcast_allowance(df.sparkSession)):
        return []
    sizes = {lookup: estimate_hash_table_bytes(lookup.members) for lookup in candidates}
    candidates.sort(key=sizes.get)
    return [
        lookup
        for lookup, total in zip(candidates, accumulate(map(sizes.get, candidates)))
        if total <= max_bytes
    ]


def _find_skewed_keys(
    df: DataFrame, shuffle_lookups: Sequence[Lookup], num_partitions: int
) -> dict[Lookup, dict[int, float]]:
    """For each shuffle lookup, map the hashes of keys that would fill at least half a task to their load in tasks.

    Each lookup has at most two such keys per partition. A single pass over a sample covers all lookups.
    """
    if not shuffle_lookups or fits_in_memory(df):
        return {}
    sketches = [
        frequent_values(lookup.fingerprint, 0.5 / num_partitions)
        for lookup in shuffle_lookups
    ]
    sample_size, *key_counts = (
        df.sample(SAMPLE_FRACTION, seed=0).agg(F.count("*"), *sketches).first()
    )
    loads = [
        {key: count * num_partitions / sample_size for key, count in counts}
        for counts in key_counts
    ]
    return dict(zip(shuffle_lookups, loads, strict=True))


def _salt_count(fingerprint: Column, hot: Mapping[int, float]) -> Column:
    """Return each key's salt count: a power of four that scales with its load, to limit replication of lookup rows."""
    keys_by_salt_count = defaultdict(list)
    for key, task_load in hot.items():
        keys_by_salt_count[
            4 ** math.ceil(math.log(SALTS_PER_TASK * task_load, 4))
        ].append(key)
    return coalesce(
        *(
            when(fingerprint.isin(keys), num_salts)
            for num_salts, keys in keys_by_salt_count.items()
        ),
        lit(1),
    )


def _shuffled_join(
    df: DataFrame,
    lookup: Lookup,
    hot: Mapping[int, float],
    salt_columns: Sequence[str],
    packed_partitions: int,
) -> DataFrame:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    members, keys = lookup.members, lookup.keys
    if hot:
        num_salts = _salt_count(lookup.fingerprint, hot)
        # The salt is deterministic, so a retried task sends each row to the same partition.
        df = df.withColumn(_SALT, pmod(F.hash(*keys, *salt_columns), num_salts))
        members = members.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
        keys = [*keys, _SALT]
    if packed_partitions and can_join_packed(df, members, keys):
        return join_packed(df, members, keys, lookup.how, packed_partitions).drop(_SALT)
    # Lookup keys are unique, so they partition evenly. If each partition fits in memory, a hash join avoids the sort.
    if fits_in_memory(members, tasks=num_partitions):
        members = members.hint("shuffle_hash")
    return df.join(members, keys, lookup.how).drop(_SALT)


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    any_order: bool = False,
    packed: bool = False,
    without: Collection[str] = (),
) -> DataFrame:
    """Join ``df`` to each lookup in turn. Null keys never match.

    ``df`` may be sampled first, so pass a scan or a materialized DataFrame rather than an expensive plan. Include an id
    column: rows with a hot key are salted by their other values, excluding decimals, which are slow to hash.

    With ``any_order``, shuffle joins run first, narrowest lookup first, so that fewer added columns are shuffled.
    With ``packed``, a large ``df`` is joined using ``join_packed``, so both sides should have only the required columns.
    Columns listed in ``without`` are excluded from the result and dropped as soon as no remaining lookup needs them.
    """
    broadcast_lookups = _select_broadcast_lookups(df, lookups)
    shuffle_lookups = [
        lookup
        for lookup in lookups
        if lookup not in broadcast_lookups and not fits_in_memory(lookup.members)
    ]
    packed_partitions = (
        estimate_packed_partitions(df, *(lookup.members for lookup in shuffle_lookups))
        if packed and shuffle_lookups
        else 0
    )
    skewed_keys = _find_skewed_keys(
        df,
        shuffle_lookups,
        max(packed_partitions, get_shuffle_partitions(df.sparkSession)),
    )
    if any_order:
        lookups = sorted(
            lookups,
            key=lambda lookup: (lookup not in skewed_keys, len(lookup.members.columns)),
        )
    joined = df
    for index, lookup in enumerate(lookups):
        if without:
            joined = joined.drop(
                *set(without).difference(*(pending.keys for pending in lookups[index:]))
            )
        if lookup in skewed_keys:
            schema = joined.schema if without else df.schema
            salt_columns = [
                field.name
                for field in schema
                if not isinstance(field.dataType, DecimalType)
            ]
            joined = _shuffled_join(
                joined, lookup, skewed_keys[lookup], salt_columns, packed_partitions
            )
        else:
            members = (
                broadcast(lookup.members)
                if lookup in broadcast_lookups
                else lookup.members
            )
            joined = joined.join(members, lookup.keys, lookup.how)
    return joined.drop(*without)


def join_lookup(
    df: DataFrame, members: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single lookup table. See ``join_lookups``."""
    return join_lookups(df, Lookup(members, on, how))


def join_hierarchy(df: DataFrame, levels: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left join (table, key) levels from child to parent, each supplying the next join key. Unmatched rows are kept."""
    for members, key in levels:
        df = join_lookup(df, members, key, "left")
    return df


def join_on_date(
    df: DataFrame, timestamp_column: str, calendar: DataFrame, date_column: str
) -> DataFrame:
    """Join ``df`` to ``calendar`` on the date of ``timestamp_column``, dropping rows with no matching date."""
    day = to_day(date_column)
    return join_lookup(
        df.withColumn(date_column, to_day(timestamp_column)),
        calendar.withColumn(date_column, day),
        date_column,
    )


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``stored`` rows whose key is in ``batch``.

    If the batch is small and the table is large, the table is filtered during the scan so later joins don't shuffle it.
    """
    batch_keys = batch.select(*keys)
    if fits_in_memory(stored) or not fits_in_memory(batch_keys):
        return stored
    return land(stored.join(batch_keys, list(keys), "semi").select(*stored.columns))


def prefilter_by_id_range(
    stored: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Return a superset of the ``stored`` rows whose integer id is between the batch's minimum and maximum.

    Ids increase over time, so for a recent batch, Parquet statistics let the scan skip most of a large table.
    """
    if fits_in_memory(stored):
        return stored
    min_id, max_id = batch.agg(F.min(column), F.max(column)).first()
    return stored.where(col(column).between(min_id, max_id))


def id_range_width(df: DataFrame, column: str, rows_per_range: int) -> int:
    """Estimate the range width of the integer id ``column`` that holds ``rows_per_range`` rows, even for sparse ids."""
    min_id, max_id, count = df.agg(
        F.min(column), F.max(column), F.count(column)
    ).first()
    span = max_id - min_id + 1 if count else 1
    return min(max(span * rows_per_range // max(count, 1), 1), 2**63 - 1)


def find_new_rows(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored``. ``batch`` must be unique on ``keys``."""
    return batch.join(
        prefilter_by_keys(stored.select(*keys), batch, keys), list(keys), "anti"
    ).select(*batch.columns)
