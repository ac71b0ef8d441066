"""Find order lines missing from the fact table without a full shuffle of the fact table or the source lines.

Each run writes a ledger with a row count and checksum per order ID range for three datasets: the source lines, the fact
table's line IDs and the pending lines. The next run scans all three and joins only the ranges that differ from the
ledger. In unchanged ranges, the missing lines are exactly the pending lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, expr, lit

from starsmith.functions.sketches import checksum
from starsmith.operators.conform import union_all
from starsmith.operators.lookup import (
    Lookup,
    id_range_width,
    join_lookup,
    join_lookups,
    prefilter_by_keys,
)
from starsmith.runtime.scratch import land
from starsmith.schemas import ID, LINE_IDS, TEXT, build_schema
from starsmith.sources.tables import Warehouse

LEDGER_TABLE = "factsales_ledger"
PENDING_TABLE = "factsales_pending"
LINES_PER_RANGE = 1_000_000

_LEDGER_SCHEMA = build_schema(
    part=TEXT, range_width=ID, order_range=ID, row_count=ID, row_checksum=ID
)


def _find_unloaded_lines(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    anti_lookup = Lookup(prefilter_by_keys(loaded, lines, LINE_IDS), LINE_IDS, "anti")
    return join_lookups(lines, anti_lookup, packed=True).select(*lines.columns)


class MissingLines:
    """Track unloaded order lines. ``rows`` holds the ``lines`` whose IDs are not in ``fact``."""

    def __init__(self, warehouse: Warehouse, fact: DataFrame, lines: DataFrame) -> None:
        self._ledger = warehouse.table(LEDGER_TABLE)
        self._pending = warehouse.table(PENDING_TABLE)
        ledger_df = self._ledger.read_or_empty(_LEDGER_SCHEMA)
        pending_df = self._pending.read_or_empty(lines.schema)
        first_entry = ledger_df.first()
        self._width = (
            first_entry.range_width
            if first_entry
            else id_range_width(lines, "salesorderid", LINES_PER_RANGE)
        )
        loaded_ids = fact.select(*LINE_IDS)
        datasets = {"source": lines, "fact": loaded_ids, "pending": pending_df}
        self._found = land(
            union_all(self._summary(part, df) for part, df in datasets.items())
        )
        if first_entry is None:
            self.rows = land(_find_unloaded_lines(lines, loaded_ids))
            return
        unmatched_df = (
            self._found.unionByName(ledger_df)
            .groupBy(*_LEDGER_SCHEMA.names)
            .count()
            .where("count = 1")
        )
        changed_ranges = land(unmatched_df.select("order_range").distinct())
        self.rows = pending_df
        if not changed_ranges.isEmpty():
            missing_df = self._in(lines, changed_ranges, "semi").join(
                self._in(loaded_ids, changed_ranges, "semi"), list(LINE_IDS), "anti"
            )
            self.rows = land(
                missing_df.unionByName(self._in(pending_df, changed_ranges, "anti"))
            )

    def record(self, added_df: DataFrame) -> None:
        """Update the pending table and ledger after ``added_df`` has been appended to the fact table.

        An interruption is safe: the next run just joins more ranges.
        """
        added_df = added_df.select(*LINE_IDS)
        self._pending.replace(_find_unloaded_lines(self.rows, added_df))
        new_summaries = [
            self._summary("fact", added_df),
            self._summary("pending", self._pending.read()),
        ]
        entries = union_all(
            [self._found.where("part != 'pending'"), *new_summaries]
        ).groupBy(*_LEDGER_SCHEMA.names[:3])
        self._ledger.replace(
            entries.agg(F.sum("row_count"), bit_xor("row_checksum")).toDF(
                *_LEDGER_SCHEMA.names
            )
        )

    def _ranged(self, df: DataFrame) -> DataFrame:
        return df.withColumn("order_range", expr(f"salesorderid DIV {self._width}"))

    def _in(self, df: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
        return join_lookup(self._ranged(df), ranges, "order_range", how).select(
            *df.columns
        )

    def _summary(self, part: str, df: DataFrame) -> DataFrame:
        range_stats = (
            self._ranged(df)
            .groupBy("order_range")
            .agg(count("*"), checksum(*df.columns))
        )
        return range_stats.select(lit(part), lit(self._width).cast(ID), "*").toDF(
            *_LEDGER_SCHEMA.names
        )
