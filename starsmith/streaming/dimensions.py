"""Streaming loads for the dimensions and the customer landing table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from starsmith.operators.lookup import find_new_rows, prefilter_by_id_range
from starsmith.operators.upsert import get_last_per_key
from starsmith.plans.batches import (
    MALFORMED_ID,
    RECORD_ORDER,
    clean_records,
    drop_stale_members,
)
from starsmith.plans.calendars import add_order_days
from starsmith.plans.dimensions import merge_members
from starsmith.runtime.scratch import land
from starsmith.runtime.steps import run_concurrently
from starsmith.schemas import CUSTOMER
from starsmith.sources.tables import Table, Warehouse
from starsmith.streaming.increments import StreamOptions, start_stream

LANDING_TABLE = "customer_records"
STREAM_QUARANTINE_TABLE = "customer_stream_quarantine"


def _append_new_records(table: Table, records: DataFrame) -> None:
    existing_df = prefilter_by_id_range(
        table.read_or_empty(records.schema), records, "recordid"
    )
    table.append(find_new_rows(existing_df, records.distinct(), ["recordid"]))


def _upsert_newer_records(warehouse: Warehouse, records: DataFrame) -> None:
    rename_map = {name: f"last_{name}" for name in RECORD_ORDER}
    records = records.select("customerid", *CUSTOMER.attributes, *RECORD_ORDER)
    latest_df = land(
        get_last_per_key(records, ["customerid"], RECORD_ORDER).withColumnsRenamed(
            rename_map
        )
    )
    target_df = warehouse.table(CUSTOMER.table).read_or_empty(CUSTOMER.schema)
    merge_members(
        warehouse,
        CUSTOMER,
        drop_stale_members(latest_df, target_df, list(rename_map.values())),
    )


def stream_dim_customer(
    records: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Upsert the customer dimension from staged records that may be late, duplicated or malformed.

    Each dimension row stores its source batch and record ids, so a late record never overwrites a newer one. Malformed
    records are deduplicated and written to a quarantine table.
    """

    def process_batch(batch_df: DataFrame, target: Warehouse) -> None:
        cleaned_df = clean_records(batch_df)
        malformed_df = cleaned_df.where("malformed").select(
            "delivered.*", lit(MALFORMED_ID).alias("reason")
        )
        quarantine = partial(
            _append_new_records, target.table(STREAM_QUARANTINE_TABLE), malformed_df
        )
        upsert = partial(
            _upsert_newer_records, target, cleaned_df.where("NOT malformed")
        )
        run_concurrently(target.spark, [quarantine, upsert])

    return start_stream("dim_customer", records, warehouse, options, process_batch)


def stream_dim_date(
    orders: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Extend the date dimension as orders arrive, inserting each date once."""

    def process_batch(batch_df: DataFrame, target: Warehouse) -> None:
        add_order_days(target, batch_df)

    return start_stream("dim_date", orders, warehouse, options, process_batch)


def stream_deduplicate_records(
    records: DataFrame, warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Append staged customer records to the landing table, dropping duplicates no matter how late they arrive."""

    def process_batch(batch_df: DataFrame, target: Warehouse) -> None:
        _append_new_records(target.table(LANDING_TABLE), batch_df)

    return start_stream(
        "deduplicate_records", records, warehouse, options, process_batch
    )
