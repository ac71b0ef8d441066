"""Load a backlog of staged customer extracts, which may contain redelivered, conflicting and malformed records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starsmith.functions.numbers import default_zero, try_clean_id
from starsmith.functions.text import concat_skip_nulls
from starsmith.operators.keys import key_violations
from starsmith.operators.lookup import join_lookup, prefilter_by_keys
from starsmith.operators.upsert import get_last_per_key
from starsmith.plans.dimensions import merge_members, open_load, open_preview
from starsmith.runtime.scratch import land
from starsmith.runtime.steps import run_concurrently
from starsmith.schemas import CUSTOMER
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_sources,
    open_warehouse,
)

logger = logging.getLogger(__name__)

REJECTED_BATCHES_TABLE = "customer_batches_refused"
QUARANTINE_TABLE = "customer_quarantine"
REGISTER_TABLE = "customer_register"

MALFORMED_ID = "malformed_id"
DUPLICATE_ID = "repeated_id"
RECORD_ORDER = ("batchid", "recordid")


def clean_records(df: DataFrame) -> DataFrame:
    """Clean the ids and add ``fullname``. An invalid territory id becomes null and sets ``malformed``.

    The raw record is preserved in the ``delivered`` struct.
    """
    column_exprs = {
        "delivered": struct(*df.columns),
        "customerid": default_zero("customerid"),
        "territoryid": try_clean_id("territoryid"),
        "fullname": concat_skip_nulls("firstname", "lastname"),
    }
    return df.withColumns(column_exprs).withColumn("malformed", isnull("territoryid"))


def repaired_ids(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return the cleaned ids of each staged record, flagging those that cannot be parsed.

    A null customer id becomes 0. A null or NaN territory id becomes 0, and a decimal value is rounded half away from
    zero. Non-numeric text or a value that overflows 64 bits becomes null and is flagged as ``malformed``.
    """
    records_df = open_sources(spark, source)["customer_batches"].select(
        "recordid", "customerid", "territoryid"
    )
    cleaned_df = records_df.distinct().select(
        "recordid",
        default_zero("customerid").alias("customerid"),
        col("territoryid").alias("territory_text"),
        try_clean_id("territoryid").alias("territoryid"),
    )
    return cleaned_df.withColumn("malformed", isnull("territoryid"))


def repeated_batch_keys(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Find customer ids that are duplicated within a batch after cleaning, which would make its upsert fail.

    The row, distinct record and null id counts distinguish redeliveries from real conflicts, and show where ids
    collide only because null defaults to 0.
    """
    records_df = open_sources(spark, source)["customer_batches"]
    return key_violations(
        records_df.withColumns(
            {"was_null": isnull("customerid"), "customerid": default_zero("customerid")}
        ),
        ["batchid", "customerid"],
        count_distinct("recordid").alias("distinct_records"),
        count_if("was_null").alias("null_ids"),
    )


def find_rejected_batches(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per batch of cleaned records that an upsert would reject, with the ``reason``."""
    customer_counts_df = cleaned_df.groupBy("batchid", "customerid").agg(
        count("*").alias("row_count"), count_if("malformed").alias("malformed_rows")
    )
    batch_counts_df = customer_counts_df.groupBy("batchid").agg(
        F.sum("malformed_rows").alias("malformed_rows"),
        count_if(col("row_count") > 1).alias("repeated_ids"),
    )
    reasons = [
        when(col("malformed_rows") > 0, MALFORMED_ID),
        when(col("repeated_ids") > 0, DUPLICATE_ID),
    ]
    return batch_counts_df.withColumn("reason", concat_ws(", ", *reasons)).where(
        "reason != ''"
    )


def drop_stale_members(
    members_df: DataFrame, dim_df: DataFrame, version_columns: Sequence[str]
) -> DataFrame:
    """Drop incoming members that are older than their existing dimension row, compared by ``version_columns``."""
    dim_df = prefilter_by_keys(dim_df, members_df, ["customerid"]).unionByName(
        members_df.limit(0), allowMissingColumns=True
    )
    # Nulls sort first in a struct, so any incoming record is newer than a dimension row that has no version yet.
    versions_df = dim_df.select("customerid", struct(*version_columns).alias("shown"))
    is_current = isnull("shown") | (struct(*version_columns) >= col("shown"))
    return land(
        members_df.join(versions_df, "customerid", "left")
        .where(is_current)
        .drop("shown")
    )


def replay_customer_batches(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Apply the backlog in batch order, rejecting invalid batches in full and recording them in a table.

    A batch is invalid if it has a malformed territory id or a duplicate customer id. SCD Type 1 keeps only the latest
    accepted values, so a single upsert is equivalent to one per batch. Returns the dimension, where ``last_batchid``
    identifies each member's source batch. A late-arriving batch never overwrites data from a newer one.
    """
    sources, target = open_load(
        spark, source, warehouse, [CUSTOMER], ["customer_batches"]
    )
    cleaned_df = clean_records(sources["customer_batches"]).drop("delivered")
    rejected_df = target.publish(
        REJECTED_BATCHES_TABLE, find_rejected_batches(cleaned_df)
    )
    logger.info("Refused batches and their reasons are in %s", REJECTED_BATCHES_TABLE)
    accepted_df = join_lookup(
        cleaned_df, rejected_df.select("batchid"), "batchid", "anti"
    )
    members_df = accepted_df.selectExpr(
        "customerid", "fullname", "territoryid", "batchid AS last_batchid"
    )
    latest_df = land(get_last_per_key(members_df, ["customerid"], ["last_batchid"]))
    dim_df = target.table(CUSTOMER.table).read_or_empty(CUSTOMER.schema)
    merge_members(
        target, CUSTOMER, drop_stale_members(latest_df, dim_df, ["last_batchid"])
    )
    return target.read(CUSTOMER.table)


def dim_customer_quarantine(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Apply the backlog, quarantining invalid records instead of rejecting their batch. Returns each record's outcome.

    A record is quarantined unchanged as 'malformed_id' if its territory id is malformed, or as 'repeated_id' if its
    batch has another well-formed record for the same customer. A customer's latest valid record is 'inserted' or
    'updated'. Earlier records, and any older than the member's ``last_batchid``, are 'superseded'.
    """
    sources, target = open_load(
        spark, source, warehouse, [CUSTOMER], ["customer_batches"]
    )
    dim_df = target.table(CUSTOMER.table).read_or_empty(CUSTOMER.schema)
    cleaned_df = land(
        clean_records(sources["customer_batches"].distinct()).drop(
            "firstname", "lastname"
        )
    )
    batch_key = ["batchid", "customerid"]
    duplicate_keys_df = land(
        key_violations(cleaned_df.where("NOT malformed"), batch_key)
    )
    reason = when(col("malformed"), MALFORMED_ID).when(
        isnotnull("row_count"), DUPLICATE_ID
    )
    checked_df = join_lookup(
        cleaned_df, duplicate_keys_df, batch_key, "left"
    ).withColumn("reason", reason)

    valid_df = checked_df.where("reason IS NULL").select(
        *RECORD_ORDER, CUSTOMER.natural_id, *CUSTOMER.attributes
    )
    latest_df = land(
        get_last_per_key(valid_df, ["customerid"], RECORD_ORDER)
    ).withColumn("last_batchid", col("batchid"))
    latest_df = drop_stale_members(latest_df, dim_df, ["last_batchid"])
    invalid_df = checked_df.where("reason IS NOT NULL").select("delivered.*", "reason")
    write_quarantine = partial(target.table(QUARANTINE_TABLE).replace, invalid_df)
    run_concurrently(
        spark,
        [
            write_quarantine,
            partial(merge_members, target, CUSTOMER, latest_df.drop(*RECORD_ORDER)),
        ],
    )

    applied_df = latest_df.join(
        dim_df.select(CUSTOMER.natural_id, CUSTOMER.key), "customerid", "left"
    ).select(
        "recordid",
        when(isnull(CUSTOMER.key), "inserted").otherwise("updated").alias("effect"),
    )
    outcome = coalesce("reason", "effect", lit("superseded")).alias("outcome")
    return checked_df.join(applied_df, "recordid", "left").select(
        "recordid", "batchid", "customerid", outcome
    )


def register_customers(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Maintain an insert-only register of each customer's first-seen name.

    The register is seeded from the customer dimension. Later entries include the id of their source record.
    """
    sources, dimensions = open_preview(
        spark, source, warehouse, [CUSTOMER], ["customer_batches"]
    )
    register = open_warehouse(spark, warehouse).table(REGISTER_TABLE)
    if not register.exists():
        register.replace(
            dimensions[CUSTOMER].selectExpr(
                "customerid", "fullname", "bigint(NULL) AS recordid"
            )
        )
    cleaned_df = clean_records(sources["customer_batches"]).select(
        "customerid", "fullname", *RECORD_ORDER
    )
    register.insert_if_absent(
        cleaned_df,
        ["customerid"],
        RECORD_ORDER,
        columns=["customerid", "fullname", "recordid"],
    )
    return register.read()
