"""Customer history that the SCD Type 1 dimension overwrites, tracked per load or reconstructed from staged extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starsmith.errors import InvalidData
from starsmith.operators.as_of import join_as_of
from starsmith.operators.keys import require_unique_keys
from starsmith.operators.ordered import OrderedGroups, transform_ordered_groups
from starsmith.operators.upsert import scd2_upsert
from starsmith.plans.batches import RECORD_ORDER, clean_records
from starsmith.plans.dimensions import to_dimension_members, open_preview
from starsmith.plans.staging import stage_customer
from starsmith.runtime.scratch import land
from starsmith.schemas import CUSTOMER
from starsmith.sources.locations import (
    SourceLocation,
    WarehouseLocation,
    open_sources,
    open_warehouse,
)

VERSIONED_CUSTOMERS_TABLE = "dimcustomer_versions"

_TRACKED_COLUMNS = ("firstname", "lastname", "territoryid")


def dim_customer_versioned(
    spark: SparkSession,
    source: SourceLocation,
    warehouse: WarehouseLocation = None,
    effective: date | None = None,
) -> DataFrame:
    """Load and return an SCD Type 2 customer dimension, maintained alongside the Type 1 dimension.

    Each new customer, and each customer whose name or home territory changed, gets a version with a new ``versionkey``.
    The new version starts and the previous one ends on ``effective``, which defaults to the extract's latest order date
    that is not in the future. Raises ``InvalidData`` if that date precedes the start of an existing version. The table
    is seeded from the Type 1 dimension, whose members become versions with a null ``valid_from``.
    """
    target = open_warehouse(spark, warehouse)
    sources, dimension_dfs = open_preview(
        spark, source, target, [CUSTOMER], [*CUSTOMER.source_tables, "src_header"]
    )
    members = to_dimension_members(stage_customer(spark, sources, target), CUSTOMER)
    table = target.table(VERSIONED_CUSTOMERS_TABLE)
    require_unique_keys(members, [CUSTOMER.natural_id], table.name)
    versions = table.read_if_exists()
    if versions is None:
        validity_cols = ["date(NULL) AS valid_from", "date(NULL) AS valid_to"]
        versions = dimension_dfs[CUSTOMER].selectExpr(
            f"{CUSTOMER.key} AS versionkey", *members.columns, *validity_cols
        )
    if effective is None:
        orders_to_date = sources["src_header"].where(
            "date(orderdate) <= current_date()"
        )
        (effective,) = orders_to_date.selectExpr(
            "coalesce(date(max(orderdate)), current_date())"
        ).first()
    (max_valid_from,) = versions.agg(F.max("valid_from")).first()
    if max_valid_from and effective < max_valid_from:
        raise InvalidData(
            f"{table.name} has a version from {max_valid_from} on, so changes cannot start on {effective}"
        )
    table.replace(
        scd2_upsert(
            versions, members, [CUSTOMER.natural_id], lit(effective), "versionkey"
        )
    )
    return table.read()


def _find_version_starts(records: OrderedGroups) -> OrderedGroups:
    tracked_values = struct(*_TRACKED_COLUMNS)
    changes = records.with_previous("previous", tracked_values).where(
        ~tracked_values.eqNullSafe(col("previous"))
    )
    return changes.with_row_number("version").with_next("valid_to", col("valid_from"))


def build_customer_versions(records: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive valid records with the same name and territory into one version."""
    valid_df = clean_records(records).where("NOT malformed")
    valid_df = valid_df.select(
        "customerid",
        *RECORD_ORDER,
        *_TRACKED_COLUMNS,
        col("extracted_at").alias("valid_from"),
    )
    # A redelivered record duplicates the previous one, so it does not start a new version.
    versions = transform_ordered_groups(
        valid_df, ["customerid"], RECORD_ORDER, _find_version_starts, merge_copies=True
    )
    return versions.select(
        "customerid",
        col("version").cast("int"),
        *_TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
    )


def customer_version_history(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Reconstruct each customer's version history from the staged extracts.

    A new version starts whenever a name or the normalized territory differs from the customer's previous record, even
    if it reverts to earlier values. It is valid from that record's extraction time until the next version starts. The
    latest version is open-ended.
    """
    return build_customer_versions(open_sources(spark, source)["customer_batches"])


def orders_with_customer_version(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Join each order to its customer's name and home territory as of the order date.

    The point-in-time join keeps reports stable when a customer moves. ``version`` is null for orders that have no date
    or customer, or that predate the customer's first extract.
    """
    sources = open_sources(spark, source, "src_header", "customer_batches")
    orders = sources["src_header"].select("salesorderid", "orderdate", "customerid")
    versions = land(
        build_customer_versions(sources["customer_batches"]).drop("valid_to")
    )
    joined_df = join_as_of(
        orders,
        versions,
        ["customerid"],
        ("orderdate", "salesorderid"),
        ("valid_from", "version"),
    )
    return joined_df.drop("valid_from").withColumnRenamed(
        "territoryid", "home_territoryid"
    )
