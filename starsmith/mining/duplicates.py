"""Detect likely duplicate customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, lit, split

from starsmith.functions.text import UNKNOWN, concat_strict, normalize_name
from starsmith.operators.components import connected_components
from starsmith.operators.lookup import join_lookup
from starsmith.operators.similarity import find_single_edit_pairs
from starsmith.plans.dimensions import open_preview
from starsmith.plans.staging import customer_rows
from starsmith.runtime.scratch import materialize
from starsmith.schemas import CUSTOMER
from starsmith.sources.files import Sources
from starsmith.sources.locations import SourceLocation, WarehouseLocation, open_sources


def _current_names(sources: Sources) -> DataFrame:
    name = concat_strict("firstname", "lastname").alias("fullname")
    return customer_rows(sources, keep_nulls=True).select(
        "customerid", name, "territoryid"
    )


def _match_keys(sources: Sources, stored: DataFrame) -> DataFrame:
    """Return each account's match keys: its person ID, and its current and stored names within a territory."""
    names = _current_names(sources).unionByName(
        stored.select(CUSTOMER.natural_id, *CUSTOMER.attributes)
    )
    name = normalize_name("fullname")
    is_matchable = (
        (col("territoryid") != 0)
        & (name != "")
        & ~array_contains(split(name, " "), UNKNOWN.lower())
    )
    # Only person keys have an empty name, so person IDs cannot collide with territory IDs.
    person_keys = (
        sources["src_customer"]
        .dropna(subset="personid")
        .select("customerid", lit(""), "personid")
    )
    name_keys = names.where(is_matchable).select("customerid", name, "territoryid")
    return name_keys.union(person_keys).toDF("customerid", "name", "id")


def duplicate_customer_groups(
    spark: SparkSession, source: SourceLocation, warehouse: WarehouseLocation = None
) -> DataFrame:
    """Transitively group accounts that share a person ID, or a current or stored name within a territory.

    Name matching ignores case and extra spaces. Names that are empty, contain UNKNOWN or have no territory never
    match. The group ID is the group's smallest customer ID; an unmatched account forms its own group.
    """
    sources, stored = open_preview(
        spark, source, warehouse, [CUSTOMER], CUSTOMER.source_tables
    )
    keys = materialize(_match_keys(sources, stored[CUSTOMER]))
    # Link each account to the smallest customer ID with the same key, which keeps the edge count linear.
    id_ranges = keys.groupBy("name", "id").agg(
        F.min("customerid").alias("first"), F.max("customerid").alias("last")
    )
    edges = join_lookup(keys, id_ranges.where("first < last"), ["name", "id"])
    members = connected_components(edges, "customerid", "first").withColumnRenamed(
        "node", "customerid"
    )
    groups = members.groupBy("component").agg(
        F.min("customerid").alias("group_id"), count("*").alias("group_size")
    )
    accounts = (
        sources["src_customer"]
        .select("customerid")
        .union(stored[CUSTOMER].select("customerid"))
    )
    grouped_accounts = accounts.distinct().join(
        join_lookup(members, groups, "component"), "customerid", "left"
    )
    return grouped_accounts.selectExpr(
        "customerid",
        "coalesce(group_id, customerid) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def similar_customer_names(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Find all pairs of names at edit distance 1 within a territory, as merge candidates.

    An edit inserts, deletes or substitutes one character, ignoring case and extra spaces. The output includes each
    name's customer count in the territory.
    """
    sources = open_sources(spark, source, *CUSTOMER.source_tables)
    customers = _current_names(sources).dropna(subset=["fullname", "territoryid"])
    name_counts = (
        customers.groupBy("territoryid", normalize_name("fullname").alias("name"))
        .count()
        .where("name != ''")
    )
    return find_single_edit_pairs(name_counts, ["territoryid"], "name").selectExpr(
        "territoryid",
        "a.name AS name_a",
        "b.name AS name_b",
        "a.count AS customers_a",
        "b.count AS customers_b",
    )
