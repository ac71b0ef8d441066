"""Lookup joins match plain joins and spread skewed keys across partitions."""

import re

import pytest

from starsmith.operators import lookup
from starsmith.operators.lookup import (
    Lookup,
    join_lookup,
    join_lookups,
    prefilter_by_keys,
    prefilter_by_id_range,
)
from starsmith.plans.staging import build_product_rows
from starsmith.reports.revenue import revenue_by_year_territory
from starsmith.runtime.sizes import broadcast_allowance, estimate_hash_table_bytes
from starsmith.sources.files import Sources
from tests.comparison import largest_partition_share, get_physical_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """A third of the rows have key 7 and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "'x' AS kind"
    )


@pytest.fixture
def members(spark):
    return spark.range(20_000).selectExpr("id AS key", "'x' AS kind", "-id AS label")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hot_and_null_keys_are_spread_without_changing_the_result(
    as_if_large, skewed, members, how
):
    plain_df = skewed.join(members, ["key", "kind"], how)
    salted_df = join_lookup(skewed, members, ["key", "kind"], how)
    assert salted_df.columns == plain_df.columns
    assert collect_rows(salted_df) == collect_rows(plain_df)
    assert largest_partition_share(plain_df) > 0.35
    assert largest_partition_share(salted_df) < 0.25


def test_mildly_skewed_key_is_salted_with_many_partitions(
    spark, as_if_large, configure, members
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    df = spark.range(2_000_000).selectExpr("id", "IF(id % 1000 = 0, 7, id) AS key")
    assert "_salt" in get_physical_plan(join_lookup(df, members, "key"))


def test_uniform_keys_are_not_salted(spark, as_if_large, members):
    assert "_salt" not in get_physical_plan(
        join_lookup(spark.range(30_000).toDF("key"), members, "key")
    )


def test_only_lookups_within_threshold_are_broadcast(spark, configure, skewed, members):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    plan = get_physical_plan(
        join_lookups(
            skewed,
            Lookup(spark.range(10), "id", "left"),
            Lookup(members.drop("kind"), "key"),
        )
    )
    assert plan.count("BroadcastHashJoin") == 1
    assert "_salt" in plan


def test_uses_shuffled_hash_join_when_lookup_fits_task_memory(
    configure, skewed, members
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    joined = join_lookup(skewed, members.drop("kind"), "key", "left")
    assert "ShuffledHashJoin" in get_physical_plan(joined)
    assert collect_rows(joined) == collect_rows(
        skewed.join(members.drop("kind"), "key", "left")
    )


@pytest.mark.parametrize("fitting", [0, 1, 2])
def test_stored_lookups_are_broadcast_within_memory_budget(
    spark, as_if_large, monkeypatch, skewed, fitting
):
    narrow = spark.range(100).selectExpr("id AS key", "-id AS label")
    wide = spark.range(100).selectExpr("id", "repeat('x', 1000) AS name")
    budget_bytes = (
        sum(
            [estimate_hash_table_bytes(narrow), estimate_hash_table_bytes(wide)][
                :fitting
            ]
        )
        + 1
    )
    monkeypatch.setattr(lookup, "broadcast_allowance", lambda _: budget_bytes)
    joined = join_lookups(
        skewed,
        Lookup(wide, "id", "left", stored=True),
        Lookup(narrow, "key", "left", stored=True),
    )
    assert (
        re.findall(r"BroadcastHashJoin \[(\w+)", get_physical_plan(joined))
        == ["key", "id"][:fitting]
    )
    assert collect_rows(joined) == collect_rows(
        skewed.join(wide, "id", "left").join(narrow, "key", "left")
    )
    assert estimate_hash_table_bytes(wide) > 100 * 1000


def test_lowered_broadcast_threshold_is_respected(spark, configure):
    assert 100 * 2**20 < broadcast_allowance(spark) <= 2**29
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    assert broadcast_allowance(spark) == 0


def test_any_order_runs_shuffle_joins_before_broadcast_joins(
    spark, configure, skewed, members
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    small = spark.range(10).selectExpr("id", "string(id) AS name")
    joined = join_lookups(
        skewed,
        Lookup(small, "id", "left"),
        Lookup(members, ["key", "kind"], "left"),
        any_order=True,
    )
    # Physical plans list operators in reverse execution order.
    assert re.findall(r"Join \[(\w+)", get_physical_plan(joined)) == ["id", "key"]


def test_large_table_is_prefiltered_by_small_batch(spark, configure, members):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    batch = spark.range(5, 12, 3).toDF("key")
    assert collect_rows(prefilter_by_keys(members, batch, ["key"])) == collect_rows(
        members.where("key IN (5, 8, 11)")
    )
    assert collect_rows(prefilter_by_id_range(members, batch, "key")) == collect_rows(
        members.where("key BETWEEN 5 AND 11")
    )
    assert prefilter_by_id_range(members, batch.limit(0), "key").isEmpty()


def test_lookup_rejects_full_outer_join(members):
    with pytest.raises(ValueError, match="full"):
        Lookup(members, "key", "full")


def test_flattening_the_hierarchy_needs_no_shuffle(spark, tables):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        build_product_rows(Sources(spark, tables("sf0.001")))
    )


def test_report_prunes_unused_columns(spark, tables):
    plan = get_physical_plan(revenue_by_year_territory(spark, tables("sf0.001")))
    assert "IsNotNull(orderdate)" in plan
    assert not {"unitprice", "firstname", "listprice", "salesorderdetailid"} & set(
        re.findall(r"\w+", plan)
    )
