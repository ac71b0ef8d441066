"""Tests for upserts, key validation and surrogate keys."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsmith.errors import BatchRejected, MissingColumns
from starsmith.operators.conform import empty_frame
from starsmith.operators.keys import (
    key_violations,
    new_surrogate_keys,
    require_unique_keys,
)
from starsmith.operators.upsert import (
    compare_rows,
    insert_if_absent,
    scd1_changes,
    get_scd1_changes,
)
from tests.comparison import get_physical_plan, collect_rows
from tests.samples import create_dataframe

TABLE_STRATEGY = st.dictionaries(
    st.integers(0, 8), st.sampled_from([None, "", "a", "A", "a "])
)


@given(TABLE_STRATEGY, TABLE_STRATEGY)
def test_upsert_matches_dict_update_and_is_idempotent(spark, stored, batch):
    current_df, incoming_df = (
        create_dataframe(spark, "id int, value string", list(rows.items()))
        for rows in (stored, batch)
    )
    merged_df = get_scd1_changes(current_df, incoming_df, ["id"], ["value"])
    assert collect_rows(merged_df) == Counter({**stored, **batch}.items())
    assert collect_rows(
        scd1_changes(current_df, incoming_df, ["id"], ["value"])
    ) == Counter(batch.items() - stored.items())
    assert scd1_changes(merged_df, incoming_df, ["id"], ["value"]).isEmpty()


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_upsert_updates_only_listed_columns_and_adds_new_columns(
    spark, configure, broadcast_threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    current_df = create_dataframe(
        spark,
        "a int, b int, since int, price int, note string",
        [(1, 1, 10, 5, "x"), (1, 2, 10, 6, "y")],
    )
    incoming_df = create_dataframe(
        spark,
        "price int, b int, a int, since int, extra int",
        [(None, 1, 1, 20, 7), (8, 1, 2, 20, 7)],
    )
    merged_df = get_scd1_changes(
        current_df, incoming_df, ["a", "b"], ["price", "extra"]
    )
    assert merged_df.columns == ["a", "b", "since", "price", "note", "extra"]
    assert set(collect_rows(merged_df)) == {
        (1, 1, 10, None, "x", 7),
        (1, 2, 10, 6, "y", None),
        (2, 1, 20, 8, None, 7),
    }


def test_small_batch_upsert_does_not_shuffle_large_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    current_df = spark.range(100_000).selectExpr("id", "'old' AS value")
    merged_df = get_scd1_changes(
        current_df,
        create_dataframe(spark, "id bigint, value string", [(-1, "new"), (7, None)]),
        ["id"],
        ["value"],
    )
    assert "hashpartitioning" not in get_physical_plan(merged_df)
    assert dict(merged_df.groupBy("value").count().collect()) == {
        "old": 99_999,
        "new": 1,
        None: 1,
    }


def test_upsert_into_empty_table_skips_join(spark):
    incoming_df = spark.range(3).selectExpr("id", "id AS value")
    merged_df = get_scd1_changes(
        empty_frame(spark, incoming_df.schema), incoming_df, ["id"], ["value"]
    )
    assert "Join" not in get_physical_plan(merged_df)
    assert collect_rows(merged_df) == collect_rows(incoming_df)


def test_upsert_rejects_batch_missing_update_columns(spark):
    with pytest.raises(MissingColumns, match="value"):
        get_scd1_changes(
            create_dataframe(spark, "id int, value int", []),
            create_dataframe(spark, "id int", []),
            ["id"],
            ["value"],
        )


def test_changes_are_classified_with_null_safe_equality(spark):
    current_df = create_dataframe(
        spark, "id int, value string", [(1, None), (2, None), (3, "a")]
    )
    incoming_df = create_dataframe(
        spark, "id int, value string", [(1, None), (2, ""), (4, None)]
    )
    change_types = dict(
        compare_rows(current_df, incoming_df, ["id"], ["value"])
        .select("id", "change")
        .collect()
    )
    assert change_types == {1: "unchanged", 2: "changed", 3: "retained", 4: "inserted"}


def test_insert_if_absent_keeps_existing_rows_and_deduplicates_batch(spark):
    current_df = create_dataframe(spark, "id int, value string", [(10, "a")])
    incoming_df = create_dataframe(
        spark, "id int, value string", [(10, "x"), (20, "c"), (20, "b"), (20, "b")]
    )
    assert collect_rows(insert_if_absent(current_df, incoming_df, ["id"])) == Counter(
        [(10, "a"), (20, "b")]
    )


def test_null_and_duplicate_keys_are_violations(spark):
    incoming_df = create_dataframe(
        spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (2, None)]
    )
    assert set(collect_rows(key_violations(incoming_df, ["a", "b"]))) == {
        (1, 1, 2),
        (2, None, 1),
    }
    with pytest.raises(BatchRejected, match="target"):
        require_unique_keys(incoming_df, ["a", "b"], "target")


@pytest.mark.parametrize("partitions", ["1", "3", "11"])
def test_surrogate_keys_increment_in_id_order_regardless_of_partitioning(
    spark, as_if_large, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    current_df = create_dataframe(spark, "key bigint, id bigint", [(90, 3), (4, 5000)])
    incoming_df = spark.range(2000).selectExpr("id * 7919 % 2000 AS id")
    new_ids = [row_id for row_id in range(2000) if row_id != 3]
    assert dict(
        new_surrogate_keys(current_df, incoming_df, ["id"], "key").collect()
    ) == dict(zip(new_ids, range(91, 2090)))
