"""Comparing large tables in compressed blocks gives the same counts as a row-by-row comparison."""

import random
from collections import Counter
from itertools import pairwise

from pyspark.sql.functions import col

from starsmith.audits.load_runs import refresh_warehouse_rerun
from starsmith.audits.sql import CHANGES_OF_TWO_RUNS
from starsmith.operators import profile
from tests.comparison import assert_matches_sql, get_physical_plan, collect_rows
from tests.samples import create_dataframe


def test_change_counts_are_exact_with_nulls_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(profile, "ROWS_PER_PART", 1000)
    distinct_rows = [
        (row_id, name)
        for row_id in (None, 0, 2**62, 2**62 + 1)
        for name in (None, "", "a", "A")
    ]
    versions = [
        [],
        random.Random(1).choices(distinct_rows[:12], k=4000),
        random.Random(2).choices(distinct_rows[3:], k=4100),
    ]
    changes = profile.count_changes(
        [create_dataframe(spark, "id bigint, name string", rows) for rows in versions],
        [col("id")],
    )
    assert "MapInArrow" in get_physical_plan(changes)
    assert collect_rows(changes) == {
        (step, old.total(), new.total(), (new - old).total(), (old - new).total()): 1
        for step, (old, new) in enumerate(pairwise(map(Counter, versions)), 1)
    }


def test_rerun_comparison_avoids_row_level_shuffle(spark, tables, monkeypatch):
    monkeypatch.setattr(profile, "ROWS_PER_PART", 1000)
    changes = refresh_warehouse_rerun(spark, tables("sf0.001"))
    assert not any(
        "Exchange" in node and "linetotal" in node
        for node in get_physical_plan(changes).splitlines()
    )
    assert_matches_sql(changes, CHANGES_OF_TWO_RUNS, tables("sf0.001"))
