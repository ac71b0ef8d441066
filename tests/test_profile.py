"""Tests that column profiling is exact and its memory usage does not grow with the column count."""

import re

from starsmith.operators.profile import profile_columns
from tests.comparison import get_physical_plan, collect_rows
from tests.samples import create_dataframe


def test_profile_aggregates_one_column_at_a_time(spark):
    rows = [(1, " "), (1, " "), (None, ""), (2, None), (3, "é😀x"), (3, "É😀x")]
    profile_df = profile_columns(
        create_dataframe(spark, "copies bigint, value string", rows)
    )
    assert "Expand" not in get_physical_plan(profile_df)
    assert not any(
        "," in keys
        for keys in re.findall(r"keys=\[(.*?)]", get_physical_plan(profile_df))
    )
    assert collect_rows(profile_df) == {
        ("copies", 6, 1, 3, None, None): 1,
        ("value", 6, 1, 4, 3, 3): 1,
    }
