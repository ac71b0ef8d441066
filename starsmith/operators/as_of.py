"""As-of join: match each row to the version of its key that was effective at the row's timestamp.

Rows and versions are unioned into one timeline per key, and the latest version is forward-filled. Unlike a range
join, this never pairs a key's rows with all of its versions, and a hot key is split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from starsmith.operators.ordered import transform_ordered_groups


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    row_order: tuple[str, str],
    version_order: tuple[str, str],
) -> DataFrame:
    """Join each row of ``df`` to its key's latest version at or before the row's timestamp, with nulls if there is none.

    ``row_order`` and ``version_order`` each name a timestamp column and an integer tiebreaker column. Rows with a null
    timestamp or key match no version. Timestamps and keys in ``versions`` must not be null.
    """
    attributes = struct(*versions.drop(*keys).columns).alias("_version")

    def add_sort_columns(
        events: DataFrame, order: tuple[str, str], is_row: bool
    ) -> DataFrame:
        return events.withColumns(
            {"_time": col(order[0]), "_is_row": lit(is_row), "_tie": col(order[1])}
        )

    order_by = ["_time", "_is_row", "_tie"]
    changes = add_sort_columns(versions, version_order, is_row=False).select(
        *keys, *order_by, attributes
    )
    is_joinable = expr(
        " AND ".join(f"`{name}` IS NOT NULL" for name in [*keys, row_order[0]])
    )
    timeline = add_sort_columns(
        df.where(is_joinable), row_order, is_row=True
    ).unionByName(changes, allowMissingColumns=True)
    filled = transform_ordered_groups(
        timeline,
        keys,
        order_by,
        lambda groups: groups.with_latest("_in_force", col("_version")),
    )
    joined = filled.where("_is_row").select(*df.columns, "_in_force.*")
    return joined.unionByName(df.where(~is_joinable), allowMissingColumns=True)
