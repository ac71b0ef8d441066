"""Join-based upserts that merge an incoming batch into a table's current rows.

Keys must be unique on both sides, so none of these joins can be skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, max_by, min_by, struct, when

from starsmith.operators.conform import require_columns
from starsmith.operators.keys import new_surrogate_keys, with_next_keys
from starsmith.operators.lookup import prefilter_by_keys, find_new_rows
from starsmith.runtime.sizes import fits_in_memory

INSERTED = "inserted"
CHANGED = "changed"
UNCHANGED = "unchanged"
RETAINED = "retained"
CHANGE_KINDS = (INSERTED, CHANGED, UNCHANGED, RETAINED)


def _join_old_and_new(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys``, returning the structs ``old`` and ``new``. Each is null if its side has no matching row."""
    old_df = current.select(*keys, expr("struct(*) AS old"))
    new_df = incoming.select(*keys, expr("struct(*) AS new"))
    return old_df.join(new_df, list(keys), how)


def _add_missing_columns(current: DataFrame, incoming: DataFrame) -> DataFrame:
    return current.unionByName(incoming.limit(0), allowMissingColumns=True)


def _any_column_changed(columns: Sequence[str]) -> Column:
    return expr(
        " OR ".join(f"old.`{name}` IS DISTINCT FROM new.`{name}`" for name in columns)
        or "false"
    )


def compare_rows(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key from either side, with the structs ``old`` and ``new`` and the ``change`` type.

    ``columns`` are compared using exact, null-safe equality.
    """
    change_type = (
        when(isnull("old"), INSERTED)
        .when(isnull("new"), RETAINED)
        .when(_any_column_changed(columns), CHANGED)
    )
    return _join_old_and_new(current, incoming, keys, "full").withColumn(
        "change", change_type.otherwise(UNCHANGED)
    )


def get_changed_rows(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the matched keys where any of ``columns`` differs, with the structs ``old`` and ``new``."""
    return _join_old_and_new(current, incoming, keys, "inner").where(
        _any_column_changed(columns)
    )


def _merge_row_pairs(
    pairs_df: DataFrame, keys: Sequence[str], update_columns: Sequence[str]
) -> DataFrame:
    """Merge each ``old``/``new`` pair into one row, with the table's columns followed by any batch-only columns."""
    fields = {
        side: {name.lower(): name for name in pairs_df.schema[side].dataType.names}
        for side in ("old", "new")
    }
    require_columns(fields["new"], update_columns, "The batch")
    key_names = {name.lower() for name in keys}
    update_names = {name.lower() for name in update_columns}

    def field_expr(side: str, name: str) -> str:
        return f"{side}.`{name}`" if name in fields[side] else "NULL"

    def merge_expr(name: str) -> str:
        preferred, fallback = ("new", "old") if name in update_names else ("old", "new")
        return (
            f"`{name}`"
            if name in key_names
            else f"IF({preferred} IS NULL, {field_expr(fallback, name)}, {field_expr(preferred, name)})"
        )

    added_fields = {
        name: alias
        for name, alias in fields["new"].items()
        if name not in fields["old"]
    }
    return pairs_df.selectExpr(
        *(
            f"{merge_expr(name)} `{alias}`"
            for name, alias in (fields["old"] | added_fields).items()
        )
    )


def find_affected_locations(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    location_column: str,
) -> DataFrame:
    """Return the distinct ``location_column`` values of rows an upsert would change, plus null if it inserts any."""
    require_columns(incoming.columns, update_columns, "The batch")
    target_df = _add_missing_columns(current, incoming).select(
        *keys, *update_columns, location_column
    )
    pairs_df = _join_old_and_new(
        prefilter_by_keys(target_df, incoming, keys),
        incoming.select(*keys, *update_columns),
        keys,
        "right",
    )
    return (
        pairs_df.where(isnull("old") | _any_column_changed(update_columns))
        .select(f"old.{location_column}")
        .distinct()
    )


def apply_updates(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return all ``current`` rows with matching updates applied, without inserting new keys."""
    return _merge_row_pairs(
        _join_old_and_new(current, incoming, keys, "left"), keys, update_columns
    )


def new_rows(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    surrogate_key: str | None,
) -> DataFrame:
    """Return the rows that an upsert would insert."""
    if surrogate_key is None:
        return find_new_rows(current, incoming, keys)
    return new_surrogate_keys(current, incoming, keys, surrogate_key)


def get_scd1_changes(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    surrogate_key: str | None = None,
) -> DataFrame:
    """Return the full table after an SCD Type 1 upsert.

    New keys are inserted with all their columns and assigned the next ``surrogate_key`` value, if that column is
    given. Matched rows have ``update_columns`` overwritten, even with null, and keep their other columns. Rows absent
    from the batch are retained. Batch-only columns are added to the schema.

    A batch within the broadcast threshold is applied without shuffling a large table.
    """
    if surrogate_key is None and (
        fits_in_memory(current) or not fits_in_memory(incoming)
    ):
        return _merge_row_pairs(
            _join_old_and_new(current, incoming, keys, "full"), keys, update_columns
        )
    # A full outer join cannot be broadcast or assign keys to only its new rows, so compute inserts separately.
    updated_df = apply_updates(current, incoming, keys, update_columns)
    return updated_df.unionByName(
        new_rows(current, incoming, keys, surrogate_key), allowMissingColumns=True
    )


def scd1_changes(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    surrogate_key: str | None = None,
) -> DataFrame:
    """Return only the inserted or changed rows of the full table that ``get_scd1_changes`` produces."""
    require_columns(incoming.columns, update_columns, "The batch")
    pairs_df = get_changed_rows(
        _add_missing_columns(current, incoming), incoming, keys, update_columns
    )
    changed_df = _merge_row_pairs(pairs_df, keys, update_columns)
    return changed_df.unionByName(
        new_rows(current, incoming, keys, surrogate_key), allowMissingColumns=True
    )


def scd2_upsert(
    history_df: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    effective_from: Column,
    version_key: str,
) -> DataFrame:
    """Return the full history table after an SCD Type 2 upsert.

    Besides the batch's columns, ``history_df`` has ``version_key``, ``valid_from`` and ``valid_to``, which is null for
    current versions. New and changed keys get a version starting at ``effective_from``, when any previous one expires.
    """
    expired_df = history_df.where("valid_to IS NOT NULL")
    current = history_df.where("valid_to IS NULL")
    diff_df = compare_rows(current, incoming, keys, incoming.drop(*keys).columns)
    changes_df = diff_df.where(col("change").isin(INSERTED, CHANGED)).select(
        "new.*", effective_from.alias("valid_from")
    )
    new_versions_df = with_next_keys(changes_df, history_df, keys, version_key)
    end_dates_df = new_versions_df.select(*keys, col("valid_from").alias("valid_to"))
    existing_df = expired_df.unionByName(
        current.drop("valid_to").join(end_dates_df, list(keys), "left")
    )
    return existing_df.unionByName(new_versions_df, allowMissingColumns=True)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("chosen")).select("chosen.*")


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, min_by(struct(*df.columns), struct(*order_by)))


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key."""
    return _deduplicate_by_key(df, keys, max_by(struct(*df.columns), struct(*order_by)))


def get_rows_to_insert(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row for each incoming key not in ``current``, ordered by ``order_by`` (default: all columns)."""
    return find_new_rows(
        current, get_first_per_key(incoming, keys, order_by or incoming.columns), keys
    )


def insert_if_absent(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return the table with new keys inserted. Existing rows are never updated; the batch may have duplicate keys."""
    return current.unionByName(
        get_rows_to_insert(current, incoming, keys, order_by), allowMissingColumns=True
    )
