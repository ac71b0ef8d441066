"""Find strings at edit distance 1 by joining on blocking keys instead of comparing all pairs.

Two distinct strings differ by a substitution if and only if deleting the same position from both makes them equal,
and by an insertion if and only if deleting a position from one gives the other. Barring hash collisions, every key
match is therefore a true match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from starsmith.runtime.scratch import materialize

# A string is hashed once per block of this many code points. Only the block is rehashed for each deleted position.
_BLOCK_SIZE = 64


def _split_into_blocks(
    df: DataFrame, group_by: Sequence[str], text_column: str, width: int
) -> DataFrame:
    """Return one row per block: up to ``width`` code points and a hash of the group, offset and surrounding text."""
    start = col("start")
    prefix = substr(text_column, lit(1), start)
    suffix = substr(text_column, start + width + 1)
    return df.withColumn(
        "start", explode(sequence(lit(0), length(text_column), lit(_BLOCK_SIZE)))
    ).select(
        "_id",
        xxhash64(*group_by, start, prefix, suffix).alias("context"),
        substr(text_column, start + 1, lit(width)).alias("block"),
    )


def _find_shared_blocking_keys(
    df: DataFrame, group_by: Sequence[str], text_column: str
) -> DataFrame:
    """Return blocking keys that occur more than once, with the deleted ``position`` (null for unmodified strings)."""
    blocks_df = _split_into_blocks(df, group_by, text_column, _BLOCK_SIZE).where(
        "block != ''"
    )
    deletions_df = blocks_df.selectExpr(
        "*", "explode(sequence(1, length(block))) AS position"
    ).selectExpr(
        "_id",
        "position",
        "xxhash64(context, left(block, position - 1) || substr(block, position + 1)) AS key",
    )
    originals_df = _split_into_blocks(
        df, group_by, text_column, _BLOCK_SIZE - 1
    ).selectExpr("_id", "int(NULL)", "xxhash64(context, block)")
    keys_df = deletions_df.union(originals_df).selectExpr(
        "*", "count(*) OVER (PARTITION BY key) AS holders"
    )
    return materialize(keys_df.where("holders > 1").drop("holders"))


def find_single_edit_pairs(
    df: DataFrame, group_by: Sequence[str], text_column: str
) -> DataFrame:
    """Find all pairs within a group whose ``text_column`` differs by one inserted, deleted or substituted code point.

    Strings must be unique within each group of ``df``. The result has the group columns and the two rows as the
    structs ``a`` and ``b``, with the string that sorts first in ``a``.
    """
    df = materialize(df.withColumn("_id", monotonically_increasing_id()))
    keys_df = _find_shared_blocking_keys(df, group_by, text_column)
    other_keys_df = keys_df.withColumnRenamed("_id", "_other")
    substitutions_df = keys_df.join(other_keys_df, ["key", "position"]).where(
        "_id < _other"
    )
    insertions_df = keys_df.dropna(subset="position").join(
        other_keys_df.where("position IS NULL"), "key"
    )
    candidates_df = (
        substitutions_df.select("_id", "_other")
        .union(insertions_df.select("_id", "_other"))
        .distinct()
    )

    row = struct(*df.drop("_id").columns)
    pairs_df = candidates_df.join(df.select("_id", *group_by, row.alias("one")), "_id")
    pairs_df = pairs_df.join(
        df.select(col("_id").alias("_other"), *group_by, row.alias("other")),
        ["_other", *group_by],
    )
    left, right = col("one"), col("other")
    in_order = left[text_column] < right[text_column]
    # Hash keys can collide, so verify each candidate on the strings. Levenshtein with a threshold takes linear time.
    return pairs_df.where(
        levenshtein(left[text_column], right[text_column], 1) == 1
    ).select(
        *group_by,
        when(in_order, left).otherwise(right).alias("a"),
        when(in_order, right).otherwise(left).alias("b"),
    )
