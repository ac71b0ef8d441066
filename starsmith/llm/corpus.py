"""Read corpus tables and prepare documents as input for the operators."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json

from starsmith.llm.text import whole_text
from starsmith.runtime.scratch import land


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    Only the IDs and the rows with duplicate IDs are shuffled.
    """
    valid_docs = documents.where(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = land(duplicate_ids)
    duplicates = valid_docs.select("doc_id", struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "semi"
    )
    deduped = duplicates.groupBy("doc_id").agg(
        max_by("row", struct("row.text", to_json("row"))).alias("row")
    )
    return (
        land(deduped)
        .select("row.*")
        .unionByName(valid_docs.join(duplicate_ids, "doc_id", "anti"))
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document with non-null ``doc_id`` and ``text`` columns."""
    return deduplicate_by_doc_id(documents).select(
        col("doc_id").cast("bigint"), whole_text().alias("text")
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"column_{uuid4().hex}"


def join_as_struct(documents: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``results`` (one row per ``doc_id``) as a struct column. Return the DataFrame and the column name."""
    struct_col = temp_column_name()
    return (
        documents.join(
            results.select("doc_id", struct("*").alias(struct_col)), "doc_id", "left"
        ),
        struct_col,
    )
