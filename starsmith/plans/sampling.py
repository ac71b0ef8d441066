"""Sample the source tables to create a small dataset for testing loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64

from starsmith.operators.lookup import join_lookup
from starsmith.plans.staging import build_sales_rows
from starsmith.runtime.scratch import new_scratch_folder
from starsmith.runtime.steps import map_concurrently
from starsmith.schemas import ORDER_TABLES
from starsmith.sources.files import Sources
from starsmith.sources.locations import SourceLocation, open_sources

_SAMPLE_BUCKETS = 1_000_000


def _filter_referenced_members(
    members: DataFrame, referencing_df: DataFrame, foreign_key: str
) -> DataFrame:
    natural_id = members.columns[0]
    return members.join(
        referencing_df.select(col(foreign_key).alias(natural_id)).distinct(),
        natural_id,
        "semi",
    )


def _copy_members(sources: Sources, sample: Sources, is_sampled: Column) -> None:
    customers = sources["src_customer"].where(is_sampled)
    tables = {
        "src_customer": customers,
        "src_person": _filter_referenced_members(
            sources["src_person"], customers, "personid"
        ),
        "src_product": _filter_referenced_members(
            sources["src_product"], sample["src_detail"], "productid"
        ),
        **{
            name: sources[name]
            for name in ("src_subcategory", "src_category", "src_territory")
        },
    }
    map_concurrently(
        sources.spark,
        lambda name: tables[name].write.parquet(sample.location(name)),
        tables,
    )


def sample_star(
    spark: SparkSession,
    source: SourceLocation,
    target_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
    with_members: bool = False,
) -> DataFrame:
    """Write the orders and lines of a deterministic customer sample to a new source folder and return their sales.

    Sampling uses a seeded hash of the customer id, so a sampled customer keeps all their sales and stays in the
    sample as the data grows. ``with_members`` also copies the data needed from the other six source tables, so that
    the folder can be used for a load.
    """
    sources = open_sources(spark, source, *ORDER_TABLES)
    sample = Sources(spark, target_dir or new_scratch_folder(spark, "sample"))
    is_sampled = isnotnull("customerid") & (
        pmod(xxhash64(lit(seed), "customerid"), _SAMPLE_BUCKETS)
        < fraction * _SAMPLE_BUCKETS
    )
    sources["src_header"].where(is_sampled).write.parquet(sample.location("src_header"))
    lines = join_lookup(
        sources["src_detail"],
        sample["src_header"].select("salesorderid"),
        "salesorderid",
        "semi",
    )
    lines.write.parquet(sample.location("src_detail"))
    if with_members:
        _copy_members(sources, sample, is_sampled)
    return build_sales_rows(sample)
