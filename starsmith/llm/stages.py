"""Pipeline stages that turn a raw corpus into a training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus folder, which also contains ``labels``
and ``benchmark``. All stages pass other columns through and accept empty input. The first stage that compares documents
drops rows without a ``doc_id`` and deduplicates the rest by ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starsmith.llm.classifiers import text_score
from starsmith.llm.corpus import deduplicate_by_doc_id, read_table, temp_column_name
from starsmith.llm.decontamination import find_contamination, with_passages
from starsmith.llm.line_dedup import remove_similar_lines
from starsmith.llm.mixing import apply_mixture, plan_mixture
from starsmith.llm.queries import SOURCE_WEIGHTS, TOXICITY
from starsmith.llm.simhash import near_duplicates
from starsmith.llm.text import has_words
from starsmith.runtime.folders import Folder
from starsmith.runtime.scratch import new_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold. Null text is scored as an empty string."""
    return documents.where(text_score(TOXICITY.fit(spark, folder)) < TOXICITY.threshold)


def drop_similar_lines(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result.

    Documents that were already blank are kept. ``n_chars`` is recomputed for texts that had lines removed.
    """
    removed_count_col = temp_column_name()
    is_unchanged = col(removed_count_col) == 0
    deduplicated = remove_similar_lines(documents, count_as=removed_count_col).where(
        is_unchanged | has_words("text")
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        deduplicated = deduplicated.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return deduplicated.drop(removed_count_col)


def drop_near_copies(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. All blank documents fall into the same cluster."""
    duplicates = near_duplicates(documents).where("doc_id != component_id")
    return deduplicate_by_doc_id(documents).join(duplicates, "doc_id", "anti")


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a long passage from one. Blank documents are kept.

    Passages are matched separately because line deduplication can leave only the ends of an item.
    """
    contaminated = find_contamination(
        documents, with_passages(read_table(spark, folder, "benchmark"))
    )
    return deduplicate_by_doc_id(documents).join(contaminated, "doc_id", "anti")


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Resample the sources to their target weights, returning one row per document copy with its ``epoch``."""
    return apply_mixture(documents, plan_mixture(documents, SOURCE_WEIGHTS))


def run_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    folder: str,
    output: str | None = None,
) -> DataFrame:
    """Apply ``stages`` to the folder's documents, writing each result as Parquet for the next stage to read.

    If an ``output`` folder is given, results are persisted there and a restarted run skips completed stages.
    Otherwise they are kept in a scratch folder until the application ends.
    """
    output_folder = Folder(spark, output or new_scratch_folder(spark, "corpus"))
    documents = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(stages, start=1):
        stage_dir = f"{number}-{name}"
        if not output_folder.contains(stage_dir):
            with scratch_scope(spark), output_folder.published_child(
                stage_dir
            ) as staging_path:
                stage(spark, documents, folder).write.parquet(staging_path)
        documents = spark.read.parquet(f"{output_folder.uri}/{stage_dir}")
    return documents
