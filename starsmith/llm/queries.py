"""Jobs that run each operator on a corpus folder, using the same parameters as the corpus pipeline."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from starsmith.llm.classifiers import Classifier, in_fold, text_score
from starsmith.llm.corpus import read_table
from starsmith.llm.decontamination import find_contamination
from starsmith.llm.exact_dedup import exact_duplicates
from starsmith.llm.line_dedup import remove_similar_lines
from starsmith.llm.mixing import plan_mixture
from starsmith.llm.quality import fit_quality
from starsmith.llm.secret_scan import KINDS, KNOWN_PATTERNS, RANDOM, find_secrets
from starsmith.llm.simhash import near_duplicates
from starsmith.llm.suffix_dedup import remove_repeated_strings
from starsmith.llm.token_counts import with_token_counts
from starsmith.llm.toxicity import fit_toxicity


@dataclass(frozen=True)
class ClassifierConfig:
    """A classifier's target column in ``labels``, training function, held-out fold and decision threshold."""

    label: str
    learn: Callable[[DataFrame, DataFrame], Classifier]
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        return in_fold(self.folds, self.held_out_fold)

    def fit(self, spark: SparkSession, folder: str) -> Classifier:
        """Train on the labeled documents in ``folder``, excluding the held-out fold."""
        labels = read_table(spark, folder, "labels").where(~self.held_out())
        return self.learn(
            read_table(spark, folder, "documents"),
            labels.select("doc_id", col(self.label).alias("label")),
        )

    def report(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return each document's ``score``, ``predicted`` label and ``held_out`` flag."""
        scored = read_table(spark, folder, "documents").select(
            "doc_id",
            self.held_out().alias("held_out"),
            text_score(self.fit(spark, folder)).alias("score"),
        )
        return scored.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )


QUALITY = ClassifierConfig(
    "quality", fit_quality, folds=5, held_out_fold=0, threshold=0.3
)
TOXICITY = ClassifierConfig(
    "toxic", fit_toxicity, folds=3, held_out_fold=1, threshold=0.7
)
SOURCE_WEIGHTS = (5, 2, 1)


def _join_to_all_documents(documents: DataFrame, findings: DataFrame) -> DataFrame:
    return (
        documents.select("doc_id").dropna().distinct().join(findings, "doc_id", "left")
    )


def _span_list(condition: Column) -> Column:
    """Aggregate matching spans into a comma-separated 'kind:start:end' list, sorted by start and then kind."""
    label = concat_ws(":", "kind", "start", "end").alias("label")
    entry = when(
        condition, struct("start", array_position(lit(KINDS), col("kind")), label)
    )
    return array_join(sort_array(collect_list(entry))["label"], ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its known-pattern spans, and a list of all spans."""
    documents = read_table(spark, folder, "documents")
    kind = col("kind")
    return (
        _join_to_all_documents(documents, find_secrets(documents))
        .groupBy("doc_id")
        .agg(
            *(
                count_if(kind == pattern_name).alias(f"n_{pattern_name}")
                for pattern_name in KNOWN_PATTERNS
            ),
            sha2(_span_list(kind != RANDOM), 256).alias("base_sha256"),
            _span_list(kind.isNotNull()).alias("spans"),
            count_if(kind == RANDOM).alias("n_random"),
        )
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and IDs, and maximum containment."""
    documents = read_table(spark, folder, "documents")
    matches = find_contamination(documents, read_table(spark, folder, "benchmark"))
    return (
        _join_to_all_documents(documents, matches)
        .groupBy("doc_id")
        .agg(
            (count("containment") > 0).alias("contaminated"),
            count("containment").alias("n_items"),
            array_join(
                sort_array(collect_set("item_id")).cast("array<string>"), ","
            ).alias("items"),
            F.max("containment").alias("containment"),
        )
    )


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count."""
    return with_token_counts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_tokens"
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted probability of being high-quality prose."""
    return QUALITY.report(spark, folder)


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of bytes per document in repeated 400-byte substrings, and a digest of the remaining text."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    plan = plan_mixture(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    groups = exact_duplicates(read_table(spark, folder, "documents"))
    is_retained = col("doc_id") == col("keep_id")
    return groups.select(
        "doc_id", "keep_id", "group_size", is_retained.alias("kept"), "text_sha256"
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def similar_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after line deduplication, and the number of lines removed."""
    cleaned = remove_similar_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_removed_lines", "text")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted probability of being toxic."""
    return TOXICITY.report(spark, folder)
