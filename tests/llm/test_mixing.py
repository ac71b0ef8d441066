import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from starsmith.llm import queries
from starsmith.llm.mixing import apply_mixture, plan_mixture, prose_quality_score
from tests.comparison import largest_partition_share, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.samples import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes):
    """Compute per-source targets by iteratively capping each at 3x its source size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name for name, weight in weights.items() if weight * rate > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: weight * rate for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def test_sampled_sizes_are_within_half_a_document_of_targets(
    spark, as_if_large, tmp_path
):
    counts = {"hot": 600, "Z": 1, "a": 25, "": 3, "é": 60, "😀": 90, "￿": 40, None: 30}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [(generate_text(i, 1 + i % 40), name) for i, name in enumerate(sources)]
    rows += [(text, "hot") for text in EDGE_CASE_TEXTS] + [(None, "wordless")]
    documents = [(doc_id, text, None, name) for doc_id, (text, name) in enumerate(rows)]
    report = queries.mixture_report(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()
    assert {row.doc_id: row.size for row in report} == {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, (text, _) in enumerate(rows)
    }
    sizes, sampled_sizes = Counter(), Counter()
    for row in report:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    assert len(report) == len(rows)
    for row in report:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_sizes[row.source] - row.target) <= 20
        assert row.copies <= 3
        assert row.copies - row.target // max(row.source_size, 1) in (0, 1)


def test_skewed_source_sampling_is_distributed_quality_weighted_and_partition_independent(
    spark, as_if_large
):
    documents = create_dataframe(
        spark, DOCUMENT_SCHEMA, [(doc_id, "one two", "only") for doc_id in range(6000)]
    )
    quality = when(col("doc_id") % 2 == 0, 0.8).otherwise(0.2)
    plan = plan_mixture(documents, [1], budget_share=1.1, quality=quality)
    assert largest_partition_share(plan) < 0.5
    upsampled_counts = Counter(
        row.doc_id % 2 for row in plan.where("copies = 2").collect()
    )
    assert upsampled_counts.total() == 600
    assert 3 < upsampled_counts[0] / upsampled_counts[1] < 5
    assert collect_rows(
        plan_mixture(documents.repartition(3), [1], budget_share=1.1, quality=quality)
    ) == collect_rows(plan)


def test_named_weights_repeat_full_epochs_and_exclude_unlisted_sources(spark):
    documents = create_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(1, "a b", "books"), (2, "c d", None), (3, "e f", "spam")],
    )
    mixture = apply_mixture(documents, plan_mixture(documents, {"books": 2, None: 1}))
    assert collect_rows(mixture) == {
        (1, "a b", "books", 1): 1,
        (1, "a b", "books", 2): 1,
        (2, "c d", None, 1): 1,
    }


def test_prose_scores_higher_than_low_quality_text(spark):
    texts = [
        generate_text(0, 200),
        "spam " * 200,
        generate_text(0, 200).replace(" ", "### "),
    ]
    prose_score, *low_quality_scores = (
        row[0]
        for row in create_documents_df(spark, texts)
        .select(prose_quality_score(col("text")))
        .collect()
    )
    assert prose_score > 3 * max(low_quality_scores)
