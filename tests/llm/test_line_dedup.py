import random
import re
from fractions import Fraction

import pytest

from starsmith.llm import line_dedup, queries
from starsmith.llm.corpus import read_table
from starsmith.llm.line_dedup import remove_similar_lines
from starsmith.llm.set_join import JaccardJoin
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    collect_by_doc_id,
    create_documents_df,
    edited,
    generate_text,
    read_texts,
)

NUM_COUNTERS = 2**15


def brute_force_line_dedup(texts, threshold):
    """Return the number of removed lines and the deduplicated text for each document."""
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line.lower()))
            if not (
                words
                and any(
                    len(words & other) / len(words | other) >= threshold
                    for other in seen_word_sets
                )
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        results[doc_id] = (
            len(lines) - len(retained_lines),
            None if text is None else "\n".join(retained_lines),
        )
    return results


def test_report_matches_brute_force(spark, tables):
    actual = collect_by_doc_id(
        queries.similar_line_report(spark, tables("sf0.001")), "n_removed_lines", "text"
    )
    assert actual == brute_force_line_dedup(read_texts(tables("sf0.001")), 0.8)


def test_native_mode_matches_brute_force_without_python_udfs_or_frequency_column(
    spark, tables, plans
):
    actual = collect_by_doc_id(
        remove_similar_lines(read_table(spark, tables("sf0.001"), "documents")),
        "n_removed_lines",
        "text",
    )
    assert actual == brute_force_line_dedup(read_texts(tables("sf0.001")), 0.8)
    assert not any(re.search("Python|Pandas|Arrow", plan) for plan in plans)
    (signature_plan,) = (
        plan for plan in plans if " AS parity#" in plan and "sha2" in plan
    )
    assert " AS levels#" not in signature_plan


@pytest.mark.parametrize("native", [True, False], ids=["native", "arrow"])
@pytest.mark.parametrize(
    ("threshold", "counters"), [(0.8, NUM_COUNTERS), (0.5, 3), (1.0, NUM_COUNTERS)]
)
def test_lines_near_threshold_match_brute_force(
    spark, as_if_large, threshold, counters, native
):
    lines = [generate_text(seed, 1 + seed % 7, vocabulary=8) for seed in range(150)]
    for size in (4, 5, 9, 20, 45, 90, 300, 1500):
        lines += [
            edited(generate_text(size, size), (size, i), size * i // 40)
            for i in range(25)
        ]
    lines += [
        " ".join(VOCABULARY[start : start + size])
        for start in (0, 10)
        for size in (79, 80, 90, 100, 125, 126)
    ]
    random.Random(0).shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        "same\n\n same \r\nSAME\n",
        *("\n".join(lines[offset::30]) for offset in range(30)),
    ]
    result = remove_similar_lines(
        create_documents_df(spark, texts), threshold, counters, native=native
    )
    assert collect_by_doc_id(
        result, "n_removed_lines", "text"
    ) == brute_force_line_dedup(dict(enumerate(texts)), threshold)


@pytest.mark.parametrize(
    "variant",
    [
        lambda i: f"{generate_text(0, 14)} visitor{i}",
        lambda i: edited(generate_text(0, 70), i, i % 7),
    ],
    ids=["filled-in", "edited"],
)
def test_large_near_duplicate_cluster_needs_about_one_comparison_per_line(
    spark, monkeypatch, variant
):
    pair_counts = []
    for name in ("likely_pairs", "candidate_pairs"):

        def record_pair_count(*args, original=getattr(JaccardJoin, name)):
            pairs = original(*args)
            pair_counts.append(pairs.count())
            return pairs

        monkeypatch.setattr(JaccardJoin, name, record_pair_count)
    texts = [variant(i) for i in range(3000)]
    result = remove_similar_lines(
        create_documents_df(spark, texts), counters=NUM_COUNTERS
    )
    assert collect_by_doc_id(result.where("text != ''")).keys() == {0}
    assert sum(pair_counts) < 2 * len(texts)


def test_word_counting_and_ranking_share_one_scan(spark):
    documents = create_documents_df(
        spark, [generate_text(seed % 20, 30) for seed in range(40)]
    )
    signatures = line_dedup._distinct_line_signatures(
        documents, JaccardJoin(Fraction(4, 5)), NUM_COUNTERS, native=True
    )
    assert sorted(row.doc_id for row in signatures.collect()) == list(range(20))
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(digest", get_physical_plan(signatures)
    )
