import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsmith.llm import queries, suffix_dedup
from starsmith.llm.anchors import find_anchors
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    edited,
    generate_text,
    read_texts,
)


def brute_force_dedup(texts, length):
    """Return the removed spans and the remaining bytes for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    substring_counts = Counter(
        text[i : i + length]
        for text in encoded.values()
        for i in range(len(text) - length + 1)
    )
    results = {}
    for doc_id, text in encoded.items():
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[doc_id] = (
            [match.span() for match in re.finditer(b"x+", removal_mask)],
            remaining,
        )
    return results


def assert_matches_brute_force(spark, texts, length):
    actual = collect_by_doc_id(
        suffix_dedup.remove_repeated_strings(create_documents_df(spark, texts), length),
        "spans",
        "kept",
    )
    assert actual == brute_force_dedup(dict(enumerate(texts)), length)


def test_repeated_string_report_matches_brute_force(spark, tables):
    texts = read_texts(tables("sf0.001"))
    expected = {
        doc_id: (
            size := len(texts[doc_id].encode()),
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in brute_force_dedup(texts, 400).items()
    }
    report_df = queries.repeated_string_report(spark, tables("sf0.001"))
    assert (
        collect_by_doc_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_duplicate_spans_have_exact_byte_offsets(spark):
    texts = list(EDGE_CASE_TEXTS)
    for size in (399, 400, 401, 450, 799, 800):
        passage = generate_text(size, 200)[:size]
        texts += [
            f"{generate_text((size, 1), 90)}<{passage}>{generate_text((size, 2), 90)}",
            f"[{passage}]",
            passage,
        ]
    repeated, left, right = (
        generate_text(seed, 100)[:400] for seed in ("twice", "left", "right")
    )
    split_text = generate_text("cut", 100)[:500]
    # Cover duplicates within a document, adjacent or self-overlapping ones, and halves that must not merge across documents.
    texts += [
        f"{repeated}|{repeated}",
        left + right,
        left,
        right,
        "ab" * 200,
        "cd" * 201,
        "z" * 30_000,
    ]
    texts += [
        split_text,
        split_text[:250],
        split_text[250:],
        "é" + "梦" * 140 + "è",
        "©" + "梦" * 140 + "ê",
    ]
    long_text = generate_text("long", 6000)
    texts += [long_text, long_text[16_200:16_600], long_text[30_000:35_000]]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize("length", [16, 37])
def test_skewed_cores_and_small_alphabets_match_brute_force(
    spark, as_if_large, monkeypatch, length
):
    monkeypatch.setattr(suffix_dedup, "CONTEXTS_PER_TASK", 3)
    rng = random.Random(length)
    random_texts = [
        "".join(rng.choices("ab", weights=[3, 1], k=rng.randrange(300)))
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark,
        random_texts + [edited(generate_text(0, 20), seed, 12) for seed in range(40)],
        length,
    )


@settings(max_examples=200)
@given(
    st.text("ab", min_size=16, max_size=90),
    st.text("ab", max_size=60),
    st.text("ab", max_size=60),
)
def test_substring_core_is_independent_of_context(substring, prefix, suffix):
    def get_core_offsets(text, start):
        anchors = find_anchors(text.encode(), len(substring))
        (index,) = (
            (anchors.first <= start) & (start < anchors.first + anchors.strings)
        ).nonzero()[0]
        return (
            anchors.positions[index : index + anchors.core_phrases[index] + 1] - start
        ).tolist()

    standalone_offsets = get_core_offsets(substring, 0)
    assert standalone_offsets == get_core_offsets(
        prefix + substring + suffix, len(prefix)
    )
    assert 0 <= standalone_offsets[0] < standalone_offsets[-1] <= len(substring)


def test_suffixes_are_paired_without_join_and_ranked_across_batches(
    spark, monkeypatch, plans
):
    monkeypatch.setattr(suffix_dedup, "_SUFFIXES_PER_BATCH", 20)
    assert_matches_brute_force(
        spark, [edited(generate_text(0, 300), seed, 3) for seed in range(12)], 400
    )
    assert not any(
        re.search(r"Join \[(position|phrase|head_rank)", plan) for plan in plans
    )
