import pytest
from pyspark.sql.functions import col

from starsmith.llm import queries, sql
from starsmith.llm.exact_dedup import content_defined_chunks, exact_duplicates
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    write_corpus,
)

SENTENCES = [f"{generate_text(seed, 6)}. " for seed in range(400)]
LONG_TEXT = "".join(SENTENCES)
TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + " ",
    LONG_TEXT.upper(),
    "".join(reversed(SENTENCES)),
    "x" * 99_999,
    "x" * 100_000,
]


def collect_chunks(spark, texts):
    return [
        row[0]
        for row in create_documents_df(spark, texts)
        .select(content_defined_chunks(col("text"), 8))
        .collect()
    ]


def test_report_matches_reference_sql(spark, tables, tmp_path):
    for folder in (
        tables("sf0.01"),
        write_corpus(tmp_path, documents=enumerate(TEXTS)),
    ):
        assert_matches_sql(
            queries.exact_duplicate_report(spark, folder), sql.EXACT_DUPLICATES, folder
        )


def test_chunks_reconstruct_text_and_have_bounded_length(spark):
    texts = [text for text in TEXTS if text is not None] + ["😀" * 20_000, "." * 5000]
    chunked_texts = collect_chunks(spark, texts)
    assert ["".join(chunks) for chunks in chunked_texts] == texts
    assert (
        max(len(chunk) for chunks in chunked_texts for chunk in chunks) <= 4 * 8 * 256
    )


def test_insertion_changes_only_adjacent_chunks(spark):
    before, after = collect_chunks(
        spark, [LONG_TEXT, "One more sentence. " + LONG_TEXT]
    )
    assert len(before) > 20
    assert len(set(before) - set(after)) <= 2


@pytest.mark.parametrize("hash_bits", [1, 7])
def test_hash_collisions_do_not_merge_distinct_texts(spark, as_if_large, hash_bits):
    texts = [text or "" for text in TEXTS]
    groups = [
        [doc_id for doc_id, other in enumerate(texts) if other == text]
        for text in texts
    ]
    actual = collect_by_doc_id(
        exact_duplicates(create_documents_df(spark, TEXTS), hash_bits=hash_bits),
        "keep_id",
        "group_size",
    )
    assert actual == {
        doc_id: (max(group), len(group)) for doc_id, group in enumerate(groups)
    }
