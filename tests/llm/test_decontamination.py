from starsmith.llm import queries, sql
from starsmith.llm.decontamination import find_contamination
from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    create_documents_df,
    edited,
    generate_text,
    write_corpus,
)
from tests.samples import create_dataframe


def test_report_matches_reference_sql(spark, tables):
    report = queries.contamination_report(spark, tables("sf0.01"))
    assert_matches_sql(report, sql.CONTAMINATION, tables("sf0.01"))
    assert not report.where("contaminated").isEmpty()


def test_detects_contamination_across_item_and_document_sizes(
    spark, as_if_large, tmp_path
):
    items = [
        generate_text(("item", size), size)
        for size in (1, 3, 5, 6, 9, 14, 20, 21, 39, 70, 300)
    ]
    items += [
        f"which of the following is true of {generate_text(seed, 3)}"
        for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *items,
        generate_text("long", 20_000)
        + f" {items[5].upper()}! "
        + generate_text("longer", 20_000),
    ]
    for item_id, item in enumerate(items):
        for edits in range(4):
            texts.append(
                f"{generate_text((item_id, edits), 4**edits)}. {edited(item, edits, edits)}\n{generate_text(edits, 30)}"
            )
    benchmark = [
        *enumerate(items),
        (0, items[0]),
        (99, items[4]),
        (4, items[6]),
        (None, items[7]),
    ]
    benchmark += [(98, None), (97, "")]
    folder = write_corpus(tmp_path, documents=enumerate(texts), benchmark=benchmark)
    assert_matches_sql(
        queries.contamination_report(spark, folder), sql.CONTAMINATION, folder
    )


def test_detects_items_shorter_than_shingle_in_longer_documents(spark):
    items = ["one", "two words", "just three here", "and four of them"]
    texts = [
        text
        for item in items
        for text in (
            f"{item} {generate_text(0, 9)}",
            f"{generate_text(1, 500)}, {item.upper()}!",
        )
    ]
    texts += ["someone words two just three and four of", f"a {items[1]} b"]
    benchmark = create_dataframe(
        spark,
        "item_id bigint, text string",
        [*enumerate(items), (4, generate_text("item", 30))],
    )
    matches = find_contamination(create_documents_df(spark, texts), benchmark)
    assert collect_rows(matches) == {
        **{(doc_id, doc_id // 2, 1.0): 1 for doc_id in range(8)},
        (9, 1, 1.0): 1,
    }


def test_containment_counts_noncontiguous_shingles_with_inclusive_threshold(spark):
    words = VOCABULARY[:39]
    excerpts = [
        words[:32],
        words[:31],
        [*words[:20], generate_text(0, 500), *words[16:]],
    ]
    benchmark = create_dataframe(
        spark, "item_id bigint, text string", [(7, " ".join(words))]
    )
    matches = find_contamination(
        create_documents_df(spark, map(" ".join, excerpts)), benchmark
    )
    assert collect_rows(matches) == {(0, 7, 0.8): 1, (2, 7, 1.0): 1}
