"""Test that every report and stage handles nulls in any column, duplicate rows, column name conflicts and empty tables."""

import re

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from starsmith.llm import queries
from starsmith.llm.corpus import deduplicate_by_doc_id, read_table
from starsmith.llm.line_dedup import remove_similar_lines
from starsmith.runtime.steps import map_concurrently
from tests.comparison import assert_scalable, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.samples import create_dataframe


def native_line_report(spark, folder):
    return remove_similar_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_removed_lines", "text"
    )


NATIVE_REPORTS = [
    queries.secret_report,
    queries.contamination_report,
    queries.mixture_report,
    queries.exact_duplicate_report,
    queries.similar_line_report,
    native_line_report,
]
PER_DOCUMENT_REPORTS = [
    *NATIVE_REPORTS,
    queries.repeated_string_report,
    queries.near_duplicate_report,
]
PER_ROW_REPORTS = [
    queries.token_count_report,
    queries.quality_report,
    queries.toxicity_report,
]

CONFLICTING_COLUMNS = "count size hash key label lot score fingerprint content line copies n_removed_lines row _salt a.b".split()
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 30_000),
    *(generate_text(seed, 30) for seed in range(1, 9)),
]
CLEAN_ROWS = [
    (doc_id - 3, text, None, ("web", None)[doc_id % 2], None)
    for doc_id, text in enumerate(TEXTS)
]
DIRTY_ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[0],
    CLEAN_ROWS[-1],
    CLEAN_ROWS[-1],
    (CLEAN_ROWS[-2][0], "", "en", "web", 0),
    (None, "no id"),
    (None,),
]
OTHER_TABLES = {
    "labels": [
        *((row[0], 1, 0) for row in CLEAN_ROWS),
        (1, None, None),
        (None, 0, 1),
        (999, 0, 1),
    ],
    "benchmark": [(1, TEXTS[-3]), (None, None)],
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return paths to a clean corpus, a copy with dirty rows and extra columns, and an empty corpus."""
    clean_folder = write_corpus(
        tmp_path_factory.mktemp("clean"), documents=CLEAN_ROWS, **OTHER_TABLES
    )
    staging_folder = write_corpus(
        tmp_path_factory.mktemp("narrow"), documents=DIRTY_ROWS, **OTHER_TABLES
    )
    dirty_folder = str(tmp_path_factory.mktemp("dirty"))
    for name in ("documents", *OTHER_TABLES):
        wide_df = read_table(spark, staging_folder, name).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
        )
        wide_df.write.parquet(f"{dirty_folder}/{name}.parquet")
    return clean_folder, dirty_folder, write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.mark.parametrize(
    "report",
    [*PER_DOCUMENT_REPORTS, *PER_ROW_REPORTS],
    ids=lambda report: report.__name__,
)
def test_report_handles_dirty_and_empty_input(spark, folders, plans, report):
    clean, dirty, empty = map_concurrently(
        spark, lambda folder: collect_rows(report(spark, folder)), folders
    )
    assert (clean.total(), empty.total()) == (len(CLEAN_ROWS), 0)
    assert dirty >= clean
    assert dirty.total() == len(DIRTY_ROWS if report in PER_ROW_REPORTS else CLEAN_ROWS)
    assert_scalable(plans)
    assert any(re.search("EvalPython|InArrow|InPandas", plan) for plan in plans) == (
        report not in NATIVE_REPORTS
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_dirty_and_empty_input(spark, folders, name, stage):
    def run_stage(folder):
        documents = read_table(spark, folder, "documents")
        result = stage(spark, documents, folder).drop("epoch")
        assert result.dtypes == documents.dtypes
        return collect_rows(result.where("doc_id IS NOT NULL AND lang IS NULL"))

    clean, dirty, empty = map_concurrently(spark, run_stage, folders)
    assert clean and not empty
    assert set(dirty) == {
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in clean
    }


def test_deduplicate_by_doc_id_keeps_row_with_max_text(spark):
    rows = [
        ("x", 1, "b"),
        ("y", 1, "b"),
        ("z", 1, "a"),
        ("z", 1, None),
        ("x", 2, None),
        ("x", None, "c"),
    ]
    documents = create_dataframe(
        spark, "source string, doc_id bigint, text string", rows
    )
    assert collect_rows(deduplicate_by_doc_id(documents)) == {
        ("y", 1, "b"): 1,
        ("x", 2, None): 1,
    }
