"""Tests for the corpus pipeline. The insult in the test data is fictional."""

import pytest

import corpus_pipeline
from starsmith.llm.__main__ import main
from starsmith.llm.stages import drop_contaminated, run_stages
from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    write_corpus,
)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    texts = {
        doc_id: f"{generate_text(doc_id, 40)}\n{generate_text((doc_id, 2), 40)}"
        for doc_id in range(150)
    }
    toxic_ids = set(range(0, 150, 5))
    for doc_id in toxic_ids:
        texts[doc_id] += " grubbish"
    texts[201] = texts[1]
    texts[202] = f"{texts[2].splitlines()[0]} more\n{generate_text(202, 40)}"
    # Same words with different line breaks: no duplicate lines, but an identical fingerprint.
    texts[203] = texts[3].replace("\n", " ")
    benchmark = [(1, " ".join(texts[4].split()[10:30]))]
    folder = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", f"src{doc_id % 3}", len(text))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in range(120)],
        benchmark=benchmark,
    )
    mixture = corpus_pipeline.run(spark, folder, str(tmp_path / "out")).collect()

    remaining_ids = set(texts)
    for stage_path, removed_ids in zip(
        sorted((tmp_path / "out").iterdir()), [toxic_ids, {201}, {203}, {4}]
    ):
        stage_output = collect_by_doc_id(
            spark.read.parquet(str(stage_path)), "text", "n_chars"
        )
        remaining_ids -= removed_ids
        assert stage_output.keys() == remaining_ids
    texts[202] = generate_text(202, 40)
    assert stage_output == {
        doc_id: (texts[doc_id], len(texts[doc_id])) for doc_id in remaining_ids
    }
    assert {row.doc_id for row in mixture} <= remaining_ids
    source_shares = [
        sum(row.source == f"src{i}" for row in mixture) / len(mixture) for i in range(3)
    ]
    assert source_shares == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.02)


def test_detects_benchmark_item_after_line_dedup_removes_its_inner_lines(
    spark, tmp_path
):
    item = "\n".join(generate_text(("line", i), 15) for i in range(4))
    texts = [
        f"{generate_text(doc_id, 40)} {item} {generate_text((doc_id, 2), 40)}"
        for doc_id in range(2)
    ] + [generate_text("clean", 80)]
    documents = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    folder = write_corpus(tmp_path, documents=documents, benchmark=[(1, item)])
    mixture = corpus_pipeline.run(spark, folder, str(tmp_path / "out"))
    deduplicated = collect_by_doc_id(
        spark.read.parquet(str(tmp_path / "out" / "3-simhash_dedup")), "text"
    )
    assert {
        doc_id: len(text.splitlines()) for doc_id, (text,) in deduplicated.items()
    } == {0: 4, 1: 2, 2: 1}
    assert {row.doc_id for row in mixture.collect()} == {2}


def test_decontamination_drops_long_excerpts_and_keeps_short_ones(spark, tmp_path):
    item = "\n".join(generate_text(("line", i), 6) for i in range(10))
    excerpts = [
        " ".join(item.split()[start : start + length])
        for length in (13, 11)
        for start in range(48)
    ]
    documents = create_documents_df(
        spark, [f"before {excerpt.upper()}, after" for excerpt in excerpts]
    )
    decontaminated = drop_contaminated(
        spark, documents, write_corpus(tmp_path, benchmark=[(1, item)])
    )
    assert collect_by_doc_id(decontaminated).keys() == set(range(48, 96))


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    folder = write_corpus(tmp_path, documents=[(1, "a"), (2, "b")])
    output = str(tmp_path / "out")

    def filter_stage(spark, documents, folder):
        return documents.where("doc_id = 2")

    def failing_stage(spark, documents, folder):
        return documents.selectExpr("string(raise_error(text)) AS text")

    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_stages(
            spark, [("first", filter_stage), ("second", failing_stage)], folder, output
        )
    assert collect_by_doc_id(
        run_stages(
            spark, [("first", failing_stage), ("second", filter_stage)], folder, output
        ),
        "text",
    ) == {2: ("b",)}


def test_cli_runs_single_report(spark, tmp_path):
    folder = write_corpus(tmp_path, documents=[(1, "a"), (2, "a")])
    output = str(tmp_path / "out")
    main(["exact-duplicate-report", "--corpus", folder, "--output", output])
    assert collect_by_doc_id(spark.read.parquet(output), "kept") == {
        1: (False,),
        2: (True,),
    }
