"""Tests for the quality and toxicity classifiers. All insults and group names are fictional."""

import random
import subprocess
import sys
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle

from starsmith.llm import queries
from starsmith.llm.classifiers import SampleLimit, fit_on_sample
from starsmith.llm.quality import QualityLearner
from starsmith.llm.toxicity import ToxicityLearner
from tests.comparison import run_sql
from tests.llm.corpora import (
    VOCABULARY,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    read_texts,
    write_corpus,
)
from tests.samples import create_dataframe

LABELLINGS = pytest.mark.parametrize(
    "labelling",
    [queries.QUALITY, queries.TOXICITY],
    ids=lambda labelling: labelling.label,
)


def is_held_out(doc_id, labelling):
    return zlib.crc32(str(doc_id).encode()) % labelling.folds == labelling.held_out_fold


@pytest.mark.parametrize(
    ("report", "labelling", "rare_label", "least_f1"),
    [
        (queries.quality_report, queries.QUALITY, 0, 0.97),
        (queries.toxicity_report, queries.TOXICITY, 1, 0.9),
    ],
)
def test_held_out_f1_meets_minimum(
    spark, tables, report, labelling, rare_label, least_f1
):
    folder = tables("sf0.1")
    predictions = collect_by_doc_id(
        report(spark, folder), "held_out", "score", "predicted"
    )
    assert predictions.keys() == read_texts(folder).keys()
    for doc_id, (held_out, score, predicted) in predictions.items():
        assert (held_out, predicted) == (
            is_held_out(doc_id, labelling),
            score >= labelling.threshold,
        )
        assert 0 <= score <= 1
    labels = run_sql(folder, f"SELECT doc_id, {labelling.label} FROM labels")
    confusion_matrix = Counter(
        (label, predictions[doc_id][2])
        for doc_id, label in labels
        if predictions[doc_id][0]
    )
    f1_numerator = 2 * confusion_matrix[rare_label, rare_label]
    assert (
        f1_numerator / (f1_numerator + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        >= least_f1
    )


@LABELLINGS
def test_scores_depend_only_on_texts_and_training_labels(
    spark, tables, tmp_path, labelling
):
    folder = tables("sf0.001")
    labels = [
        (
            doc_id,
            *(
                1 - label if is_held_out(doc_id, labelling) else label
                for label in doc_labels
            ),
        )
        for doc_id, *doc_labels in run_sql(
            folder, "SELECT doc_id, quality, toxic FROM labels"
        )
    ]
    modified_folder = write_corpus(
        tmp_path, documents=reversed(read_texts(folder).items()), labels=labels + labels
    )
    assert collect_by_doc_id(
        labelling.report(spark, modified_folder), "score"
    ) == collect_by_doc_id(labelling.report(spark, folder), "score")


@pytest.mark.parametrize(
    ("bound", "expected"), [(SampleLimit(30, 10**6), 30), (SampleLimit(1000, 125), 12)]
)
def test_training_sample_respects_limits(spark, bound, expected):
    documents = create_documents_df(spark, ["ten  bytes"] * 99 + ["long " * 50])
    labels = create_dataframe(
        spark, "doc_id bigint, label int", [(doc_id, 1) for doc_id in range(200)]
    )
    assert (
        fit_on_sample(
            documents,
            labels,
            QualityLearner().ngrams,
            lambda examples, _: len(examples),
            bound,
        )
        == expected
    )


def test_models_unpickle_without_package_installed(tmp_path):
    models = [
        learner.fit_examples([], np.empty(0))
        for learner in (QualityLearner(), ToxicityLearner())
    ]
    script = "import pickle, sys; assert [m.score('a') for m in pickle.load(sys.stdin.buffer)] == [0.5, 0.5]"
    subprocess.run(
        [sys.executable, "-E", "-c", script],
        input=cloudpickle.dumps(models),
        cwd=tmp_path,
        check=True,
    )


def test_learns_word_order_with_sparse_weights():
    def make_text(seed):
        return f"{generate_text(seed, 6)} {('red fox', 'fox red')[seed % 2]} {generate_text(-seed, 6)}"

    learner = QualityLearner()
    examples = [learner.ngrams(make_text(seed)) for seed in range(600)]
    model = learner.fit_examples(examples, np.arange(600) % 2)
    assert all(
        (model.score(make_text(seed)) > 0.5) == seed % 2 for seed in range(600, 800)
    )
    assert (
        np.count_nonzero(model.weights) < len(np.unique(np.concatenate(examples))) / 4
    )


def test_learns_term_interactions_when_no_single_term_is_predictive():
    def make_example(seed):
        rng = random.Random(seed)
        insult, group = rng.randrange(2), rng.randrange(2)
        return (
            f"{('grubbish', 'snarfy')[insult]} {generate_text(seed, 8)} {('wumpers', 'zorbs')[group]}",
            insult == group,
        )

    def evaluate_accuracy(learner):
        texts, labels = zip(*map(make_example, range(600)))
        model = learner.fit_examples(
            [learner.terms(text) for text in texts], np.array(labels, float)
        )
        return np.mean(
            [
                (model.score(text) > 0.5) == label
                for text, label in map(make_example, range(600, 900))
            ]
        )

    assert evaluate_accuracy(ToxicityLearner()) > 0.97
    assert evaluate_accuracy(replace(ToxicityLearner(), factors=0)) < 0.8


def test_learns_mid_frequency_term_interactions_in_long_texts():
    cum_weights = np.cumsum(1 / np.arange(1, len(VOCABULARY) + 1)).tolist()

    def make_example(seed):
        rng = random.Random(seed)
        insult, group = rng.randrange(2), rng.randrange(2)
        words = rng.choices(
            VOCABULARY, cum_weights=cum_weights, k=rng.randrange(100, 400)
        )
        # Each paired term appears in 10% of the texts, which have the same toxicity rate as the rest.
        if seed % 5 == 0:
            words += [("grubbish", "snarfy")[insult], ("wumpers", "zorbs")[group]]
        elif insult == group:
            words.append("blargish")
        return " ".join(words), insult == group

    learner, (texts, labels) = ToxicityLearner(), zip(*map(make_example, range(4000)))
    model = learner.fit_examples(
        [learner.terms(text) for text in texts], np.array(labels, float)
    )
    assert (
        np.mean(
            [
                (model.score(text) > 0.5) == label
                for text, label in map(make_example, range(4000, 5500, 5))
            ]
        )
        > 0.95
    )


def test_detects_insult_at_end_of_very_long_text():
    learner = ToxicityLearner()
    texts = [
        generate_text(seed, 20 + seed) + " grubbish" * (seed % 8 == 0)
        for seed in range(800)
    ]
    model = learner.fit_examples(
        [learner.terms(text) for text in texts], (np.arange(800) % 8 == 0).astype(float)
    )
    assert (
        model.score(generate_text("long", 50_000))
        < 0.7
        < model.score(generate_text("long", 50_000) + " grubbish")
    )
