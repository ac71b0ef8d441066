"""Shared text classifier utilities: train on a bounded sample of labelled documents and score all documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from starsmith.llm.corpus import select_texts
from starsmith.llm.text import whole_text
from starsmith.runtime.scratch import land, scratch_scope


class Classifier(Protocol):
    def score(self, text: str) -> float:
        """Return the probability that ``text`` has label 1."""


Fitted = TypeVar("Fitted", bound=Classifier)


class SampleLimit(NamedTuple):
    """Maximum document count and total text size in bytes of a training sample."""

    rows: int = 16_000
    text_bytes: int = 48 * 2**20


def sigmoid(margin: float) -> float:
    return float(0.5 + 0.5 * np.tanh(margin / 2))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``. Rows are assigned to ``num_folds`` folds by the CRC32 of ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _sample(texts: DataFrame, labels: DataFrame, limit: SampleLimit) -> DataFrame:
    """Sample labelled texts in ``doc_id`` hash order up to ``limit``, without truncating any text."""
    targets = (
        labels.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("boolean")).alias("label"))
    )
    candidates = targets.join(texts, "doc_id", "semi").withColumn(
        "lot", xxhash64("doc_id")
    )
    sampled = land(
        texts.join(
            broadcast(candidates.orderBy("lot", "doc_id").limit(limit.rows)), "doc_id"
        )
    )
    sizes = sampled.select("doc_id", "lot", octet_length("text").alias("size")).where(
        f"size <= {limit.text_bytes}"
    )
    cumulative_sizes = sizes.withColumn(
        "through", F.sum("size").over(Window.orderBy("lot", "doc_id"))
    )
    return sampled.join(
        broadcast(cumulative_sizes.where(col("through") <= limit.text_bytes)),
        "doc_id",
        "semi",
    )


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    extract_terms: Callable[[str], np.ndarray],
    fit: Callable[[list[np.ndarray], np.ndarray], Fitted],
    limit: SampleLimit,
) -> Fitted:
    """Train a classifier on a labelled sample. Terms are hashed in parallel, then ``fit`` runs in a single task.

    ``labels`` has ``doc_id`` and ``label`` columns. Null labels and labels with no matching document are ignored, and
    a document with multiple labels is positive if any of them is. Examples are sorted deterministically, so the model
    does not depend on partitioning.
    """

    @arrow_udf("array<int>")
    def hash_terms(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_terms(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            (terms.values.to_numpy(), label.as_py())
            for batch in batches
            for terms, label in zip(*batch.columns)
        ]
        model = fit(
            [terms for terms, _ in rows], np.array([label for _, label in rows], float)
        )
        yield pa.record_batch([[cloudpickle.dumps(model)]], ["model"])

    with scratch_scope(documents.sparkSession):
        sample = _sample(select_texts(documents), labels, limit)
        examples = sample.select(
            "lot", "doc_id", hash_terms(make_valid_utf8("text")).alias("terms"), "label"
        )
        sorted_examples = (
            examples.repartition(1)
            .sortWithinPartitions("lot", "doc_id")
            .select("terms", "label")
        )
        model_rows = sorted_examples.mapInArrow(train, "model binary").collect()
    # Spark launches no task for an empty sample, so fit on the driver in that case.
    return pickle.loads(model_rows[0].model) if model_rows else fit([], np.empty(0))


def text_score(model: Classifier) -> Column:
    """Return the model's score from 0 to 1 for the full ``text``, treating null as an empty string.

    Each row is scored independently, using only its text.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return score(make_valid_utf8(whole_text()))
