"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.samples import create_dataframe

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
VOCABULARY = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ["", *_SYLLABLES]
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\x0b\x0c",
    "a",
    "A",
    "a b",
    "É é İ",
    "😀 梦  x",
    "nul\x00byte",
    "a",
    None,
]

_TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def generate_text(
    seed: object, num_words: int, vocabulary: int = len(VOCABULARY)
) -> str:
    return " ".join(
        random.Random(str(seed)).choices(VOCABULARY[:vocabulary], k=num_words)
    )


def edited(text: str, seed: object, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) or 1)
        words[index : index + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randrange(2)
        )
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_dataframe(spark, "doc_id bigint, text string", list(enumerate(texts)))


def read_texts(folder: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def write_corpus(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write the corpus tables to ``folder``. Omitted tables are empty, and omitted trailing columns are null."""
    for name, columns in _TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect ``columns`` into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
