"""Turn a raw corpus into a training mix: spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starsmith.llm.stages import (
    drop_contaminated,
    drop_near_copies,
    drop_similar_lines,
    drop_toxic,
    mix_sources,
    run_stages,
)
from starsmith.runtime.session import build_session

STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_similar_lines),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training mix from ``documents`` in ``corpus_dir``, saving each stage's result to ``output_dir``."""
    return run_stages(spark, STAGES, corpus_dir, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="where each stage writes its result; name it again to resume a stopped run",
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus, arguments.output)
