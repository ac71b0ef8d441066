"""Run a corpus report: python -m starsmith.llm REPORT --corpus FOLDER [--output NEW_FOLDER]"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starsmith.llm import queries
from starsmith.runtime.session import build_session

REPORTS = (
    queries.secret_report,
    queries.contamination_report,
    queries.token_count_report,
    queries.quality_report,
    queries.toxicity_report,
    queries.exact_duplicate_report,
    queries.near_duplicate_report,
    queries.similar_line_report,
    queries.repeated_string_report,
    queries.mixture_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(prog="starsmith.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        command = commands.add_parser(
            report.__name__.replace("_", "-"), help=report.__doc__
        )
        command.add_argument(
            "--corpus",
            required=True,
            metavar="FOLDER",
            help="where documents.parquet lies",
        )
        command.add_argument(
            "--output",
            metavar="NEW_FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        command.set_defaults(report=report)
    arguments = parser.parse_args(argv)
    result = arguments.report(
        SparkSession.getActiveSession() or build_session(), arguments.corpus
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
