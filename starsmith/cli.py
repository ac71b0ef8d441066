"""Load, audit and analyse a star-schema sales warehouse.

A LOCATION is a folder, a JDBC URL, or a JSON file of connection settings. Spark settings come from spark-submit or
spark-defaults.conf.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsmith.audits import (
    comparison,
    dimension_changes,
    dropped_sales,
    integrity,
    load_runs,
    quality,
)
from starsmith.errors import InvalidData, TableNotFound, WriteConflict
from starsmith.mining import baskets, duplicates
from starsmith.models import (
    anomalies,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
    subcategories,
)
from starsmith.plans import (
    batches,
    calendars,
    dimensions,
    fact_maintenance,
    facts,
    history,
    monthly_fact,
    prices,
    sampling,
    source_extracts,
    staging,
)
from starsmith.plans.refresh import (
    COMPACT_LOAD,
    DIRECT_LOAD,
    LoadOptions,
    initial_warehouse_load,
    load_warehouse,
)
from starsmith.reports import customers, estimates, products, revenue
from starsmith.runtime.session import build_session
from starsmith.runtime.steps import RETRY_ONCE, Retry
from starsmith.schemas import CALENDAR_TABLE, ORDER_SYSTEM_SCHEMAS
from starsmith.sources.files import read_with_schema
from starsmith.sources.jdbc import Database
from starsmith.sources.locations import open_warehouse
from starsmith.sources.parquet import ParquetWarehouse
from starsmith.sources.snapshot import describe_extract, extract_snapshot
from starsmith.streaming.dimensions import (
    stream_deduplicate_records,
    stream_dim_customer,
    stream_dim_date,
)
from starsmith.streaming.increments import StreamOptions, read_feed
from starsmith.streaming.sales import (
    stream_daily_revenue,
    stream_fact_sales,
    stream_stage_sales,
)

logger = logging.getLogger(__name__)

# Each job is exposed as a subcommand, with one option per parameter.
JOBS = (
    initial_warehouse_load,
    staging.stage_product,
    staging.stage_customer,
    staging.stage_customer_nullable,
    staging.stage_territory,
    staging.stage_territory_nullable,
    staging.stage_sales,
    staging.stage_date,
    source_extracts.extract_in_source_database,
    dimensions.dim_product,
    dimensions.dim_product_add_hierarchy,
    dimensions.dim_customer,
    dimensions.dim_customer_strict,
    dimensions.dim_territory,
    dimensions.customer_key_map,
    calendars.dim_date,
    calendars.dim_date_dense,
    facts.fact_sales,
    facts.fact_sales_compact,
    facts.fact_orders,
    fact_maintenance.fact_sales_incremental,
    fact_maintenance.fact_sales_inferred_members,
    monthly_fact.fact_sales_by_month,
    monthly_fact.fact_month_backfill,
    monthly_fact.fact_sales_corrections,
    batches.repaired_ids,
    batches.repeated_batch_keys,
    batches.replay_customer_batches,
    batches.dim_customer_quarantine,
    batches.register_customers,
    history.dim_customer_versioned,
    history.customer_version_history,
    history.orders_with_customer_version,
    prices.price_list,
    prices.last_price_paid,
    sampling.sample_star,
    quality.source_orphans,
    quality.source_column_profile,
    quality.linetotal_mismatches,
    quality.repeated_order_lines,
    quality.backdated_orders,
    quality.approx_hot_keys,
    dimension_changes.dimension_change_counts,
    dimension_changes.dimension_overwrite_log,
    dimension_changes.retained_members,
    dimension_changes.territory_restatement,
    dropped_sales.rejected_sales,
    dropped_sales.load_reconciliation,
    load_runs.refresh_warehouse_rerun,
    integrity.refresh_warehouse_checked,
    comparison.compare_warehouses,
    revenue.revenue_by_year_territory,
    revenue.revenue_rollup_by_category,
    revenue.monthly_revenue_growth,
    products.top_products_per_territory,
    products.price_realization,
    products.product_revenue_pareto,
    customers.customer_lifetime_value,
    customers.cohort_retention,
    customers.home_territory_flows,
    estimates.approx_distinct_customers,
    estimates.approx_order_value_quantiles,
    baskets.product_pairs,
    baskets.frequent_product_sets,
    duplicates.duplicate_customer_groups,
    duplicates.similar_customer_names,
    segments.customer_segments,
    forecast.territory_revenue_forecast,
    repeat_purchase.repeat_purchase_model,
    recommendations.product_recommendations,
    subcategories.infer_product_subcategory,
    anomalies.unusual_sales_days,
)

# Maps each streaming job to the source table of its input feed.
STREAMS = {
    stream_dim_customer: "customer_batches",
    stream_deduplicate_records: "customer_batches",
    stream_dim_date: "src_header",
    stream_stage_sales: "src_detail",
    stream_fact_sales: "src_detail",
    stream_daily_revenue: "src_detail",
}


def parse_location(text: str) -> str | Database:
    """Parse a JDBC URL or JSON settings file into a ``Database``. Treat anything else as a folder path."""
    if text.startswith("jdbc:"):
        return Database(text)
    return Database.from_file(text) if text.endswith(".json") else text


_LOCATION = {"type": parse_location, "metavar": "LOCATION"}
_OUTPUT = {
    "metavar": "NEW_FOLDER",
    "help": "write the result as Parquet instead of showing it",
}
_OPTION_TYPES = {"int": int, "float": float, "date": date.fromisoformat, "str": str}


def _supplied_calendar(
    spark: SparkSession, arguments: argparse.Namespace
) -> calendars.Calendar | None:
    """Return the calendar set by the CLI options, if any. A stored calendar with a custom date column is used as is."""
    if arguments.calendar:
        return calendars.Calendar(
            spark.read.parquet(arguments.calendar), arguments.date_column
        )
    if arguments.date_column == calendars.Calendar.date_column:
        return None
    return calendars.Calendar(
        open_warehouse(spark, arguments.warehouse).read(CALENDAR_TABLE),
        arguments.date_column,
    )


def refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the full load: staging, dimension, calendar and fact tables."""
    calendar = _supplied_calendar(spark, arguments)
    options = replace(
        (
            COMPACT_LOAD
            if arguments.compact
            else LoadOptions(extend_calendar=calendar is None)
        ),
        calendar=calendar,
        extract_in_source=arguments.extract_in_source,
        log_overwrites=arguments.log_overwrites,
        resume=arguments.resume,
        retry=Retry(arguments.retries, arguments.retry_delay),
    )
    load_warehouse(
        spark, arguments.source, open_warehouse(spark, arguments.warehouse), options
    )


def refresh_direct(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the load sequentially, skipping the calendar steps and stopping at the first error."""
    options = replace(
        DIRECT_LOAD, calendar=_supplied_calendar(spark, arguments), steps_at_once=1
    )
    load_warehouse(
        spark, arguments.source, open_warehouse(spark, arguments.warehouse), options
    )


def snapshot(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Extract a point-in-time snapshot of a live order system into a new source folder."""
    if not isinstance(arguments.source, Database):
        raise SystemExit("A snapshot is taken of a database, not of a folder")
    describe_extract(
        extract_snapshot(spark, arguments.source, arguments.target_dir)
    ).show(truncate=False)


def check(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Check the key constraints of a published warehouse and exit with an error on any violation."""
    violations = (
        integrity.check_integrity(open_warehouse(spark, arguments.warehouse))
        .where("bad_rows > 0")
        .collect()
    )
    for row in violations:
        logger.error(
            "%s (%s): %d rows are not %s",
            row.table_name,
            row.column_names,
            row.bad_rows,
            row.rule,
        )
    if violations:
        raise SystemExit(1)


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def compare(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the sales that differ between two published warehouses, ignoring surrogate keys."""
    old, new = (
        open_warehouse(spark, location) for location in (arguments.old, arguments.new)
    )
    _output_result(comparison.compare_stars(old, new), arguments)


def compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact the small folders created by appends to a table. Pause the job that writes to it first."""
    ParquetWarehouse(spark, arguments.warehouse).table(arguments.table).compact()


def folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print a table's active data folders, or its unused folders with --unused."""
    table = ParquetWarehouse(spark, arguments.warehouse).table(arguments.table)
    for folder in table.unused_folders() if arguments.unused else table.folders():
        print(folder)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    parameters = inspect.signature(arguments.job).parameters
    kwargs = {
        name: value for name, value in vars(arguments).items() if name in parameters
    }
    if getattr(arguments, "from_warehouse", False):
        kwargs["source"] = open_warehouse(spark, arguments.source)
    if "calendar" in parameters:
        kwargs["calendar"] = _supplied_calendar(spark, arguments)
    if "retry" in parameters:
        kwargs["retry"] = Retry(arguments.retries, arguments.retry_delay)
    if "warehouse" in parameters and arguments.warehouse is None:
        logger.warning("Without --warehouse this is a trial run, and no table is kept")
    for name, parameter in parameters.items():
        if isinstance(parameter.default, date) and kwargs[name] is parameter.default:
            logger.warning(
                "Without --%s, past and new orders are split at %s",
                name.replace("_", "-"),
                kwargs[name],
            )
    _output_result(arguments.job(spark, **kwargs), arguments)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    inputs = [
        read_feed(
            spark, arguments.feed, STREAMS[arguments.job], arguments.files_per_increment
        )
    ]
    if arguments.job is stream_stage_sales:
        inputs.insert(
            0,
            read_feed(
                spark, arguments.orders, "src_header", arguments.files_per_increment
            ),
        )
    elif "orders" in arguments:
        inputs.append(
            read_with_schema(
                spark, arguments.orders, ORDER_SYSTEM_SCHEMAS["src_header"]
            )
        )
    options = StreamOptions(arguments.progress_dir, arguments.interval)
    arguments.job(
        *inputs, open_warehouse(spark, arguments.warehouse), options
    ).awaitTermination()


def _add_calendar_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--calendar",
        metavar="PARQUET",
        help="a calendar to use instead of the stored one",
    )
    command.add_argument(
        "--date-column",
        default="full_date",
        help="the day column of that calendar or the stored one",
    )


def _add_retry_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--retries",
        type=int,
        default=RETRY_ONCE.times,
        help="per failed step; default: %(default)s",
    )
    command.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_ONCE.delay,
        help="in seconds; default: %(default)s",
    )


def _add_load_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    refresh_cmd = add_command(refresh)
    direct_cmd = add_command(refresh_direct)
    snapshot_cmd = add_command(snapshot)
    for command in (refresh_cmd, direct_cmd):
        command.add_argument("--source", required=True, **_LOCATION)
        command.add_argument("--warehouse", required=True, **_LOCATION)
        _add_calendar_options(command)
    refresh_cmd.add_argument(
        "--extract-in-source",
        action="store_true",
        help="let the source database run the extracts",
    )
    refresh_cmd.add_argument(
        "--compact",
        action="store_true",
        help="keep nulls, leave the calendar, drop order ids",
    )
    refresh_cmd.add_argument(
        "--log-overwrites",
        action="store_true",
        help="record the attribute values that are overwritten",
    )
    refresh_cmd.add_argument(
        "--resume",
        action="store_true",
        help="finish a stopped run instead of starting over",
    )
    _add_retry_options(refresh_cmd)
    snapshot_cmd.add_argument("--source", required=True, **_LOCATION)
    snapshot_cmd.add_argument("--target-dir", required=True, metavar="NEW_FOLDER")


def _add_maintenance_commands(
    add_command: Callable[..., argparse.ArgumentParser],
) -> None:
    add_command(check).add_argument("--warehouse", required=True, **_LOCATION)
    compare_cmd = add_command(compare)
    for flag in ("--old", "--new"):
        compare_cmd.add_argument(flag, required=True, **_LOCATION)
    compare_cmd.add_argument("--output", **_OUTPUT)
    compact_cmd = add_command(compact)
    folders_cmd = add_command(folders)
    for command in (compact_cmd, folders_cmd):
        command.add_argument("--warehouse", required=True, metavar="FOLDER")
        command.add_argument("--table", required=True)
    folders_cmd.add_argument(
        "--unused",
        action="store_true",
        help="those of earlier versions and of failed writes",
    )


def _add_job_options(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    command.add_argument("--source", required=True, **_LOCATION)
    if parameters["source"].annotation == "SalesLocation":
        command.add_argument(
            "--from-warehouse",
            action="store_true",
            help="the source is a published warehouse",
        )
    for name, parameter in parameters.items():
        flag = f"--{name.replace('_', '-')}"
        required = parameter.default is parameter.empty
        if name == "warehouse":
            command.add_argument(flag, required=required, **_LOCATION)
        elif name == "calendar":
            _add_calendar_options(command)
        elif name == "retry":
            _add_retry_options(command)
        elif parameter.annotation == "bool":
            command.add_argument(flag, action="store_true")
        elif (
            type_name := parameter.annotation.removesuffix(" | None")
        ) in _OPTION_TYPES:
            default_kwargs = (
                {}
                if required
                else {"default": parameter.default, "help": "default: %(default)s"}
            )
            command.add_argument(
                flag, type=_OPTION_TYPES[type_name], required=required, **default_kwargs
            )
    command.add_argument("--output", **_OUTPUT)


def _add_stream_options(command: argparse.ArgumentParser, table: str) -> None:
    command.add_argument(
        "--feed", required=True, metavar="FOLDER", help=f"where files of {table} arrive"
    )
    if table == "src_detail":
        command.add_argument(
            "--orders",
            required=True,
            metavar="FOLDER",
            help="the orders of these lines",
        )
    command.add_argument("--warehouse", required=True, **_LOCATION)
    command.add_argument(
        "--progress-dir",
        required=True,
        metavar="FOLDER",
        help="keep it to restart without doubles",
    )
    command.add_argument(
        "--interval",
        help="such as '1 minute'; without it, work off what has arrived and stop",
    )
    command.add_argument("--files-per-increment", type=int)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, named after the function and using its docstring as help text."""
    parser = argparse.ArgumentParser(prog="starsmith", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        job: Callable, runner: Callable | None = None
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        command.set_defaults(job=job, run=runner or job)
        return command

    _add_load_commands(add_command)
    _add_maintenance_commands(add_command)
    for job in JOBS:
        _add_job_options(add_command(job, _run_job), job)
    for stream, table in STREAMS.items():
        _add_stream_options(add_command(stream, _run_stream), table)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsmith").setLevel(logging.INFO)
    try:
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
    except (InvalidData, TableNotFound, WriteConflict) as error:
        raise SystemExit(f"starsmith: {error}") from error
