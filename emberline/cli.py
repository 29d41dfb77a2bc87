"""Command-line interface. Run with `python -m emberline <job> ...` or through `spark-submit`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import SparkSession

from emberline.operators.checks import ValidationResult
from emberline.plans import daily, reports
from emberline.plans.conforming import ConformedStar
from emberline.plans.full_extract import sync_full_extract
from emberline.plans.migration import MergedStar
from emberline.plans.models import Star
from emberline.plans.transform import StarOptions
from emberline.plans.warehouse import Warehouse
from emberline.queries import get_query_catalogue
from emberline.queries.dataset import Dataset
from emberline.schema import UPDATED_AT, LOADED_AT
from emberline.session import build_session
from emberline.sources.files import Location
from emberline.streaming.ingest import ingest_extracts, ingest_source_files
from emberline.streaming.landing import Landing

WATERMARK_COLUMNS = {"load-time": LOADED_AT, "edit-time": UPDATED_AT, "none": None}

# A job returns False if it completed but a delivery was rejected or a data quality check failed.
Job = Callable[[SparkSession, argparse.Namespace], bool | None]


def _daily(spark: SparkSession, args: argparse.Namespace) -> bool:
    """load new CSV deliveries, refreshing and validating the star schema after each"""
    result = daily.run_daily(
        spark,
        args.inbox,
        args.warehouse,
        options=_star_options(args),
        **_load_options(args)
    )
    print(json.dumps(asdict(result), indent=2))
    return result.passed


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """load new CSV deliveries into the raw table only"""
    outcomes = daily.load_deliveries(
        spark, args.inbox, args.warehouse, **_load_options(args)
    )
    print(json.dumps([asdict(outcome) for outcome in outcomes], indent=2))
    return daily.JobResult(outcomes).passed


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """show the outcome of every delivery processed by the daily job"""
    history = daily.get_run_history(Warehouse(spark, args.warehouse))
    print(json.dumps([asdict(outcome) for outcome in history], indent=2))


def _sync(spark: SparkSession, args: argparse.Namespace) -> bool:
    """sync the raw table and star schema with a full Parquet extract, including deletes"""
    _, validation_result = sync_full_extract(
        Warehouse(spark, args.warehouse), spark.read.parquet(args.extract)
    )
    return _print_check_result(validation_result)


def _conform(spark: SparkSession, args: argparse.Namespace) -> bool:
    """build a separate star schema in which all spellings of a dimension member share one key"""
    raw = Warehouse(spark, args.warehouse).raw.read()
    return _print_check_result(ConformedStar(Location(spark, args.folder)).build(raw))


def _migrate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """build a separate star schema that merges in the rows of an archived one"""
    archive = Star(*Dataset(spark, args.archive).archived_star().values())
    raw = Warehouse(spark, args.warehouse).raw.read()
    return _print_check_result(
        MergedStar(Location(spark, args.folder)).build(raw, archive)
    )


def _load_options(args: argparse.Namespace) -> dict:
    clock = (lambda delivery: args.clock) if args.clock else Location.modified_at
    return {
        "clock": clock,
        "mark_column": WATERMARK_COLUMNS[args.mark],
        "strict": args.strict,
    }


def _star_options(args: argparse.Namespace) -> StarOptions:
    return StarOptions(args.lookback_days, args.real_weekdays)


def _transform(spark: SparkSession, args: argparse.Namespace) -> bool:
    """refresh the star schema from the raw table and validate it"""
    warehouse = Warehouse(spark, args.warehouse, _star_options(args))
    warehouse.star.build(warehouse.raw.read(), args.full_refresh)
    return _print_check_result(warehouse.star.check())


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """backfill a date range of the fact table from the raw table"""
    warehouse = Warehouse(spark, args.warehouse, _star_options(args))
    warehouse.star.backfill(warehouse.raw.read(), args.first_day, args.last_day)


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """run the 18 data quality checks on the star schema"""
    return _print_check_result(Warehouse(spark, args.warehouse).star.check())


def _print_check_result(result: ValidationResult) -> bool:
    print(json.dumps({"passed": result.passed, "failures": result.failures}, indent=2))
    return result.passed


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """write the three standard reports as CSV files"""
    reports.export_reports(Warehouse(spark, args.warehouse).star.read(), args.folder)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """stream files from a landing zone into the raw table and star schema"""
    landing_zone = Landing(
        Location(spark, args.landing), args.files_per_batch, args.poll_every
    )
    warehouse = Warehouse(spark, args.warehouse, _star_options(args))
    if args.source_files:
        ingest_source_files(landing_zone, warehouse)
    else:
        ingest_extracts(landing_zone, warehouse, refresh_star=not args.raw_only)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """compact the large tables and list the folders that are no longer used"""
    warehouse = Warehouse(spark, args.warehouse)
    for table in (warehouse.raw, warehouse.rejected, warehouse.star.fact):
        if table.exists():
            table.compact()
            print(*table.unused_folders(), sep="\n")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """run Spark SQL on the warehouse's tables and show the first rows"""
    Warehouse(spark, args.warehouse).publish_views()
    spark.sql(args.statement).show(args.rows, truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a named query on a folder of Parquet tables"""
    result_df = get_query_catalogue()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="emberline", description="Fire-incident warehouse jobs."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.set_defaults(lookback_days=0)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Job, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    daily_parser = add_command("daily", _daily, "inbox", "warehouse")
    load_parser = add_command("load", _load, "inbox", "warehouse")
    transform_parser = add_command("transform", _transform, "warehouse")
    backfill_parser = add_command("backfill", _backfill, "warehouse")
    add_command("check", _check, "warehouse")
    add_command("status", _status, "warehouse")
    add_command("sync", _sync, "extract", "warehouse")
    add_command("conform", _conform, "warehouse", "folder")
    add_command("migrate", _migrate, "warehouse", "archive", "folder")
    add_command("report", _report, "warehouse", "folder")
    stream_parser = add_command("stream", _stream, "landing", "warehouse")
    add_command("compact", _compact, "warehouse")
    sql_parser = add_command("sql", _sql, "warehouse", "statement")
    query_parser = add_command("query", _query)

    for subparser in (daily_parser, load_parser):
        subparser.add_argument(
            "--clock",
            type=datetime.fromisoformat,
            help="the loader's time (default: when each delivery was last modified)",
        )
        subparser.add_argument(
            "--mark",
            choices=WATERMARK_COLUMNS,
            default="load-time",
            help="what a row's edit time must be later than (default: %(default)s)",
        )
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a fractional or oversized integer",
        )
    for subparser in (daily_parser, transform_parser):
        subparser.add_argument(
            "--lookback-days",
            type=int,
            default=0,
            help="recompute this many earlier days too",
        )
    for subparser in (daily_parser, transform_parser, backfill_parser, stream_parser):
        subparser.add_argument(
            "--real-weekdays",
            action="store_true",
            help="make is_weekday false at weekends",
        )
    for subparser in (sql_parser, query_parser):
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )

    transform_parser.add_argument(
        "--full-refresh", action="store_true", help="rebuild the whole fact"
    )
    backfill_parser.add_argument("first_day", type=date.fromisoformat)
    backfill_parser.add_argument("last_day", type=date.fromisoformat)
    stream_parser.add_argument("--poll-every", help='keep running, as in "1 minute"')
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    stream_parser.add_argument(
        "--raw-only", action="store_true", help="leave the star alone"
    )
    stream_parser.add_argument(
        "--source-files",
        action="store_true",
        help="take files with the source's own headers into the raw table",
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_query_catalogue()),
        metavar="name",
        help="%(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job and return its exit code: 1 if a delivery was rejected or a check failed, else 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    passed = args.job(spark or build_session(args.master), args)
    return 1 if passed is False else 0
