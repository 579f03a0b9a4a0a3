"""Run any job from the command line. Each job's keyword parameters are exposed as CLI options."""

import argparse
import inspect
import json
import logging
import textwrap
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from dockflow.jobs import JOBS, JOBS_BY_CATEGORY
from dockflow.plans.ingest.layouts import DOCK_TABLES, ITEM_TABLE
from dockflow.plans.scans.durations import GAPS_TABLE
from dockflow.reporting import LOG, report
from dockflow.session import get_or_create_session
from dockflow.sources.csv_files import publish_csv
from dockflow.sources.database import Database
from dockflow.sources.documents import DocumentDump, DocumentStore
from dockflow.sources.schemas import BOOKING_TABLES, COLLECTIONS
from dockflow.sources.tables import Source
from dockflow.storage.outputs import published_files, superseded_folders
from dockflow.storage.tables import Table
from dockflow.streaming.runs import Landing

PREVIEW_ROWS = 5


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and source."""
    return list(inspect.signature(job).parameters.values())[2:]


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": date.fromisoformat if value_type is date else value_type}
    if get_origin(value_type) is Mapping:
        kwargs = {"type": _pairs, "metavar": "NAME=VALUE,..."}
    if get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty or parameter.name == "target":
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_job_parameters(job):
        _add_option(parser, parameter)
    inputs = parser.add_argument_group("inputs")
    inputs.add_argument("--source", help="folder of <table>.parquet")
    inputs.add_argument(
        "--documents", help="folder of <collection>.json with the receiving tables"
    )
    inputs.add_argument(
        "--renumber", action="store_true", help="if document ids are not integers"
    )
    inputs.add_argument(
        "--store", type=Path, help="JSON file describing a document store or dump"
    )
    inputs.add_argument(
        "--database", type=Path, help="JSON file describing the booking database"
    )
    inputs.add_argument(
        "--gaps", help="target of scan_gap_table, for reports to start from"
    )
    if job in JOBS_BY_CATEGORY["Streaming"]:
        inputs.add_argument(
            "--landing", help="source folder that keeps receiving files"
        )
        inputs.add_argument(
            "--interval", help="keep polling the landing, such as '1 minute'"
        )
    outputs = parser.add_argument_group("returned rows")
    outputs.add_argument("--parquet", metavar="FOLDER", help="store them as a table")
    outputs.add_argument("--csv", metavar="FOLDER", help="publish them as CSV")
    outputs.add_argument("--show", metavar="N", type=int, help="print N of them")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, plus ``locate``."""
    overview = "\n\n".join(
        textwrap.fill(f"{category}: {', '.join(job.__name__ for job in jobs)}")
        for category, jobs in JOBS_BY_CATEGORY.items()
    )
    parser = argparse.ArgumentParser(
        "dockflow",
        epilog=overview,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND", help="a job, or 'locate'"
    )
    for name, job in JOBS.items():
        _add_job_arguments(
            commands.add_parser(name, description=inspect.getdoc(job)), job
        )
    locate = commands.add_parser("locate", description="Print the files of an output.")
    locate.add_argument("target")
    locate.add_argument(
        "--superseded", action="store_true", help="its unused folders instead"
    )
    return parser


def _source(args: argparse.Namespace) -> Source:
    if getattr(args, "landing", None):
        return Landing(args.landing, interval=args.interval)
    # Unmapped table names fall back to --source if given, otherwise to the last configured input.
    tables, fallback = {}, None
    if args.documents:
        fallback = DocumentDump(args.documents, renumber=args.renumber)
        tables |= dict.fromkeys(COLLECTIONS, fallback)
    if args.store:
        store_config = json.loads(args.store.read_text())
        fallback = (DocumentStore if "format" in store_config else DocumentDump)(
            **store_config
        )
        tables |= dict.fromkeys(COLLECTIONS, fallback)
    if args.database:
        fallback = Database(**json.loads(args.database.read_text()))
        tables |= dict.fromkeys([*BOOKING_TABLES, *DOCK_TABLES, ITEM_TABLE], fallback)
    if args.gaps:
        tables[GAPS_TABLE] = args.gaps
    fallback = args.source or fallback
    return defaultdict(lambda: fallback, tables) if fallback else tables


def _output_results(df: DataFrame, args: argparse.Namespace) -> None:
    if args.parquet:
        table = Table(df.sparkSession, args.parquet).replace(df)
        report("stored rows", rows=table.rows_written)
        df = table.read()
    if args.csv:
        report("published rows", **publish_csv(df, args.csv))
    if args.show or not (args.parquet or args.csv or "target" in args):
        df.show(args.show or PREVIEW_ROWS)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Errors propagate with a traceback and a non-zero exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "locate":
        list_paths = superseded_folders if args.superseded else published_files
        for path in list_paths(spark or get_or_create_session(), args.target):
            print(path)
        return

    source = _source(args)
    if not (source or args.source):
        parser.error("name at least one of the inputs, such as --source")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    LOG.setLevel(logging.INFO)
    job = JOBS[args.command]
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    spark = spark or get_or_create_session(f"dockflow {args.command}")
    _output_results(job(spark, source, **options), args)
