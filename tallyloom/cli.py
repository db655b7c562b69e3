"""Command-line interface to list, preview and run queries and jobs, and to read their output tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyloom.plans.catalog.browse import Facets, Search
from tallyloom.registry import JOBS, QUERIES
from tallyloom.session import build_session, scratch_scope
from tallyloom.sources.stored import StoredTable, publish
from tallyloom.streaming.arrivals import AVAILABLE_NOW, TriggerConfig

MAX_CELL_WIDTH = 60
PASSTHROUGH_OPTIONS = "quota quota_first cascade clamp archive as_files stride lookback ignore_case".split()


def _add_job_options(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group(
        "options of particular jobs", argument_default=argparse.SUPPRESS
    )
    add = group.add_argument
    add("--quota", type=int, help="the votes that each member has in a voting round")
    add("--quota-first", action="store_true", help="check the quota before the catalog")
    add(
        "--keep-orphans",
        dest="cascade",
        action="store_false",
        help="delete books but not their votes",
    )
    add(
        "--no-clamp",
        dest="clamp",
        action="store_false",
        help="show an exceeded quota as a negative rest",
    )
    add(
        "--match-case",
        dest="ignore_case",
        action="store_false",
        help="let case matter in usernames",
    )
    add("--search", dest="phrase", help="a phrase to look for in the library")
    add("--item-type", help="the item type to search or filter the library by")
    add("--module", help="the course module to filter the library by")
    add("--lang", help="the language to filter the library by")
    add("--stride", type=int, help="keep every so many periods of a series")
    add("--lookback", type=int, help="over how many periods a series' change is taken")
    add(
        "--no-archive",
        dest="archive",
        action="store_false",
        help="clear votes without archiving them",
    )
    add(
        "--as-files", action="store_true", help="write each digest to a file of its own"
    )
    add("--files-per-batch", type=int, help="the most files in one batch of a stream")
    add(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, such as every '30 seconds'",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="list the queries; a star marks those that are whole jobs"
    )
    show_parser = subparsers.add_parser(
        "show", help="print the first rows of a query's result"
    )
    run_parser = subparsers.add_parser(
        "run", help="run a job, or store a query's result under the query's name"
    )
    read_parser = subparsers.add_parser(
        "read", help="print the first rows of a table that a job has stored"
    )

    for subparser in (show_parser, run_parser):
        subparser.add_argument("name", choices=QUERIES, metavar="NAME")
        subparser.add_argument(
            "--input",
            nargs="+",
            required=True,
            help="folders to search for input tables",
        )
        _add_job_options(subparser)
    read_parser.add_argument("table", metavar="TABLE")
    for subparser in (run_parser, read_parser):
        subparser.add_argument(
            "--output", required=True, help="folder of the stored tables"
        )
    for subparser in (show_parser, read_parser):
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    return parser


def _get_job_options(args: argparse.Namespace) -> dict:
    arg_values = vars(args)
    options = {
        name: arg_values[name] for name in PASSTHROUGH_OPTIONS if name in arg_values
    }
    browse_args = {
        name: arg_values[name]
        for name in (*Search._fields, *Facets._fields)
        if name in arg_values
    }
    if "phrase" in browse_args:
        options["searches"] = [
            Search(
                **{
                    name: browse_args.pop(name)
                    for name in Search._fields
                    if name in browse_args
                }
            )
        ]
    if browse_args:
        options["filters"] = [Facets(**browse_args)]
    if (
        trigger := TriggerConfig(
            arg_values.get("files_per_batch"), arg_values.get("every")
        )
    ) != AVAILABLE_NOW:
        options["pace"] = trigger
    return options


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.name not in JOBS:
        publish(
            args.output,
            **{
                args.name: QUERIES[args.name](
                    spark, args.input, **_get_job_options(args)
                )
            },
        )
    elif report := JOBS[args.name](
        spark, args.input, args.output, **_get_job_options(args)
    ):
        print(json.dumps(report))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command using the given SparkSession, or a new one with the recommended settings."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(
                f"{'*' if name in JOBS else ' '} {name}: {inspect.getdoc(query).splitlines()[0]}"
            )
        return
    if args.command != "read":
        registry = QUERIES | JOBS if args.command == "run" else QUERIES
        accepted_params = inspect.signature(registry[args.name]).parameters
        if not _get_job_options(args).keys() <= accepted_params.keys():
            parser.error(f"{args.name} does not take that option")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        if args.command == "run":
            _run_command(spark, args)
        elif args.command == "show":
            QUERIES[args.name](spark, args.input, **_get_job_options(args)).show(
                args.rows, truncate=MAX_CELL_WIDTH
            )
        else:
            StoredTable(spark, args.output, args.table).read().show(
                args.rows, truncate=MAX_CELL_WIDTH
            )
