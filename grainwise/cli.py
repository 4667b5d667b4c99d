"""Command-line interface. Run `python -m grainwise`, or `spark-submit grainwise/__main__.py` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from grainwise.errors import GrainwiseError
from grainwise.modelling.synthesis import propose_normal_form
from grainwise.plans.adhoc import run_sql
from grainwise.plans.append import append_validated
from grainwise.plans.archive import build_data_dictionary
from grainwise.plans.load import load_datasets, get_current_release
from grainwise.registry import JOBS
from grainwise.session import build_session
from grainwise.sources.conform import COLUMN
from grainwise.sources.extracts import read_extract
from grainwise.sources.store import Store
from grainwise.sources.tables import open_release


def _parse_option(text: str) -> tuple[str, object]:
    """Parse a `name=value` argument, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value, parse_float=Decimal)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out",
        help="write the result as Parquet to this new folder instead of printing it",
    )
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="grainwise", description="Checked loads and grain-safe analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs and their options")

    load_parser = subparsers.add_parser(
        "load", help="check the extracts under a folder and publish them"
    )
    load_parser.add_argument("root", help="the folder of raw extracts")
    load_parser.add_argument("warehouse", help="the folder to publish into")
    load_parser.add_argument(
        "--only", metavar="DATASET", help="load this dataset and leave the others alone"
    )
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse a dataset for one bad or repeated row",
    )
    load_parser.add_argument(
        "--for-lookups",
        action="store_true",
        help="lay tables out for look-ups by foreign key",
    )
    load_parser.add_argument(
        "--expect",
        type=_parse_option,
        action="append",
        default=[],
        metavar="METRIC=VALUE",
        help="a control total to match",
    )

    append_parser = subparsers.add_parser(
        "append",
        parents=[output_parser],
        help="add a checked batch to a published table",
    )
    for name in ("warehouse", "dataset", "table"):
        append_parser.add_argument(name)
    append_parser.add_argument(
        "batch",
        help="a Parquet, .csv or .sql extract; rows with an empty key get the next ones",
    )

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("root", help="a folder of raw extracts, or a warehouse")
    run_parser.add_argument(
        "options", type=_parse_option, nargs="*", metavar="name=value"
    )

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="run a SQL statement on one dataset"
    )
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("dataset")
    sql_parser.add_argument("statement")

    describe_parser = subparsers.add_parser(
        "describe",
        parents=[output_parser],
        help="show the data dictionary of a dataset",
    )
    describe_parser.add_argument("warehouse")
    describe_parser.add_argument("dataset")

    unused_parser = subparsers.add_parser(
        "unused", help="list the data folders that recent releases no longer need"
    )
    unused_parser.add_argument(
        "store", help="a dataset's folder in a warehouse, or the target of a stream"
    )
    unused_parser.add_argument(
        "--keep",
        type=int,
        default=1,
        metavar="RELEASES",
        help="how many releases must stay readable",
    )

    propose_parser = subparsers.add_parser(
        "propose",
        parents=[output_parser],
        help="propose a third normal form for a flat table",
    )
    propose_parser.add_argument("flat", help="a Parquet file or folder")
    propose_parser.add_argument(
        "--max-columns",
        type=int,
        help="stop the search at determinants of this many columns",
    )
    return parser


def _get_job_options(job_name: str) -> list[str]:
    return list(inspect.signature(JOBS[job_name]).parameters)[2:]


def _list_jobs() -> None:
    for name, job in JOBS.items():
        print(name, *(f"[{option}=]" for option in _get_job_options(name)))
        print("   ", inspect.getdoc(job).splitlines()[0])


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        "strict": args.strict,
        "expected": dict(args.expect),
        "for_lookups": args.for_lookups,
    }
    releases = load_datasets(spark, args.root, args.warehouse, args.only, **options)
    for name, release in releases.items():
        control_totals = ", ".join(
            f"{metric} {value}"
            for metric, value in release.notes["control_line"].items()
        )
        print(f"{name} loaded as release {release.number}: {control_totals}")


def _run_append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    release = get_current_release(spark, args.warehouse, args.dataset)
    dataset = open_release(release).dataset
    table = dataset.table(args.table)
    outcomes_df = append_validated(
        release.store, table, read_extract(spark, args.batch, dataset, table)
    )
    return outcomes_df.groupBy("outcome", COLUMN).count()


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "append":
            return _run_append(spark, args)
        case "propose":
            return propose_normal_form(spark.read.parquet(args.flat), args.max_columns)
        case "run":
            return JOBS[args.job](spark, args.root, **dict(args.options))
        case "sql":
            return run_sql(spark, args.warehouse, args.dataset, args.statement)
        case _:
            return build_data_dictionary(
                get_current_release(spark, args.warehouse, args.dataset)
            ).sort("table_name", "position")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if the data or the request is rejected."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "run" and (
        unknown_options := set(dict(args.options)) - set(_get_job_options(args.job))
    ):
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")
    try:
        if args.command == "jobs":
            _list_jobs()
        elif args.command == "load":
            _run_load(build_session(), args)
        elif args.command == "unused":
            print(
                *Store(build_session(), args.store).unused_folders(args.keep), sep="\n"
            )
        elif args.out:
            _run_command(build_session(), args).write.parquet(args.out)
        else:
            _run_command(build_session(), args).show(args.show, truncate=60)
    except GrainwiseError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
