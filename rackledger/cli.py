"""Command-line interface to list queries, run a query, or run Spark SQL over a data directory."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rackledger.catalog import AREAS, get_all_queries, get_area_queries
from rackledger.errors import DataError
from rackledger.fleet import Fleet
from rackledger.session import build_session
from rackledger.sources.csv import write_csv


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rackledger", description="Audit, clean and analyse GPU usage and bills."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every query and say what it does")

    run_parser = subparsers.add_parser("run", help="run a query or job")
    run_parser.add_argument("query")
    run_parser.add_argument(
        "data_dir", help="a folder of raw CSV or Parquet tables, or a cleaned layer"
    )
    run_parser.add_argument(
        "--output", metavar="DIR", help="where a job writes its tables and reports"
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail if the cleaned layer breaks an invariant",
    )
    run_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        type=_parse_parameter,
        action="append",
        default=[],
        help="a parameter, as JSON or text",
    )

    sql_parser = subparsers.add_parser(
        "sql", help="query the views usage, billing, ledger, pools, rules and events"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("data_dir")
    sql_parser.add_argument(
        "--raw",
        action="store_true",
        help="query the source tables as text instead, by their names",
    )

    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new .csv or .parquet folder",
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to show when not saving"
        )
    return parser


def _list_queries() -> None:
    for area in AREAS:
        print(f"{area}:")
        for name, query in get_area_queries(area).items():
            print(f"  {name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace, parser: argparse.ArgumentParser) -> DataFrame:
    query = get_all_queries().get(args.query)
    if query is None:
        parser.error(f"there is no query {args.query}; see 'rackledger list'")
    options = {"output_dir": args.output, "strict": args.strict}
    parameters = {name: value for name, value in options.items() if value} | dict(
        args.set
    )
    if unknown := sorted(
        parameters.keys() - inspect.signature(query).parameters.keys()
    ):
        parser.error(f"{args.query} takes no {', '.join(unknown)}")
    return query(build_session(), args.data_dir, **parameters)


def _run_sql(args: argparse.Namespace) -> DataFrame:
    spark = build_session()
    fleet = Fleet.open(spark, args.data_dir)
    if args.raw:
        fleet.create_raw_views()
    else:
        fleet.create_views()
    return spark.sql(args.statement)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if not args.save:
        result.show(args.rows, truncate=60)
    elif args.save.endswith(".csv"):
        write_csv(result, args.save, mode="errorifexists")
    else:
        result.write.parquet(args.save)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, or 1 if the data or directories are invalid for the job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rackledger").setLevel(logging.INFO)
    try:
        _output_result(
            _run_sql(args) if args.command == "sql" else _run_query(args, parser), args
        )
    except (DataError, FileNotFoundError, ValueError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
