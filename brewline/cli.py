"""The command line: list the queries and jobs, run a query, or bring a stored table up to date."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from brewline.plans.catalog import discover_queries
from brewline.session import build_session
from brewline.sources.files import FORMAT_OPTIONS, save_table
from brewline.sources.warehouse import Warehouse
from brewline.streaming.jobs import JOBS


def _truth(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"{text!r} is neither true nor false")
    return text.lower() == "true"


# Query parameter parsers, keyed by type annotation.
TYPE_PARSERS = {
    str: str,
    str | None: str,
    Sequence[str]: lambda text: text.split("|"),
    int: int,
    float: float,
    bool: _truth,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def parse_parameters(query: Callable, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into typed keyword arguments for ``query``."""
    param_parsers = {
        name: TYPE_PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in TYPE_PARSERS
    }
    kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in param_parsers:
            raise ValueError(
                f"{query.__name__} has no parameter {name!r}; it takes: {', '.join(param_parsers) or 'none'}"
            )
        kwargs[name] = param_parsers[name](raw_value)
    return kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brewline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and the incremental jobs")

    run_parser = subparsers.add_parser(
        "run", help="run a query or batch job over a data folder"
    )
    run_parser.add_argument("query", choices=discover_queries(), metavar="QUERY")
    run_parser.add_argument(
        "parameters", nargs="*", metavar="NAME=VALUE", help="parameters of the query"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")

    update_parser = subparsers.add_parser(
        "update", help="process the files that landed since the job last ran"
    )
    update_parser.add_argument("job", choices=JOBS, metavar="JOB")
    update_parser.add_argument(
        "--location", required=True, help="the warehouse's folder"
    )
    update_parser.add_argument(
        "--prefix", default="", help="prefix of the warehouse's table names"
    )
    update_parser.add_argument(
        "--name", help="start of the names of the warehouse's SQL namespaces"
    )

    for subparser in (run_parser, update_parser):
        subparser.add_argument(
            "--master",
            help="Spark master; by default the one that Spark is configured with",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the whole result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--format",
            choices=FORMAT_OPTIONS,
            default="parquet",
            help="format of the output",
        )
    return parser


def _print_catalog() -> None:
    for command, entries in {"run": discover_queries(), "update": JOBS}.items():
        for name, function in entries.items():
            print(f"{command:<7}{name:<30}{inspect.getdoc(function).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return
    if args.command == "run":
        query = discover_queries()[args.query]
        try:
            parameters = parse_parameters(query, args.parameters)
        except ValueError as exc:
            parser.error(str(exc))
        result_df = query(build_session(args.master), args.data, **parameters)
    else:
        warehouse = Warehouse(
            build_session(args.master), args.location, args.prefix, args.name
        )
        result_df = JOBS[args.job](warehouse)
    if args.output:
        save_table(result_df, args.output, args.format, mode="errorifexists")
    else:
        result_df.show(truncate=60)
