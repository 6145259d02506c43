"""Command-line interface to list jobs, run a job on a directory of tables, or prepare a city's logs."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from stayrank.functions.revenue import RevenueRules
from stayrank.functions.search import CONFIG_FIELD
from stayrank.operators.preparation import RankingLogs
from stayrank.plans.logs import prepare_logs
from stayrank.plans.registry import all_jobs
from stayrank.scope import RunScope
from stayrank.session import build_session
from stayrank.sources.catalog import DEFAULT_TABLES, LogTables, register_logs


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (ValueError, AnalysisException) as exc:
        parser.exit(2, f"{parser.prog}: error: {exc}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stayrank", description="Hotel search ranking signals on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs and their options").set_defaults(
        command=_list
    )

    run = subparsers.add_parser(
        "run", help="run one job over a folder of Parquet tables"
    )
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="the folder of the raw tables")
    run.add_argument(
        "--out",
        help="a new folder for the result as Parquet; without it, a preview is printed",
    )
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a job option"
    )
    run.set_defaults(command=_run)

    prepare = subparsers.add_parser(
        "prepare", help="extract one city's sessions, page views and bookings"
    )
    prepare.add_argument("--city", required=True)
    prepare.add_argument("--start", help="YYYY-MM-DD; today by default")
    prepare.add_argument("--end", help="YYYY-MM-DD, inclusive; today by default")
    prepare.add_argument(
        "--out", required=True, help="a new folder for the three extracts"
    )
    prepare.add_argument(
        "--data", help="a folder of raw tables to use in place of the catalog"
    )
    prepare.add_argument(
        "--config-field",
        default=CONFIG_FIELD,
        help="the path of the ranking configuration's name",
    )
    for extract in RankingLogs._fields:
        prepare.add_argument(
            f"--{extract}",
            default=getattr(DEFAULT_TABLES, extract),
            help="a catalog name",
        )
    prepare.set_defaults(command=_prepare)
    return parser


def _list(_: argparse.Namespace) -> None:
    jobs = all_jobs().items()
    print(
        "\n".join(
            f"{name}({', '.join(_get_job_options(job))})\n    {job.__doc__.splitlines()[0]}"
            for name, job in jobs
        )
    )


def _run(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    options = dict(_parse_option(job, setting) for setting in arguments.set)
    result = job(build_session(), arguments.data, **options)
    if arguments.out:
        result.write.parquet(arguments.out)
    else:
        result.show()


def _prepare(arguments: argparse.Namespace) -> None:
    scope = RunScope.parse(arguments.city, arguments.start, arguments.end)
    spark = build_session()
    catalog_tables = LogTables(
        arguments.searches, arguments.details, arguments.bookings
    )
    tables = register_logs(spark, arguments.data) if arguments.data else catalog_tables
    logs = prepare_logs(
        spark, scope.city, scope.start, scope.end, tables, arguments.config_field
    )
    for name, extract in logs._asdict().items():
        extract.write.parquet(f"{arguments.out}/{name}")


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_option(job: Callable[..., DataFrame], setting: str) -> tuple[str, object]:
    """Parse a NAME=VALUE option. Strings and dates pass through; numbers, lists and revenue rules are read as JSON."""
    name, _, raw_value = setting.partition("=")
    if name not in _get_job_options(job):
        raise ValueError(f"{job.__name__} has no option {name!r}")
    annotation = _get_job_options(job)[name].annotation.removesuffix(" | None")
    if annotation in ("str", "DateLike"):
        return name, raw_value
    try:
        value = json.loads(raw_value)
        return name, RevenueRules(**value) if annotation == "RevenueRules" else value
    except (json.JSONDecodeError, TypeError) as exc:
        raise ValueError(f"cannot read option {name}: {exc}") from exc
