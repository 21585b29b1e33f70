"""CLI: `python -m shoptrail list | run JOB | order-events SETTINGS | query SETTINGS SOURCE FILE`."""

import argparse
import inspect
import json
import logging
import os
import tomllib
from collections.abc import Mapping, Sequence
from pathlib import Path
from string import Template
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from shoptrail.audit.log import AuditLog, event_source, order_source
from shoptrail.jobs import Job, discover_jobs
from shoptrail.plans.order_events import OrderEventsJob
from shoptrail.session import build_session
from shoptrail.sinks.warehouse import Warehouse
from shoptrail.sources.remote import JdbcWarehouse, RemoteWarehouse
from shoptrail.sources.sql_files import load_sql


def connect(
    spark: SparkSession, settings: dict[str, Any]
) -> Warehouse | RemoteWarehouse:
    """Build a warehouse from one section of a settings file.

    A section has either `namespace` and `location`, or a `format` and its `options`. In options,
    `${NAME}` expands to an environment variable, which keeps credentials out of the file.
    """
    if "format" not in settings:
        return Warehouse(spark, **settings)
    templates = {
        key: Template(str(value)) for key, value in settings.get("options", {}).items()
    }
    if unset := sorted(
        {name for tmpl in templates.values() for name in tmpl.get_identifiers()}
        - set(os.environ)
    ):
        raise ValueError(f"Environment variables are not set: {', '.join(unset)}")
    settings = {
        **settings,
        "options": {
            key: tmpl.substitute(os.environ) for key, tmpl in templates.items()
        },
    }
    if settings["format"] == "jdbc":
        return JdbcWarehouse(
            spark, **{key: value for key, value in settings.items() if key != "format"}
        )
    return RemoteWarehouse(spark, **settings)


def load_order_events_job(
    spark: SparkSession, path: str | os.PathLike
) -> OrderEventsJob:
    """Build the order events job from a TOML file with `events`, `orders`, `target` and `logs` sections."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    warehouses = {
        key: connect(spark, value)
        for key, value in settings.items()
        if isinstance(value, dict)
    }
    return OrderEventsJob(**{**settings, **warehouses})


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse `NAME=VALUE` arguments into job keyword arguments. Non-string parameters are parsed as JSON."""
    parameters = dict(
        list(inspect.signature(job, eval_str=True).parameters.items())[2:]
    )
    parameters.pop("warehouse", None)
    options = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has: {', '.join(parameters) or 'none'}"
            )
        hint = parameters[name].annotation
        accepts_str = hint is str or (
            hint not in (Sequence[str], Mapping[str, str]) and str in get_args(hint)
        )
        try:
            options[name] = value if accepts_str else json.loads(value)
        except json.JSONDecodeError:
            raise ValueError(
                f"option {name} takes a number or a JSON list or object, not {value!r}"
            ) from None
    return options


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)

    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "order-events":
        load_order_events_job(build_session(), args.settings).run()
    elif args.command == "query":
        _write_or_show(_run_query(args), args.output)
    else:
        if args.job not in jobs:
            parser.error(f"there is no job {args.job!r}; see the command `list`")
        try:
            options = parse_job_options(jobs[args.job], args.option)
        except ValueError as error:
            parser.error(str(error))
        _write_or_show(_run_job(jobs[args.job], options, args), args.output)


def _run_job(job: Job, options: dict[str, Any], args: argparse.Namespace) -> DataFrame:
    spark = build_session()
    if args.location and "warehouse" in inspect.signature(job).parameters:
        options["warehouse"] = Warehouse(spark, args.namespace, args.location)
    return job(spark, args.data, **options)


def _run_query(args: argparse.Namespace) -> DataFrame:
    sql = load_sql(args.sql_file)
    job = load_order_events_job(build_session(), args.settings)
    source = (
        event_source(job.events)
        if args.source == "events"
        else order_source(job.orders)
    )
    return AuditLog(job.logs).read(source, sql)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Link a web shop's clickstream to its orders."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run = subparsers.add_parser("run", help="run a job on a folder of raw tables")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of the raw tables")
    run.add_argument(
        "--location",
        help="folder for the tables that the job stores; a scratch folder if left out",
    )
    run.add_argument(
        "--namespace", default="shoptrail", help="catalog namespace of those tables"
    )
    run.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    order_events = subparsers.add_parser(
        "order-events", help="run the main job on the warehouses of a settings file"
    )
    order_events.add_argument("settings")
    query = subparsers.add_parser(
        "query",
        help="run a SQL file on one warehouse of a settings file and log the read",
    )
    query.add_argument("settings")
    query.add_argument("source", choices=["events", "orders"])
    query.add_argument("sql_file")
    for command in (run, query):
        command.add_argument(
            "--output",
            help="new folder for the result as Parquet; else the first rows are shown",
        )
    return parser
