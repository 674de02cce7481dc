"""Run a job on real files, or any query on a folder of tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import CheckFailed, SettingsError, SourceError
from starmart.jobs.incremental import run_incremental_load, run_reload
from starmart.jobs.intake import IngestionJob
from starmart.jobs.landing import run_upload
from starmart.jobs.models import run_models
from starmart.jobs.publishing import AUDITS
from starmart.jobs.runs import Run, read_run_history
from starmart.jobs.update import WarehouseUpdate
from starmart.jobs.upkeep import run_audit, run_statistics
from starmart.jobs.warehouse import run_warehouse
from starmart.jobs.weather import run_weather
from starmart.session import build_session
from starmart.settings import DATASET_SETTING, Settings
from starmart.streaming import live

log = logging.getLogger("starmart")

QUERY_PACKAGES = ("jobs", "plans", "quality", "reports", "learning", "streaming")
SHOWN_ROWS = 50


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"starmart.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _option(word: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, value = word.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    for setting in fields(Settings):
        settings_parser.add_argument(f"--{setting.name.replace('_', '-')}")
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument(
        "--dataset", help="the prefix of the exports' names, if it is not shop"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_job(name: str, summary: str) -> argparse.ArgumentParser:
        return commands.add_parser(
            name, parents=[settings_parser], help=summary, description=summary
        )

    warehouse = add_job(
        "warehouse", "land the exports, then create, load and validate the star"
    )
    warehouse.add_argument("--start-at", choices=["land", "schema", "load", "validate"])
    warehouse.add_argument("--audit", nargs="+", choices=AUDITS, default=[])
    update = add_job(
        "update", "land only new exports, merge them into the star and validate it"
    )
    update.add_argument(
        "--before", metavar="PATH", help="take only exports that sort before it"
    )
    update.add_argument("--start-at", choices=["land", "merge", "free", "validate"])
    intake = add_job(
        "intake", "archive the exports, check their headers and land the copies"
    )
    intake.add_argument(
        "--strict", action="store_true", help="land nothing if a header fails"
    )
    add_job("audit", "compare the stored star with its staging, row by row")
    add_job("statistics", "refresh the planner's statistics of both stored facts")
    models = add_job("models", "land the exports, then build and test the models")
    models.add_argument("--start-at", choices=["land", "build"])
    weather = add_job("weather", "load each site's newest weather file")
    weather.add_argument("--all", action="store_true", help="load every file instead")
    add_job("upload", "copy the exports to the raw zone and verify their sizes")
    increment = add_job(
        "increment", "merge new exports into stored payments, customers and items"
    )
    increment.add_argument(
        "--since", metavar="YYYY-MM", help="without it, write the tables anew"
    )
    reload = add_job(
        "reload", "rebuild some purchase months of the item fact kept by `increment`"
    )
    reload.add_argument("months", nargs="+", type=int, metavar="YYYYMM")
    stream = add_job("stream", "start or resume a stream job")
    stream.add_argument("name", choices=live.JOBS)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="without it, stop when caught up"
    )
    add_job("history", "show the recorded runs")

    commands.add_parser("list", help="list the queries")
    query = commands.add_parser(
        "query", help="run a query on a folder of tables or files"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("folder")
    query.add_argument(
        "options", nargs="*", type=_option, help="such as since=2018-03 strict=true"
    )
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = discover_queries()[args.name](spark, args.folder, **dict(args.options))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(SHOWN_ROWS, truncate=False)


def _run_batch_job(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> Run:
    jobs = {
        "warehouse": lambda: run_warehouse(
            spark, settings, args.start_at, [AUDITS[name] for name in args.audit]
        ),
        "update": lambda: WarehouseUpdate(spark, settings).run(
            args.before, args.start_at
        ),
        "intake": lambda: IngestionJob(spark, settings).run(args.strict),
        "audit": lambda: run_audit(spark, settings),
        "statistics": lambda: run_statistics(spark, settings),
        "models": lambda: run_models(spark, settings, args.start_at),
        "weather": lambda: run_weather(spark, settings, newest_only=not args.all),
        "upload": lambda: run_upload(spark, settings),
        "increment": lambda: run_incremental_load(spark, settings, args.since),
        "reload": lambda: run_reload(spark, settings, args.months),
    }
    return jobs[args.command]()


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.dataset:
        spark.conf.set(DATASET_SETTING, args.dataset)
    settings = Settings.from_session(spark, **vars(args))
    match args.command:
        case "query":
            _run_query(spark, args)
        case "history":
            read_run_history(spark, settings).orderBy(
                "started_at", ascending=False
            ).show(SHOWN_ROWS, 80)
        case "stream":
            live.start(spark, settings, args.name, args.every).awaitTermination()
        case _:
            run = _run_batch_job(spark, settings, args)
            if run.report is not None:
                run.report.show(SHOWN_ROWS, truncate=False)
            return 0 if run.succeeded else 1
    return 0


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 for a failed check or 2 for missing settings or input."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return _run(spark or build_session(), args)
    except (CheckFailed, SettingsError, SourceError) as error:
        log.error(error)
        return 1 if isinstance(error, CheckFailed) else 2
