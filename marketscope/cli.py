"""Command-line interface: ``python -m marketscope <command> --input <folder> [--output <folder>]``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketscope.ingest.queries import collection_status
from marketscope.plans import (
    collection,
    dashboards,
    estimates,
    exchange,
    exploration,
    overview,
    report,
    research,
)
from marketscope.registry import QUERIES
from marketscope.session import get_session
from marketscope.sources.database import Database
from marketscope.sources.schemas import COLLECTED_TABLES
from marketscope.sources.snapshot_csv import CsvStore
from marketscope.sources.store import Store
from marketscope.streaming import details, discovery, snapshot, visits
from marketscope.streaming.runner import TriggerConfig

JOBS = {
    "discover": collection.run_discovery,
    "extract": collection.run_extraction,
    "catch-up": collection.run_catch_up,
    "cycle": collection.run_cycle,
    "merge-signals": collection.run_signal_merge,
    "merge-queue": collection.run_queue_merge,
    "normalize-payloads": collection.run_normalization,
    "upsert-apps": collection.run_app_upsert,
    "append-country-stats": collection.run_country_append,
    "append-with-ids": collection.run_serial_append,
    "refresh-genres": collection.run_genre_refresh,
    "listing-history": collection.run_listing_history,
    "stream-snapshot": snapshot.run_snapshot,
    "audit": collection.run_audit,
    "load-archive": exchange.run_archive_load,
    "load-archive-files": exchange.run_archive_file_load,
    "load-csv": exchange.run_csv_load,
    "normalize-dates": exchange.run_date_normalization,
    "export-csv": exchange.run_csv_export,
    "import-csv": exchange.run_csv_import,
    "catalog": exchange.run_catalog,
    "report": report.run_report,
    "research-original": research.run_original_ideas,
    "research-improve": research.run_clone_improve,
    "research-clone": research.run_direct_clone,
    "research-niches": research.run_keyword_niches,
    "dashboard-apps": dashboards.run_apps_dashboard,
    "dashboard-countries": dashboards.run_country_dashboard,
    "dashboard-discovery": dashboards.run_discovery_dashboard,
    "study-archive": exploration.run_archive_study,
    "study-live": exploration.run_live_study,
    "study-storefronts": exploration.run_storefront_study,
    "hit-model": estimates.run_hit_model,
    "keyword-reach": estimates.run_keyword_reach,
}
STREAMS = {
    "stream-signals": discovery.start_signals,
    "stream-counts": discovery.start_sighting_counts,
    "stream-tasks": discovery.start_task_status,
    "stream-details": details.start_details,
    "stream-visits": visits.start_visits,
}
PASSWORD_ENV_VAR = "MARKETSCOPE_DB_PASSWORD"


def _settings(function: Callable) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults. Each is exposed as a command-line option."""
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _get_argparse_options(default: object) -> dict[str, object]:
    """Infer ``add_argument`` options from a default value: a boolean flag, a list or a single value."""
    if default is False:
        return {"action": "store_true"}
    return {
        "default": default,
        **({"nargs": "+"} if isinstance(default, tuple) else {"type": type(default)}),
    }


def _get_job_kwargs(function: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {name: getattr(args, name) for name in _settings(function)}


def _show(df: DataFrame, num_rows: int = 100) -> None:
    """Print the first ``num_rows`` rows, sorted by the first two columns and stopping at ``rank`` if it is one."""
    sort_cols = (
        df.columns[: df.columns.index("rank") + 1]
        if "rank" in df.columns[:2]
        else df.columns[:2]
    )
    df.orderBy(*sort_cols).show(num_rows, truncate=40)


def _run_job(job: Callable, spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job and print the row count of each table in its output folder."""
    store = job(spark, args.input, args.output, **_get_job_kwargs(job, args))
    for name in sorted({*store.written(), *filter(store.has, COLLECTED_TABLES)}):
        print(f"{name:40}{store.row_count(name):>16,}")


def _run_stream(job: Callable, spark: SparkSession, args: argparse.Namespace) -> None:
    trigger_config = TriggerConfig(args.interval, args.files_per_batch)
    job(
        spark, args.input, args.output, trigger_config, **_get_job_kwargs(job, args)
    ).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = QUERIES[args.name](spark, args.input)
    if args.output:
        store = (CsvStore if args.csv else Store)(spark, args.output)
        store.commit(replace={args.name: result})
        print("\n".join(store.folders(args.name)))
        result = store.read(args.name)
    _show(result, args.rows)


def _show_status(spark: SparkSession, args: argparse.Namespace) -> None:
    _show(collection_status(spark, args.input))


def _show_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    for title, section in overview.build_summary_sections(spark, args.input).items():
        print(title)
        _show(section)


def _show_table(spark: SparkSession, args: argparse.Namespace) -> None:
    store = (CsvStore if args.csv else Store)(spark, args.input)
    if not store.has(args.table):
        raise SystemExit(
            f"{args.input} has no table {args.table}; it has: {', '.join(store.written())}"
        )
    change_logs = {
        log.name: log
        for log in (*discovery.CHANGE_LOGS, *details.CHANGE_LOGS, visits.PAIRED_FIGURES)
    }
    print("\n".join(store.folders(args.table)))
    _show(
        (
            change_logs[args.table].read(store)
            if args.table in change_logs
            else store.read(args.table)
        ),
        args.rows,
    )


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in Store(spark, args.input).superseded():
        print(folder)


def _sync_database(spark: SparkSession, args: argparse.Namespace) -> None:
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        spark,
        args.url,
        {key: value for key, value in credentials.items() if value},
        args.connections,
    )
    if args.create_tables:
        database.create_tables(exchange.CONFLICT_RULES)
    if args.direction == "pull":
        exchange.pull_database(database, Store(spark, args.store))
    else:
        exchange.push_database(Store(spark, args.store), database)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per job, deriving help and options from the job's docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="marketscope", description="App-store market research on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, description: str, handler: Callable, *folder_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(run=handler)
        for folder_arg in folder_args:
            command.add_argument(f"--{folder_arg}", required=True, metavar="FOLDER")
        return command

    for name, job in {**JOBS, **STREAMS}.items():
        handler = partial(_run_job if name in JOBS else _run_stream, job)
        command = add_command(name, inspect.getdoc(job), handler, "input", "output")
        for setting, default in _settings(job).items():
            command.add_argument(
                f"--{setting.replace('_', '-')}",
                help=f"default: {default}",
                **_get_argparse_options(default),
            )
        if name in STREAMS:
            command.add_argument(
                "--interval",
                help="keep running, with a batch this often, such as '5 minutes'",
            )
            command.add_argument(
                "--files-per-batch", type=int, help="most files to take into one batch"
            )

    add_command("status", "Show table sizes and statuses.", _show_status, "input")
    add_command(
        "summary",
        "Show table sizes, statuses, the top apps and the largest genres.",
        _show_summary,
        "input",
    )
    add_command(
        "superseded",
        "List the subfolders of an output folder that are no longer used.",
        _list_superseded,
        "input",
    )
    subparsers.add_parser("queries", help="List the ready queries.")

    query_parser = add_command(
        "query",
        "Run one of the ready queries, and store its result if asked.",
        _run_query,
        "input",
    )
    query_parser.add_argument("name", choices=sorted(QUERIES), metavar="name")
    query_parser.add_argument("--output", metavar="FOLDER")
    show_parser = add_command(
        "show",
        "Show where a stored table lies, and its first rows.",
        _show_table,
        "input",
    )
    show_parser.add_argument("table")
    for command in (query_parser, show_parser):
        command.add_argument(
            "--csv",
            action="store_true",
            help="the stored table is CSV, as for a spreadsheet",
        )
        command.add_argument("--rows", type=int, default=30, help="rows to print")

    sync_parser = add_command(
        "database",
        "Pull the collector's database into a store, or push changes back.",
        _sync_database,
        "store",
    )
    sync_parser.add_argument("direction", choices=["pull", "push"])
    sync_parser.add_argument("--url", required=True, help="JDBC URL")
    sync_parser.add_argument(
        "--user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
    )
    sync_parser.add_argument(
        "--create-tables", action="store_true", help="first set up an empty database"
    )
    sync_parser.add_argument(
        "--connections", type=int, default=8, help="parallel connections per table"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, using the given Spark session or creating a new one."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name in sorted(QUERIES):
            print(f"{name:31}{_get_docstring_summary(QUERIES[name])}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("marketscope").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    args.run(
        spark or get_session(f"marketscope {args.command}", args.master, spark_conf),
        args,
    )
