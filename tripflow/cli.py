"""Command-line interface with one subcommand per scheduled or manually run job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tripflow.models.checks import check_warehouse
from tripflow.models.publish import publish_models
from tripflow.models.stored import update_models
from tripflow.plans import loading, maintenance, retention
from tripflow.schema import STAGED_SCHEMA
from tripflow.session import build_session
from tripflow.sources.change_feed import UnknownReaderError
from tripflow.sources.files import list_files, watch_files
from tripflow.sources.journal import ChangeInProgressError
from tripflow.sources.lease import WriteConflictError
from tripflow.sources.stores import UnsafeStoreError
from tripflow.sources.warehouse import Warehouse
from tripflow.streaming.continuous import follow_archives
from tripflow.streaming.ingest import ingest_new_archives, report_empty_archives

_JOB_PACKAGES = (
    "models",
    "sources",
    "plans",
    "streaming",
    "audits",
    "reports",
    "network",
    "learning",
)
_ARCHIVE_GLOB = "*.zip"
_EXPECTED_ERRORS = (
    loading.MissingMonthError,
    WriteConflictError,
    ChangeInProgressError,
    UnsafeStoreError,
    UnknownReaderError,
)


def discover_dataset_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `jobs` module, keyed by name."""
    modules = [import_module(f"tripflow.{package}.jobs") for package in _JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    try:
        options.command(options)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"tripflow: {error}") from error


def _load(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    archives = list_files(warehouse.spark, options.archives, _ARCHIVE_GLOB)
    result = loading.refresh(
        warehouse,
        archives,
        options.run_date,
        options.as_of,
        options.run_id,
        options.materialize,
    )
    if result.missing_months:
        raise loading.MissingMonthError(
            f"every archive of {result.missing_months[0]} was rejected"
        )


def _backfill(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    archives = list_files(warehouse.spark, options.archives, _ARCHIVE_GLOB)
    loading.backfill(
        warehouse, archives, options.first_run, options.as_of, options.materialize
    )


def _ingest(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    ingest_new_archives(
        warehouse, watch_files(warehouse.spark, options.archives, _ARCHIVE_GLOB)
    )
    report_empty_archives(warehouse, options.archives, _ARCHIVE_GLOB)


def _follow(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    follow_archives(
        warehouse, watch_files(warehouse.spark, options.archives, _ARCHIVE_GLOB)
    )
    report_empty_archives(warehouse, options.archives, _ARCHIVE_GLOB)


def _correct(options: argparse.Namespace) -> None:
    maintenance.upsert_corrections(
        _warehouse(options).ensure_trip_table(), _read_staged(options)
    )


def _reload(options: argparse.Namespace) -> None:
    maintenance.reload_month(
        _warehouse(options).ensure_trip_table(), _read_staged(options), options.month
    )


def _update(options: argparse.Namespace) -> None:
    update_models(_warehouse(options))


def _publish(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    warehouse.ensure_trip_table()
    publish_models(warehouse, options.materialize)


def _check(options: argparse.Namespace) -> None:
    failed_checks = [
        row for row in check_warehouse(_warehouse(options)).collect() if not row.passed
    ]
    if failed_checks:
        raise SystemExit(
            "\n".join(
                f"tripflow: {row.model} fails {row.check} {row.violations} times"
                for row in failed_checks
            )
        )


def _compact(options: argparse.Namespace) -> None:
    maintenance.compact(_warehouse(options).ensure_trip_table())


def _expire(options: argparse.Namespace) -> None:
    for row in retention.expire_history(
        _warehouse(options), timedelta(days=options.keep_days)
    ).collect():
        print(
            "freed" if row.freed else "unneeded",
            row.kind,
            row.size_bytes,
            row.path,
            sep="\t",
        )


def _readers(options: argparse.Namespace) -> None:
    warehouse = _warehouse(options)
    if options.release:
        retention.unregister_reader(warehouse, options.release)
    for row in (retention.Backlog._fields, *retention.get_reader_backlogs(warehouse)):
        print(*row, sep="\t")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_dataset_jobs().items():
        print(f"{name:38}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    result = discover_dataset_jobs()[options.job](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.namespace)


def _read_staged(options: argparse.Namespace) -> DataFrame:
    return build_session().read.schema(STAGED_SCHEMA).parquet(options.staged)


def _build_parser() -> argparse.ArgumentParser:
    today = datetime.now(UTC).date()
    warehouse_args, archive_args, staged_args, materialize_args, as_of_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument(
        "--warehouse",
        required=True,
        help="the folder that holds raw files, tables and reports",
    )
    warehouse_args.add_argument(
        "--namespace",
        default="tripflow",
        help="the catalog database of tables and models",
    )
    archive_args.add_argument(
        "--archives", required=True, help="the folder of YYYYMM*.zip files"
    )
    staged_args.add_argument(
        "--staged",
        required=True,
        help="Parquet files with the trip columns and load_month",
    )
    materialize_args.add_argument(
        "--materialize",
        choices=("view", "table"),
        default="view",
        help="how models are published",
    )
    as_of_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today,
        help="decides the newest month (today)",
    )

    parser = argparse.ArgumentParser(
        prog="tripflow", description="Bike-share trip loading and analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parents = (warehouse_args, archive_args, materialize_args, as_of_args)
    load = add_command(
        "load",
        _load,
        "load the month that is due and, if it is the newest, publish the models",
        *load_parents,
    )
    load.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="decides the month to load (today)",
    )
    load.add_argument("--run-id", help="makes a retry under the same id harmless")
    backfill = add_command(
        "backfill",
        _backfill,
        "load every month due since a first run, then publish the models",
        *load_parents,
    )
    backfill.add_argument(
        "--first-run",
        type=date.fromisoformat,
        required=True,
        help="decides the oldest month",
    )
    add_command(
        "ingest",
        _ingest,
        "merge the archives that arrived since the last call",
        warehouse_args,
        archive_args,
    )
    add_command(
        "follow",
        _follow,
        "merge the new archives and keep the four stored models current",
        warehouse_args,
        archive_args,
    )
    add_command(
        "correct",
        _correct,
        "replace stored rides by their newest staged delivery",
        warehouse_args,
        staged_args,
    )
    reload = add_command(
        "reload",
        _reload,
        "replace one month of start days with staged rows",
        warehouse_args,
        staged_args,
    )
    reload.add_argument("--month", required=True, help="the month, as YYYY-MM")
    add_command(
        "update",
        _update,
        "bring the four stored models up to date with the trip table's changes",
        warehouse_args,
    )
    add_command(
        "publish",
        _publish,
        "publish the four models over the trip table",
        warehouse_args,
        materialize_args,
    )
    add_command(
        "check",
        _check,
        "fail if a published model is stale or has been edited",
        warehouse_args,
    )
    add_command(
        "compact",
        _compact,
        "rewrite the days that have many small files",
        warehouse_args,
    )
    expire = add_command(
        "expire",
        _expire,
        "list the replaced files and past changes that nobody needs any more",
        warehouse_args,
    )
    expire.add_argument(
        "--keep-days",
        type=float,
        default=0,
        help="leave out what is younger than this (0)",
    )
    readers = add_command(
        "readers",
        _readers,
        "list who follows the trip table, and the changes that wait for them",
        warehouse_args,
    )
    readers.add_argument(
        "--release",
        metavar="READER",
        help="first give up on this reader, so its backlog can expire",
    )
    add_command("jobs", _list_jobs, "list the jobs that `run` knows")
    run = add_command("run", _run, "run a report, audit or model over a dataset folder")
    run.add_argument(
        "job",
        choices=discover_dataset_jobs(),
        metavar="job",
        help="a name from `tripflow jobs`",
    )
    run.add_argument(
        "--data",
        required=True,
        help="a dataset folder, or a warehouse for the jobs that read only trips",
    )
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser
