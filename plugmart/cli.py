"""Command-line interface to load the warehouse from files, publish it, run a job or stream, or preview a table."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from plugmart import schemas
from plugmart.operators import calendar
from plugmart.plans.audits import jobs as audits
from plugmart.plans.changes import jobs as changes
from plugmart.plans.cleansing import jobs as cleansing
from plugmart.plans.estimates import jobs as estimates
from plugmart.plans.graphs import jobs as graphs
from plugmart.plans.layers import bronze
from plugmart.plans.layers import jobs as layers
from plugmart.plans.layers.loads import LoadOptions, load_warehouse
from plugmart.plans.layers.publish import publish
from plugmart.plans.models import jobs as models
from plugmart.plans.reports import jobs as reports
from plugmart.session import build_session
from plugmart.sources import files, tables
from plugmart.storage.database import Database
from plugmart.storage.scratch import tidied
from plugmart.storage.warehouse import ROOT_SETTING, Warehouse
from plugmart.streaming import jobs as streams
from plugmart.streaming import loaders, running

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        layers,
        audits,
        cleansing,
        changes,
        reports,
        estimates,
        graphs,
        models,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_STREAMS = {
    loader.name: loader
    for loader in (
        loaders.ExportIngest,
        loaders.SilverChanges,
        loaders.LatestVehicles,
        loaders.DailyChanges,
    )
}
_STREAMS_AFTER_EXPORT = {
    loader.name: loader for loader in (loaders.ChangeFacts, loaders.CountyFleet)
}


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    read_exports = files.export_lines if arguments.by_line else files.export_files
    options = LoadOptions(
        exports=read_exports(spark, arguments.exports),
        sales_files=files.sales_files(spark, arguments.sales),
        warehouse_root=arguments.warehouse,
        first_day=arguments.first_day,
        last_day=arguments.last_day,
        iso_year=arguments.iso_year,
        by_name=arguments.by_name,
        resume=arguments.resume,
    )
    load_warehouse(spark, options).show(truncate=False)


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    bronze_df = Warehouse(spark, arguments.warehouse).read(bronze.REGISTRATIONS)
    publish(Database.of(spark), bronze_df).show(truncate=False)


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the session and the input directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_job_parameters(job: Callable, assignments: Sequence[str]) -> dict:
    parameters = _get_job_parameters(job)
    job_kwargs = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it has: {', '.join(parameters) or 'none'}"
            )
        param_type = parameters[name].annotation
        job_kwargs[name] = (
            param_type.fromisoformat(raw_value)
            if param_type in (date, datetime)
            else param_type(raw_value)
        )
    return job_kwargs


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if arguments.warehouse:
        spark.conf.set(ROOT_SETTING, arguments.warehouse)
    job = JOBS[arguments.job]
    result_df = job(spark, arguments.data, **_parse_job_parameters(job, arguments.set))
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.stream in _STREAMS:
        loader = _STREAMS[arguments.stream](warehouse)
    elif arguments.data:
        loader = _STREAMS_AFTER_EXPORT[arguments.stream](
            warehouse, tables.registrations(spark, arguments.data)
        )
    else:
        raise SystemExit(
            f"{arguments.stream} starts from the full export; name its folder with --data."
        )
    schema = schemas.EXPORTS if arguments.stream == "exports" else schemas.CHANGES
    stream_df = running.read_parquet_stream(
        spark, arguments.inbox, schema, arguments.batch_bytes
    )
    running.start(stream_df, loader, arguments.every).awaitTermination()


def _preview(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Warehouse(spark, arguments.warehouse).preview(arguments.table, arguments.rows).show(
        arguments.rows
    )


def _list_jobs() -> None:
    for name, job in JOBS.items():
        defaults = "".join(
            f" [{parameter.name}={parameter.default}]"
            for parameter in _get_job_parameters(job).values()
        )
        print(f"{name:30}{inspect.getdoc(job)}{defaults}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plugmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")

    load_parser = subparsers.add_parser(
        "load", help="build bronze, silver and gold from downloaded files"
    )
    load_parser.add_argument(
        "--exports", required=True, help="a JSON export document, or a folder of them"
    )
    load_parser.add_argument(
        "--sales", required=True, help="a sales CSV file, or a folder of them"
    )
    load_parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder under which the layers are stored",
    )
    load_parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=calendar.FIRST_DAY,
        help="of the calendar",
    )
    load_parser.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=calendar.LAST_DAY,
        help="of the calendar",
    )
    load_parser.add_argument(
        "--iso-year",
        action="store_true",
        help="key weeks by ISO year instead of calendar year",
    )
    read_mode = load_parser.add_mutually_exclusive_group()
    read_mode.add_argument(
        "--by-name",
        action="store_true",
        help="bind values through each document's column list",
    )
    read_mode.add_argument(
        "--by-line",
        action="store_true",
        help="split huge documents that have one record per line",
    )
    load_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that an interrupted run finished",
    )
    load_parser.set_defaults(action=_load)

    publish_parser = subparsers.add_parser(
        "publish",
        help="copy the registrations to the database of the session's settings",
    )
    publish_parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder under which the layers are stored",
    )
    publish_parser.set_defaults(action=_publish)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of input tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--warehouse", help="where the job stores its tables; by default a new folder"
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default some rows are printed",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.set_defaults(action=_run)

    stream_parser = subparsers.add_parser(
        "stream", help="load the Parquet files that arrive in a folder"
    )
    stream_parser.add_argument("stream", choices=_STREAMS | _STREAMS_AFTER_EXPORT)
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which documents or changes arrive"
    )
    stream_parser.add_argument(
        "--warehouse",
        required=True,
        help="where the tables and the stream's progress are stored",
    )
    stream_parser.add_argument(
        "--data",
        help="the folder of input tables, for streams that start from the full export",
    )
    stream_parser.add_argument(
        "--every",
        help="run on at this interval, such as '5 minutes'; else catch up and stop",
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=running.BATCH_BYTES,
        help="the most input per batch",
    )
    stream_parser.set_defaults(action=_stream)

    preview_parser = subparsers.add_parser(
        "preview", help="print a few rows of a stored table"
    )
    preview_parser.add_argument("table", help="such as silver.day")
    preview_parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder under which the layers are stored",
    )
    preview_parser.add_argument("--rows", type=int, default=10)
    preview_parser.set_defaults(action=_preview)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plugmart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with tidied(spark):
        arguments.action(spark, arguments)
