"""The command line: `python -m labourscope`, or `__main__.py` handed to `spark-submit`."""

import argparse
import ast
import csv
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labourscope import plans
from labourscope.operators import loading, staging
from labourscope.operators.warehouse import Warehouse
from labourscope.schemas import DATASETS
from labourscope.session import build_session
from labourscope.sources.leases import AnotherWriter
from labourscope.sources.trees import open_tree
from labourscope.sources.workspace import write_table
from labourscope.streaming import files, person_rows
from labourscope.streaming.sources import inserted_persons

log = logging.getLogger("labourscope")

_TABLES = {dataset.table: dataset for dataset in DATASETS}
_PERSON_STREAMING_JOBS = {
    "national": person_rows.maintain_national_indicators,
    "poverty": person_rows.maintain_poverty_indicators,
    "parish": person_rows.maintain_parish_indicators,
    "first-arrivals": person_rows.drop_reloaded_rows,
    "activity": person_rows.monitor_load_activity,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the modules in `plans`, by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: job
        for module in names
        if not module.endswith("_sql")
        for name, job in vars(importlib.import_module(module)).items()
        if inspect.isfunction(job)
        and job.__module__ == module
        and not name.startswith("_")
    }


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _print_rows(result: DataFrame) -> None:
    """Print every row between bars, fetching one partition at a time. Null is an empty cell."""
    lines = csv.writer(sys.stdout, delimiter="|", lineterminator="\n")
    lines.writerow(["", *result.columns, ""])
    lines.writerows(
        ["", *row, ""] for row in result.toLocalIterator(prefetchPartitions=True)
    )


def _output_result(
    result: DataFrame, args: argparse.Namespace, name: str
) -> DataFrame | None:
    """With `--output` the result is written as a table, and printed only for a `--preview`."""
    if not args.output:
        return result
    stored = write_table(result, args.output, name)
    log.info("Wrote %s/%s", args.output, name)
    return stored if args.preview else None


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one job over a data folder."""
    job = discover_jobs()[args.job]
    defaults = {"output_dir": args.output, "raise_on_stop": True}
    accepted = inspect.signature(job).parameters
    settings = {name: value for name, value in defaults.items() if name in accepted}
    result = job(spark, args.data, **(settings | dict(args.set)))
    return _output_result(result, args, f"{args.job}_result")


def _stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy new person and dwelling CSVs from a release tree into the inbox."""
    handled = [open_tree(spark, location) for location in args.archive]
    if args.stream or args.every:
        folders = args.release, args.inbox, args.output
        return files.watch_releases(spark, *folders, handled, args.every)
    release = open_tree(spark, args.release)
    return staging.stage(release, args.inbox, args.output, handled=handled).drop(
        "entries"
    )


def _ingest(
    spark: SparkSession, args: argparse.Namespace, **options: object
) -> DataFrame:
    """Load new and changed inbox files into a warehouse, archive them, and update indicators."""
    warehouse = Warehouse(spark, args.warehouse, args.sentinels, args.database)
    archive_dir = args.archive or f"{args.warehouse}/archive_files"
    options |= {"stop_on_error": args.stop_on_error, "archive_dir": archive_dir}
    if args.stream or args.every:
        files.watch_inbox(args.inbox, warehouse, args.every, **options)
    else:
        loading.ingest(warehouse, open_tree(spark, args.inbox), **options)
    return (
        warehouse.files()
        .groupBy("dataset", "outcome")
        .count()
        .orderBy("dataset", "outcome")
    )


def _replace(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest, and let files also replace the imported rows that bear their names."""
    return _ingest(spark, args, replace_imported=True)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a warehouse's small finished loads."""
    Warehouse(spark, args.warehouse, None, args.database).compact()


def _extend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add survey columns to a warehouse's table, for later loads to fill."""
    warehouse = Warehouse(spark, args.warehouse, None, args.database)
    warehouse.add_columns(_TABLES[args.table], StructType.fromDDL(args.columns))


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from Parquet files of person rows that appear in a folder."""
    inputs = [inserted_persons(spark, args.persons, args.files_per_batch)]
    if args.table == "parish":
        inputs.append(spark.read.parquet(args.dictionary))
    return _PERSON_STREAMING_JOBS[args.table](
        *inputs, args.output, args.every, args.stores
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Answer SQL over the six tables of a warehouse."""
    Warehouse(spark, args.warehouse, database=args.database).create(resync=True)
    spark.catalog.setCurrentDatabase(args.database)
    return _output_result(spark.sql(args.text), args, "sql_answer")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="labourscope")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs.")

    def command(handler: Callable, *positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for name in positionals:
            subparser.add_argument(name)
        subparser.add_argument(
            "--preview", type=int, metavar="N", help="print only N rows"
        )
        return subparser

    run = command(_run)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data")
    run.add_argument("--output", help="folder for the job's tables and its result")
    run.add_argument(
        "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )

    stage = command(_stage, "release", "inbox", "output")
    stage.add_argument(
        "--archive", action="append", default=[], help="tree of files handled before"
    )

    ingest, replace = (
        command(handler, "inbox", "warehouse") for handler in (_ingest, _replace)
    )
    for loader in (ingest, replace):
        loader.add_argument(
            "--stop-on-error", action="store_true", help="fail at a bad row"
        )
        loader.add_argument(
            "--sentinels", action="store_true", help="store -404 in place of null"
        )
        loader.add_argument(
            "--archive", help="for handled files; by default in the warehouse"
        )
    extend = command(_extend, "warehouse")
    extend.add_argument("table", choices=_TABLES)
    extend.add_argument("columns", help='names and types, as "zona STRING, p90 INT"')
    for writer in (ingest, replace, extend, command(_compact, "warehouse")):
        writer.add_argument("--database", help="a catalog database to keep up to date")

    sql = command(_sql, "warehouse", "text")
    sql.add_argument("--database", default="labour", help="where SQL finds the tables")
    sql.add_argument(
        "--output", help="folder for the whole answer, as table sql_answer"
    )

    follow = command(_follow)
    follow.add_argument("table", choices=_PERSON_STREAMING_JOBS)
    follow.add_argument("persons")
    follow.add_argument("output")
    follow.add_argument(
        "--dictionary", help="Parquet table of place names, for `parish`"
    )
    follow.add_argument("--files-per-batch", type=int)
    follow.add_argument(
        "--stores", type=int, help="state stores; fixed by the first run"
    )
    for batch_by_default in (stage, ingest, replace):
        batch_by_default.add_argument(
            "--stream", action="store_true", help="read files as a stream"
        )
    for stream in (stage, ingest, replace, follow):
        stream.add_argument(
            "--every", help='keep the stream running at this interval, as "5 minutes"'
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return 0
    if args.command == "follow" and args.table == "parish" and not args.dictionary:
        parser.error("the parish table needs --dictionary")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.handler(build_session(args.master), args)
    except (loading.LoadStopped, AnotherWriter) as refusal:
        log.error("%s", refusal)
        return 1
    if result is not None:
        _print_rows(result if args.preview is None else result.limit(args.preview))
    return 0
