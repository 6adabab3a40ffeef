"""Build, update and query the podcast-review warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas
from earshot.enrichment.answer_store import AnswerStore
from earshot.enrichment.lookup import LookupFailed, limit_ids, load_recorded_service
from earshot.enrichment.services import RemoteService, http_client
from earshot.jobs import JOBS
from earshot.operators.constraints import ConstraintViolation
from earshot.plans.daily_refresh import DailyRefresh
from earshot.plans.full_refresh import SOURCES, FullRefresh, count_table_rows
from earshot.session import start_session
from earshot.sources.snapshots import FILE_FORMATS, take_snapshot
from earshot.sources.tables import read_source
from earshot.staging.delimited_load import TARGETS, file_pattern
from earshot.staging.extract import get_lookup_ids
from earshot.staging.folders import FORMATS, load_folder
from earshot.storage.table import Table
from earshot.streaming.staged_files import load_arriving_files
from earshot.warehouse.views import publish_views, register_views

Options = argparse.Namespace


def _get_spark_session(options: Options) -> SparkSession:
    return start_session(
        options.master, dict(setting.split("=", 1) for setting in options.conf)
    )


def _save_or_show(result: DataFrame, options: Options) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)


def _job_accepts_parameter(name: str, parameter: str) -> bool:
    return parameter in inspect.signature(JOBS[name]).parameters


def _build_remote_service(options: Options) -> RemoteService | None:
    if not options.lookup_url:
        return None
    return RemoteService(
        http_client(), options.lookup_url, options.workers, options.threads
    )


def _read_source_table(options: Options, name: str) -> DataFrame:
    return read_source(
        _get_spark_session(options), options.source, schemas.SOURCE_TABLES[name]
    )


def _jobs(_: Options) -> None:
    """List the ready-made jobs; those marked * keep tables below --output."""
    for name, job in JOBS.items():
        print(
            f"{name:<34}{'*' if _job_accepts_parameter(name, 'output') else ' '} {job.__doc__.splitlines()[0]}"
        )


def _run(options: Options) -> None:
    """Run a ready-made job on a source folder or, for an analysis, on a warehouse."""
    if options.output and not _job_accepts_parameter(options.job, "output"):
        raise SystemExit(
            f"{options.job} keeps no tables; use --save to store its result"
        )
    if options.lookup_url and not _job_accepts_parameter(options.job, "service"):
        raise SystemExit(f"{options.job} looks nothing up")
    chosen = {"output": options.output, "service": _build_remote_service(options)}
    given = {name: value for name, value in chosen.items() if value}
    _save_or_show(
        JOBS[options.job](_get_spark_session(options), options.data_dir, **given),
        options,
    )


def _snapshot(options: Options) -> None:
    """Copy source tables from a database or from files into a new source folder."""
    take_snapshot(
        _get_spark_session(options),
        options.origin,
        options.source,
        [schemas.SOURCE_TABLES[name] for name in options.tables],
        options.format,
        options.split_by,
        options.connections,
    )


def _refresh(options: Options) -> None:
    """Rebuild the warehouse from a source folder and the lookup service."""
    spark = _get_spark_session(options)
    service = _build_remote_service(options)
    locations = (options.source, options.staging, options.warehouse)
    refresh = FullRefresh(spark, *locations, service, options.id_limit, options.strict)
    if options.resume:
        refresh.resume()
    else:
        refresh.run()
    count_table_rows(spark, options.warehouse).show()


def _daily(options: Options) -> None:
    """Take a source's deliveries and catalog into the warehouse, and restate its marts."""
    catalog, deliveries = (
        _read_source_table(options, it) for it in (options.catalog, "review_feed")
    )
    daily = DailyRefresh(_get_spark_session(options), options.warehouse)
    daily.run(catalog, deliveries, _build_remote_service(options))


def _compact(options: Options) -> None:
    """Merge the small files of daily loads, and list the old folders that can now be removed."""
    daily = DailyRefresh(_get_spark_session(options), options.warehouse)
    for table in (daily.fact, daily.staged):
        table.compact(options.rows_per_file)
        print(*table.superseded_folders(), sep="\n")


def _sync(options: Options) -> None:
    """Fill a lasting answer store with the catalog's ids that it has no document for."""
    spark = _get_spark_session(options)
    ids = limit_ids(
        get_lookup_ids(_read_source_table(options, options.catalog)), options.id_limit
    )
    store = AnswerStore(spark, options.store)
    store.sync(
        ids,
        _build_remote_service(options) or load_recorded_service(spark, options.source),
    )
    store.summary().groupBy("last_run", "outcome").count().orderBy(
        "last_run", "outcome"
    ).show()


def _load(options: Options) -> None:
    """Append a folder's files to a staging table."""
    if options.target in TARGETS:
        spec = TARGETS[options.target]
        file_format = options.format or "csv"
        pattern = options.pattern or file_pattern(options.target)
    else:
        spec = schemas.STAGED_DOCUMENTS
        file_format = options.format or "json"
        pattern = options.pattern or f"*.{file_format}"
    table = Table(_get_spark_session(options), options.warehouse, spec)
    load_folder(table, options.folder, pattern, file_format, options.columns)
    print(f"{spec.name} holds {table.read().count()} rows")


def _watch(options: Options) -> None:
    """Append the delimited files that have landed since the last call to a staging table."""
    rows = load_arriving_files(
        _get_spark_session(options), options.folder, options.target, options.warehouse
    )
    print(f"{TARGETS[options.target].name} holds {rows.count()} rows")


def _sql(options: Options) -> None:
    """Query f_reviews, d_podcasts and the staging tables with Spark SQL."""
    spark = _get_spark_session(options)
    register_views(spark, options.warehouse)
    _save_or_show(spark.sql(options.query), options)


def _views(options: Options) -> None:
    """Point lasting views in a catalog database at the warehouse's current tables."""
    publish_views(_get_spark_session(options), options.warehouse, options.database)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="earshot", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="NAME=VALUE")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable[[Options], None]) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(action=action)
        return added

    command(_jobs)

    run = command(_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="where the job keeps its tables; by default in scratch space"
    )

    snapshot = command(_snapshot)
    snapshot.add_argument("origin", help="a JDBC URL, or a folder of <table>.<format>")
    snapshot.add_argument("source")
    usual_tables = [spec.name for spec in SOURCES]
    snapshot.add_argument("--tables", nargs="+", choices=schemas.SOURCE_TABLES)
    snapshot.add_argument("--format", choices=FILE_FORMATS, default="csv")
    snapshot.add_argument(
        "--split-by", default="rowid", help="integer column for a parallel read"
    )
    snapshot.add_argument("--connections", type=int, default=8)
    snapshot.set_defaults(tables=usual_tables)

    refresh = command(_refresh)
    for location in ("source", "staging", "warehouse"):
        refresh.add_argument(location)
    refresh.add_argument("--resume", action="store_true", help="finish a stopped run")
    refresh.add_argument(
        "--strict", action="store_true", help="stop on any failure or reject"
    )

    daily, sync = command(_daily), command(_sync)
    catalogs = (schemas.PODCASTS.name, schemas.PODCASTS_NEXT.name)
    for follower, target in ((daily, "warehouse"), (sync, "store")):
        follower.add_argument("source")
        follower.add_argument(target)
        follower.add_argument("--catalog", choices=catalogs, default=catalogs[0])
    for trial in (refresh, sync):
        trial.add_argument(
            "--id-limit", type=int, help="look up only this many ids, as a trial"
        )
    for caller in (run, refresh, daily, sync):
        caller.add_argument("--lookup-url", help="the address of the lookup service")
        caller.add_argument("--workers", type=int, help="tasks that call the service")
        caller.add_argument(
            "--threads", type=int, default=8, help="requests in flight per task"
        )

    compact = command(_compact)
    compact.add_argument("warehouse")
    compact.add_argument("--rows-per-file", type=int, default=1_000_000)

    load, watch = command(_load), command(_watch)
    for loader, targets in ((load, [*TARGETS, "documents"]), (watch, [*TARGETS])):
        loader.add_argument("target", choices=targets)
        loader.add_argument("folder")
        loader.add_argument("warehouse")
    load.add_argument("--pattern", help="by default *<target>.csv, *.json or *.ndjson")
    load.add_argument("--format", choices=FORMATS)
    load.add_argument(
        "--columns", nargs="+", help="the columns that a line's fields fill"
    )

    sql, views = command(_sql), command(_views)
    for reader, subject in ((sql, "query"), (views, "database")):
        reader.add_argument("warehouse")
        reader.add_argument(subject)

    for returns_rows in (run, sql):
        returns_rows.add_argument(
            "--save", help="write the whole result to this new folder"
        )
        returns_rows.add_argument(
            "--rows", type=int, default=20, help="rows to show otherwise"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    try:
        options.action(options)
    except (ConstraintViolation, FileNotFoundError, LookupFailed) as refusal:
        raise SystemExit(f"earshot: {refusal}") from refusal
