"""Run the jobs of the poll lakehouse from a scheduler or a shell."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pollhouse.lake import Lake
from pollhouse.plans.curated import read_names
from pollhouse.plans.daily import DailyRun
from pollhouse.plans.journal import read_journal
from pollhouse.plans.landing import land, read_landing
from pollhouse.plans.load import InvalidInputError, load, build_load_summary
from pollhouse.plans.transform import register_lake, transform_csv, transform_loaded
from pollhouse.queries import QUERIES
from pollhouse.schemas import ENTITIES, get_tables_for_entities
from pollhouse.session import build_session
from pollhouse.sources.database import Database
from pollhouse.sources.plain_files import read_plain_files
from pollhouse.sources.tables import read_repartitioned
from pollhouse.streaming.boards import LatestResults, PollingWaves, WeeklyTrend
from pollhouse.streaming.ingest import FetchCompleteness, LandAndFlatten, UpsertSurveys
from pollhouse.streaming.segments import CurateSegments

# Read database credentials from the environment to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {
    "user": "POLLHOUSE_JDBC_USER",
    "password": "POLLHOUSE_JDBC_PASSWORD",
}

_STREAMING_JOBS = {
    job.name: job
    for job in (
        LandAndFlatten,
        UpsertSurveys,
        FetchCompleteness,
        CurateSegments,
        WeeklyTrend,
        LatestResults,
        PollingWaves,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("pollhouse").setLevel(logging.INFO)
    try:
        options.run(spark or build_session(), options)
    except InvalidInputError as error:
        raise SystemExit(str(error)) from error


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land, load and transform the fetched responses."""
    snapshots = _read_input(spark, options, "api_snapshots")
    run_kwargs = {
        "strict": options.strict,
        "entities": options.entities,
        "arrays": options.arrays,
    }
    DailyRun(snapshots, options.lake, _get_database(options), **run_kwargs).run(
        options.resume
    )


def _run_land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split the fetched responses into one document per entity."""
    snapshots = _read_input(spark, options, "api_snapshots")
    lake = options.lake
    land(snapshots, lake.landing, lake.quarantine("snapshots"), options.entities)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load entity documents into the trusted CSV tables."""
    if options.files or options.data:
        files = _read_input(spark, options, "landing_files")
    else:
        files = read_landing(spark, options.lake)
    build_load_summary(
        *load(
            files,
            options.lake,
            get_tables_for_entities(options.entities),
            options.strict,
        )
    ).show()


def _run_transform(spark: SparkSession, options: argparse.Namespace) -> None:
    """Transform trusted CSV tables into the curated segments and the report."""
    tables = get_tables_for_entities(options.entities)
    if options.files or options.data:
        files = _read_input(spark, options, "trusted_csv")
        transform_csv(
            files.filter(files.table_name.isin(tables)),
            options.lake,
            _get_database(options),
        )
    else:
        transform_loaded(spark, options.lake, _get_database(options), tables)


def _show_status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the latest events of the daily runs."""
    events = read_journal(spark, options.lake.journal)
    events.orderBy("number", ascending=False).show(truncate=80)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query and preview or save the result."""
    query = QUERIES[options.name]
    writes_to_lake = options.lake and "out_dir" in inspect.signature(query).parameters
    output_kwargs = {"out_dir": options.lake.root} if writes_to_lake else {}
    _write_output(query(spark, options.data, **output_kwargs), options)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL on the trusted tables and the report view, and preview or save the result."""
    register_lake(spark, options.lake, get_tables_for_entities(options.entities))
    _write_output(spark.sql(options.statement), options)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in the inbox directory."""
    job_class = _STREAMING_JOBS[options.name]
    if job_class is CurateSegments and not options.data:
        raise SystemExit(f"{options.name} needs --data for the parliaments and parties")
    name_lookups = (
        read_names(spark, options.data) if job_class is CurateSegments else ()
    )
    job = job_class(spark, options.lake, *name_lookups)
    job.start(options.inbox, options.every, plain_files=options.json).awaitTermination()


def _read_input(
    spark: SparkSession, options: argparse.Namespace, table: str
) -> DataFrame:
    if options.files:
        return read_plain_files(spark.read, options.files, table)
    return read_repartitioned(spark, options.data, table)


def _write_output(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show()


def _get_database(options: argparse.Namespace) -> Database | None:
    if not options.jdbc_url:
        return None
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(options.jdbc_url, credentials)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pollhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    data_help = "folder of Parquet input tables, or a loaded lake"

    def add_command(
        name: str, handler: Callable, needs_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--lake", type=Lake, required=needs_lake, help="folder to write below"
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(
        name: str, handler: Callable, files_help: str, zone: str = ""
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        input_description = (
            f"Without either option, the lake's {zone} zone is read." if zone else None
        )
        input_group = subparser.add_argument_group("input", input_description)
        source_group = input_group.add_mutually_exclusive_group(required=not zone)
        source_group.add_argument("--files", help=files_help)
        source_group.add_argument("--data", help=data_help)
        return subparser

    responses_help = "folder of saved responses, one .json file each"
    daily_parser = add_job("daily", _run_daily, responses_help)
    daily_parser.add_argument(
        "--resume", action="store_true", help="go on with an unfinished last run"
    )
    daily_parser.add_argument(
        "--arrays", action="store_true", help="export a JSON array per parliament"
    )
    add_job("land", _run_land, responses_help)
    for load_parser in (
        daily_parser,
        add_job("load", _run_load, "folder of <entity>.json files", "landing"),
    ):
        load_parser.add_argument(
            "--strict", action="store_true", help="fail on any faulty entry"
        )
    tables_help = "folder of <table>.csv files or <table> folders"
    for transform_parser in (
        daily_parser,
        add_job("transform", _run_transform, tables_help, "trusted"),
    ):
        transform_parser.add_argument(
            "--jdbc-url", help="also refresh the report in this database"
        )
    add_command("status", _show_status)

    query_parser = add_command("query", _run_query, needs_lake=False)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument("--data", required=True, help=data_help)
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("statement")
    for command_parser in (query_parser, sql_parser):
        command_parser.add_argument(
            "--save", help="new folder for the result, as Parquet"
        )
    for name in ("daily", "land", "load", "transform", "sql"):
        subparsers.choices[name].add_argument(
            "--entities", nargs="+", default=ENTITIES, help="use only these entities"
        )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("name", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--json", action="store_true", help="they are JSON documents instead"
    )
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    stream_parser.add_argument("--data", help=data_help)
    return parser
