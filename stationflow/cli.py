"""Run a stationflow job or query on Spark."""

from __future__ import annotations

import argparse
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.jobs import refresh, staged
from stationflow.jobs.compaction import compact_days
from stationflow.jobs.daily import backfill, load_day
from stationflow.jobs.export import export_store
from stationflow.jobs.fetch import fetch_and_land
from stationflow.jobs.ingest import ingest
from stationflow.jobs.setup import create_store
from stationflow.operators.constraints import count_constraint_violations
from stationflow.plans.catalog import discover_queries
from stationflow.scratch import Scratch
from stationflow.session import start_session
from stationflow.sources.database import Database
from stationflow.sources.inputs import ensure_parallelism
from stationflow.sources.landing import Landing, read_json_files
from stationflow.sources.service import LiveService, RecordedService, Service
from stationflow.sources.store import Store
from stationflow.sources.tables import UnfinishedRewrite
from stationflow.sources.turns import StoreBusy
from stationflow.spans import Span, utc, utc_now
from stationflow.streaming.inbox import Inbox, run_stream
from stationflow.streaming.loading import catch_up, ingest_responses

# Secrets come from the environment, so that they stay out of process lists and shell histories.
API_KEY_ENV_VAR = "STATIONFLOW_API_KEY"
PASSWORD_ENV_VAR = "STATIONFLOW_DB_PASSWORD"

Arguments = argparse.Namespace


def _read(spark: SparkSession, path: str | None, schema) -> DataFrame | None:
    return spark.read.schema(schema).parquet(path) if path else None


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _create_service(spark: SparkSession, args: Arguments) -> Service:
    if args.recorded:
        return RecordedService(_read(spark, args.recorded, schemas.RESPONSES))
    if API_KEY_ENV_VAR not in os.environ:
        raise ValueError(f"set {API_KEY_ENV_VAR} to the key for {args.url}")
    return LiveService(args.url, os.environ[API_KEY_ENV_VAR], args.max_parallel)


def _setup(spark: SparkSession, args: Arguments) -> None:
    """Create a store and adopt existing stations and readings."""
    locations = _read(spark, args.locations, schemas.LOCATIONS)
    create_store(
        spark, args.store, locations, _read(spark, args.readings, schemas.READINGS)
    )


def _fetch(spark: SparkSession, args: Arguments) -> None:
    """Fetch a table of orders and land the bodies."""
    orders = _read(spark, args.requests, schemas.REQUESTS)
    _write_or_show(
        fetch_and_land(
            orders, _create_service(spark, args), Landing(spark, args.landing)
        ),
        args,
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load responses or landed bodies into a store."""
    if args.json_files:
        responses = read_json_files(spark, args.responses)
    else:
        responses = _read(spark, args.responses, schemas.RESPONSES)
    ingest(
        create_store(spark, args.store),
        ensure_parallelism(responses),
        lenient=args.lenient,
        all_or_nothing=args.all_or_nothing,
        log_runs=True,
    )


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Fetch and load one day, for a table of orders or some stations; fails if no run succeeds."""
    orders = _read(spark, args.requests, schemas.REQUESTS)
    if orders is None:
        numbered = enumerate(args.stations, start=time.time_ns())
        rows = [(number, code, args.start, utc_now()) for number, code in numbered]
        orders = spark.createDataFrame(rows, schemas.REQUESTS)
    service = _create_service(spark, args)
    totals = load_day(create_store(spark, args.store), orders, service, args.start)
    _write_or_show(totals, args)
    if totals.filter("n_failed < n_runs").isEmpty():
        raise ValueError(f"no run for {args.start} succeeded")


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Fetch and load the ordered days that are not stored in full, and refresh their hours."""
    orders = _read(spark, args.requests, schemas.REQUESTS)
    service = _create_service(spark, args)
    _write_or_show(backfill(create_store(spark, args.store), orders, service), args)


def _insert(spark: SparkSession, args: Arguments) -> None:
    """Append staged rows whose key is not stored yet."""
    rows = _read(spark, args.staged, schemas.STAGED_READINGS)
    staged.insert_new_readings(Store.open(spark, args.store), rows)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Let staged revisions replace stored readings."""
    rows = _read(spark, args.staged, schemas.STAGED_READINGS)
    with Scratch(spark) as scratch:
        _write_or_show(
            staged.merge_corrections(Store.open(spark, args.store), rows, scratch), args
        )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh the hourly averages over a window."""
    job = refresh.refresh_changed if args.changed_only else refresh.refresh_window
    job(Store.open(spark, args.store), Span(args.start, args.end))


def _policy(spark: SparkSession, args: Arguments) -> None:
    """Refresh from one month ago to twelve hours ago; meant to run every ten minutes."""
    store = Store.open(spark, args.store)
    at = args.at or utc_now()
    refresh.refresh_trailing(store, at, publish=args.publish)


def _preview(spark: SparkSession, args: Arguments) -> None:
    """Show the earliest stored readings."""
    _write_or_show(
        Store.open(spark, args.store).preview(args.rows, Span(args.start, args.end)),
        args,
    )


def _hourly(spark: SparkSession, args: Arguments) -> None:
    """Read the stored hourly averages."""
    store = Store.open(spark, args.store)
    span = Span(args.start, args.end)
    _write_or_show(
        store.lookup_hourly(args.ids, span) if args.ids else store.scan_hourly(span),
        args,
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small reading files of closed days."""
    store = Store.open(spark, args.store)
    with store.writing():
        compact_days(store.readings, args.before)


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Check a store's constraints, and fail if one is broken."""
    store = Store.open(spark, args.store)
    # Listed in this order, no reading can belong to a station that was added meanwhile.
    readings = store.scan_readings()
    stations = store.stations.read()
    with Scratch(spark) as scratch:
        counts = scratch.keep(count_constraint_violations(stations, readings))
        _write_or_show(counts, args)
        if not counts.filter("n_violations > 0").isEmpty():
            raise ValueError(f"{args.store} breaks its constraints")


def _export(spark: SparkSession, args: Arguments) -> None:
    """Copy stations and readings into a relational database."""
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        spark, args.jdbc_url, {name: v for name, v in login.items() if v}
    )
    export_store(database, Store.open(spark, args.store), Span(args.start, args.end))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Load responses as they land in an inbox and keep the hourly averages current."""
    responses = Inbox(spark, args.inbox, schemas.RESPONSES).stream()
    store = create_store(spark, args.store)
    if args.once:
        catch_up(store, responses)
    else:
        run_stream(
            ingest_responses(store, responses), timedelta(minutes=args.every_minutes)
        )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    store, window, service, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    store.add_argument("store", help="the store's root folder")
    window.add_argument(
        "--start", type=utc, help="first instant, UTC unless it has an offset"
    )
    window.add_argument("--end", type=utc, help="first instant to leave out")
    source = service.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--url", help=f"the live service's base address; needs {API_KEY_ENV_VAR}"
    )
    source.add_argument(
        "--recorded", help="a Parquet table of responses to answer instead"
    )
    service.add_argument("--max-parallel", type=int, default=LiveService.max_parallel)
    output.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output.add_argument("--rows", type=int, default=25, help="how many rows to show")
    return store, window, service, output


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    store, window, service, output = _build_parent_parsers()

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        purpose = run.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(run=run)
        return added

    setup = command(_setup, store)
    setup.add_argument("--locations", help="a Parquet table of stations to adopt")
    setup.add_argument("--readings", help="a Parquet table of readings to adopt")

    fetch = command(_fetch, service, output)
    fetch.add_argument("requests", help="a Parquet table of orders")
    fetch.add_argument("landing", help="the folder for bodies and failed orders")

    load = command(_ingest, store)
    load.add_argument(
        "responses", help="a Parquet table of responses, or LANDING/bodies"
    )
    load.add_argument(
        "--json-files", action="store_true", help="read <response_id>.json files"
    )
    load.add_argument("--lenient", action="store_true", help="store bad cells as nulls")
    load.add_argument(
        "--all-or-nothing", action="store_true", help="fail on any faulty response"
    )

    daily = command(_daily, store, service, output)
    daily.add_argument(
        "--start", required=True, help="the day's start, YYYY-MM-DDThh:mm:ssZ"
    )
    orders = daily.add_mutually_exclusive_group(required=True)
    orders.add_argument("--requests", help="a Parquet table of orders")
    orders.add_argument("--stations", nargs="+", metavar="CODE")

    catching_up = command(_backfill, store, service, output)
    catching_up.add_argument("requests", help="a Parquet table of orders")

    for staged_job in (command(_insert, store), command(_merge, store, output)):
        staged_job.add_argument("staged", help="a Parquet table of staged readings")

    manual = command(_refresh, store, window)
    recurring = command(_policy, store)
    recurring.add_argument("--at", type=utc, help="the run's instant; by default now")
    recurring.add_argument(
        "--publish", action="store_true", help="add the changes to the feed"
    )
    manual.add_argument(
        "--changed-only", action="store_true", help="skip what is current"
    )

    command(_preview, store, window, output)
    command(_hourly, store, window, output).add_argument("--ids", type=int, nargs="+")
    command(_compact, store).add_argument(
        "--before", type=date.fromisoformat, required=True
    )
    command(_audit, store, output)

    copy = command(_export, store, window)
    copy.add_argument("jdbc_url")
    copy.add_argument("--user", help=f"the password is read from {PASSWORD_ENV_VAR}")

    stream = command(_stream, store)
    stream.add_argument(
        "inbox", help="the folder in which Parquet deliveries of responses land"
    )
    stream.add_argument("--every-minutes", type=float, default=10)
    stream.add_argument(
        "--once", action="store_true", help="load what is waiting, then stop"
    )

    query = command(_query, output)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir", help="the folder that holds <table>.parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        args.run(spark or start_session(), args)
    except (ValueError, FileNotFoundError, StoreBusy, UnfinishedRewrite) as refusal:
        logging.getLogger(__package__).error("%s", refusal)
        return 1
    return 0
