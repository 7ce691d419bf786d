"""Keep tables of robotics tournaments current from polled JSON feeds, and report on them."""

import inspect
import logging
import os
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from fieldhouse import analytics, learning, plans, quality, streaming
from fieldhouse.learning.winners import forecast
from fieldhouse.model.feeds import LIVE_POLL_SECONDS
from fieldhouse.model.tables import ROSTERS
from fieldhouse.operators.scopes import Scope
from fieldhouse.plans.bootstrap import bootstrap, bootstrap_counts
from fieldhouse.plans.ledger import rows_loaded
from fieldhouse.plans.loader import Options
from fieldhouse.plans.publish import import_store, publish_store
from fieldhouse.plans.refresh import refresh
from fieldhouse.plans.repair import replay
from fieldhouse.plans.replicate import replicate
from fieldhouse.plans.schedule import catch_up
from fieldhouse.plans.sync import FailedPolls, sync
from fieldhouse.quality.footprint import compute_write_footprint
from fieldhouse.runtime import build_session
from fieldhouse.sources.archive import archive_summary, ingest
from fieldhouse.sources.database import DERBY, POSTGRESQL, WAIT_SECONDS, Database
from fieldhouse.sources.fetch import HttpGet, make_executor_transport
from fieldhouse.sources.intake import LogFiles
from fieldhouse.sources.log import read_log, stream_log
from fieldhouse.sources.store import Store
from fieldhouse.streaming import live, monitors, scores

type Command = Callable[[SparkSession, Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 40
_STREAMS = {
    "live-load": live.start_live_load,
    "changes": monitors.start_changes,
    "poll-health": monitors.start_poll_health,
    "scoreboard": scores.start_scoreboard,
    "team-records": scores.start_team_records,
    "roster-waits": scores.start_roster_waits,
}


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    modules = [
        import_module(module_info.name)
        for package in (plans, quality, analytics, learning, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fieldhouse").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    result = args.run(spark or build_session(args.master), args)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the log into the store."""
    options = Options(strict=args.strict, fail_on_reject=args.fail_on_reject)
    output_dir = args.output or args.store
    log = _read_response_log(spark, args) if args.since else LogFiles(spark, args.log)
    previous_store = Store.for_writing(spark, output_dir, source=args.store)
    store = refresh(log, args.store, output_dir, args.at, args.scope, options=options)
    if args.footprint:
        return compute_write_footprint(previous_store, store, args.at).orderBy(
            desc("n_carried")
        )
    return rows_loaded(store, args.at)


def _bootstrap(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create missing tables, and backfill the store if it has never been filled."""
    output_dir = args.output or args.store
    return bootstrap(
        _read_response_log(spark, args), args.store, output_dir, args.at, args.buckets
    )


def _catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply all monthly, weekly and live refreshes that fell due since the last call."""
    output_dir = args.output or args.store
    start_time = args.start or args.at
    return catch_up(
        _read_response_log(spark, args), args.store, output_dir, start_time, args.at
    ).orderBy("run_time")


def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recover rows that were dropped because their team or roster entry came later."""
    store = Store.for_writing(spark, args.output or args.store, source=args.store)
    return (
        replay(_read_response_log(spark, args), store, args.at)
        .groupBy("table_name")
        .count()
    )


def _sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Poll the service, append its answers to the log and load them."""
    http_get = HttpGet(args.base_url, dict(args.header), pause_seconds=args.pause)
    transport = make_executor_transport(http_get, args.connections)
    dirs = (args.log, args.store, args.output or args.store)
    try:
        return rows_loaded(sync(spark, transport, *dirs, args.at, args.scope), args.at)
    except FailedPolls as exc:
        exc.failed.orderBy("endpoint").show(_MAX_DISPLAY_ROWS, truncate=60)
        raise SystemExit(str(exc)) from exc


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive a poller's JSON-lines files as a log."""
    archive = ingest(spark, args.files, args.log)
    return archive_summary(archive).orderBy(desc("fetch_date"), "feed")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep tables current as files arrive in the log."""
    start_query = _STREAMS[args.job]
    if (
        start_query in (live.start_live_load, scores.start_roster_waits)
        and not args.store
    ):
        raise SystemExit(f"The {args.job} stream needs --store.")
    if start_query is live.start_live_load:
        start_query = partial(
            start_query,
            store_dir=args.store,
            clock=lambda: args.at or datetime.now(UTC),
        )
    elif start_query is scores.start_roster_waits:
        start_query = partial(
            start_query, rosters=Store.open(spark, args.store).read(ROSTERS)
        )
    log = stream_log(spark, args.log, args.files_per_batch)
    start_query(
        log, args.output, LIVE_POLL_SECONDS if args.follow else None
    ).awaitTermination()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Upsert the store into a relational database."""
    publish_store(
        Store.open(spark, args.store), _build_database_config(args), args.since
    )


def _replicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a live refresh, and send the rows that it changes to a relational database."""
    dirs = (args.store, args.output or args.store)
    outcomes = replicate(
        LogFiles(spark, args.log),
        *dirs,
        _build_database_config(args),
        args.at,
        args.wait,
    )
    uncommitted = outcomes.filter("outcome <> 'committed'")
    if n_uncommitted := uncommitted.count():
        uncommitted.orderBy("endpoint").show(_MAX_DISPLAY_ROWS, truncate=60)
        raise SystemExit(
            f"{n_uncommitted} endpoints were not sent. The next run tries them again."
        )
    return outcomes


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Make a new store from a filled relational database."""
    store = import_store(spark, _build_database_config(args), args.store, args.buckets)
    return bootstrap_counts(spark, store.folder)


def _forecast(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Score the unplayed matches of running tournaments with a saved model."""
    return _write_or_return_result(
        forecast(Store.open(spark, args.store), args.model, args.at), args
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a report on a data folder, which holds a store and its log as responses.parquet."""
    report = discover_reports()[args.name]
    parameters = dict(list(inspect.signature(report).parameters.items())[2:])
    kwargs = {"run_time": args.at} if "run_time" in parameters else {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in parameters:
            raise SystemExit(
                f"{args.name} takes these parameters: {', '.join(parameters) or '-'}"
            )
        convert = {int: int, float: float, datetime: _instant}.get(
            parameters[name].annotation, str
        )
        kwargs[name] = convert(raw_value)
    return _write_or_return_result(report(spark, args.data, **kwargs), args)


def _build_database_config(args: Namespace) -> Database:
    dialect = DERBY if args.url.startswith("jdbc:derby:") else POSTGRESQL
    return Database(args.url, dialect, dict(args.property), args.connections)


def _write_or_return_result(result: DataFrame, args: Namespace) -> DataFrame | None:
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


def _read_response_log(spark: SparkSession, args: Namespace) -> DataFrame:
    log = read_log(spark, args.log)
    return (
        log if args.since is None else log.filter(col("fetched_at") >= lit(args.since))
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _from_environment(text: str) -> tuple[str, str]:
    """Resolve ``NAME=VARIABLE`` from the environment, which keeps secrets off the command line."""
    name, _, env_var = text.partition("=")
    if env_var not in os.environ:
        raise ArgumentTypeError(f"{name} must name an environment variable that is set")
    return name, os.environ[env_var]


def _build_parser() -> ArgumentParser:
    secret_kwargs = {
        "type": _from_environment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VAR",
    }
    shared_options = {
        "--log": {"required": True, "help": "folder of the response log"},
        "--store": {"required": True, "help": "folder of the store"},
        "--output": {"help": "write here, and leave the input as it is"},
        "--at": {
            "type": _instant,
            "default": datetime.now(UTC),
            "help": "run time; default now",
        },
        "--since": {"type": _instant, "help": "ignore what is older than this time"},
        "--scope": {"type": Scope, "choices": list(Scope), "default": Scope.FULL},
        "--connections": {
            "type": int,
            "default": 8,
            "help": "most connections at a time",
        },
        "--buckets": {"type": int, "help": "partitions per week of a new store"},
        "--url": {"required": True, "help": "JDBC address of PostgreSQL 15+ or Derby"},
        "--property": {
            **secret_kwargs,
            "help": "a JDBC property, from an environment variable",
        },
    }
    parser = ArgumentParser(prog="fieldhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, if the environment names none")
    parser.add_argument("--quiet", action="store_true", help="log only warnings")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **shared_options[option])
        return subparser

    load_options = ("--log", "--store", "--output", "--at", "--since")
    add_command("bootstrap", _bootstrap, *load_options, "--buckets")

    subparser = add_command("refresh", _refresh, *load_options, "--scope")
    subparser.add_argument(
        "--strict", action="store_true", help="also enforce bounds and patterns"
    )
    subparser.add_argument(
        "--fail-on-reject", action="store_true", help="stop at a bad response"
    )
    subparser.add_argument(
        "--footprint", action="store_true", help="show the rewritten partitions"
    )

    subparser = add_command("catch-up", _catch_up, *load_options)
    subparser.add_argument(
        "--start", type=_instant, help="when the service first started"
    )

    add_command("replay", _replay, *load_options)

    subparser = add_command(
        "sync", _sync, *load_options[:-1], "--scope", "--connections"
    )
    subparser.add_argument(
        "--base-url", required=True, help="the address that endpoints follow"
    )
    subparser.add_argument(
        "--header", **secret_kwargs, help="a header, from an environment variable"
    )
    subparser.add_argument(
        "--pause", type=float, default=0.5, help="seconds after each request"
    )

    add_command("ingest", _ingest, "--log").add_argument(
        "files", help="JSON-lines files or folder"
    )

    subparser = add_command("stream", _stream, "--log")
    subparser.add_argument("job", choices=list(_STREAMS))
    subparser.add_argument(
        "--output", required=True, help="folder for the tables and the progress"
    )
    subparser.add_argument("--store", help="the store to start from")
    subparser.add_argument(
        "--at", type=_instant, help="a fixed run time instead of the clock"
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--follow", action="store_true", help="keep running, every seven minutes"
    )

    database_options = ("--store", "--url", "--property", "--connections")
    add_command("publish", _publish, *database_options, "--since")
    add_command("import", _import, *database_options, "--buckets")

    subparser = add_command(
        "replicate", _replicate, *database_options, "--log", "--output", "--at"
    )
    subparser.add_argument(
        "--wait", type=float, default=WAIT_SECONDS, help="seconds between attempts"
    )

    subparser = add_command("forecast", _forecast, "--store", "--at", "--output")
    subparser.add_argument(
        "--model", required=True, help="where predict_match_winner saved its model"
    )

    subparser = add_command("report", _report, "--at", "--output")
    subparser.add_argument(
        "name", choices=sorted(discover_reports()), metavar="NAME", help="%(choices)s"
    )
    subparser.add_argument("data", help="the data folder")
    subparser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )
    return parser
