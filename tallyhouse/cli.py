"""Command-line interface. Each command is one Spark application, run manually or by a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import discover_queries
from tallyhouse.functions.dates import today
from tallyhouse.models.on_demand import MODELS, preview
from tallyhouse.plans import daily, load, refresh
from tallyhouse.plans.extract import LiveSource, Source
from tallyhouse.plans.site import TARGETS, Deployment
from tallyhouse.session import build_session
from tallyhouse.sources import api
from tallyhouse.sources.tables import read_loads

log = logging.getLogger("tallyhouse")

_MAX_DISPLAY_ROWS = 100


class EmptyWatchlistError(ValueError):
    """Raised for an empty watchlist, which would otherwise overwrite the day with zero rows."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if data was rejected or mart publishing was blocked."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(args) or 0
    except (EmptyWatchlistError, api.FetchError, refresh.ChecksFailed) as exc:
        log.error("%s", exc)
        return 1


def _get_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(settings=dict(args.conf))


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_site(args: argparse.Namespace) -> Deployment:
    return Deployment.for_target(_get_session(args), args.root, args.target)


def _load_watchlist(args: argparse.Namespace) -> DataFrame:
    names = _get_session(args).read.schema("country string").text(args.watchlist)
    watchlist = names.filter("country != ''").distinct()
    if watchlist.isEmpty():
        raise EmptyWatchlistError(f"{args.watchlist} lists no country")
    return watchlist


def _get_source(args: argparse.Namespace) -> Source:
    if args.url:
        return LiveSource(api.HttpRequester(args.url), args.max_parallel)
    return api.recorded_answers(
        _get_session(args), args.responses or _get_site(args).responses
    )


def _publish_report(
    args: argparse.Namespace, table_name: str, report: DataFrame, success_status: str
) -> int:
    """Publish a job's full report as a table and show its first rows, failures first."""
    published = _get_site(args).warehouse.publish_table(table_name, report)
    succeeded = published["status"] == success_status
    published.orderBy(succeeded, *published.columns).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    log.info("the whole report is in the table %s", table_name)
    return int(not published.filter(~succeeded).isEmpty())


def _fetch(args: argparse.Namespace) -> int:
    """Fetch every watchlist country from the source and record today's responses."""
    return int(
        not _get_source(args).request(_get_site(args), _load_watchlist(args), today())
    )


def _daily_run(args: argparse.Namespace) -> int:
    """Fetch or replay responses, land and load them, then rebuild and validate the warehouse."""
    days = args.day or [today()]
    run_id = args.run_id or daily.new_run_id()
    daily_run = daily.DailyRun(
        _get_site(args), _get_source(args), _load_watchlist(args), days, run_id
    )
    daily_run.run()
    return int(bool(daily_run.missing_days()))


def _ingest(args: argparse.Namespace) -> int:
    """Fetch or replay one day's responses and load them without rebuilding the warehouse."""
    report = load.ingest_day(
        _get_site(args), _get_source(args), _load_watchlist(args), args.day
    )
    return _publish_report(args, "ingest_report", report, "loaded")


def _load_files(args: argparse.Namespace) -> int:
    """Load CSV files from landing_date=<day> folders, or one file for a named day."""
    if args.day:
        report = load.load_file(_get_site(args), args.path, args.day)
        return _publish_report(args, "file_load_report", report, "loaded")
    return _publish_report(
        args,
        "folder_load_report",
        load.load_files(_get_site(args), args.path),
        "loaded",
    )


def _apply_loads(args: argparse.Namespace) -> int:
    """Overwrite daily history partitions from the load_runs and load_rows tables in a directory."""
    deployment = _get_site(args)
    load_results = load.apply_loads(
        deployment, *read_loads(deployment.spark, args.folder)
    )
    return _publish_report(args, "load_verdicts", load_results, "accepted")


def _refresh(args: argparse.Namespace) -> int:
    """Rebuild the warehouse from the stored history."""
    deployment = _get_site(args)
    if args.quarantine:
        refresh.refresh_with_quarantine(deployment.warehouse, deployment.history.read())
        return 0
    report = refresh.refresh(deployment.warehouse, deployment.history.read())
    return _publish_report(args, "refresh_report", report, "built")


def _rebuild(args: argparse.Namespace) -> int:
    """Rebuild a model and its downstream models, leaving the others unchanged."""
    deployment = _get_site(args)
    report = refresh.rebuild(
        deployment.warehouse, deployment.history.read(), args.model, not args.alone
    )
    return _publish_report(
        args, "rebuild_report", report.filter("status != 'untouched'"), "built"
    )


def _preview(args: argparse.Namespace) -> None:
    """Show a few rows of a model without publishing it."""
    preview(_get_site(args).history.read(), args.model, args.limit).show(
        args.limit, truncate=False
    )


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL on the published tables."""
    deployment = _get_site(args)
    deployment.attach()
    deployment.spark.sql(args.statement).show(args.limit, truncate=False)


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a directory of input tables or on a deployment."""
    result = discover_queries()[args.name](_get_session(args), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.limit, truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    deployment_opts, watchlist_opts, source_opts, display_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    deployment_opts.add_argument(
        "--root", required=True, help="folder that holds the dev and prod sites"
    )
    deployment_opts.add_argument(
        "--target", type=str.lower, choices=TARGETS, default="dev"
    )
    watchlist_opts.add_argument(
        "--watchlist", required=True, help="text file with one country per line"
    )
    watchlist_opts.add_argument(
        "--max-parallel", type=int, default=8, help="most requests at once"
    )
    source_group = source_opts.add_mutually_exclusive_group()
    source_group.add_argument(
        "--url", help="ask the source at this address, as fetch does"
    )
    source_group.add_argument(
        "--responses", help="recorded answers; default: those that fetch stored"
    )
    display_opts.add_argument(
        "--limit", type=int, default=20, help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="tallyhouse")
    parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_argument = add_command("fetch", _fetch, deployment_opts, watchlist_opts)
    add_argument(
        "--url", required=True, help="address to which each country's name is appended"
    )

    add_argument = add_command(
        "daily-run", _daily_run, deployment_opts, watchlist_opts, source_opts
    )
    add_argument(
        "--day", type=date.fromisoformat, action="append", help="default: today in UTC"
    )
    add_argument("--run-id", help="give the id of a stopped run to resume it")

    add_argument = add_command(
        "ingest", _ingest, deployment_opts, watchlist_opts, source_opts
    )
    add_argument(
        "--day", type=date.fromisoformat, default=today(), help="default: today in UTC"
    )

    add_argument = add_command("load-files", _load_files, deployment_opts)
    add_argument("path")
    add_argument(
        "--day",
        type=date.fromisoformat,
        help="load the file at path as all of this day",
    )

    add_command("apply-loads", _apply_loads, deployment_opts)("folder")

    add_argument = add_command("refresh", _refresh, deployment_opts)
    add_argument(
        "--quarantine",
        action="store_true",
        help="set aside rows that would fail the checks",
    )

    add_argument = add_command("rebuild", _rebuild, deployment_opts)
    add_argument("model", choices=MODELS)
    add_argument(
        "--alone",
        action="store_true",
        help="leave the models that depend on it as stored",
    )

    add_command("preview", _preview, deployment_opts, display_opts)(
        "model", choices=MODELS
    )
    add_command("sql", _sql, deployment_opts, display_opts)("statement")

    add_argument = add_command("query", _query, display_opts)
    add_argument("name", choices=discover_queries(), metavar="name")
    add_argument("folder")
    add_argument("--output", help="new folder for the whole result as Parquet")

    add_command("list", _list)
    return parser
