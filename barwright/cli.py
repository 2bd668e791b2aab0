"""Command-line interface. Jobs expect the standard directory layout defined by `barwright.market.Market`."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright import queries
from barwright.arguments import (
    parse_date,
    parse_exchange,
    validate_identifier,
    parse_month,
)
from barwright.market import Market
from barwright.operators.loading import normalize_landed_rows
from barwright.plans import declare, load, maintenance, publish, reports, restatement
from barwright.plans.migration import migrate_records
from barwright.plans.revisions import RevisionTable
from barwright.plans.steps import StepFailed
from barwright.session import get_session
from barwright.sources.database import StatisticsDatabase
from barwright.sources.deliveries import get_exchange_dirs, read_deliveries
from barwright.sources.inbox import read_landed_rows
from barwright.sources.tables import record_lines_table
from barwright.sources.text import PRICE_FORMAT, read_history_files, read_symbol_files
from barwright.streaming import monitors
from barwright.streaming.collect import FILE_BYTES, collect_spool, keep_manifest
from barwright.streaming.control import await_all
from barwright.streaming.load import keep_statistics, load_continuously

_log = logging.getLogger(__name__)


def _read_landed_rows(
    market: Market, options: argparse.Namespace, stream: bool = False
) -> DataFrame:
    """Read the Parquet table of landed rows, filtered to the selected exchanges."""
    return read_landed_rows(market.spark, options.inbox, stream).filter(
        F.col("xchange").isin(*market.exchanges)
    )


def _get_checkpoint_path(market: Market, options: argparse.Namespace) -> str:
    return market.checkpoint(options.command, "+".join(market.exchanges))


def _build_database(market: Market, options: argparse.Namespace) -> StatisticsDatabase:
    lines = (
        options.jdbc_properties.read_text().splitlines()
        if options.jdbc_properties
        else []
    )
    properties = dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return StatisticsDatabase(
        market.spark, options.jdbc_url, options.jdbc_table, properties=properties
    )


def _build_publisher(market: Market, options: argparse.Namespace) -> publish.Publisher:
    return publish.Publisher.of(market, _build_database(market, options))


def _create_tables(market: Market, options: argparse.Namespace) -> None:
    """Create the market's tables and view in the catalog."""
    declare.create_standard_tables(market)


def _collect(market: Market, options: argparse.Namespace) -> None:
    """Copy the lines of new spool files into the landing directories."""
    spool_dirs = market.folders("spool")
    landing_dirs = market.folders("landing")
    settings = {"file_bytes": options.file_bytes, "every": options.every}
    await_all(
        collect_spool(
            market.spark,
            exchange,
            spool_dirs[exchange],
            landing_dirs[exchange],
            market.checkpoint("collect", exchange),
            **settings,
        )
        for exchange in market.exchanges
    )


def _write_manifest(market: Market, options: argparse.Namespace) -> None:
    """Record the line and byte counts of each new spool file."""
    spool_dirs = market.folders("spool")
    checkpoint = _get_checkpoint_path(market, options)
    keep_manifest(
        market.spark, spool_dirs, market.path("manifest"), checkpoint, options.every
    ).awaitTermination()


def _load(market: Market, options: argparse.Namespace) -> None:
    """Load each new landing file once, skipping bars that are already in the history."""
    landing_dirs = market.folders("landing")
    load_continuously(
        landing_dirs,
        market.history(),
        _get_checkpoint_path(market, options),
        options.every,
    ).awaitTermination()


def _append(market: Market, options: argparse.Namespace) -> None:
    """Append every row in the landing directories to the history, without deduplication."""
    for exchange, landing_dir in market.folders("landing").items():
        load.append_landed_files(market.history(), exchange, landing_dir)


def _import_history(market: Market, options: argparse.Namespace) -> None:
    """Import an existing history from comma-separated text files, with dates like 2017-02-01."""
    market.history().append(
        read_history_files(
            market.spark, get_exchange_dirs(options.source, market.exchanges)
        )
    )


def _daily(market: Market, options: argparse.Namespace) -> None:
    """Load the new landing files, then write, register and export one day's statistics."""
    landing_dirs = market.folders("landing")
    checkpoint = _get_checkpoint_path(market, options)
    publisher = _build_publisher(market, options)
    publish.run_daily(
        market.history(),
        publisher,
        landing_dirs,
        market.exchanges,
        options.date,
        checkpoint,
    )


def _backfill(market: Market, options: argparse.Namespace) -> None:
    """Write, register and export the statistics for a historical date range."""
    ranges = dict.fromkeys(market.exchanges, (options.first, options.last))
    publish.run_backfill(
        market.history(), _build_publisher(market, options), ranges, options.weekends
    )


def _write_records(market: Market, options: argparse.Namespace) -> None:
    """Write one day's statistics as text records."""
    publish.write_records(
        market.history(), market.records(), market.exchanges, options.date
    )


def _export(market: Market, options: argparse.Namespace) -> None:
    """Export one day's text records to the database, and save the rejected lines."""
    exchange_days = [(exchange, options.date) for exchange in market.exchanges]
    publish.export_records(
        market.records(),
        _build_database(market, options),
        market.rejected_records(),
        exchange_days,
    )


def _migrate_records(market: Market, options: argparse.Namespace) -> None:
    """Migrate an archive of text records to the typed statistics table."""
    archive = record_lines_table(market.spark, options.source)
    unmigrated_path = market.path("unmigrated_records")
    migrate_records(
        archive,
        market.exchanges,
        market.statistics(),
        market.catalog(),
        unmigrated_path,
    )


def _write_reports(market: Market, options: argparse.Namespace) -> None:
    """Write the five top-ten reports for one month."""
    month = f"{options.month:%Y-%m}"
    reports.write_monthly_reports(
        market.history().read(), market.path("reports"), market.exchanges, month
    )


def _quarantine(market: Market, options: argparse.Namespace) -> None:
    """Split landed rows into accepted bars and quarantined rows."""
    landed_rows = _read_landed_rows(market, options)
    symbols = market.symbols().read()
    load.quarantine(
        landed_rows,
        symbols,
        market.exchanges,
        market.path("accepted"),
        market.path("quarantine"),
    )


def _merge(market: Market, options: argparse.Namespace) -> None:
    """Merge corrected bars into the history, replacing the existing versions."""
    maintenance.merge_corrections(
        market.history(), normalize_landed_rows(_read_landed_rows(market, options))
    )


def _store_revisions(market: Market, options: argparse.Namespace) -> None:
    """Add landed rows to the bar revision table, initializing it from the history on the first run."""
    revisions = RevisionTable(market.spark, market.path("revisions"))
    revisions.start(market.history().read())
    revisions.add(normalize_landed_rows(_read_landed_rows(market, options)))


def _restate(market: Market, options: argparse.Namespace) -> None:
    """Load late-arriving bars from the landing directories, and recompute the affected statistics."""
    landed_bars = normalize_landed_rows(
        PRICE_FORMAT.parse(read_deliveries(market.spark, market.folders("landing")))
    )
    changes = restatement.restate(
        market.history(), market.statistics(), landed_bars, market.path("restatements")
    )
    changes.groupBy("xchange", "change_type").count().show()


def _compact(market: Market, options: argparse.Namespace) -> None:
    """Rewrite the history, deduplicated to one bar per symbol and date."""
    maintenance.compact(market.history(), market.exchanges, market.path("unkeyed"))


def _refresh_symbols(market: Market, options: argparse.Namespace) -> None:
    """Replace the stored symbol lists with the snapshot in the symbol list directories."""
    snapshot = read_symbol_files(market.spark, market.folders("symbol_lists"))
    changes = maintenance.refresh_symbol_lists(
        market.symbols(), market.exchanges, snapshot
    )
    changes.groupBy("xchange", "status").count().show()


def _watch_statistics(market: Market, options: argparse.Namespace) -> None:
    """Stream landed rows into the history, and keep the statistics up to date from a start date onward."""
    bars = normalize_landed_rows(_read_landed_rows(market, options, stream=True))
    start_dates = dict.fromkeys(market.exchanges, options.first)
    tables = market.history(), market.statistics()
    keep_statistics(
        bars, *tables, start_dates, _get_checkpoint_path(market, options), options.every
    ).awaitTermination()


def _watch_quotes(market: Market, options: argparse.Namespace) -> None:
    """Keep the latest quotes, session totals and monthly volume leaders up to date."""
    bars = normalize_landed_rows(_read_landed_rows(market, options, stream=True))
    checkpoint = _get_checkpoint_path(market, options)
    views = {
        "quotes": (monitors.maintain_latest_quotes, monitors.quote_table),
        "totals": (monitors.maintain_session_totals, monitors.totals_table),
        "leaders": (monitors.maintain_volume_leaders, monitors.leaders_table),
    }
    await_all(
        start_query(
            bars,
            get_table(market.spark, market.path(name)),
            f"{checkpoint}/{name}",
            every=options.every,
        )
        for name, (start_query, get_table) in views.items()
    )


def _watch_breakouts(market: Market, options: argparse.Namespace) -> None:
    """Raise alerts for landed bars that break out of the 52-week ranges published for one date."""
    bars = normalize_landed_rows(_read_landed_rows(market, options, stream=True))
    price_ranges = market.statistics().read(
        [(exchange, options.date) for exchange in market.exchanges]
    )
    alerts = monitors.alert_table(market.spark, market.path("alerts"))
    checkpoint = _get_checkpoint_path(market, options)
    monitors.alert_on_breakouts(
        bars, price_ranges, options.date, alerts, checkpoint, options.every
    ).awaitTermination()


def _argparse_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap a parsing function so that argparse reports its validation error message."""

    def wrapper(text: str) -> object:
        try:
            return parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return wrapper


_OPTIONS = {
    "--database": {
        "type": _argparse_type(validate_identifier),
        "default": "market",
        "help": "the catalog's database",
    },
    "--by-month": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "divide a new history by month",
    },
    "--date": {
        "type": _argparse_type(parse_date),
        "required": True,
        "help": "the trade date, like 2017-02-01",
    },
    "--first": {
        "type": _argparse_type(parse_date),
        "required": True,
        "help": "the first trade date",
    },
    "--last": {
        "type": _argparse_type(parse_date),
        "required": True,
        "help": "the last trade date",
    },
    "--weekends": {"action": "store_true", "help": "publish Saturdays and Sundays too"},
    "--month": {
        "type": _argparse_type(parse_month),
        "required": True,
        "help": "the month, like 2017-01",
    },
    "--every": {
        "help": "keep running, and look for new files at this interval, like '1 minute'"
    },
    "--file-bytes": {
        "type": int,
        "default": FILE_BYTES,
        "help": "the greatest size of a landing file",
    },
    "--source": {
        "required": True,
        "help": "the text files, with a folder like xchange=NYSE per exchange",
    },
    "--inbox": {"required": True, "help": "a Parquet table of landed rows"},
    "--jdbc-url": {"required": True, "help": "the address of the database"},
    "--jdbc-table": {
        "type": _argparse_type(validate_identifier),
        "default": "daily_statistics",
        "help": "the target table",
    },
    "--jdbc-properties": {
        "type": Path,
        "help": "a file of key=value lines, such as user and password",
    },
}
_JDBC_OPTIONS = ["--jdbc-url", "--jdbc-table", "--jdbc-properties"]
_JOBS: dict[str, tuple[Callable[[Market, argparse.Namespace], None], list[str]]] = {
    "create-tables": (_create_tables, []),
    "collect": (_collect, ["--every", "--file-bytes"]),
    "manifest": (_write_manifest, ["--every"]),
    "load": (_load, ["--every"]),
    "append": (_append, []),
    "import-history": (_import_history, ["--source"]),
    "daily": (_daily, ["--date", *_JDBC_OPTIONS]),
    "backfill": (_backfill, ["--first", "--last", "--weekends", *_JDBC_OPTIONS]),
    "records": (_write_records, ["--date"]),
    "export": (_export, ["--date", *_JDBC_OPTIONS]),
    "migrate-records": (_migrate_records, ["--source"]),
    "reports": (_write_reports, ["--month"]),
    "quarantine": (_quarantine, ["--inbox"]),
    "merge": (_merge, ["--inbox"]),
    "keep-revisions": (_store_revisions, ["--inbox"]),
    "restate": (_restate, []),
    "compact": (_compact, []),
    "refresh-symbols": (_refresh_symbols, []),
    "watch-statistics": (_watch_statistics, ["--inbox", "--first", "--every"]),
    "watch-quotes": (_watch_quotes, ["--inbox", "--every"]),
    "watch-breakouts": (_watch_breakouts, ["--inbox", "--date", "--every"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barwright", description="End-of-day stock market data on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, flags) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("root", help="the market's folder")
        job_parser.add_argument(
            "exchanges",
            type=_argparse_type(parse_exchange),
            nargs="+",
            metavar="exchange",
            help="like NYSE",
        )
        for flag in [*flags, "--database", "--by-month"]:
            job_parser.add_argument(flag, **_OPTIONS[flag])

    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a data set."
    )
    query_parser.add_argument("name", choices=queries.by_name(), metavar="name")
    query_parser.add_argument("data_dir", help="the data set's folder")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its start is shown",
    )
    return parser


def _run(options: argparse.Namespace) -> None:
    if options.command == "queries":
        sys.stdout.write(
            "".join(
                f"{name}: {query.__doc__}\n"
                for name, query in queries.by_name().items()
            )
        )
        return
    spark = get_session(f"barwright {options.command}")
    if options.command != "query":
        exchanges = tuple(sorted(set(options.exchanges)))
        job, _ = _JOBS[options.command]
        job(
            Market(spark, options.root, exchanges, options.database, options.by_month),
            options,
        )
    elif options.output:
        queries.by_name()[options.name](spark, options.data_dir).write.parquet(
            options.output
        )
    else:
        queries.by_name()[options.name](spark, options.data_dir).show(truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    try:
        _run(options)
    except StepFailed as error:
        _log.error("%s: %s", error, error.__cause__)
        return 1
    return 0
