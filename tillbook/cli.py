"""Run the library's jobs, streams and named queries from the command line."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tillbook.jobs import publishing
from tillbook.jobs.corrections import CorrectedLedger
from tillbook.jobs.daily_summary import DailySummary
from tillbook.jobs.deliveries import DeliveredLedger
from tillbook.jobs.ledgers import store_clean_ledger
from tillbook.jobs.month_end import MonthEndClose
from tillbook.plans.catalog import QUERIES
from tillbook.session import build_session
from tillbook.sources.csv_folder import stream_text_lines
from tillbook.sources.tables import read_ledger, read_table, stream_table
from tillbook.storage.exports import FILE_FORMATS, export_table
from tillbook.storage.store import Store
from tillbook.streaming.best_sellers import SlidingBestSellers
from tillbook.streaming.corrected_totals import CorrectedProductTotals
from tillbook.streaming.csv_ingest import CsvIngest, DeliveryLoader
from tillbook.streaming.live_dashboard import LiveDashboard
from tillbook.streaming.refund_alerts import RefundAlerts
from tillbook.streaming.resends import ResendDeduplicator
from tillbook.streaming.sessions import InvoiceSessions
from tillbook.streaming.weekly_close import WeeklyClose

_STREAMS = {
    "csv-ingest": CsvIngest,
    "csv-deliveries": DeliveryLoader,
    "dashboard": LiveDashboard,
    "weekly-close": WeeklyClose,
    "best-sellers": SlidingBestSellers,
    "drop-resends": ResendDeduplicator,
    "refund-alerts": RefundAlerts,
    "invoice-sessions": InvoiceSessions,
    "corrected-totals": CorrectedProductTotals,
}

_ARGUMENTS = {
    "data_dir": {"help": "folder of Parquet tables, such as invoice_lines.parquet"},
    "inbox": {"help": "folder in which the input files arrive"},
    "destination": {"help": "folder of the published dashboards"},
    "name": {"help": "name of the dashboard"},
    "root": {"help": "folder in which the job keeps its tables"},
    "job": {"choices": _STREAMS},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name shown by the command 'queries'",
    },
    "--format": {"choices": FILE_FORMATS, "default": "parquet"},
    "--guess-dates": {
        "action": "store_true",
        "help": "read dates in any common form, not only ISO",
    },
    "--strict": {"action": "store_true", "help": "fail on an unreadable date"},
    "--shop": {
        "type": int,
        "action": "append",
        "help": "publish only this shop; may be repeated",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "time up to which the ledger is complete",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; by default catch up and stop"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work through a backlog in batches of this many files, oldest first",
    },
    "--start-from": {
        "metavar": "DATA_DIR",
        "help": "for corrected-totals: the data folder with the ledger to correct",
    },
    "--output": {
        "help": "new folder for the whole result; by default its first rows are shown"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print("\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()))
    else:
        args.run(build_session(args.master), args)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Read a CSV ledger or a folder of them, and publish its reports and feed."""
    published = publishing.publish_csv_dashboard(
        spark,
        args.inbox,
        args.destination,
        args.name,
        args.format,
        args.guess_dates,
        args.strict,
    )
    if invalid_date_count := published.read("unreadable_dates").count():
        print(
            f"Lines left out of the weekly and weekday charts for their date: {invalid_date_count}."
        )
        print(
            f"See {published.path('unreadable_dates')}"
            + ("" if args.guess_dates else ", or try --guess-dates")
        )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the reports and the feed of the main ledger."""
    publishing.publish_reports(
        read_ledger(spark, args.data_dir), args.destination, args.name, args.format
    )


def _widgets(spark: SparkSession, args: Namespace) -> None:
    """Export each widget's records as JSON lines."""
    publishing.export_widget_payloads(
        read_ledger(spark, args.data_dir), args.destination, args.name
    )


def _shop_dashboards(spark: SparkSession, args: Namespace) -> None:
    """Publish a feed for each shop from its own lines."""
    shops = read_table(spark, args.data_dir, "shops")
    publishing.publish_shop_dashboards(
        read_ledger(spark, args.data_dir), shops, args.destination, args.shop
    )


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Store the cleaned main ledger."""
    store_clean_ledger(read_ledger(spark, args.data_dir), args.root, args.strict)


def _load_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV deliveries into the stored ledger."""
    DeliveredLedger(spark, args.root).load(
        read_table(spark, args.data_dir, "ledger_files")
    )


def _merge_corrections(spark: SparkSession, args: Namespace) -> None:
    """Merge the back office's corrections into the stored ledger."""
    ledger = CorrectedLedger(Store(spark, args.root))
    ledger.start_from(read_ledger(spark, args.data_dir))
    ledger.merge(read_table(spark, args.data_dir, "line_corrections"))


def _refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """Add newly received lines to the product-by-day summary."""
    DailySummary(spark, args.root).refresh(
        read_ledger(spark, args.data_dir), args.until
    )


def _close_months(spark: SparkSession, args: Namespace) -> None:
    """Write the corrected, deduplicated ledger and reconcile its net sales with the reports."""
    corrections = read_table(spark, args.data_dir, "line_corrections")
    MonthEndClose(spark, args.root).close(
        read_ledger(spark, args.data_dir), corrections
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job = _STREAMS[args.job](spark, args.root)
    if isinstance(job, CsvIngest | DeliveryLoader):
        stream = stream_text_lines(spark, args.inbox, args.files_per_batch)
    elif isinstance(job, CorrectedProductTotals):
        stream = stream_table(
            spark, args.inbox, "line_corrections", args.files_per_batch
        )
        if args.start_from:
            job.start_from(read_ledger(spark, args.start_from))
    else:
        stream = stream_table(spark, args.inbox, "invoice_lines", args.files_per_batch)

    if isinstance(job, CsvIngest):
        job.quarantine_hidden_files(args.inbox)
    job.run(stream, args.every)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    result = QUERIES[args.query](spark, args.data_dir)
    if args.output:
        export_table(result, args.output, args.format)
    else:
        result.show(truncate=60)


def _list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders that an incremental or streaming job no longer uses."""
    for folder in Store(spark, args.root).obsolete_folders():
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tillbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command(
        "dashboard",
        _dashboard,
        "inbox",
        "destination",
        "name",
        "--format",
        "--guess-dates",
        "--strict",
    )
    add_command("publish", _publish, "data_dir", "destination", "name", "--format")
    add_command("widgets", _widgets, "data_dir", "destination", "name")
    add_command(
        "shop-dashboards", _shop_dashboards, "data_dir", "destination", "--shop"
    )
    add_command("clean", _clean, "data_dir", "root", "--strict")
    add_command("load-deliveries", _load_deliveries, "data_dir", "root")
    add_command("merge-corrections", _merge_corrections, "data_dir", "root")
    add_command("refresh-summary", _refresh_summary, "data_dir", "root", "--until")
    add_command("close-months", _close_months, "data_dir", "root")
    add_command(
        "stream",
        _stream,
        "job",
        "inbox",
        "root",
        "--every",
        "--files-per-batch",
        "--start-from",
    )
    add_command("query", _query, "query", "data_dir", "--output", "--format")
    add_command("obsolete", _list_obsolete, "root")
    subparsers.add_parser("queries", help="List the named queries.")
    return parser
