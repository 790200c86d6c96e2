"""Command-line interface. Flags and help text come from each job's signature and docstring."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.jobs import (
    archive,
    database,
    fraud,
    ingest,
    operational,
    reports,
    totals,
)
from ledgerline.plans.catalog import QUERIES
from ledgerline.session import build_session
from ledgerline.streaming import alerts, flow, summaries, transactions

JOBS = (
    ingest.ingest_requests,
    ingest.replay_table,
    ingest.republish_missing,
    ingest.export_raw,
    archive.archive_topic,
    archive.fetch_archived,
    archive.compact,
    archive.restore_table,
    totals.totals_from_archive,
    totals.refresh_totals,
    totals.requests_to_totals,
    operational.init_tables,
    operational.load_sales,
    operational.load_payment_events,
    operational.count_orders,
    operational.refresh_order_counts,
    database.load_database,
    database.ingest_into_database,
    database.totals_in_database,
    database.sync_totals_with_archive,
    database.sync_totals_with_table,
    database.seed_database_orders,
    database.load_database_orders,
    database.count_database_orders,
    reports.export_pseudonymous,
    reports.build_account_features,
    reports.build_account_sketches,
    reports.audit_access,
    fraud.backtest_rules,
    fraud.train_and_score,
    fraud.train_message_scorer,
    flow.stream_producer,
    flow.stream_consumer,
    flow.stream_totals,
    transactions.stream_transactions,
    transactions.stream_scores,
    transactions.stream_deliveries,
    summaries.stream_hours,
    summaries.stream_profiles,
    alerts.stream_bursts,
    alerts.stream_denials,
)


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def secret_file(path: str) -> bytes:
    """Read a secret from a file, since command-line arguments are visible to other users."""
    return Path(path).read_bytes()


_CONVERTERS = {datetime: instant, date: date.fromisoformat, bytes: secret_file}


def _add_subcommand(
    subparsers, name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    subparser.set_defaults(function=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        if arg_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            subparser.add_argument(
                flag, type=_CONVERTERS.get(arg_type, arg_type), required=True
            )
        else:
            subparser.add_argument(
                flag,
                type=_CONVERTERS.get(arg_type, arg_type),
                default=parameter.default,
                help="default: %(default)s",
            )
    return subparser


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerline", description="Run a job or a query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        _add_subcommand(subparsers, job.__name__.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(
        required=True, dest="query", metavar="name"
    )
    for name, function in QUERIES.items():
        _add_subcommand(query_subparsers, name, function).add_argument(
            "--save-to",
            help="a new folder for the result as Parquet; by default it is shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    function = args.pop("function")
    query = args.pop("query", None)
    save_to = args.pop("save_to", None)
    result = function(SparkSession.getActiveSession() or build_session(), **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif save_to:
        result.write.parquet(save_to)
    elif query:
        result.show()
