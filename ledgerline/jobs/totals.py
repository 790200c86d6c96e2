"""Full and incremental ETL jobs for daily transaction totals."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerline import files
from ledgerline.jobs.archive import archive_topic, quarantine_lines
from ledgerline.jobs.ingest import ingest_requests
from ledgerline.operators.keyed import (
    collect_distinct_days,
    first_per_key,
    filter_by_days,
)
from ledgerline.operators.messages import ARCHIVE_ORDER, triage_messages
from ledgerline.operators.requests import fill_default_currency
from ledgerline.operators.totals import (
    SERIES_KEY,
    TOTALS_FIELDS,
    compute_daily_totals,
    with_day,
)
from ledgerline.schemas import (
    ARCHIVE_LINE,
    DAILY_TOTALS,
    TRANSACTION,
    Schema,
    select_fields,
)
from ledgerline.scratch import staged
from ledgerline.sources import lake
from ledgerline.sources.archive import Archive
from ledgerline.sources.batch_table import BatchTable
from ledgerline.sources.inputs import read_archive
from ledgerline.sources.topic import DEFAULT_TOPIC

_METRIC_COLUMNS = ("txn_count", "total_amount", "account_count")
_ACCOUNT_TOTALS_SCHEMA = {
    **select_fields(DAILY_TOTALS, "dt", *SERIES_KEY, "txn_count", "total_amount"),
    **select_fields(TRANSACTION, "account_id"),
}


def _triage_for_totals(lines_df: DataFrame) -> DataFrame:
    return triage_messages(lines_df, "line", ["id", *TOTALS_FIELDS])


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    return first_per_key(messages, ["id"], ARCHIVE_ORDER)


def totals_from_archive(spark: SparkSession, *, raw: str, analytics: str) -> None:
    """Recompute daily totals from the full archive, overwriting the days it covers."""
    with staged(_triage_for_totals(read_archive(spark, raw))) as triaged_df:
        transactions_df = _deduplicate_messages(quarantine_lines(triaged_df, analytics))
        lake.daily_totals_table(spark, analytics).replace(
            compute_daily_totals(transactions_df)
        )


@dataclass(frozen=True)
class IncrementalTotals:
    """Maintain daily totals incrementally from batches of archive lines.

    Transactions are deduplicated against a table holding the first occurrence of each ID. Its
    inserts and deletes propagate to per-account totals and then to daily totals, which reduces the
    distinct account count to a sum. No step rereads transactions that are already aggregated.
    """

    spark: SparkSession
    analytics: str

    def transactions(self) -> BatchTable:
        schema = {
            "dt": "date",
            **select_fields(TRANSACTION, "id", *TOTALS_FIELDS),
            **select_fields(ARCHIVE_LINE, *ARCHIVE_ORDER),
        }
        return BatchTable(
            self.spark, f"{self.analytics}/archived_transactions", schema, ["id"]
        )

    def absorb(self, lines_df: DataFrame, batch_id: int) -> None:
        with staged(_triage_for_totals(lines_df)) as triaged_df:
            messages = with_day(quarantine_lines(triaged_df, self.analytics))
            self.transactions().merge(batch_id, messages, _deduplicate_messages)
        self._pass_on(batch_id)

    def absorb_next(self, lines_df: DataFrame) -> None:
        """Call `absorb` for scheduled runs, which have no stream to assign IDs or replay batches."""
        last_batch_id = self.transactions().batches.batch_count() - 1
        if last_batch_id >= 0 and not files.exists(
            self.spark, self._done_marker(last_batch_id)
        ):
            self._pass_on(last_batch_id)
        self.absorb(lines_df, last_batch_id + 1)

    def _pass_on(self, batch_id: int) -> None:
        changes_df = fill_default_currency(self.transactions().changes_of(batch_id))
        txn_changes_df = changes_df.withColumns(
            {"txn_count": lit(1), "total_amount": col("amount")}
        )
        account_totals = self._add_up(
            "account_totals", _ACCOUNT_TOTALS_SCHEMA, txn_changes_df, batch_id
        )
        account_changes_df = account_totals.changes_of(batch_id).withColumn(
            "account_count", lit(1)
        )
        running_totals = self._add_up(
            "running_totals", DAILY_TOTALS, account_changes_df, batch_id
        )
        if affected_days := collect_distinct_days(running_totals.changes_of(batch_id)):
            current_df = running_totals.read(
                lambda df: filter_by_days(df, affected_days)
            )
            output_table = lake.daily_totals_table(self.spark, self.analytics)
            output_table.replace(current_df)
            output_table.clear_days(affected_days - collect_distinct_days(current_df))
        files.touch(self.spark, self._done_marker(batch_id))

    def _add_up(
        self, table_name: str, schema: Schema, changes_df: DataFrame, batch_id: int
    ) -> BatchTable:
        """Merge signed changes into an aggregate table, dropping keys whose metrics are all zero."""
        key_columns = [column for column in schema if column not in _METRIC_COLUMNS]
        signed_metrics = {
            column: col(column) * col("sign")
            for column in schema
            if column in _METRIC_COLUMNS
        }

        def sum_metrics(df: DataFrame) -> DataFrame:
            sums_df = df.groupBy(*key_columns).agg(
                *(F.sum(column).alias(column) for column in signed_metrics)
            )
            return sums_df.filter(
                " or ".join(f"{column} != 0" for column in signed_metrics)
            )

        table = BatchTable(
            self.spark, f"{self.analytics}/{table_name}", schema, key_columns
        )
        table.merge(batch_id, changes_df.withColumns(signed_metrics), sum_metrics)
        return table

    def _done_marker(self, batch_id: int) -> str:
        return f"{self.transactions().batches.batch(batch_id).path}/_TOTALLED"


def refresh_totals(
    spark: SparkSession,
    *,
    raw: str,
    analytics: str,
    since: datetime | None = None,
    until: datetime | None = None,
) -> None:
    """Update daily totals from archive files written in the interval [`since`, `until`).

    Intervals may overlap or repeat because reprocessing a transaction is idempotent.
    """
    lines_df = (
        Archive(spark, raw).written_since(since) if since else read_archive(spark, raw)
    )
    if until:
        lines_df = lines_df.filter(col("written_at") < until)
    IncrementalTotals(spark, analytics).absorb_next(lines_df)


def requests_to_totals(
    spark: SparkSession,
    *,
    requests: str,
    table: str,
    broker: str,
    raw: str,
    analytics: str,
    topic: str = DEFAULT_TOPIC,
) -> None:
    """Run the full pipeline: requests to table and topic, topic to archive, archive to totals.

    Every stage is idempotent, so an interrupted run can be safely restarted.
    """
    ingest_requests(
        spark, requests=requests, table=table, broker=broker, raw=raw, topic=topic
    )
    archive_topic(spark, broker=broker, raw=raw, topic=topic)
    if Archive(spark, raw).exists():
        totals_from_archive(spark, raw=raw, analytics=analytics)
