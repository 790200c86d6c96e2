"""Queries that write, compact and reconcile the JSON archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerline.jobs import archive
from ledgerline.operators import reconcile
from ledgerline.operators.messages import archived_transactions
from ledgerline.plans.ingestion import copy_transaction_table
from ledgerline.plans.topic import RETENTION_AS_OF
from ledgerline.scratch import create_scratch_dir
from ledgerline.sources import lake
from ledgerline.sources.archive import Archive
from ledgerline.sources.archive_fetch import fetch_batches
from ledgerline.sources.datasets import load, table_path, topic_location
from ledgerline.streaming.flow import stream_consumer
from ledgerline.streaming.transactions import get_deliveries_table, stream_deliveries


def stream_archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming consumer and return the archived lines with their date and file."""
    raw_dir = create_scratch_dir(spark, "raw")
    stream_consumer(
        spark, **topic_location(data_dir), raw=raw_dir, once=True
    ).awaitTermination()
    return Archive(spark, raw_dir).lines()


def archive_topic_with_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's backlog and return the batch manifest."""
    raw_dir = create_scratch_dir(spark, "raw")
    archive.archive_topic(spark, **topic_location(data_dir), raw=raw_dir)
    return Archive(spark, raw_dir).manifest().read().drop("links", "batch")


def fetch_archive_batches_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's backlog, then fetch each batch's lines by its timestamped name."""
    raw_dir = create_scratch_dir(spark, "raw")
    archive.archive_topic(spark, **topic_location(data_dir), raw=raw_dir)
    raw_archive = Archive(spark, raw_dir)
    return fetch_batches(raw_archive, raw_archive.manifest().read()).lines


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a typed table partitioned by day and return it."""
    analytics_dir = create_scratch_dir(spark, "analytics")
    archive.compact(
        spark, raw=table_path(data_dir, "archive_lines"), analytics=analytics_dir
    )
    return lake.compacted_archive(spark, analytics_dir).read()


def restore_table_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing rows from the archive into a copy of the table and return all its rows."""
    table = copy_transaction_table(
        spark, data_dir, create_scratch_dir(spark, "restore")
    )
    archive.restore_table(
        spark, raw=table_path(data_dir, "archive_lines"), table=table.path
    )
    return (
        table.read()
        .drop("request_id")
        .withColumn("origin", expr("nvl(origin, 'table')"))
    )


def reconcile_table_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each transaction appears once in both table and archive, with equal values."""
    return reconcile.compare_with_archive(
        load(spark, data_dir, "bank_transactions"),
        load(spark, data_dir, "archive_lines"),
    )


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare end-of-day counts and sums across the table, topic and archive."""
    table_names = ("bank_transactions", "topic_records", "archive_lines")
    return reconcile.control_totals(
        *[load(spark, data_dir, name) for name in table_names]
    )


def unarchived_topic_records(
    spark: SparkSession, data_dir: str, as_of: datetime = RETENTION_AS_OF
) -> DataFrame:
    """Return published transactions missing from the archive and whether they are recoverable."""
    return reconcile.unarchived(
        load(spark, data_dir, "topic_records"),
        load(spark, data_dir, "archive_lines"),
        as_of,
    )


def archive_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from transaction creation to archival, per day."""
    lines = load(spark, data_dir, "archive_lines")
    return reconcile.delivery_lag(archived_transactions(lines, "created_at"))


def hourly_archive_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published but unarchived transactions at the end of each hour to reveal outages."""
    return reconcile.hourly_backlog(
        load(spark, data_dir, "topic_records"), load(spark, data_dir, "archive_lines")
    )


def repeated_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive files that only duplicate transactions in earlier files, with their sizes."""
    return reconcile.repeated_files(load(spark, data_dir, "archive_lines"))


def stream_topic_archive_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match topic and archive streams and report whether each id was archived within a minute."""
    output_dir = create_scratch_dir(spark, "deliveries")
    raw_dir = table_path(data_dir, "archive_lines")
    stream_deliveries(
        spark, **topic_location(data_dir), raw=raw_dir, output=output_dir, once=True
    ).awaitTermination()
    return get_deliveries_table(spark, output_dir).read()
