"""Queries on the transaction topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import topic_log
from ledgerline.operators.messages import decode_envelope
from ledgerline.operators.reconcile import conflicting_copies
from ledgerline.operators.sketches import find_heavy_hitters
from ledgerline.scratch import create_scratch_dir
from ledgerline.sources.datasets import load, topic_location
from ledgerline.streaming import summaries, transactions

RETENTION_AS_OF = datetime(2025, 4, 1, tzinfo=UTC)
TRIAL_SIZE_LIMIT = 1000


def decode_topic_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record into a transaction, or report why its message is invalid."""
    records = load(spark, data_dir, "topic_records").select(
        *topic_log.RECORD_KEY, "record_value"
    )
    return decode_envelope(records.distinct(), "record_value").drop("record_value")


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that the consumer never received."""
    return topic_log.find_offset_gaps(load(spark, data_dir, "topic_records"))


def apply_topic_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = RETENTION_AS_OF
) -> DataFrame:
    """Return the records retained under the configured size limit and a much smaller one."""
    limits = (topic_log.RETENTION_BYTES, TRIAL_SIZE_LIMIT)
    records = load(spark, data_dir, "topic_records")
    return topic_log.apply_retention(records, as_of, size_limits=limits)


def size_or_age_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer batches, flushing at 100 records or 30 seconds after a batch opens."""
    return topic_log.compute_consumer_batches(load(spark, data_dir, "topic_records"))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily partition skew and usage relative to the size limit."""
    return topic_log.compute_partition_load(load(spark, data_dir, "topic_records"))


def conflicting_message_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions resent with conflicting values, and the fields that differ."""
    return conflicting_copies(load(spark, data_dir, "topic_records"))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of deliveries and cause partition skew."""
    return find_heavy_hitters(load(spark, data_dir, "topic_records"))


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a deduplicated transactions table and return it."""
    output = create_scratch_dir(spark, "transactions")
    transactions.stream_transactions(
        spark, **topic_location(data_dir), output=output, once=True
    ).awaitTermination()
    return transactions.get_transactions_table(spark, output).read()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return totals per hour, currency and transaction type."""
    output = create_scratch_dir(spark, "hours")
    summaries.stream_hours(
        spark, **topic_location(data_dir), output=output, once=True
    ).awaitTermination()
    return summaries.HOURLY_TOTALS.table(spark, output).read()


def stream_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return one profile per account and currency."""
    output = create_scratch_dir(spark, "profiles")
    summaries.stream_profiles(
        spark, **topic_location(data_dir), output=output, once=True
    ).awaitTermination()
    return summaries.ACCOUNT_PROFILES.table(spark, output).read()
