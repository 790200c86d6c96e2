"""Bucket queries: object versions, storage tiers and access patterns."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.reports import audit_access
from ledgerline.operators import access, object_versions
from ledgerline.operators.attribution import attribute_versions
from ledgerline.scratch import create_scratch_dir
from ledgerline.sources.datasets import load, table_path
from ledgerline.streaming.alerts import get_denial_alerts_table, stream_denials

LISTED_AT = datetime(2025, 4, 1, tzinfo=UTC)
RESTORE_POINT = datetime(2025, 2, 15, 12, tzinfo=UTC)
FIRST_SNAPSHOT = date(2023, 11, 1)
LAST_SNAPSHOT = date(2025, 4, 1)


def object_versions_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = RESTORE_POINT
) -> DataFrame:
    """Return a point-in-time snapshot of the versioned bucket."""
    return object_versions.list_objects_as_of(
        load(spark, data_dir, "object_versions"), as_of
    )


def assign_storage_tiers(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTED_AT
) -> DataFrame:
    """Return each current object's storage tier and next transition date."""
    return object_versions.assign_tiers(load(spark, data_dir, "object_versions"), as_of)


def object_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's validity interval and the reason it ended."""
    return object_versions.build_version_history(
        load(spark, data_dir, "object_versions")
    )


def monthly_storage_by_tier(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_SNAPSHOT,
    last: date = LAST_SNAPSHOT,
) -> DataFrame:
    """Return object counts and bytes per folder and tier at the start of each month."""
    return object_versions.compute_monthly_storage(
        load(spark, data_dir, "object_versions"), first, last
    )


def noncurrent_version_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the storage used by noncurrent versions and deleted keys, which never expire."""
    return object_versions.compute_noncurrent_overhead(
        load(spark, data_dir, "object_versions")
    )


def point_in_time_restore_plan(
    spark: SparkSession,
    data_dir: str,
    target: datetime = RESTORE_POINT,
    now: datetime = LISTED_AT,
) -> DataFrame:
    """Return the changes needed to restore the bucket to its state at `target`."""
    return object_versions.build_restore_plan(
        load(spark, data_dir, "object_versions"), target, now
    )


def _load_parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.parse_log_lines(load(spark, data_dir, "access_log_lines"))


def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse access log lines into typed requests, flagging malformed lines."""
    return _load_parsed_logs(spark, data_dir).drop("line", "digest", "operation")


def audit_bucket_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit table of requests and the policy type that allows each."""
    return audit_access(
        spark,
        logs=table_path(data_dir, "access_log_lines"),
        grants=table_path(data_dir, "access_grants"),
        analytics=create_scratch_dir(spark, "analytics"),
    )


def grant_usage_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each grant's usage and whether any successful request depends solely on it."""
    return access.compute_grant_usage(
        _load_parsed_logs(spark, data_dir), load(spark, data_dir, "access_grants")
    )


def daily_bucket_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, denials, errors and bytes by day, bucket, principal and action."""
    return access.aggregate_daily_traffic(_load_parsed_logs(spark, data_dir))


def reads_by_storage_tier(
    spark: SparkSession, data_dir: str, bucket: str = "private"
) -> DataFrame:
    """Report who read objects after the lifecycle rule transitioned them to a colder tier."""
    reads = access.filter_successful_reads(_load_parsed_logs(spark, data_dir), bucket)
    return object_versions.count_reads_by_tier(
        reads, load(spark, data_dir, "object_versions")
    )


def attribute_object_changes(
    spark: SparkSession, data_dir: str, bucket: str = "private"
) -> DataFrame:
    """Attribute object writes and deletes to principals, and report changes with no request."""
    versions = load(spark, data_dir, "object_versions")
    return attribute_versions(versions, _load_parsed_logs(spark, data_dir), bucket)


def stream_access_denial_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the logs and return alerts for addresses denied five times in ten minutes."""
    output = create_scratch_dir(spark, "denials")
    logs_path = table_path(data_dir, "access_log_lines")
    stream_denials(spark, logs=logs_path, output=output, once=True).awaitTermination()
    return get_denial_alerts_table(spark, output).read()
