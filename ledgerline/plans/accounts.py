"""Queries on accounts and their activity."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.reports import build_account_features
from ledgerline.models.segments import segment_accounts
from ledgerline.operators import accounts
from ledgerline.scratch import create_scratch_dir
from ledgerline.sources.datasets import load, table_path

FEATURES_AS_OF = datetime(2025, 3, 31, tzinfo=UTC)


def account_features(
    spark: SparkSession, data_dir: str, as_of: datetime = FEATURES_AS_OF
) -> DataFrame:
    """Write and return the account feature table for BI and fraud models."""
    return build_account_features(
        spark,
        table=table_path(data_dir, "bank_transactions"),
        analytics=create_scratch_dir(spark, "analytics"),
        as_of=as_of,
    )


def account_running_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's running net flow and its running minimum after every transaction."""
    return accounts.running_net_flow(load(spark, data_dir, "bank_transactions"))


def monthly_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly statements per account and currency, with the net flow carried forward."""
    return accounts.monthly_statements(load(spark, data_dir, "bank_transactions"))


def top_accounts_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by amount transacted per month and currency."""
    return accounts.top_by_volume(load(spark, data_dir, "bank_transactions"))


def rolling_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new accounts and daily, weekly and monthly active accounts for each day."""
    return accounts.rolling_activity(load(spark, data_dir, "bank_transactions"))


def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts in each weekly cohort that are still active in later weeks."""
    return accounts.cohort_retention(load(spark, data_dir, "bank_transactions"))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equal payments at regular intervals, such as standing orders and subscriptions."""
    return accounts.find_recurring_series(load(spark, data_dir, "bank_transactions"))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's activity, transaction type mix and assigned segment (one of four)."""
    return segment_accounts(load(spark, data_dir, "bank_transactions"))
