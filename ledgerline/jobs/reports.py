"""Jobs that publish reports to the analytics location for downstream teams."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerline.operators.access import label_requests, parse_log_lines
from ledgerline.operators.accounts import features_as_of
from ledgerline.operators.pseudonyms import with_account_token
from ledgerline.operators.sketches import build_daily_account_sketches
from ledgerline.schemas import ACCESS_GRANT, ACCESS_LOG_LINE, TRANSACTION
from ledgerline.scratch import staged
from ledgerline.sources import lake
from ledgerline.sources.inputs import read_access_logs, read_parquet
from ledgerline.sources.tables import Table


def save_report(df: DataFrame, analytics: str, name: str) -> DataFrame:
    """Overwrite the report at `<analytics>/<name>` and return the saved table."""
    table = Table(df.sparkSession, f"{analytics}/{name}", dict(df.dtypes))
    table.replace(df)
    return table.read()


def build_account_features(
    spark: SparkSession, *, table: str, analytics: str, as_of: datetime
) -> DataFrame:
    """Write the point-in-time account feature table used by BI and fraud models."""
    features_df = features_as_of(read_parquet(spark, table, TRANSACTION), as_of)
    return save_report(features_df, analytics, "account_features")


def build_account_sketches(
    spark: SparkSession, *, table: str, analytics: str
) -> DataFrame:
    """Write a compact, mergeable sketch of each day's active accounts."""
    sketches_df = build_daily_account_sketches(read_parquet(spark, table, TRANSACTION))
    return save_report(sketches_df, analytics, "daily_account_sketches")


def export_pseudonymous(
    spark: SparkSession, *, table: str, raw: str, analytics: str, secret: bytes
) -> DataFrame:
    """Export transactions to analytics with account IDs tokenized and descriptions removed.

    The token-to-account mapping is stored only in the private `raw` location. On the command
    line, pass the path of a file containing the secret.
    """
    transactions_df = read_parquet(spark, table, TRANSACTION)
    tokens_df = with_account_token(
        transactions_df.select("account_id").distinct(), secret
    )
    save_report(tokens_df, raw, "account_tokens")
    other_cols = transactions_df.drop("id", "account_id", "description").columns
    export_df = with_account_token(transactions_df, secret).select(
        "id", "account_token", *other_cols
    )
    return save_report(export_df, analytics, "pseudonymous_transactions")


def audit_access(
    spark: SparkSession, *, logs: str, grants: str, analytics: str
) -> DataFrame:
    """Write an audit report labelling each bucket request with the policy type that allows it."""
    parsed_df = parse_log_lines(read_access_logs(spark, logs))
    with staged(
        parsed_df.withColumn("line", expr("if(reason is null, null, line)"))
    ) as logs_df:
        quarantine = lake.quarantine(
            spark, analytics, "access_log_lines", ACCESS_LOG_LINE
        )
        quarantine.append_missing(
            logs_df.filter("reason is not null"), ["log_object", "line_no"]
        )
        labelled_df = label_requests(logs_df, read_parquet(spark, grants, ACCESS_GRANT))
        return save_report(labelled_df, analytics, "access_audit")
