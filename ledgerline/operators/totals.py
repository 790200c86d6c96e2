"""Transaction totals by day and longer periods. Amounts are never summed across currencies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from ledgerline.functions.money import to_total_amount, total
from ledgerline.functions.utc import utc_day
from ledgerline.operators.requests import fill_default_currency
from ledgerline.schemas import TOTAL

SERIES_KEY = ("currency", "transaction_type")

# Transaction columns required to compute the daily totals.
TOTALS_FIELDS = ("account_id", "amount", "currency", "transaction_type", "created_at")


def with_day(transactions: DataFrame) -> DataFrame:
    """Add `dt`, the UTC day on which a transaction was created."""
    return transactions.withColumn("dt", utc_day("created_at"))


def transaction_date_range(transactions: DataFrame) -> Column:
    """Return an array of all dates from the first transaction to the last."""
    days = sequence(utc_day(F.min("created_at")), utc_day(F.max("created_at")))
    return transactions.select(days).scalar()


def compute_daily_totals(transactions: DataFrame) -> DataFrame:
    """Compute transaction count, total amount and distinct accounts per day, currency and type."""
    return (
        with_day(fill_default_currency(transactions))
        .groupBy("dt", *SERIES_KEY)
        .agg(
            count("*").alias("txn_count"),
            total().alias("total_amount"),
            count_distinct("account_id").alias("account_count"),
        )
    )


def compute_totals_rollup(transactions: DataFrame) -> DataFrame:
    """Roll up totals per currency and type by day, month and overall. A null type means all."""
    dated = with_day(fill_default_currency(transactions)).withColumn(
        "month", trunc("dt", "month")
    )
    grouping_sets = [
        ["currency", *period_columns, *type_columns]
        for period_columns in (["dt"], ["month"], [])
        for type_columns in (["transaction_type"], [])
    ]
    period_kind = when(isnotnull("dt"), "day").when(isnotnull("month"), "month")
    return (
        dated.groupingSets(grouping_sets, "currency", "dt", "month", "transaction_type")
        .agg(
            count("*").alias("txn_count"),
            total().alias("total_amount"),
            count_distinct("account_id").alias("account_count"),
        )
        .select(
            "currency",
            period_kind.otherwise("all").alias("period_kind"),
            coalesce("dt", "month").alias("period_start"),
            "transaction_type",
            "txn_count",
            "total_amount",
            "account_count",
        )
    )


def compute_totals_trend(transactions: DataFrame) -> DataFrame:
    """Compute gap-filled daily and 7-day totals and week-over-week change per currency and type."""
    daily_totals = (
        with_day(fill_default_currency(transactions))
        .groupBy("dt", *SERIES_KEY)
        .agg(count("*").alias("txn_count"), total().alias("total_amount"))
    )
    # The map stays small: at most one entry per calendar day, regardless of transaction volume.
    totals_by_day = map_from_entries(
        collect_list(struct("dt", struct("txn_count", "total_amount")))
    )
    day_entry = try_element_at("by_day", "dt")
    gap_filled = (
        daily_totals.groupBy(*SERIES_KEY)
        .agg(totals_by_day.alias("by_day"))
        .withColumn("days", transaction_date_range(transactions))
        .withColumn("dt", explode("days"))
        .select(
            "dt",
            *SERIES_KEY,
            coalesce(day_entry["txn_count"], lit(0)).alias("txn_count"),
            to_total_amount(day_entry["total_amount"]).alias("total_amount"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("dt")
    window_7d = series_window.rowsBetween(-6, 0)
    week_change = col("total_amount") - lag("total_amount", 7).over(series_window)
    return gap_filled.withColumns(
        {
            "count_7d": F.sum("txn_count").over(window_7d),
            "amount_7d": F.sum("total_amount").over(window_7d).cast(TOTAL),
            "week_change": week_change.cast(TOTAL),
        }
    )


def compute_restatements(archived: DataFrame) -> DataFrame:
    """Compute each day's totals as of the end of every day on which they changed."""
    increments = (
        with_day(fill_default_currency(archived))
        .groupBy("dt", "currency", utc_day("written_at").alias("known_on"))
        .agg(count("*").alias("added_count"), total().alias("added_amount"))
    )
    cumulative_window = Window.partitionBy("dt", "currency").orderBy("known_on")
    return increments.withColumns(
        {
            "txn_count": F.sum("added_count").over(cumulative_window),
            "total_amount": F.sum("added_amount").over(cumulative_window).cast(TOTAL),
        }
    )
