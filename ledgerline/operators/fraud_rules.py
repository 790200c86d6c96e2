"""Rule-based fraud detection on the transaction table."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lit, struct, when

from ledgerline.functions.money import DEFAULT_CURRENCY, to_total_amount, is_type
from ledgerline.functions.utc import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    period_start,
    plus_seconds,
)
from ledgerline.operators.accounts import ACCOUNT_CURRENCY_KEYS
from ledgerline.operators.hot_keys import HotKeys
from ledgerline.operators.keyed import first_per_key
from ledgerline.operators.ordered import (
    long_row_number,
    lag_value,
    running_max,
    scan_groups,
    scan_slices,
    group_aggregate,
)
from ledgerline.operators.requests import fill_default_currency
from ledgerline.operators.time_windows import (
    Earliest,
    Latest,
    Sum,
    after,
    before,
    with_time_windows,
)
from ledgerline.scratch import materialize


def velocity_features(transactions: DataFrame) -> DataFrame:
    """Compute account activity over the hour and the 24 hours strictly before each transaction."""
    one = lit(1)
    windowed = with_time_windows(
        fill_default_currency(transactions),
        count_1h=Sum(one, before(HOUR)),
        count_24h=Sum(one, before(DAY)),
        previous_at=Latest(col("created_at"), before()),
        amount_24h=Sum(F.abs("amount"), before(DAY), per=("currency",)),
        earlier_in_currency=Sum(one, before(), per=("currency",)),
    )
    return windowed.select(
        "id",
        "count_1h",
        "count_24h",
        to_total_amount("amount_24h").alias("amount_24h"),
        "previous_at",
        (col("earlier_in_currency") == 0).alias("new_currency"),
    )


def _with_median(df: DataFrame, hot_keys: HotKeys, output_column: str) -> DataFrame:
    """Add `group_size` and the exact lower median of the first column in `hot_keys.order`."""
    median_value = when(expr("place = (group_size + 1) div 2"), col(hot_keys.order[0]))
    rank_aggs = {
        "place": long_row_number(),
        "group_size": group_aggregate(F.sum, lit(1)),
    }
    return scan_slices(
        df, hot_keys, rank_aggs, {output_column: group_aggregate(F.max, median_value)}
    ).drop("place")


def outlying_amounts(
    transactions: DataFrame, min_transactions: int = 10, deviations: int = 10
) -> DataFrame:
    """Find high outlier amounts per account and currency using median absolute deviation (MAD)."""
    amounts = fill_default_currency(transactions).select(
        "id", *ACCOUNT_CURRENCY_KEYS, "amount"
    )
    hot_keys = HotKeys.find(amounts, ACCOUNT_CURRENCY_KEYS, ["amount", "id"])
    residual = col("amount") - col("median_amount")
    centred = (
        _with_median(amounts, hot_keys, "median_amount")
        .filter(col("group_size") >= min_transactions)
        .withColumn("distance", F.abs(residual))
        .drop("group_size")
    )
    if hot_keys:
        # Hot keys need new slice boundaries for the second median, which would recompute the first.
        centred = materialize(centred)
    mad = col("median_deviation")
    return (
        _with_median(
            centred, hot_keys.reordered(centred, ["distance", "id"]), "median_deviation"
        )
        .filter((mad > 0) & (residual > mad * deviations))
        .withColumn("deviations", residual.cast("double") / mad)
        .drop("distance", "group_size")
    )


def double_submissions(transactions: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find transactions that duplicate an earlier one within `within_seconds`.

    `original_id` identifies the first transaction in each chain of duplicates.
    """
    is_duplicate = col("created_at") <= plus_seconds("previous_at", within_seconds)
    chain_start = when(~is_duplicate.eqNullSafe(True), struct("created_at", "id"))
    scanned = scan_groups(
        fill_default_currency(transactions),
        [*ACCOUNT_CURRENCY_KEYS, "transaction_type", "amount", "description"],
        ["created_at", "id"],
        {"previous_id": lag_value("id"), "previous_at": lag_value("created_at")},
        {"original": running_max(chain_start)},
    )
    original_id = col("original.id").alias("original_id")
    return scanned.filter(is_duplicate).select(
        "id", "previous_id", original_id, "account_id", "amount"
    )


def passed_through(
    transactions: DataFrame, share: Decimal = Decimal("0.8"), within_seconds: int = HOUR
) -> DataFrame:
    """Find deposits with at least `share` of their amount withdrawn within `within_seconds`."""
    is_withdrawal = is_type("withdraw")
    flows = transactions.filter(
        (col("amount") > 0) & (is_type("deposit") | is_withdrawal)
    )
    lookahead = after(within_seconds)
    currency_key = ("currency",)
    windowed = with_time_windows(
        fill_default_currency(flows),
        withdraw_count=Sum(when(is_withdrawal, 1), lookahead, currency_key),
        withdrawn=Sum(when(is_withdrawal, col("amount")), lookahead, currency_key),
        last_withdraw_at=Latest(
            when(is_withdrawal, col("created_at")), lookahead, currency_key
        ),
    )
    is_pass_through = is_type("deposit") & (col("withdrawn") >= col("amount") * share)
    return windowed.filter(is_pass_through).select(
        col("id").alias("deposit_id"),
        *ACCOUNT_CURRENCY_KEYS,
        col("amount").alias("deposit_amount"),
        "withdraw_count",
        to_total_amount("withdrawn").alias("withdrawn_amount"),
        "last_withdraw_at",
    )


def split_deposits(
    transactions: DataFrame,
    threshold: int = 10_000,
    min_deposits: int = 3,
    currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Detect structuring: deposits below a reporting threshold whose 24-hour total reaches it."""
    amount = col("amount")
    small_deposits = fill_default_currency(transactions).filter(
        is_type("deposit")
        & (col("currency") == currency)
        & (amount > 0)
        & (amount < threshold)
    )
    lookback = before(DAY, own_instant=True)
    windowed = with_time_windows(
        small_deposits,
        deposit_count=Sum(lit(1), lookback),
        deposited=Sum(amount, lookback),
        first_at=Earliest(col("created_at"), lookback),
    )
    alerts = windowed.filter(
        (col("deposit_count") >= min_deposits) & (col("deposited") >= threshold)
    )
    total_amount = to_total_amount("deposited").alias("total_amount")
    return alerts.select(
        "id", "account_id", "created_at", "deposit_count", total_amount, "first_at"
    )


def reactivations(transactions: DataFrame, min_silent_days: int = 30) -> DataFrame:
    """Find transactions that reactivate a dormant account, with the count for the next 24 hours."""
    windowed = with_time_windows(
        transactions,
        previous_at=Latest(col("created_at"), before()),
        count_next_24h=Sum(lit(1), after(DAY, own_instant=True)),
    )
    gap_micros_sql = "unix_micros(created_at) - unix_micros(previous_at)"
    reactivated = windowed.select(
        "id",
        "account_id",
        "created_at",
        "previous_at",
        expr(f"int(({gap_micros_sql}) div {DAY * MICROS_PER_SECOND})").alias(
            "silent_days"
        ),
        "count_next_24h",
    ).filter(col("silent_days") >= min_silent_days)
    return first_per_key(reactivated, ["account_id", "created_at"], ["id"])


def detect_bursts(
    transactions: DataFrame, gap_seconds: int, min_transactions: int
) -> DataFrame:
    """Find per-account sessions of at least `min_transactions`, with gaps of at most `gap_seconds`.

    Transactions in the same `gap_seconds` time bin always share a session, so they are aggregated
    first. The window then has one row per bin, so its size is bounded by time range, not volume.
    """
    time_bins = transactions.groupBy(
        "account_id", period_start("created_at", gap_seconds)
    ).agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        count("*").alias("txn_count"),
        count_if(is_type("withdraw")).alias("withdraw_count"),
    )
    account_window = Window.partitionBy("account_id").orderBy("started_at")
    is_new_session = col("started_at") > plus_seconds(
        lag("ended_at").over(account_window), gap_seconds
    )
    return (
        time_bins.withColumn("run_no", count_if(is_new_session).over(account_window))
        .groupBy("account_id", "run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("withdraw_count").alias("withdraw_count"),
        )
        .filter(col("txn_count") >= min_transactions)
        .drop("run_no")
    )
