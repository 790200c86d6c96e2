"""Per-account reports.

Standard windows partitioned by account run on rows pre-aggregated by day, week or month, so
partition size is bounded by the date range even for the busiest account.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    try_divide,
    when,
)

from ledgerline.functions.money import (
    TRANSACTION_TYPES,
    to_total_amount,
    is_type,
    net_flow,
    total,
    totals_by_type,
)
from ledgerline.functions.utc import utc_day, utc_month, utc_week
from ledgerline.operators.ordered import (
    long_row_number,
    running_min,
    running_sum,
    scan_groups,
)
from ledgerline.operators.requests import fill_default_currency
from ledgerline.operators.totals import transaction_date_range, with_day

ACCOUNT_CURRENCY_KEYS = ("account_id", "currency")
ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def features_as_of(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute counts and sums by type per account and currency, up to and including `as_of`."""
    return (
        fill_default_currency(transactions.filter(col("created_at") <= as_of))
        .groupBy(*ACCOUNT_CURRENCY_KEYS)
        .agg(
            count("*").alias("txn_count"),
            *[
                count_if(is_type(txn_type)).alias(f"{txn_type}_count")
                for txn_type in TRANSACTION_TYPES
            ],
            *totals_by_type(),
            F.max("amount").alias("max_amount"),
            count_distinct(utc_day("created_at")).alias("active_days"),
            F.max("created_at").alias("last_activity"),
        )
    )


def running_net_flow(transactions: DataFrame) -> DataFrame:
    """Compute the row number, running net flow and its running minimum per account and currency."""
    columns = ("id", *ACCOUNT_CURRENCY_KEYS, "created_at", "transaction_type", "amount")
    scanned = scan_groups(
        fill_default_currency(transactions).select(*columns),
        ACCOUNT_CURRENCY_KEYS,
        ["created_at", "id"],
        {
            "entry_no": long_row_number(),
            "running_net": running_sum(coalesce(net_flow(), lit(0))),
        },
        {"lowest_net": running_min("running_net")},
    )
    net_columns = [
        to_total_amount(name).alias(name) for name in ("running_net", "lowest_net")
    ]
    return scanned.select("id", *ACCOUNT_CURRENCY_KEYS, "entry_no", *net_columns)


def monthly_statements(transactions: DataFrame) -> DataFrame:
    """Build monthly statements per account and currency.

    Covers every month from the pair's first activity through the last month in the table.
    """
    account_window = Window.partitionBy(*ACCOUNT_CURRENCY_KEYS).orderBy("active_month")
    active_months = (
        fill_default_currency(transactions)
        .groupBy(*ACCOUNT_CURRENCY_KEYS, utc_month("created_at").alias("active_month"))
        .agg(
            count("*").alias("txn_count"),
            *totals_by_type(),
            total(net_flow()).alias("net"),
        )
        .withColumns(
            {
                "closing_net": to_total_amount(F.sum("net").over(account_window)),
                "quiet_until": add_months(
                    lead("active_month").over(account_window), -1
                ),
            }
        )
        .withColumn(
            "last_month", transactions.select(utc_month(F.max("created_at"))).scalar()
        )
    )
    # Forward-fill each active month's closing balance into the inactive months that follow it.
    months = expr(
        "sequence(active_month, coalesce(quiet_until, last_month), interval 1 month)"
    )
    is_active = col("month_start") == col("active_month")
    amount_columns = [f"{txn_type}_amount" for txn_type in TRANSACTION_TYPES]
    return active_months.withColumn("month_start", explode(months)).select(
        *ACCOUNT_CURRENCY_KEYS,
        "month_start",
        when(is_active, col("txn_count")).otherwise(0).alias("txn_count"),
        *[
            to_total_amount(when(is_active, col(name))).alias(name)
            for name in amount_columns
        ],
        to_total_amount(
            col("closing_net") - to_total_amount(when(is_active, col("net")))
        ).alias("opening_net"),
        "closing_net",
    )


def top_by_volume(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top accounts by amount moved per month and currency, with their volume share."""
    market_keys = ["month_start", "currency"]
    monthly = fill_default_currency(transactions).withColumn(
        "month_start", utc_month("created_at")
    )
    volume = total(F.abs("amount"))
    # Spark applies a small rank limit before the shuffle, so each task sends only its local top N.
    rank_window = Window.partitionBy(*market_keys).orderBy(desc("volume"), "account_id")
    top_accounts = (
        monthly.groupBy(*market_keys, "account_id")
        .agg(count("*").alias("txn_count"), volume.alias("volume"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    market_totals = monthly.groupBy(*market_keys).agg(
        volume.cast("double").alias("market_volume")
    )
    share = try_divide("volume", "market_volume").alias("volume_share")
    return top_accounts.join(market_totals, market_keys).select(
        *market_keys, "place", "account_id", "txn_count", "volume", share
    )


def rolling_activity(transactions: DataFrame) -> DataFrame:
    """Compute exact daily counts of new accounts and accounts active in the last 1, 7 and 30 days.

    Each active day starts an interval that ends before the account's next active day, so an
    account is counted at most once per date and no windowed distinct count is needed.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    account_window = Window.partitionBy("account_id").orderBy("day")
    intervals = (
        transactions.select("account_id", utc_day("created_at").alias("day"))
        .distinct()
        .select(
            "day",
            lag("day").over(account_window).isNull().alias("is_first"),
            least(
                datediff(lead("day").over(account_window), "day"), lit(max_window_days)
            ).alias("length"),
        )
        .groupBy("day", "is_first", "length")
        .count()
    )
    conditions = {
        "new_accounts": "is_first and age = 0",
        **{f"active_{days}d": f"age < {days}" for days in ACTIVITY_WINDOW_DAYS},
    }
    counts = (
        intervals.withColumn("age", explode(expr("sequence(0, length - 1)")))
        .groupBy(date_add("day", "age").alias("dt"))
        .agg(
            *[
                expr(f"sum(if({condition}, count, 0))").alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    date_range = transactions.sparkSession.range(1).select(
        transaction_date_range(transactions).alias("days")
    )
    return (
        date_range.select(explode("days").alias("dt"))
        .join(counts, "dt", "left")
        .fillna(0)
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of accounts grouped by their first active week."""
    active_weeks = transactions.select(
        "account_id", utc_week("created_at").alias("week")
    ).distinct()
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    # Every account is active in its first week, so a cohort's largest count is its size.
    cohort_size = F.max("active_accounts").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("account_id"))
        )
        .groupBy("cohort_week", week_no)
        .agg(count("*").alias("active_accounts"))
        .select(
            "cohort_week",
            "week_no",
            cohort_size.alias("cohort_size"),
            "active_accounts",
        )
        .withColumn("retention", expr("active_accounts / cohort_size"))
    )


def find_recurring_series(
    transactions: DataFrame,
    min_days: int = 3,
    min_gap_days: int = 6,
    tolerance_days: int = 3,
) -> DataFrame:
    """Find recurring transactions: the same positive amount on an account at regular intervals."""
    series_keys = [*ACCOUNT_CURRENCY_KEYS, "transaction_type", "amount"]
    gaps = expr(
        "transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i]))"
    )
    return (
        with_day(fill_default_currency(transactions.filter("amount > 0")))
        .groupBy(*series_keys)
        # The date range bounds the set size, and dates are deduplicated before the shuffle.
        .agg(sort_array(collect_set("dt")).alias("days"))
        .filter(size("days") >= min_days)
        .withColumn("gaps", gaps)
        .select(
            *series_keys,
            size("days").cast("bigint").alias("day_count"),
            array_min("days").alias("first_day"),
            array_max("days").alias("last_day"),
            array_min("gaps").alias("min_gap_days"),
            array_max("gaps").alias("max_gap_days"),
        )
        .filter(col("min_gap_days") >= min_gap_days)
        .filter(col("max_gap_days") - col("min_gap_days") <= tolerance_days)
    )
