"""Unsupervised anomaly scoring of each transaction relative to its account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lit,
    log,
    stddev_pop,
    unix_seconds,
)

from ledgerline.functions.utc import DAY, HOUR, MINUTE, utc_hour_of_day
from ledgerline.models.fraud import size
from ledgerline.operators.hot_keys import skew_join
from ledgerline.operators.ordered import long_row_number, scan_groups
from ledgerline.operators.requests import fill_default_currency
from ledgerline.operators.time_windows import ALL_TIME, Sum, around, with_time_windows
from ledgerline.operators.totals import SERIES_KEY
from ledgerline.scratch import materialize

# Pseudo-count of transactions that shrinks an account's mean size towards the global mean.
PRIOR_TRANSACTIONS = 3
# Standard deviation floor, so a group of identical amounts cannot produce infinite z-scores.
MIN_SIZE_SPREAD = 0.25
# Velocity is measured within this many seconds before and after a transaction.
VELOCITY_RADII_SECONDS = (10 * MINUTE, 12 * HOUR)


def _hour_surprisal(transactions: DataFrame) -> Column:
    """Return the log ratio of the peak hour's count to the count for a transaction's hour of day."""
    hour = utc_hour_of_day("created_at")
    hourly_counts = dict(transactions.groupBy(hour).count().collect())
    peak_count = max(hourly_counts.values(), default=1)
    return log(lit([peak_count / hourly_counts.get(h, 1) for h in range(24)])[hour])


def _time_span_seconds(transactions: DataFrame) -> int:
    seconds = unix_seconds("created_at")
    return transactions.select(
        greatest(F.max(seconds) - F.min(seconds), lit(DAY))
    ).first()[0]


def compute_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Return `id` and `anomaly_score`, the summed surprisal of amount, hour and velocity."""
    prepared = fill_default_currency(transactions).drop("description", "status")
    size_stats = prepared.groupBy(*SERIES_KEY).agg(
        avg(size()).alias("mean_size"),
        greatest(stddev_pop(size()), lit(MIN_SIZE_SPREAD)).alias("size_spread"),
    )
    size_zscore = (size() - col("mean_size")) / col("size_spread")
    standardized = skew_join(prepared, materialize(size_stats), SERIES_KEY).select(
        "id",
        "account_id",
        "created_at",
        size_zscore.cast("decimal(12,6)").alias("size"),
    )
    one = lit(1)
    features = with_time_windows(
        materialize(standardized),
        account_count=Sum(one, ALL_TIME),
        account_sizes=Sum(col("size"), ALL_TIME),
        **{
            f"within_{radius}": Sum(one, around(radius))
            for radius in VELOCITY_RADII_SECONDS
        },
    )
    other_count = col("account_count") - 1
    expected_size = expr("double(account_sizes - size)") / (
        other_count + PRIOR_TRANSACTIONS
    )
    score = F.pow(col("size") - expected_size, 2) / 2 + _hour_surprisal(transactions)
    rate_per_second = other_count / _time_span_seconds(transactions)
    for radius in VELOCITY_RADII_SECONDS:
        expected_count = rate_per_second * 2 * radius
        score += greatest(log(col(f"within_{radius}") / (1 + expected_count)), lit(0))
    return features.select("id", score.alias("anomaly_score"))


def flag_top_scores(scores: DataFrame, one_in_n: int = 100) -> DataFrame:
    """Flag exactly the top `ceil(count / one_in_n)` scores, breaking ties by id."""
    scores = materialize(scores)
    top_k = -(-scores.count() // one_in_n)
    ranked = scan_groups(
        scores.withColumn("highest_first", -col("anomaly_score")),
        [],
        ["highest_first", "id"],
        {"place": long_row_number()},
    )
    return ranked.select(*scores.columns, (col("place") <= top_k).alias("flagged"))
