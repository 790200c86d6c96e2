"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from ledgerline.functions.utc import utc_month
from ledgerline.operators.requests import fill_default_currency
from ledgerline.operators.totals import SERIES_KEY, with_day
from ledgerline.schemas import MONEY

# 2**14 registers: 8 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
AMOUNT_PERCENTILES = (50, 90, 99)


def build_daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of account ids per day."""
    # Hash first so that an empty account id is counted; the sketch skips empty strings.
    sketch = hll_sketch_agg(xxhash64("account_id"), SKETCH_BITS).alias("accounts")
    return (
        with_day(transactions).groupBy("dt").agg(count("*").alias("txn_count"), sketch)
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct accounts per day, week, month and overall."""
    periods = expr(
        "map('day', dt, 'week', trunc(dt, 'week'), 'month', trunc(dt, 'month'), 'all', null)"
    )
    return (
        sketches.select("*", explode(periods).alias("period_kind", "period_start"))
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("account_estimate"),
        )
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Compute approximate amount percentiles and exact min/max per month, currency and type."""
    fractions = [percentile / 100 for percentile in AMOUNT_PERCENTILES]
    cents = percentile_approx(
        expr("bigint(amount * 100)"), fractions, QUANTILE_ACCURACY
    )
    estimates = [
        (cents[index].cast("decimal(12,0)") / 100).cast(MONEY).alias(f"p{percentile}")
        for index, percentile in enumerate(AMOUNT_PERCENTILES)
    ]
    return (
        fill_default_currency(transactions)
        .groupBy(utc_month("created_at").alias("month_start"), *SERIES_KEY)
        .agg(
            count("*").alias("txn_count"),
            F.min("amount").alias("min_amount"),
            *estimates,
            F.max("amount").alias("max_amount"),
        )
    )


def find_heavy_hitters(records: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Return the keys that account for at least `1 / inverse_support` of all keyed deliveries.

    A frequent-items sketch with `2 * inverse_support` counters is guaranteed to include every such
    key. A second pass counts those candidates and groups all other keys under null, so memory
    stays bounded and the counts are exact.
    """
    keys = records.select("record_key").dropna()
    (candidates,) = keys.freqItems(
        ["record_key"], support=1 / (2 * inverse_support)
    ).first()
    candidate_key = when(col("record_key").isin(candidates), col("record_key"))
    return (
        keys.groupBy(candidate_key.alias("record_key"))
        .agg(count("*").alias("estimated_count"))
        .withColumn("total_count", keys.select(count("*")).scalar())
        .filter(
            f"record_key is not null and estimated_count * {inverse_support} >= total_count"
        )
    )
