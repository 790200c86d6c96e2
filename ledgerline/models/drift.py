"""Weekly feature drift of transactions relative to a model's training baseline."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    inline,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from ledgerline.functions.utc import utc_hour_of_day, utc_week
from ledgerline.operators.hot_keys import skew_join
from ledgerline.operators.ordered import running_sum, scan_groups, group_aggregate
from ledgerline.operators.requests import fill_default_currency
from ledgerline.scratch import materialize

AMOUNT_BINS = 10
# Added to every count to keep the log ratio finite when a bin is empty on one side.
SMOOTHING = 0.5
_BIN_KEYS = ["week_start", "feature", "bin"]


def _compute_amount_deciles(baseline: DataFrame) -> DataFrame:
    """Compute exact amount deciles per currency using a sliced scan over a histogram."""
    histogram = materialize(baseline.groupBy("currency", "amount").count())
    count_aggs = {
        "reached": running_sum("count"),
        "total": group_aggregate(F.sum, "count"),
    }
    deciles = [
        F.min(when(expr(f"reached * {AMOUNT_BINS} >= total * {k}"), col("amount")))
        for k in range(1, AMOUNT_BINS)
    ]
    cumulative = scan_groups(histogram, ["currency"], ["amount"], count_aggs)
    return materialize(
        cumulative.groupBy("currency").agg(array(*deciles).alias("cuts"))
    )


def _count_by_bin(transactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Count transactions per `week_start`, `feature` and `bin`. Baseline rows have a null week."""
    in_baseline = col("created_at") < cutoff
    deciles = _compute_amount_deciles(transactions.filter(in_baseline))
    bins = {
        "currency": col("currency"),
        "transaction_type": col("transaction_type"),
        "hour": utc_hour_of_day("created_at"),
        "amount": expr("nvl(array_size(filter(cuts, cut -> cut < amount)), -1)"),
    }
    features = [
        struct(lit(name).alias("feature"), value.cast("string").alias("bin"))
        for name, value in bins.items()
    ]
    week = when(~in_baseline, utc_week("created_at")).alias("week_start")
    with_deciles = skew_join(transactions, deciles, ["currency"], "left")
    return materialize(
        with_deciles.select(week, inline(array(features))).groupBy(*_BIN_KEYS).count()
    )


def compute_weekly_drift(transactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute the weekly population stability index (PSI) of four features from `cutoff` onward.

    With smoothed weekly counts w and baseline counts b, PSI is the w-weighted mean of ln(w / b)
    minus its b-weighted mean. The totals inside the logarithm cancel, so one aggregation suffices.
    """
    counts = _count_by_bin(
        fill_default_currency(transactions).drop("account_id", "description"), cutoff
    )
    weekly = counts.filter("week_start is not null")
    weeks = weekly.select(collect_set("week_start")).scalar()
    baseline = counts.filter("week_start is null").withColumn("weeks", weeks)
    baseline_per_week = baseline.selectExpr(
        "explode(weeks) week_start", "feature", "bin", "count as usual"
    )
    bins = weekly.unionByName(baseline_per_week, allowMissingColumns=True).groupBy(
        *_BIN_KEYS
    )
    w, b = (zeroifnull(name) + SMOOTHING for name in ("count", "usual"))
    psi = F.sum(w * log(w / b)) / F.sum(w) - F.sum(b * log(w / b)) / F.sum(b)
    return (
        bins.agg(F.sum("count").alias("count"), F.sum("usual").alias("usual"))
        .groupBy("week_start", "feature")
        .agg(
            F.sum("count").alias("txn_count"),
            psi.alias("drift"),
            F.sum("usual").alias("usual"),
        )
        .filter("usual is not null")
        .drop("usual")
    )
