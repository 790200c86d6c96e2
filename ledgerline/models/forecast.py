"""Forecast of daily withdrawal counts."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from ledgerline.functions.money import is_type
from ledgerline.operators.requests import fill_default_currency
from ledgerline.operators.totals import with_day
from ledgerline.scratch import materialize

# Ridge penalty on the trend slope. It halves the slope with three weeks of history, where trend is
# hard to separate from weekly seasonality, and has little effect with three months of history.
TREND_PENALTY = 770


def _fit_daily_factors(counts: DataFrame, start_date: date, days: int) -> DataFrame:
    """Estimate each forecast day's volume relative to the daily mean of the training period.

    `shape` is a weekday factor times a linear trend. It is fitted across all currencies, since
    low-volume currencies have too few withdrawals to estimate their own seasonality.
    """
    history = counts.filter(col("dt") < start_date)
    date_spine = history.select(
        sequence(F.min("dt"), lit(start_date + timedelta(days - 1))).alias("days")
    ).select(explode("days").alias("dt"))
    series = date_spine.join(
        history.groupBy("dt").agg(F.sum("count").alias("count")), "dt", "left"
    )
    series = series.select(
        "dt",
        datediff("dt", lit(start_date)).alias("day_no"),
        when(col("dt") < start_date, zeroifnull("count")).alias("observed"),
    ).withColumn(
        "weekday_mean", avg("observed").over(Window.partitionBy(weekday("dt")))
    )
    fit = series.withColumn("ratio", try_divide("observed", "weekday_mean")).selectExpr(
        f"""struct(
            count(observed) as days,
            avg(observed) as mean,
            regr_avgx(ratio, day_no) as middle,
            regr_sxy(ratio, day_no) / (regr_sxx(ratio, day_no) + {TREND_PENALTY}) as slope)"""
    )
    trend = "1 + fit.slope * (day_no - fit.middle)"
    return (
        series.filter("day_no >= 0")
        .withColumn("fit", fit.scalar())
        .selectExpr(
            "dt",
            "fit.days as training_days",
            f"nvl(weekday_mean / fit.mean, 1) * greatest({trend}, 0) as shape",
        )
    )


def forecast_withdrawals(
    transactions: DataFrame, start_date: date, days: int = 14
) -> DataFrame:
    """Forecast daily withdrawal counts per currency from the history before `start_date`.

    Each row also includes the historical daily mean and the actual count.
    """
    end = datetime.combine(start_date + timedelta(days), time(), UTC)
    withdrawals = transactions.filter(is_type("withdraw") & (col("created_at") < end))
    counts = materialize(
        with_day(fill_default_currency(withdrawals)).groupBy("currency", "dt").count()
    )
    horizon = sequence(lit(start_date), lit(start_date + timedelta(days - 1)))
    return (
        counts.filter(col("dt") < start_date)
        .groupBy("currency")
        .agg(F.sum("count").alias("trained_on"))
        .withColumn("dt", explode(horizon))
        .join(_fit_daily_factors(counts, start_date, days), "dt")
        .join(counts, ["currency", "dt"], "left")
        .selectExpr(
            "currency",
            "dt",
            "zeroifnull(count) as actual_count",
            "trained_on / training_days as baseline_count",
            "trained_on / training_days * shape as forecast_count",
        )
    )
