"""Key-based deduplication, pruning and joins."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    from_json,
    lit,
    spark_partition_id,
    struct,
    to_json,
    unix_date,
    unix_micros,
)

from ledgerline.functions.utc import JSON_TIMESTAMP_OPTIONS
from ledgerline.operators.parallel import fits_broadcast_threshold

MAX_RANGES = 32
_NUMERIC_CONVERTERS = {
    "int": col,
    "bigint": col,
    "date": unix_date,
    "timestamp": unix_micros,
}


def _one_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    deduped = df.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_row"), *extra_aggs
    )
    return deduped.select("*", "_row.*").select(
        *df.columns, *deduped.columns[len(keys) + 1 :]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by `order`, plus `extra_aggs` over all rows of that key.

    Uses an aggregate instead of a window, so duplicates are combined map-side before the shuffle.
    """
    return _one_per_key(F.min, df, keys, order, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by `order`. See `first_per_key`."""
    return _one_per_key(F.max, df, keys, order, extra_aggs)


def _assign_range_buckets(values: DataFrame) -> DataFrame:
    """Assign each `value` an ordered bucket ID, `cell`. Only contiguous buckets get adjacent IDs."""
    to_numeric = _NUMERIC_CONVERTERS.get(values.dtypes[0][1])
    if to_numeric is None:
        quantiles = values.distinct().repartitionByRange(MAX_RANGES, "value")
        return quantiles.withColumn("cell", 2 * spark_partition_id())
    number = to_numeric("value").cast("double")
    extent = values.select(
        array(F.min(number), F.max(number) - F.min(number) + 1)
    ).scalar()
    return values.withColumn(
        "cell", floor((number - extent[0]) / extent[1] * (2 * MAX_RANGES - 1))
    )


def prune_by_ranges(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Filter a large table to the ranges of `column` present in `other`, ahead of a join.

    The bounds are pushed down to the scan as literals, so a lookup of recent keys plus an old
    outlier skips the row groups in between. A table small enough to broadcast is returned
    unchanged, as pruning it is not worth the extra job.
    """
    if fits_broadcast_threshold(df):
        return df
    values = other.select(col(column).alias("value")).dropna()
    # JSON keeps the bounds exact; Python dates and times would shift with calendar and time zone.
    bounds = to_json(array(F.min("value"), F.max("value")), JSON_TIMESTAMP_OPTIONS)
    buckets = dict(_assign_range_buckets(values).groupBy("cell").agg(bounds).collect())
    starts = sorted(bucket for bucket in buckets if bucket - 1 not in buckets)
    ends = sorted(bucket for bucket in buckets if bucket + 1 not in buckets)

    def get_bounds(bucket: int) -> Column:
        return from_json(
            lit(buckets[bucket]),
            f"array<{values.dtypes[0][1]}>",
            JSON_TIMESTAMP_OPTIONS,
        )

    ranges = (
        col(column).between(get_bounds(a)[0], get_bounds(b)[1])
        for a, b in zip(starts, ends)
    )
    return df.filter(reduce(or_, ranges, lit(False)))


def collect_distinct_days(df: DataFrame, column: str = "dt") -> set[date]:
    """Return the distinct non-null dates in `column`. Their cardinality is low enough to collect."""
    return {day for (day,) in df.select(column).dropna().distinct().collect()}


def filter_by_days(df: DataFrame, days: set[date], column: str = "dt") -> DataFrame:
    """Filter to the given days with a predicate that allows partition and row group pruning."""
    date_literals = ", ".join(f"date '{day}'" for day in sorted(days))
    return df.filter(f"{column} in ({date_literals or 'null'})")


def semi_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a keyed table whose key exists in `other`."""
    candidates = prune_by_ranges(df, other, keys[0])
    return candidates.join(other.select(*keys).distinct(), list(keys), "left_semi")


def anti_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in `other`. Expects one row per key in `df`."""
    return df.join(other.select(*keys).distinct(), list(keys), "left_anti")
