"""Skew-tolerant window functions.

A standard window processes each group in one task. Here, hot groups are range-partitioned into
slices that are windowed independently, and a small table of per-slice summaries carries sums,
min/max and lag/lead values across slice boundaries. Without hot groups, a standard window is used.

    scan_groups(transactions, ["account_id"], ["created_at", "id"],
                {"net": running_sum("amount")},
                {"lowest_net": running_min("net")})
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    named_struct,
    struct,
)

from ledgerline.operators.hot_keys import HotKeys
from ledgerline.scratch import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window specs partitioned by `keys` and ordered by `order`."""

    keys: Sequence[str]
    order: Sequence[str]

    def sorted(self, backward: bool = False) -> WindowSpec:
        direction = desc if backward else asc
        return Window.partitionBy(*self.keys).orderBy(*map(direction, self.order))

    def from_start(self, frame_end: int, backward: bool = False) -> WindowSpec:
        return self.sorted(backward).rowsBetween(Window.unboundedPreceding, frame_end)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function and the logic to merge its partial results across slices."""

    within_slice: Callable[[OrderedGroups], Column]
    summarise_slice: Callable[[OrderedGroups], Column]
    across_slices: Callable[[str, OrderedGroups], Column]
    merge: Callable[[Column, Column], Column]
    unwrap: Callable[[Column], Column] = lambda value: value


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _running_aggregate(
    agg_func, merge_func, value: Column | str, backward: bool
) -> WindowMeasure:
    return WindowMeasure(
        lambda groups: agg_func(value).over(groups.from_start(0, backward)),
        lambda groups: agg_func(value),
        lambda summary, slices: agg_func(summary).over(slices.from_start(-1, backward)),
        merge_func,
    )


def running_sum(value: Column | str, backward: bool = False) -> WindowMeasure:
    """Compute the cumulative sum through the current row, or from it to the end if `backward`."""
    return _running_aggregate(F.sum, _add, value, backward)


def running_min(value: Column | str, backward: bool = False) -> WindowMeasure:
    return _running_aggregate(F.min, least, value, backward)


def running_max(value: Column | str, backward: bool = False) -> WindowMeasure:
    return _running_aggregate(F.max, greatest, value, backward)


def long_row_number() -> WindowMeasure:
    """Compute the 1-based row number within each group. Unlike `row_number`, it is 64-bit."""
    return running_sum(lit(1))


def group_aggregate(
    agg_func: Callable[[Column | str], Column], value: Column | str
) -> WindowMeasure:
    """Aggregate `value` over the row's entire group with `F.sum`, `F.min` or `F.max`."""
    return WindowMeasure(
        lambda groups: agg_func(value).over(
            groups.from_start(Window.unboundedFollowing)
        ),
        lambda groups: agg_func(value),
        lambda summary, slices: agg_func(summary).over(
            Window.partitionBy(*slices.keys)
        ),
        lambda partial, carry: coalesce(carry, partial),
    )


def _adjacent_value(offset_func, boundary_func, value: Column | str) -> WindowMeasure:
    # The struct distinguishes an adjacent row whose value is null from one in another slice.
    wrapped = named_struct(lit("value"), value)
    return WindowMeasure(
        lambda groups: offset_func(wrapped).over(groups.sorted()),
        lambda groups: boundary_func(wrapped, struct(*groups.order)),
        lambda summary, slices: offset_func(summary).over(slices.sorted()),
        coalesce,
        lambda wrapper: wrapper["value"],
    )


def lag_value(value: Column | str) -> WindowMeasure:
    """Get the previous row's value, like `lag`."""
    return _adjacent_value(lag, max_by, value)


def lead_value(value: Column | str) -> WindowMeasure:
    """Get the next row's value, like `lead`."""
    return _adjacent_value(lead, min_by, value)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: dict[str, WindowMeasure],
) -> DataFrame:
    """Add one column per measure. Each step may reference columns added by earlier steps.

    `order` must be unique within each group. All steps share one shuffle and one sort.
    """
    return scan_slices(df, HotKeys.find(df, keys, order), *steps)


def scan_slices(
    df: DataFrame, hot: HotKeys, *steps: dict[str, WindowMeasure]
) -> DataFrame:
    """Like `scan_groups`, with precomputed split points, e.g. from a table cheaper to sample."""
    if not hot:
        for measures in steps:
            df = _apply_measures(df, OrderedGroups(hot.keys, hot.order), measures)
        return df
    df, groups = hot.with_slice(df), OrderedGroups([*hot.keys, "_slice"], hot.order)
    hot_df = df.filter(hot.is_hot())
    if len(steps) > 1:
        # Each step's carries depend on earlier steps, so materialize to avoid recomputing the input.
        hot_df = materialize(hot_df)
    for measures in steps:
        carries = _compute_carries(hot_df, hot, groups, measures)
        df, hot_df = (
            _apply_measures(input_df, groups, measures, carries)
            for input_df in (df, hot_df)
        )
    return df.drop("_slice")


def _apply_measures(
    df: DataFrame,
    groups: OrderedGroups,
    measures: dict[str, WindowMeasure],
    carries: DataFrame | None = None,
) -> DataFrame:
    windowed = df.withColumns(
        {name: m.within_slice(groups) for name, m in measures.items()}
    )
    if carries is not None:
        windowed = _apply_carries(windowed, carries, groups, measures)
    return windowed.withColumns(
        {name: m.unwrap(col(name)) for name, m in measures.items()}
    )


def _compute_carries(
    hot_df: DataFrame,
    hot: HotKeys,
    groups: OrderedGroups,
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute the values carried into each slice of a hot key from that key's other slices."""
    summaries = hot_df.groupBy(*groups.keys).agg(
        *[m.summarise_slice(groups).alias(name) for name, m in measures.items()]
    )
    slices = OrderedGroups(hot.keys, ["_slice"])
    return summaries.select(
        *[col(key).alias(f"_carried_{key}") for key in groups.keys],
        *[
            m.across_slices(name, slices).alias(f"_carried_{name}")
            for name, m in measures.items()
        ],
    )


def _apply_carries(
    windowed: DataFrame,
    carries: DataFrame,
    groups: OrderedGroups,
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    join_condition = [
        col(key).eqNullSafe(col(f"_carried_{key}")) for key in groups.keys
    ]
    merged = {
        name: m.merge(col(name), col(f"_carried_{name}"))
        for name, m in measures.items()
    }
    # Always safe to broadcast: at most two rows per split point, and MAX_SLICES bounds the splits.
    joined = windowed.join(broadcast(carries), join_condition, "left")
    return joined.withColumns(merged).drop(*carries.columns)
