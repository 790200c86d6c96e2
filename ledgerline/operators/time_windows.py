"""Per-account sum, min and max over a time range relative to each transaction.

Spark recomputes a sliding frame for every row, which is quadratic for a high-volume account. This
implementation is linear. Regular accounts use the difference of two cumulative frames. For hot
accounts, each row is expanded into events marking when it enters and leaves other rows' windows.
A sliced scan accumulates those events, so each task only needs its own slice of the account.
"""

from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
    unix_micros,
)

from ledgerline.functions.utc import MICROS_PER_SECOND
from ledgerline.operators.hot_keys import HotKeys
from ledgerline.operators.ordered import (
    WindowMeasure,
    running_max,
    running_min,
    running_sum,
    scan_groups,
)
from ledgerline.scratch import materialize


@dataclass(frozen=True)
class Span:
    """Inclusive bounds in microseconds relative to a row's timestamp. `first=None` is unbounded."""

    first: int | None
    last: int


ALL_TIME = Span(None, 2**62)


def before(seconds: int | None = None, own_instant: bool = False) -> Span:
    """Return a lookback span of `seconds`, or an unbounded one if `seconds` is None."""
    return Span(
        None if seconds is None else -seconds * MICROS_PER_SECOND,
        0 if own_instant else -1,
    )


def after(seconds: int, own_instant: bool = False) -> Span:
    return Span(0 if own_instant else 1, seconds * MICROS_PER_SECOND)


def around(seconds: int) -> Span:
    return Span(-seconds * MICROS_PER_SECOND, seconds * MICROS_PER_SECOND)


def _cumulative_window(spec: WindowSpec, offset: int, direction=asc) -> WindowSpec:
    return spec.orderBy(direction("_at")).rangeBetween(
        Window.unboundedPreceding, offset
    )


@dataclass(frozen=True)
class Sum:
    """The sum of `value` over the span, partitioned by account and the `per` columns."""

    value: Column
    span: Span
    per: tuple[str, ...] = ()

    def over(self, spec: WindowSpec) -> Column:
        def cumulative_sum(offset: int) -> Column:
            return coalesce(
                F.sum(self.value).over(_cumulative_window(spec, offset)), lit(0)
            )

        if self.span.first is None:
            return cumulative_sum(self.span.last)
        return cumulative_sum(self.span.last) - cumulative_sum(self.span.first - 1)

    def events(self) -> dict[int, Column]:
        exit_events = (
            {} if self.span.first is None else {1 - self.span.first: -self.value}
        )
        return {-self.span.last: self.value, **exit_events}

    def accumulate(self, event_column: str) -> WindowMeasure:
        return running_sum(coalesce(event_column, lit(0)))


@dataclass(frozen=True)
class Latest:
    """The maximum `value` up to the end of the span, with no lower time bound."""

    value: Column
    span: Span
    per: tuple[str, ...] = ()

    def over(self, spec: WindowSpec) -> Column:
        return F.max(self.value).over(_cumulative_window(spec, self.span.last))

    def events(self) -> dict[int, Column]:
        return {-self.span.last: self.value}

    def accumulate(self, event_column: str) -> WindowMeasure:
        return running_max(event_column)


@dataclass(frozen=True)
class Earliest:
    """The minimum `value` from the start of the span, with no upper time bound."""

    value: Column
    span: Span
    per: tuple[str, ...] = ()

    def over(self, spec: WindowSpec) -> Column:
        return F.min(self.value).over(_cumulative_window(spec, -self.span.first, desc))

    def events(self) -> dict[int, Column]:
        return {1 - self.span.first: self.value}

    def accumulate(self, event_column: str) -> WindowMeasure:
        return running_min(event_column, backward=True)


TimeWindow = Sum | Latest | Earliest


def with_time_windows(transactions: DataFrame, **windows: TimeWindow) -> DataFrame:
    """Add one column per window. Requires `account_id`, `created_at` and a unique `id`."""
    hot_keys = HotKeys.find(transactions, ["account_id"])
    if not hot_keys:
        return _compute_with_range_frames(transactions, windows)
    non_hot = _compute_with_range_frames(
        transactions.filter(~hot_keys.is_hot()), windows
    )
    return non_hot.unionByName(
        _compute_with_event_scan(transactions.filter(hot_keys.is_hot()), windows)
    )


def _compute_with_range_frames(
    transactions: DataFrame, windows: dict[str, TimeWindow]
) -> DataFrame:
    columns = {
        n: w.over(Window.partitionBy("account_id", *w.per)) for n, w in windows.items()
    }
    with_micros = transactions.withColumn("_at", unix_micros("created_at"))
    return with_micros.repartition("account_id").withColumns(columns).drop("_at")


def _compute_with_event_scan(
    transactions: DataFrame, windows: dict[str, TimeWindow]
) -> DataFrame:
    """Materialize the window input columns once, then run one event scan per grouping."""
    value_columns = []
    windows_by_grouping = defaultdict(dict)
    for name, window in windows.items():
        value_columns.append(window.value.alias(f"_of_{name}"))
        windows_by_grouping[window.per][name] = replace(
            window, value=col(f"_of_{name}")
        )
    group_columns = sorted(
        {column for grouping in windows_by_grouping for column in grouping}
    )
    projected = materialize(
        transactions.select(
            "id", "account_id", "created_at", *group_columns, *value_columns
        )
    )
    result = transactions
    for grouping, group_windows in windows_by_grouping.items():
        result = result.join(
            _scan_events(projected, ["account_id", *grouping], group_windows), "id"
        )
    return result


def _scan_events(
    transactions: DataFrame, keys: list[str], windows: dict[str, TimeWindow]
) -> DataFrame:
    """Return the running aggregates as of each row's timestamp, including updates at that time."""
    updates = {name: window.events() for name, window in windows.items()}

    def build_event(offset: int | None) -> Column:
        return struct(
            (unix_micros("created_at") + (offset or 0)).alias("_at"),
            lit(offset is None).alias("_reads"),
            *[
                by_offset.get(offset, lit(None)).alias(f"_{n}")
                for n, by_offset in updates.items()
            ],
        )

    offsets = sorted({offset for by_offset in updates.values() for offset in by_offset})
    events = transactions.select(
        *keys, "id", inline(array(*map(build_event, [None, *offsets])))
    )
    measures = {name: window.accumulate(f"_{name}") for name, window in windows.items()}
    scanned = scan_groups(events, keys, ["_at", "_reads", "id"], measures)
    return scanned.filter("_reads").select("id", *windows)
