"""Hot key detection and skew handling.

One account, merchant or topic partition may hold a third of all rows. A bounded sample identifies
these keys and the split points that divide them into slices. Split points are embedded in the plan
as literals, so a retried task assigns every row to the same slice. The sample affects only load
balancing; results are exact regardless of its contents.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)

from ledgerline.functions.utc import JSON_TIMESTAMP_OPTIONS
from ledgerline.operators.parallel import get_parallelism, fits_broadcast_threshold
from ledgerline.settings import MIN_SLICE_ROWS

# These cap the sample at about 500,000 rows and the collected split points at about MAX_SLICES.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 32
SLICES_PER_PARTITION = 4


def max_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    num_slices = min(SLICES_PER_PARTITION * get_parallelism(spark), MAX_SLICES)
    return max(int(MIN_SLICE_ROWS.get(spark)), math.ceil(total_rows / num_slices))


@dataclass(frozen=True)
class HotKeys:
    """Keys with more than `limit` rows, each range-partitioned by `order`. Falsy if there are none.

    `cuts` holds a (key hash, JSON position) pair for each split point, in ascending order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    limit: int
    cuts: Sequence[tuple[int, str]] = ()

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> "HotKeys":
        """Detect hot keys by counting and sampling `df`, which should be cheap to read.

        If `keys` is empty, all rows form a single group.
        """
        total_rows = df.count()
        unsplit = cls(keys, order, max_rows_per_slice(df.sparkSession, total_rows))
        return unsplit._cut(df) if total_rows > unsplit.limit else unsplit

    def reordered(self, df: DataFrame, order: Sequence[str]) -> "HotKeys":
        """Recompute the split points for a new sort order, sampling only rows with hot keys."""
        unsplit = HotKeys(self.keys, order, self.limit)
        return unsplit._cut(df.filter(self.is_hot())) if self else unsplit

    def _cut(self, df: DataFrame) -> "HotKeys":
        step = min(SAMPLES_PER_SLICE, self.limit)
        sample = df.select(*self.keys, *self.order).sample(step / self.limit, seed=0)
        if self.order:
            rank = row_number().over(Window.partitionBy("at._key").orderBy("at")) - 1
            ranked = sample.select(self._position().alias("at")).withColumn(
                "rank", rank
            )
        else:
            # Only the number of splits matters, so pre-aggregate row counts before the shuffle.
            counts = sample.groupBy(expr(self._key_hash()).alias("_key")).count()
            ranked = counts.selectExpr(
                "struct(_key) as at", "explode(sequence(0, count - 1)) rank"
            )
        splits = ranked.filter(f"rank > 0 and rank % {step} = 0")
        rows = splits.select(
            "at._key", "rank", to_json("at", JSON_TIMESTAMP_OPTIONS)
        ).collect()
        return replace(
            self, cuts=[(key, position) for key, _, position in sorted(rows)]
        )

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})" if self.keys else "0L"

    def _position(self) -> Column:
        return struct(expr(self._key_hash()).alias("_key"), *self.order)

    def _cuts_per_key(self) -> Counter:
        return Counter(key for key, _ in self.cuts)

    def is_hot(self) -> Column:
        """Return a predicate matching hot keys. A hash collision only splits an extra key."""
        return expr(
            f"{self._key_hash()} in ({', '.join(map(str, self._cuts_per_key()))})"
        )

    def slice_count(self) -> Column:
        """Return an upper bound on the number of slices needed for the row's key."""
        return when(self.is_hot(), max(self._cuts_per_key().values()) + 1).otherwise(1)

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, which is non-decreasing in `order` within a hot key and 0 for other keys.

        A binary search counts the split points up to the row, resolving one bit per projection.
        """
        position = when(self.is_hot(), self._position())
        df = df.withColumns({"_position": position, "_slice": lit(0)})
        array_type = f"array<{df.schema['_position'].dataType.simpleString()}>"
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = ",".join(
                split for _, split in self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            pivots = from_json(
                lit(f"[{midpoints}]"), array_type, JSON_TIMESTAMP_OPTIONS
            )
            is_above = when(get(pivots, "_slice") <= col("_position"), 1).otherwise(0)
            df = df.withColumn("_slice", 2 * col("_slice") + is_above)
        return df.drop("_position")


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `facts`.

    Only lookup rows with hot keys are replicated. Pass `hot` if `facts` is expensive to sample. The
    salt is a row hash, which keeps it deterministic across task retries, so `facts` should include
    a column that uniquely identifies each row.
    """
    if hot is None and not fits_broadcast_threshold(lookup):
        hot = HotKeys.find(facts, keys)
    if not hot:
        return facts.join(lookup, list(keys), how)
    salted = facts.withColumn("_salt", pmod(F.hash(*facts.columns), hot.slice_count()))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), hot.slice_count() - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
