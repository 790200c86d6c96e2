"""Best-fit-decreasing bin packing of any number of pieces into fixed-capacity sequences.

Pieces of equal length are interchangeable, so the algorithm only needs a length histogram, whose
size is bounded by the capacity. It produces a small placement plan that is joined back to the
pieces. The result matches a single sequential pass over all pieces, regardless of partitioning.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from ledgerline.operators.parallel import get_parallelism


class OpenSequences:
    """Sequence ID ranges indexed by remaining capacity, with a segment tree of range counts."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node //= 2

    def put(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self._ranges[free_space].append(sequence_ids)
            self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop an ID range with the least free space that fits `length`, in logarithmic time."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        self._count(free_space, -1)
        return free_space, self._ranges[free_space].pop()


class Placement(NamedTuple):
    """A rank range of equal-length pieces assigned to consecutive sequences, `each` per sequence."""

    length: int
    first_rank: int
    end_rank: int
    each: int
    first_sequence: int
    first_offset: int


def plan_placements(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Yield best-fit-decreasing placements for `histogram[length]` pieces of each length.

    Each length adds at most three ranges, and a sequence holds fewer than sqrt(2 * capacity)
    distinct lengths, so capacity alone bounds the plan size: at most 140,000 placements for 1,024.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    open_sequences = OpenSequences(capacity)
    next_id = 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := count - rank:
            best_fit = open_sequences.take_tightest(length)
            if best_fit is None:
                new_ids = range(next_id, next_id - (-remaining // (capacity // length)))
                best_fit = (capacity, new_ids)
                next_id = new_ids.stop
            free_space, ids = best_fit
            per_sequence = min(free_space // length, remaining)
            n_used = min(len(ids), remaining // per_sequence)
            yield Placement(
                length,
                rank,
                rank + n_used * per_sequence,
                per_sequence,
                ids.start,
                capacity - free_space,
            )
            open_sequences.put(free_space, ids[n_used:])
            open_sequences.put(free_space - per_sequence * length, ids[:n_used])
            rank += n_used * per_sequence


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each piece as an `item` struct, with its `length` and zero-based `rank` per length.

    Ranking is salted by `lane` to avoid skew, since one length may account for most of the table.
    """
    salt = pmod(xxhash64("doc_id", "piece"), get_parallelism(pieces.sparkSession))
    salted = pieces.select("length", salt.alias("lane"), struct("*").alias("item"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    lane_offsets = (
        salted.groupBy("length", "lane").count().withColumn("before", rank_offset)
    )
    lane_window = Window.partitionBy("length", "lane").orderBy(
        "item.doc_id", "item.piece"
    )
    joined = salted.join(lane_offsets, ["length", "lane"])
    return joined.withColumn("rank", col("before") + row_number().over(lane_window) - 1)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a `sequence_id` and a contiguous `offset` to rows with `doc_id`, `piece` and `length`.

    `pieces` is scanned three times, so it should be materialized. Duplicate rows and rows with a
    null ID are each placed separately. Only the histogram is collected, and only the plan is
    broadcast.
    """
    histogram = dict(pieces.groupBy("length").count().collect())
    placements = pd.DataFrame(
        plan_placements(histogram, capacity), columns=Placement._fields
    )
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = broadcast(pieces.sparkSession.createDataFrame(placements, schema))
    placed = (
        _rank_within_length(pieces)
        .join(plan, "length")
        .where("rank >= first_rank and rank < end_rank")
    )
    passthrough_cols = pieces.drop("sequence_id", "offset").columns
    return placed.select(
        *(col("item")[name].alias(name) for name in passthrough_cols),
        expr("first_sequence + (rank - first_rank) div each as sequence_id"),
        expr("first_offset + (rank - first_rank) % each * length as offset"),
    )
