"""Tests for consumer batching and retention per topic partition."""

import random
from datetime import timedelta

import pytest

from ledgerline.operators.topic_log import compute_consumer_batches, apply_retention
from ledgerline.schemas import TOPIC_RECORD
from tests.support import timestamp_at, frame, to_sorted_tuples


def compute_batches_sequentially(
    rows: list[tuple], batch_size: int, seconds: int
) -> list[tuple]:
    batches = []
    for partition, offset, record_ts, _, _ in sorted(set(rows)):
        current_batch = batches[-1] if batches and batches[-1][0] == partition else None
        if (
            current_batch
            and current_batch[5] < batch_size
            and record_ts - current_batch[2] < timedelta(seconds=seconds)
        ):
            batches[-1] = (*current_batch[:4], offset, current_batch[5] + 1)
        else:
            batches.append(
                (
                    partition,
                    current_batch[1] + 1 if current_batch else 1,
                    record_ts,
                    offset,
                    offset,
                    1,
                )
            )
    return batches


@pytest.mark.parametrize("size", [1, 7, 100])
def test_consumer_batches_match_sequential_reference(spark, tiny_slices, size):
    rng = random.Random(size)
    rows = [(9, 0, timestamp_at(), None, None)]
    time_steps_by_partition = [[0], [0, 0, 0, 1], [-40, 0, 1, 15, 30, 45]]
    for partition, time_steps in enumerate(time_steps_by_partition):
        event_seconds = 0
        for offset in sorted(rng.sample(range(900), 600)):
            event_seconds += rng.choice(time_steps)
            rows += [
                (partition, offset, timestamp_at(seconds=event_seconds), None, None)
            ] * rng.choice([1, 1, 2])
    batches_df = compute_consumer_batches(
        frame(spark, TOPIC_RECORD, rows), size, seconds=30
    )
    assert to_sorted_tuples(batches_df) == compute_batches_sequentially(
        rows, size, seconds=30
    )


def test_retention_limits_are_inclusive_and_count_bytes(spark):
    rows = [
        (0, 0, timestamp_at(microseconds=-1), None, None),
        (0, 1, timestamp_at(), None, "a"),
        (0, 2, timestamp_at(), None, "éé"),
        (0, 3, timestamp_at(days=-9), None, "expired, so it takes no room"),
        (0, 4, timestamp_at(), None, None),
    ]
    retained_df = apply_retention(
        frame(spark, TOPIC_RECORD, rows), timestamp_at(hours=24), size_limits=[4, 5]
    )
    assert to_sorted_tuples(
        retained_df.select("max_bytes", "record_offset", "retained_bytes")
    ) == [
        (4, 2, 4),
        (4, 4, 0),
        (5, 1, 5),
        (5, 2, 4),
        (5, 4, 0),
    ]
