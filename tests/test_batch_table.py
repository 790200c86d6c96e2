"""Tests for idempotency and crash recovery of the upsert sink."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.sources import numbered_table
from ledgerline.sources.batch_table import BatchTable
from ledgerline.sources.tables import Table
from tests.support import list_data_files, frame, stopping_at, to_sorted_tuples

COUNTER_SCHEMA = {"key": "string", "count": "bigint"}


@pytest.fixture
def counters(spark, tmp_path) -> BatchTable:
    return BatchTable(spark, str(tmp_path / "counters"), COUNTER_SCHEMA, ["key"])


def count(table: BatchTable, batch_no: int, keys: str) -> None:
    increments_df = frame(table.spark, COUNTER_SCHEMA, [(key, 1) for key in keys])
    table.merge(
        batch_no,
        increments_df,
        lambda df: df.groupBy("key").agg(F.sum("count").alias("count")),
    )


@pytest.fixture
def eager_compaction(monkeypatch):
    monkeypatch.setattr(numbered_table, "FANOUT", 2)


def test_merge_writes_only_changed_rows(counters):
    count(counters, 0, "aabxyz")
    initial_files = list_data_files(counters.path)
    count(counters, 1, "ac")
    assert initial_files < list_data_files(counters.path)
    assert to_sorted_tuples(counters.changes_of(1)) == [
        ("a", 2, -1),
        ("a", 3, 1),
        ("c", 1, 1),
    ]
    assert dict(to_sorted_tuples(counters.read())) == Counter("aabxyzac")


def test_merge_is_idempotent_across_crashes_and_replays(counters, eager_compaction):
    count(counters, 0, "ab")
    count(counters, 1, "c")
    for completed_writes in (0, 1):
        with stopping_at(Table, "replace", completed_writes + 1):
            count(counters, 2, "acd")
    count(counters, 2, "acd")
    Path(counters.batches.batch(2).path, "_SUCCESS").unlink()
    for _ in range(2):
        count(counters, 2, "acd")
    assert to_sorted_tuples(counters.read()) == [("a", 2), ("b", 1), ("c", 2), ("d", 1)]


def test_compaction_limits_dirs_read_and_superseded_dirs_can_be_deleted(
    counters, eager_compaction
):
    batches = ["ab" + chr(ord("c") + batch_no % 5) for batch_no in range(17)]
    for batch_no, keys in enumerate(batches):
        count(counters, batch_no, keys)
        assert len(counters.batches.runs()) <= batch_no.bit_length() + 1
    active_dirs = {
        Path(uri.removeprefix("file:")).parent for uri in counters.read().inputFiles()
    }
    assert len(active_dirs) == 2
    for superseded_dir in set(Path(counters.path).glob("*/*")) - active_dirs:
        shutil.rmtree(superseded_dir)
    assert dict(to_sorted_tuples(counters.read())) == Counter("".join(batches))
    assert counters.batches.read().count() == 7 + 2 * 3


def test_merge_rejects_out_of_sequence_batch(counters):
    with pytest.raises(ValueError, match="holds 0 batches"):
        count(counters, 3, "a")
