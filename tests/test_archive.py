"""Tests for writing, reading and maintaining the JSON archive."""

import json
from collections import Counter
from datetime import UTC, datetime

import pytest

from ledgerline.jobs import archive
from ledgerline.operators.messages import decode_valid_messages
from ledgerline.plans.archive import fetch_archive_batches_by_name
from ledgerline.schemas import ARCHIVE_LINE, TOPIC_RECORD, TRANSACTION
from ledgerline.sources.archive import Archive
from ledgerline.sources.archive_fetch import fetch_batches
from ledgerline.sources.inputs import read_archive
from ledgerline.sources.tables import Table
from tests.support import (
    START,
    assert_tables_equal,
    timestamp_at,
    list_data_files,
    frame,
    message,
    to_records,
    run_sql,
    stopping_at,
    transaction,
    to_sorted_tuples,
    written_plans,
)


def topic_records(spark, offsets, record_ts=START):
    return frame(
        spark, TOPIC_RECORD, [(0, n, record_ts, None, f"value\r\n{n}") for n in offsets]
    )


def write_archive_file(raw_dir, file_name: str, text: str) -> None:
    (raw_dir / "archive").mkdir(parents=True, exist_ok=True)
    (raw_dir / "archive" / file_name).write_text(text)


def test_batches_are_capped_at_100_records_and_named_by_flush_time(spark, tmp_path):
    target = Archive(spark, str(tmp_path))
    backlog_df = topic_records(
        spark, range(250), datetime(2024, 7, 21, 12, 34, 56, tzinfo=UTC)
    ).union(topic_records(spark, [250], datetime(2024, 7, 21, 12, 35, tzinfo=UTC)))
    target.append(backlog_df, manifest_seconds=30)
    manifest_df = (
        target.manifest()
        .read()
        .select("file_name", "chunk", "first_offset", "record_count")
    )
    assert to_sorted_tuples(manifest_df) == [
        ("transactions_2024-07-21-12-35-00.json", 0, 0, 100),
        ("transactions_2024-07-21-12-35-00.json", 1, 100, 100),
        ("transactions_2024-07-21-12-35-00.json", 2, 200, 50),
        ("transactions_2024-07-21-12-35-30.json", 0, 250, 1),
    ]
    lines_per_file = Counter(row["file_name"] for row in to_records(target.lines()))
    assert lines_per_file.total() == 251
    assert max(lines_per_file.values()) <= 100


def test_archives_exactly_once_across_crashes_replays_and_offset_gaps(
    spark, tmp_path, tiny_slices
):
    target = Archive(spark, str(tmp_path))
    target.append(topic_records(spark, [0, 63, 63, 64, 200]), manifest_seconds=30)
    with stopping_at(Table, "replace", call_no=2):
        target.append(
            topic_records(spark, [300], timestamp_at(days=1)), manifest_seconds=30
        )
    target.append(topic_records(spark, [0, 1, 63, 127, 200]), manifest_seconds=30)
    target.append(
        topic_records(spark, [300], timestamp_at(days=1)), manifest_seconds=30
    )
    files_before_replay = list_data_files(tmp_path)
    target.append(topic_records(spark, [1, 64]), manifest_seconds=30)
    assert list_data_files(tmp_path) == files_before_replay
    lines = sorted(row["line"] for row in to_records(target.lines()))
    assert lines == sorted(f"value  {n}" for n in (0, 1, 63, 64, 127, 200, 300))
    manifest_df = target.manifest().read().select("flush_at", "chunk", "record_count")
    assert [row[1:] for row in to_sorted_tuples(manifest_df)] == [
        (0, 4),
        (1, 2),
        (0, 1),
    ]


def test_append_shuffles_lines_once(spark, tmp_path):
    with written_plans() as plans:
        Archive(spark, str(tmp_path), batch_size=2).append(
            topic_records(spark, [*range(90), 5])
        )
    *line_plans, _offsets_plan = plans
    assert sum(plan.count("Exchange") for plan in line_plans) == 1


def test_fetches_batches_by_name_and_reports_missing_data(spark, tmp_path, either_path):
    target = Archive(spark, str(tmp_path), batch_size=3)
    offsets = [1000 * n for n in range(70)]
    target.append(topic_records(spark, offsets + [0] * 60), manifest_seconds=30)
    target.append(topic_records(spark, [5], timestamp_at(days=1)), manifest_seconds=30)
    file_name = "transactions_2025-01-01-00-00-30.json"
    file_names_df = frame(
        spark, {"file_name": "string"}, [(file_name,), ("unheard.json",)]
    )
    fetched = fetch_batches(target, file_names_df)
    lines = to_sorted_tuples(
        fetched.lines.select("chunk", "line_no", "line", "stored_file")
    )
    expected = [
        (n // 3, n % 3 + 1, f"value  {offset}") for n, offset in enumerate(offsets)
    ]
    assert [row[:3] for row in lines] == expected
    assert to_sorted_tuples(fetched.problems) == [
        ("unheard.json", None, None, "unknown_name")
    ]

    (tmp_path / "archive" / lines[0][3]).unlink()
    (tmp_path / "archive" / lines[-1][3]).write_text("another line\n")
    problems = set(
        to_sorted_tuples(
            fetch_batches(target, file_names_df).problems.select("chunk", "problem")
        )
    )
    assert {(0, "missing_file"), (23, "missing_line")} <= problems


def test_fetched_sample_batches_match_reference_sql(spark, sample_data):
    fetched_df = fetch_archive_batches_by_name(spark, sample_data)
    expected_sql = """
        with named as (
            select distinct *, strftime(
                time_bucket(interval 30 second, record_ts) + interval 30 second,
                'transactions_%Y-%m-%d-%H-%M-%S.json') as file_name
            from topic_records where record_value != ''
        )
        select file_name, partition_no, ((row_number() over batch - 1) // 100)::int as chunk,
               ((row_number() over batch - 1) % 100 + 1)::int as line_no,
               translate(record_value, chr(10) || chr(13), '  ') as line
        from named
        window batch as (partition by file_name, partition_no order by record_offset)"""
    assert_tables_equal(
        fetched_df.drop("stored_file"), run_sql(sample_data, expected_sql)
    )


def test_incremental_read_scans_only_new_batches_and_includes_late_records(
    spark, tmp_path
):
    target = Archive(spark, str(tmp_path))
    target.append(topic_records(spark, [0], timestamp_at(days=5)))
    last_refresh = datetime.now(UTC)
    target.append(topic_records(spark, [1], timestamp_at(days=-30)))
    new_lines_df = target.written_since(last_refresh)
    assert [row["line"] for row in to_records(new_lines_df)] == ["value  1"]
    assert all("/batch=1/" in path for path in new_lines_df.inputFiles())
    assert target.written_since(datetime.now(UTC)).isEmpty()


def test_append_rejects_existing_archive_with_missing_offsets(spark, tmp_path):
    (tmp_path / "archive" / "batch=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="archive_offsets is gone"):
        Archive(spark, str(tmp_path)).append(topic_records(spark, [0]))


def test_reads_json_lines_and_json_arrays_with_line_numbers(spark, tmp_path):
    write_archive_file(tmp_path, "lines.json", f"{message(1)}\r\n\n{message(2)}\n")
    messages = [json.loads(message(n)) for n in (3, 4)]
    write_archive_file(tmp_path, "array.json", json.dumps(messages, indent=2))
    json_lines_df = decode_valid_messages(read_archive(spark, str(tmp_path)), "line")
    json_arrays_df = decode_valid_messages(
        read_archive(spark, str(tmp_path), json_arrays=True), "line"
    )
    assert to_sorted_tuples(json_lines_df.select("id", "line_no")) == [(1, 1), (2, 3)]
    assert to_sorted_tuples(json_arrays_df.select("id", "line_no")) == [
        (1, 1),
        (2, 3),
        (3, 1),
        (4, 2),
    ]
