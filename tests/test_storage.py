"""Boundary tests for object versions, storage tiers and access logs.

Malformed log lines are synthetic.
"""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from ledgerline.operators import access, object_versions
from ledgerline.plans import storage
from ledgerline.schemas import ACCESS_LOG_LINE, OBJECT_VERSION
from ledgerline.settings import overridden
from ledgerline.sources.datasets import load
from ledgerline.sources.inputs import read_access_logs
from ledgerline.streaming.runner import start
from tests.support import (
    START,
    add_input_file,
    assert_tables_equal,
    timestamp_at,
    run_expected_query,
    frame,
    make_log_line,
    to_sorted_tuples,
)


def parse(spark, lines: list[str]):
    rows = [("log", n, line) for n, line in enumerate(lines)]
    return access.parse_log_lines(frame(spark, ACCESS_LOG_LINE, rows))


def test_storage_tiers_transition_at_age_thresholds(spark):
    ages = (29, 30, 89, 90, 364, 365)
    versions = [
        (age, f"k{age}", timestamp_at(days=1 - age, seconds=-1), None, False)
        for age in ages
    ]
    tiers = object_versions.assign_tiers(frame(spark, OBJECT_VERSION, versions), START)
    assert to_sorted_tuples(
        tiers.select("age_days", "storage_tier", "next_move_on")
    ) == [
        (29, "STANDARD", timestamp_at(days=1).date()),
        (30, "STANDARD_IA", timestamp_at(days=60).date()),
        (89, "STANDARD_IA", timestamp_at(days=1).date()),
        (90, "GLACIER", timestamp_at(days=275).date()),
        (364, "GLACIER", timestamp_at(days=1).date()),
        (365, "DEEP_ARCHIVE", None),
    ]


def test_delete_marker_takes_effect_at_its_timestamp(spark):
    rows = [
        (5, "k", timestamp_at(days=-1), 1, False),
        (2, "k", START, None, True),
        (1, "k", START, 3, False),
    ]
    versions = frame(spark, OBJECT_VERSION, rows)
    before_delete = timestamp_at(microseconds=-1)
    snapshot = object_versions.list_objects_as_of(versions, before_delete)
    assert to_sorted_tuples(snapshot) == [("k", 5, timestamp_at(days=-1), 1)]
    assert object_versions.list_objects_as_of(versions, START).isEmpty()
    plan = object_versions.build_restore_plan(versions, before_delete, START)
    assert to_sorted_tuples(plan) == [("k", "undelete", 5, None, 1)]


def test_snapshot_includes_version_written_at_snapshot_time(spark):
    rows = [
        (1, "a/b/c", START, 1, False),
        (2, "a/b/c", timestamp_at(microseconds=1), 20, False),
    ]
    versions = frame(
        spark,
        OBJECT_VERSION,
        [*rows, (3, "loose", timestamp_at(days=-999), None, False)],
    )
    monthly_storage = object_versions.compute_monthly_storage(
        versions, date(2025, 1, 1), date(2025, 2, 1)
    )
    assert to_sorted_tuples(monthly_storage) == [
        (date(2025, 1, 1), "", "DEEP_ARCHIVE", 1, 0),
        (date(2025, 1, 1), "a", "STANDARD", 1, 1),
        (date(2025, 2, 1), "", "DEEP_ARCHIVE", 1, 0),
        (date(2025, 2, 1), "a", "STANDARD_IA", 1, 20),
    ]


def test_log_parser_handles_utc_offsets_null_placeholders_and_requester_paths(spark):
    lines = [
        make_log_line(time="31/Dec/2024:18:30:00 -0530") + ' ignored "tail',
        make_log_line(
            requester="plain", operation="REST.HEAD.OBJECT", status="-", sent="-"
        ),
        make_log_line(requester="-", operation="-"),
        make_log_line(requester="ends/"),
    ]
    columns = ("line_no", "ts", "principal", "action_name", "http_status", "bytes_sent")
    assert to_sorted_tuples(parse(spark, lines).select(*columns)) == [
        (0, START, "producer", "PutObject", 200, 10),
        (1, START, "plain", "REST.HEAD.OBJECT", None, None),
        (2, START, None, None, 200, 10),
        (3, START, "", "PutObject", 200, 10),
    ]


def test_invalid_log_lines_are_flagged_malformed_with_null_fields(spark):
    invalid_times = [
        "29/Feb/2025:00:00:00",
        "01/JAN/2025:00:00:00",
        "01/Jan/2025:00:60:00",
    ]
    lines = [
        "",
        make_log_line()[:-3],
        make_log_line().replace(" ", "  ", 1),
        make_log_line(status="2000"),
        make_log_line(sent="1" * 19),
        make_log_line() + "\n",
        *[make_log_line(time=f"{time} +0000") for time in invalid_times],
    ]
    parsed = parse(spark, lines).select(
        "reason", "request_id", "bucket_name", "http_status"
    )
    assert to_sorted_tuples(parsed) == [("malformed", None, None, None)] * len(lines)


def test_audit_matches_grants_by_wildcard_prefix_and_endpoint(spark, tmp_path):
    prefix_grant = ("role", "producer", "private", "transactions/", "PutObject", False)
    grants = [
        prefix_grant,
        prefix_grant,
        ("bucket", "producer", "private", "", "PutObject", False),
        ("bucket", "*", "private", "", "GetObject", True),
        ("role", "*", "*", "open_", "*", False),
        ("role", "nobody", "*", "", "*", False),
    ]
    expected_labels = {
        make_log_line(): "role_grant",
        make_log_line(key="archive/a.json"): "bucket_grant_only",
        make_log_line(requester="role/Producer"): "no_grant",
        make_log_line(
            requester="-", operation="REST.GET.OBJECT", ip="10.0.0.1"
        ): "bucket_grant_only",
        make_log_line(
            requester="*", operation="REST.GET.OBJECT", ip="100.0.0.1"
        ): "no_grant",
        make_log_line(operation="REST.GET.OBJECT", ip="-"): "no_grant",
        make_log_line(requester="*", operation="-", key="open_1"): "role_grant",
        make_log_line(requester="-", key="openX1"): "no_grant",
    }
    add_input_file(tmp_path, "access_grants", grants)
    lines = [*expected_labels, make_log_line(), "cut"]
    add_input_file(
        tmp_path, "access_log_lines", [("log", n, line) for n, line in enumerate(lines)]
    )
    audit = storage.audit_bucket_access(spark, str(tmp_path))
    assert to_sorted_tuples(audit.select("line_no", "access_label")) == list(
        enumerate(expected_labels.values())
    )
    usage = storage.grant_usage_review(spark, str(tmp_path))
    assert_tables_equal(usage, run_expected_query(tmp_path, "grant_usage_review"))


def test_salted_grant_join_matches_broadcast_join(spark, small_data, tiny_slices):
    requests = access.parse_log_lines(load(spark, small_data, "access_log_lines"))
    grants = load(spark, small_data, "access_grants")
    salted_df, broadcast_df = (
        access.with_matching_grants(requests, grants, limit) for limit in (0, 1000)
    )
    select_exprs = ("line", "sort_array(grants)")
    assert_tables_equal(
        salted_df.selectExpr(*select_exprs), broadcast_df.selectExpr(*select_exprs)
    )


def test_large_log_file_is_split_across_tasks_with_correct_line_numbers(
    spark, tmp_path, either_path
):
    log_lines = [make_log_line(f"R{n}") for n in range(300)]
    (tmp_path / "hour-1").write_text("\r\n".join(log_lines))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = read_access_logs(spark, str(tmp_path))
    assert len(lines_df.inputFiles()) > 5
    assert to_sorted_tuples(lines_df.select("line_no", "line")) == list(
        enumerate(log_lines, start=1)
    )


def test_stream_fails_when_log_file_is_deleted(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (log_file := tmp_path / "logs" / "hour-1").write_text(make_log_line())

    def delete_then_read(batch_df, _):
        log_file.unlink()
        batch_df.collect()

    stream = read_access_logs(spark, str(log_file.parent), stream=True)
    with pytest.raises(StreamingQueryException, match="hour-1"):
        start(
            stream, delete_then_read, str(tmp_path / "checkpoint"), once=True
        ).awaitTermination()
