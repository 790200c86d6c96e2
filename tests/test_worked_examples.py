"""Test reports on small inputs against hand-calculated expected results."""

import hmac
import math
from datetime import date
from decimal import Decimal

import pytest

from ledgerline.jobs.reports import export_pseudonymous
from ledgerline.plans.catalog import QUERIES
from tests.support import (
    add_input_file,
    timestamp_at,
    make_log_line,
    message,
    to_records,
    transaction,
    to_sorted_tuples,
    written_plans,
)

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def date_at(day_offset: int) -> date:
    return timestamp_at(days=day_offset).date()


def transactions(*rows: tuple) -> list[dict]:
    """Build transactions from (account, day offset, amount, optional type) tuples."""
    return [
        transaction(
            n,
            account_id=account,
            created_at=timestamp_at(days=day_offset),
            amount=Decimal(amount),
            transaction_type=optional_type[0] if optional_type else "deposit",
        )
        for n, (account, day_offset, amount, *optional_type) in enumerate(rows, start=1)
    ]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name: str, **tables: list) -> list[tuple]:
        for table_name, rows in tables.items():
            add_input_file(tmp_path, table_name, rows)
        return to_sorted_tuples(QUERIES[query_name](spark, str(tmp_path)))

    return run_report


def test_partition_load(report):
    topic_records = [(0, 1, timestamp_at(), None, "abc")] * 2 + [
        (0, 2, timestamp_at()),
        (1, 1, timestamp_at(), "k", "é"),
    ]
    assert report("topic_partition_load", topic_records=topic_records) == [
        (JANUARY, 0, 2, 1, 3, 0.6, 3 / 2**28),
        (JANUARY, 1, 1, 0, 2, 0.4, 2 / 2**28),
    ]


def test_conflicting_duplicates(report):
    payloads = [
        message(1),
        message(2),
        message(2),
        message(1, amount=4, currency=None),
        "{",
    ]
    topic_records = [
        (0, n, timestamp_at(seconds=n), None, payload)
        for n, payload in enumerate(payloads)
    ]
    assert report("conflicting_message_copies", topic_records=topic_records) == [
        (1, "amount,currency", timestamp_at(), timestamp_at(seconds=3), 6)
    ]


def test_hourly_backlog(report):
    topic_records = [
        (0, n, timestamp_at(minutes=25 * n), None, message(n)) for n in (1, 2, 3)
    ]
    archive_lines = [
        ("a", 1, timestamp_at(minutes=30), message(1)),
        ("b", 1, timestamp_at(hours=4), message(2)),
    ]
    assert report(
        "hourly_archive_backlog",
        topic_records=topic_records,
        archive_lines=archive_lines,
    ) == [
        (timestamp_at(), 2, 1, 1),
        (timestamp_at(hours=1), 1, 0, 2),
        (timestamp_at(hours=4), 0, 1, 1),
    ]


def test_duplicate_archive_files(report):
    lines_by_file = {
        "first": [message(1), message(2)],
        "repeats": [message(2), message(1)],
        "with a cut line": [message(1), "{"],
        "with a new one": [message(1), message(3)],
    }
    archive_lines = [
        (name, n, timestamp_at(), line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines)
    ]
    assert report("repeated_archive_files", archive_lines=archive_lines) == [
        ("repeats", timestamp_at(), 2, 2 * len(message(1)))
    ]


def test_cohort_retention(report):
    rows = transactions(
        ("A", 0, 1), ("B", 4, 1), ("C", 5, 1), ("A", 12, 1), ("A", 13, 1)
    )
    assert report("account_cohort_retention", bank_transactions=rows) == [
        (date_at(-2), 0, 2, 2, 1.0),
        (date_at(-2), 2, 2, 1, 0.5),
        (date_at(5), 0, 1, 1, 1.0),
    ]


def test_rolling_active_accounts(report):
    rows = transactions(("A", 0, 1), ("B", 1, 1), ("B", 1, 1), ("B", 30, 1))
    assert [
        row[1:] for row in report("rolling_active_accounts", bank_transactions=rows)
    ] == [
        (1, 1, 1, 1),
        (1, 1, 2, 2),
        *[(0, 0, 2, 2)] * 5,
        (0, 0, 1, 2),
        *[(0, 0, 0, 2)] * 22,
        (0, 1, 1, 1),
    ]


def test_monthly_statements(report):
    rows = transactions(
        ("A", 0, 10), ("A", 30, 7, "transfer"), ("A", 59, 3, "withdraw")
    )
    assert [
        row[2:] for row in report("monthly_account_statements", bank_transactions=rows)
    ] == [
        (JANUARY, 2, 10, 0, 7, 0, 10),
        (FEBRUARY, 0, 0, 0, 0, 10, 10),
        (MARCH, 1, 0, 3, 0, 10, 7),
    ]


def test_top_accounts(report):
    rows = transactions(
        ("Z", 0, -6), ("Z", 1, 4), *((account, 2, 1) for account in "ABCDEFGHIJ")
    )
    assert [
        row[2:] for row in report("top_accounts_by_volume", bank_transactions=rows)
    ] == [
        (1, "Z", 2, 10, 0.5),
        *(
            (rank, account, 1, 1, 0.05)
            for rank, account in enumerate("ABCDEFGHI", start=2)
        ),
    ]


def test_control_totals(report):
    next_day_fields = {"created_at": timestamp_at(days=1)}
    assert report(
        "daily_control_totals",
        bank_transactions=[transaction(1), transaction(2, **next_day_fields)],
        topic_records=[
            (0, 1, timestamp_at(), None, message(1)),
            (0, 2, timestamp_at(), None, message(2, **next_day_fields)),
        ],
        archive_lines=[
            ("a", 1, timestamp_at(), message(1, currency=None)),
            ("a", 2, timestamp_at(), message(1)),
        ],
    ) == [
        (date_at(0), "USD", 1, 1, 1, 10, 10, 10, True),
        (date_at(1), "USD", 1, 1, 0, 10, 10, 0, False),
    ]


def test_delivery_lag(report):
    lags = [*range(1, 20), 86_400]
    archive_lines = [
        (f"file{n}", 1, timestamp_at(seconds=lag + 0.9), message(n))
        for n, lag in enumerate(lags)
    ]
    assert report("archive_delivery_lag", archive_lines=archive_lines) == [
        (date_at(0), 20, 10, 19, 86_400, 86_400, 1)
    ]


def test_recurring_payments(report):
    days_by_account = {
        "regular": (0, 6, 6, 15),
        "uneven": (0, 6, 16),
        "too often": (0, 5, 10),
        "rare": (0, 7),
    }
    rows = transactions(
        *(
            (account, day, 9)
            for account, days in days_by_account.items()
            for day in days
        )
    )
    assert report("recurring_payments", bank_transactions=rows) == [
        ("regular", "USD", "deposit", 9, 3, date_at(0), date_at(15), 6, 9)
    ]


def test_fraud_rule_backtest(report):
    rows = transactions(("A", 0, 5), ("A", 0, 5), ("A", 40, 1), ("B", 0, 1))
    labels = [(2, timestamp_at(), False), (2, timestamp_at(days=1), True)]
    labels += [
        (3, timestamp_at(), False),
        (4, timestamp_at(), True),
        (9, timestamp_at(), True),
    ]
    no_alert_metrics = (0, 0, 0, 0, None, 0.0)
    assert report(
        "backtest_fraud_rules", bank_transactions=rows, fraud_labels=labels
    ) == [
        ("amount_outliers", *no_alert_metrics),
        ("any", 2, 2, 1, 1, 0.5, 0.5),
        ("dormant_account_reactivations", 1, 1, 0, 0, 0.0, 0.0),
        ("double_submitted_transactions", 1, 1, 1, 1, 1.0, 0.5),
        ("pass_through_deposits", *no_alert_metrics),
        ("split_deposit_alerts", *no_alert_metrics),
    ]


def test_object_change_attribution(report, either_path):
    def make_put_log_line(request_id: str, minute: int, role: str) -> str:
        timestamp = f"01/Jan/2025:00:{minute:02}:00 +0000"
        return make_log_line(request_id, timestamp, "-", f"role/{role}", key="k")

    log_lines = [make_put_log_line("R1", 1, "etl")] * 2 + [
        make_put_log_line("R3", 12, "admin"),
        make_put_log_line("R2", 10, "etl"),
    ]
    change_offsets = [-1, 120, 121, 660]
    assert report(
        "attribute_object_changes",
        object_versions=[
            (n, "k", timestamp_at(seconds=offset), 1, False)
            for n, offset in enumerate(change_offsets)
        ],
        access_log_lines=[("log", n, line) for n, line in enumerate(log_lines)],
    ) == [
        (0, "k", 0, None, None, None, "before_logs"),
        (1, "k", 1, "R1", "etl", None, "attributed"),
        (2, "k", 0, None, None, None, "unlogged"),
        (3, "k", 2, "R3", "admin", None, "ambiguous"),
    ]


def test_feature_drift(report):
    rows = transactions(("A", 0, 5), ("A", 61, 6))
    # The proportions of the two amount bins shift from 3/4 and 1/4 to 1/4 and 3/4.
    assert report("transaction_feature_drift", bank_transactions=rows) == [
        (date_at(61), "amount", 1, pytest.approx(math.log(3))),
        *(
            (date_at(61), feature, 1, 0.0)
            for feature in ("currency", "hour", "transaction_type")
        ),
    ]


@pytest.mark.parametrize("secret", [b"made up", b"made up and long" * 9])
def test_tokens_are_hmacs_reversible_only_via_private_mapping(spark, tmp_path, secret):
    accounts = ["ACC-1", "ACC-1", "acc-1 ", "", "\u00e9", "e\u0301"]
    table = add_input_file(
        tmp_path, "bank_transactions", transactions(*((a, 0, 1) for a in accounts))
    )
    output_paths = {name: str(tmp_path / name) for name in ("raw", "analytics")}
    with written_plans() as plans:
        for _ in range(2):
            pseudonymized_df = export_pseudonymous(
                spark, table=table, secret=secret, **output_paths
            )
    tokens = [
        hmac.new(secret, account.encode(), "sha256").hexdigest() for account in accounts
    ]
    assert to_sorted_tuples(pseudonymized_df) == [
        (n, token, 1, "USD", "deposit", timestamp_at(), "pending")
        for n, token in enumerate(tokens, start=1)
    ]
    token_mapping = to_records(
        spark.read.parquet(f"{output_paths['raw']}/account_tokens")
    )
    assert sorted(tuple(row.values()) for row in token_mapping) == sorted(
        set(zip(accounts, tokens))
    )
    assert not any("0x" in plan for plan in plans)
