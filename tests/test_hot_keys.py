"""Compare hot-key operators with brute-force results when one key has a third of the rows."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerline.operators import ordered
from ledgerline.operators.hot_keys import HotKeys, skew_join
from ledgerline.operators.time_windows import (
    Earliest,
    Latest,
    Sum,
    after,
    before,
    with_time_windows,
)
from ledgerline.plans.catalog import QUERIES
from ledgerline.schemas import TRANSACTION
from ledgerline.settings import overridden
from tests.support import (
    add_input_file,
    assert_tables_equal,
    timestamp_at,
    run_expected_query,
    frame,
    make_log_line,
    get_physical_plan,
    to_records,
    transaction,
    to_sorted_tuples,
)

ROW_SCHEMA = {"id": "bigint", "key": "string", "time": "timestamp", "value": "bigint"}


def make_skewed_rows(count: int = 300) -> list[tuple]:
    """Generate rows with a hot key, a hot null key, many tied timestamps and null values."""
    rng = random.Random(1)
    return [
        (
            row_id,
            rng.choice(["hot", None, f"k{rng.randrange(60)}"]),
            timestamp_at(microseconds=rng.choice([0, rng.randrange(40)])),
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for row_id in range(count)
    ]


def make_skewed_transactions(count: int = 400) -> list[dict]:
    """Generate skewed transactions near minute, hour, day and one-month dormancy boundaries."""
    rng = random.Random(2)
    return [
        transaction(
            index * 7 % 1009,
            account_id=rng.choice(["ACC-HOT", "", f"ACC-{rng.randrange(25)}"]),
            amount=Decimal(
                rng.choice(["40", "40", "50", "0", "-3.5", "5000", f"{index}.25"])
            ),
            currency=rng.choice(["USD", "USD", None, "EUR "]),
            transaction_type=rng.choice(
                ["deposit", "deposit", "withdraw", "transfer", "fee"]
            ),
            description=rng.choice([None, None, None, ""]),
            created_at=timestamp_at(
                days=rng.choice([0, 0, 1, 31, 67, 68]),
                hours=rng.choice([0, 0, 1]),
                seconds=rng.choice([0, 0, 60, 120]),
                microseconds=rng.choice([0, 0, 1]),
            ),
        )
        for index in range(count)
    ]


def test_only_hot_keys_are_split_into_bounded_slices(spark, tiny_slices):
    df = spark.range(60_000).selectExpr("id", "if(id < 20000, -1, id div 10) as key")
    hot_keys = HotKeys.find(df, ["key"], ["id"])
    slice_sizes = hot_keys.with_slice(df).groupBy("key", "_slice").count().collect()
    slices_per_key = Counter(row["key"] for row in slice_sizes)
    assert max(row["count"] for row in slice_sizes) < 2 * hot_keys.limit < 4_000
    assert [key for key, count in slices_per_key.items() if count > 1] == [-1]


def test_uniform_distribution_has_no_hot_keys(spark, tiny_slices):
    assert not HotKeys.find(spark.range(60_000).selectExpr("id div 10 as key"), ["key"])


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_scan_groups_matches_brute_force(spark, either_path, keys):
    rows = make_skewed_rows()
    result_df = ordered.scan_groups(
        frame(spark, ROW_SCHEMA, rows),
        keys,
        ["time", "id"],
        {
            "place": ordered.long_row_number(),
            "so_far": ordered.running_sum("value"),
            "to_come": ordered.running_min("value", backward=True),
            "before": ordered.lag_value("value"),
            "after": ordered.lead_value("value"),
            "greatest": ordered.group_aggregate(F.max, "value"),
        },
        {"peak": ordered.running_max("so_far")},
    )

    def agg_non_null(agg_func, values):
        non_null = [value for value in values if value is not None]
        return agg_func(non_null) if non_null else None

    groups = {}
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        groups.setdefault(row[1] if keys else (), []).append(row)
    expected = []
    for group in groups.values():
        values = [row[3] for row in group]
        running_sums = [agg_non_null(sum, values[: i + 1]) for i in range(len(group))]
        padded = [None, *values, None]
        for i, row in enumerate(group):
            running_values = (i + 1, running_sums[i], agg_non_null(min, values[i:]))
            max_values = (
                agg_non_null(max, values),
                agg_non_null(max, running_sums[: i + 1]),
            )
            expected.append(
                (*row, *running_values, padded[i], padded[i + 2], *max_values)
            )
    assert to_sorted_tuples(result_df) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how):
    facts = frame(spark, ROW_SCHEMA, make_skewed_rows())
    labels = [("hot", 1), ("hot", 2), ("k1", 3), ("absent", 4), (None, 5)]
    lookup = frame(spark, {"key": "string", "label": "int"}, labels)
    assert HotKeys.find(facts, ["key"])
    assert_tables_equal(
        skew_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_time_windows_match_brute_force(spark, either_path):
    rows = make_skewed_transactions()
    created_at = col("created_at")
    windowed_df = with_time_windows(
        frame(spark, TRANSACTION, rows),
        last_hour=Sum(lit(1), before(3600)),
        next_day=Sum(col("amount"), after(86_400, own_instant=True), per=("currency",)),
        latest=Latest(created_at, before()),
        earliest=Earliest(created_at, before(60, own_instant=True)),
    )
    actual = to_records(windowed_df)
    assert len(actual) == len(rows)
    for row in actual:
        account_txns = [
            ((txn["created_at"] - row["created_at"]).total_seconds(), txn)
            for txn in rows
            if txn["account_id"] == row["account_id"]
        ]
        same_currency = [
            (gap, t["amount"])
            for gap, t in account_txns
            if t["currency"] == row["currency"]
        ]
        assert row["last_hour"] == sum(-3600 <= gap < 0 for gap, _ in account_txns)
        assert row["next_day"] == sum(
            amount for gap, amount in same_currency if 0 <= gap <= 86_400
        )
        assert row["latest"] == max(
            (t["created_at"] for gap, t in account_txns if gap < 0), default=None
        )
        assert row["earliest"] == min(
            t["created_at"] for gap, t in account_txns if gap >= -60
        )


@pytest.fixture(scope="module")
def skewed_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("skewed")
    rng = random.Random(3)
    day = date(2025, 1, 1)
    add_input_file(data_dir, "bank_transactions", make_skewed_transactions())
    customers = [1] * 40 + [2, None, None, *range(10, 50)]
    add_input_file(
        data_dir,
        "sale",
        [
            (n, day, "completed", Decimal(5), customer)
            for n, customer in enumerate(customers)
        ],
    )
    users = (
        ["user_2"] * 40 + ["guest"] * 20 + ["user_1", "user_1", "user_10", "user_99"]
    )
    add_input_file(
        data_dir,
        "payment_events",
        [
            (n, "transaction", user, None, str(day), "5", None)
            for n, user in enumerate(users)
        ],
    )
    versions = [
        (
            n,
            rng.choice(["hot", f"a/{n}"]),
            timestamp_at(days=-rng.randrange(30) * 9),
            n,
            rng.random() < 0.2,
        )
        for n in range(120)
    ]
    add_input_file(data_dir, "object_versions", versions)
    log_lines = [
        make_log_line(
            f"R{n}",
            timestamp_at(days=rng.randrange(-40, 50) * 9).strftime(
                "%d/%b/%Y:%H:%M:%S +0000"
            ),
            operation="REST.GET.OBJECT",
            key=rng.choice(["hot", "-", f"a/{n}"]),
        )
        for n in range(120)
    ]
    add_input_file(
        data_dir,
        "access_log_lines",
        [("log", n, line) for n, line in enumerate(log_lines, 1)],
    )
    offsets = [(rng.randrange(2), offset) for offset in rng.sample(range(400), 300)]
    add_input_file(
        data_dir,
        "topic_records",
        [
            (p, o, timestamp_at(days=89, seconds=o // 390 * 40), None, "é" * (o // 9))
            for p, o in offsets * 2
        ],
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "account_running_net_flow",
        "amount_outliers",
        "double_submitted_transactions",
        "dormant_account_reactivations",
        "pass_through_deposits",
        "split_deposit_alerts",
        "transaction_velocity_features",
        "match_events_to_sales",
        "settle_sales_one_to_one",
        "object_version_history",
        "reads_by_storage_tier",
        "apply_topic_retention",
        "archive_topic_with_manifest",
        "size_or_age_batches",
        "topic_offset_gaps",
    ],
)
def test_sliced_query_matches_reference_sql(spark, tiny_slices, skewed_data, name):
    expected = run_expected_query(skewed_data, name)
    assert expected.num_rows > 0
    assert_tables_equal(QUERIES[name](spark, skewed_data), expected)


@pytest.mark.parametrize(
    "name", ["account_running_net_flow", "transaction_velocity_features"]
)
def test_sliced_plan_scans_source_at_most_twice(spark, tiny_slices, skewed_data, name):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(QUERIES[name](spark, str(skewed_data)))
    assert "_slice" in plan
    assert plan.count("bank_transactions.parquet") in (1, 2)
