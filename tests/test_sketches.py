"""Compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from ledgerline.operators import sketches
from ledgerline.plans import topic
from tests.support import to_records, run_sql, to_sorted_tuples


def test_sketches_are_compact_and_mergeable_at_high_cardinality(spark):
    transactions = spark.range(300_000).selectExpr(
        "string(id div 2) as account_id",
        "timestamp_seconds(86400 * (id & 1)) as created_at",
    )
    daily_sketches = sketches.build_daily_account_sketches(transactions)
    assert all(len(row["accounts"]) < 20_000 for row in to_records(daily_sketches))
    for row in to_records(sketches.estimate_active_accounts(daily_sketches)):
        assert row["account_estimate"] == pytest.approx(150_000, rel=0.05)


def assert_quantiles_within_tolerance(estimates: tuple, sorted_amounts: list) -> None:
    count, minimum, *quantiles, maximum = estimates
    assert (count, minimum, maximum) == (
        len(sorted_amounts),
        sorted_amounts[0],
        sorted_amounts[-1],
    )
    for probability, value in zip((0.5, 0.9, 0.99), quantiles):
        min_rank = bisect_left(sorted_amounts, value) + 1
        max_rank = bisect_right(sorted_amounts, value)
        tolerance = 0.001 * count + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_quantiles_are_within_tolerance_for_group_much_larger_than_sketch(spark):
    transactions = spark.range(200_000).selectExpr(
        "timestamp_seconds(0) as created_at",
        "string(null) as currency",
        "'deposit' as transaction_type",
        "cast(hash(id) / 100 as decimal(10,2)) as amount",
    )
    (row,) = to_sorted_tuples(sketches.estimate_amount_quantiles(transactions))
    assert_quantiles_within_tolerance(
        row[3:], sorted(transactions.toArrow()["amount"].to_pylist())
    )


def test_heavy_hitters_match_exact_counts_at_one_percent_threshold(spark, sample_data):
    keys = run_sql(
        sample_data, "select record_key from topic_records where record_key is not null"
    )
    counts = Counter(keys["record_key"].to_pylist())
    total = counts.total()
    expected = sorted(
        (key, count, total) for key, count in counts.items() if count * 100 >= total
    )
    assert to_sorted_tuples(topic.approx_heavy_accounts(spark, sample_data)) == expected


def test_finds_heavy_hitter_at_threshold_among_unique_keys(spark):
    records_df = spark.range(100_000).selectExpr(
        "if(id % 100 = 0, '', string(id)) as record_key"
    )
    assert to_sorted_tuples(sketches.find_heavy_hitters(records_df)) == [
        ("", 1000, 100_000)
    ]
