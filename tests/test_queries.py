"""Compare each exact query with its reference SQL and check its physical plan."""

import pyarrow.compute as pc
import pytest

from ledgerline.operators.keyed import semi_join_on_keys, prune_by_ranges
from ledgerline.plans.catalog import QUERIES
from ledgerline.plans.expected import load_expected_sql
from ledgerline.sources.datasets import load
from tests.awkward_tables import EdgeCaseTables
from tests.support import (
    assert_tables_equal,
    run_expected_query,
    to_sorted_tuples,
    written_plans,
)

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def on_samples(request, run_queries, sample_data):
    """Run the queries on sample data and check their write plans for forbidden nodes.

    Write plans are checked here because the returned DataFrames do not expose them.
    """
    with written_plans() as plans:
        results = run_queries(request, sample_data)
    assert not [
        plan for plan in plans for operator in FORBIDDEN_PLAN_NODES if operator in plan
    ]
    return results


@pytest.mark.parametrize("name", load_expected_sql())
def test_query_matches_reference_sql(on_samples, sample_data, capsys, name):
    result_df, actual = on_samples[name].result()
    expected = run_expected_query(sample_data, name)
    assert expected.num_rows > 0
    assert_tables_equal(actual, expected)
    plan = capture_plan(result_df, capsys)
    assert not [operator for operator in FORBIDDEN_PLAN_NODES if operator in plan]


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseTables(seed=1).write(data_dir)
    return data_dir


@pytest.fixture(scope="module")
def on_awkward_data(request, run_queries, awkward_data):
    return run_queries(request, awkward_data)


@pytest.mark.parametrize(
    ("name", "pushed_filter", "unread_column"),
    [
        ("apply_topic_retention", "GreaterThanOrEqual(record_ts", "record_key"),
        ("split_deposit_alerts", "EqualTo(transaction_type,deposit)", "description"),
        ("recurring_payments", "GreaterThan(amount", "description"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_data, capsys, name, pushed_filter, unread_column
):
    plan = capture_plan(QUERIES[name](spark, small_data), capsys)
    assert pushed_filter in plan
    assert unread_column not in plan


@pytest.mark.parametrize("key", ["id", "created_at", "account_id"])
def test_semi_join_pushes_down_key_range(spark, small_data, capsys, tiny_slices, key):
    transactions = load(spark, small_data, "bank_transactions")
    lookup_df = transactions.filter("transaction_type = 'transfer' and amount > 1000")
    matched_df = semi_join_on_keys(transactions, lookup_df, [key])
    plan = capture_plan(matched_df, capsys)
    assert f"GreaterThanOrEqual({key}," in plan
    assert "Subquery" not in plan
    assert_tables_equal(matched_df, transactions.join(lookup_df, key, "left_semi"))


def test_outlier_key_does_not_widen_pruning_range(spark, tiny_slices):
    keys_df = spark.range(99_990, 100_000).union(spark.range(7, 8))
    assert to_sorted_tuples(
        prune_by_ranges(spark.range(100_000), keys_df, "id")
    ) == to_sorted_tuples(keys_df)
    assert prune_by_ranges(spark.range(100), keys_df.filter("id < 0"), "id").isEmpty()
