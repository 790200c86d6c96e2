"""Tests for payment graph operators on long chains, hubs and users linked to every merchant."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import count, spark_partition_id

from ledgerline.operators import network
from ledgerline.operators.components import large_star, small_star
from ledgerline.operators.hot_keys import HotKeys
from ledgerline.operators.overlap import compute_merchant_overlap
from ledgerline.plans.payments import type_payment_events
from tests.support import (
    add_input_file,
    assert_tables_equal,
    run_expected_query,
    to_records,
    to_sorted_tuples,
)


def make_payment_events(
    spark, data_dir, edges: list[tuple], get_event_type=lambda merchant: "transaction"
):
    rows = [
        (n, get_event_type(m), f"user_{u}", f"merchant_{m}")
        for n, (u, m) in enumerate(edges)
    ]
    add_input_file(data_dir, "payment_events", rows)
    return type_payment_events(spark, str(data_dir))


def make_visits_with_heavy_users() -> list[tuple]:
    rng = random.Random(7)
    light_user_visits = [
        (user, rng.randrange(25))
        for user in range(10, 90)
        for _ in range(rng.randint(1, 3))
    ]
    heavy_user_visits = [
        (user, m) for user in range(5) for m in rng.sample(range(30), 30 - 5 * user)
    ]
    return light_user_visits + heavy_user_visits + [(user, 0) for user in range(10, 70)]


def test_connected_components_span_long_chains(spark, tmp_path, tiny_slices):
    merchants = random.Random(8).sample(range(100, 1000), 80)
    chain = [
        (user, merchants[user + offset]) for user in range(79) for offset in (0, 1)
    ]
    star = [(1000 + n, merchant) for n in range(20) for merchant in (2000, 2001 + n)]
    below_threshold = [(1000, merchants[0])] * 2
    events = make_payment_events(
        spark, tmp_path, (chain + star + [(5000, 5000)]) * 3 + below_threshold
    )
    components = network.find_payment_components(events).toArrow()
    assert {row[2:] for row in to_sorted_tuples(components)} == {
        (min(merchants), 79, 80),
        (2000, 20, 21),
        (5000, 1, 1),
    }
    assert_tables_equal(
        components, run_expected_query(tmp_path, "payment_network_components")
    )


@pytest.mark.parametrize("hub", [-1, 10_000], ids=["least node", "greatest node"])
def test_hub_edges_are_distributed_across_partitions(
    spark, tiny_slices, fixed_partitions, hub
):
    edges = spark.range(4000).selectExpr(
        f"greatest(id, {hub}) node", f"least(id, {hub}) leader"
    )
    hubs = HotKeys.find(
        edges.selectExpr("explode(array(node, leader)) as node"), ["node"]
    )
    large_star_df = large_star(edges, hubs)
    for step_df in (large_star_df, small_star(large_star_df, hubs)):
        partition_sizes = step_df.groupBy(spark_partition_id()).agg(
            count("leader").alias("links")
        )
        assert max(row["links"] for row in partition_sizes.collect()) < 2000


@pytest.mark.parametrize("min_shared", [1, 3])
def test_overlap_matches_brute_force_with_heavy_users(
    spark, tmp_path, tiny_slices, min_shared
):
    visits = make_visits_with_heavy_users()
    users_by_merchant = {}
    for user, merchant in visits:
        users_by_merchant.setdefault(merchant, set()).add(user)
    expected = [
        (
            a,
            b,
            len(shared),
            len(shared) / len(users_by_merchant[a] | users_by_merchant[b]),
        )
        for a, b in combinations(sorted(users_by_merchant), 2)
        if len(shared := users_by_merchant[a] & users_by_merchant[b]) >= min_shared
    ]
    events = make_payment_events(spark, tmp_path, visits)
    assert (
        to_sorted_tuples(
            compute_merchant_overlap(events, min_shared, heavy_user_merchants=4)
        )
        == expected
    )


def test_user_linked_to_all_merchants_does_not_explode_candidate_pairs(spark):
    heavy_user_df = spark.range(200_000).selectExpr(
        "0L as user_id", "id as merchant_id"
    )
    light_users_df = spark.range(1, 3).selectExpr(
        "id as user_id", "explode(array(5L, 6L))"
    )
    events = heavy_user_df.union(light_users_df).selectExpr(
        "*", "'transaction' as type"
    )
    assert to_sorted_tuples(compute_merchant_overlap(events)) == [(5, 6, 3, 1.0)]


def test_risk_propagation_through_hubs_matches_reference_sql(
    spark, tmp_path, tiny_slices
):
    events = make_payment_events(
        spark,
        tmp_path,
        make_visits_with_heavy_users(),
        lambda m: "chargeback" if m < 3 else None,
    )
    risks = network.compute_chargeback_risk(events).toArrow()
    assert sum(row["risk"] for row in to_records(risks)) == pytest.approx(1)
    assert_tables_equal(
        risks, run_expected_query(tmp_path, "chargeback_risk_propagation")
    )


def test_risk_is_zero_without_chargebacks(spark, tmp_path):
    risks = network.compute_chargeback_risk(
        make_payment_events(spark, tmp_path, [(1, 1)]), steps=1
    )
    assert to_sorted_tuples(risks) == [("merchant", 1, 0.0), ("user", 1, 0.0)]
