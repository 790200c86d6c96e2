"""Tests for model performance on holdout data and for model invariants."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from ledgerline.jobs.fraud import train_and_score
from ledgerline.models.anomalies import compute_anomaly_scores, flag_top_scores
from ledgerline.models.forecast import forecast_withdrawals
from ledgerline.models.fraud import get_latest_labels, with_history_features
from ledgerline.models.segments import segment_accounts
from ledgerline.plans import accounts, fraud
from ledgerline.schemas import FRAUD_LABEL, TRANSACTION
from ledgerline.sources.datasets import load, table_path
from tests.support import (
    add_input_file,
    assert_tables_equal,
    timestamp_at,
    run_expected_query,
    frame,
    message,
    to_records,
    run_sql,
    transaction,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def labels(sample_data) -> dict[int, bool]:
    query = """
        select txn_id, last(is_fraud order by labelled_at, is_fraud)
        from fraud_labels where is_fraud is not null group by txn_id"""
    return dict(to_sorted_tuples(run_sql(sample_data, query)))


def area_under_roc(scores: dict[int, float], labels: dict[int, bool]) -> float:
    positive_scores, negative_scores = (
        np.array(
            [score for txn_id, score in scores.items() if labels.get(txn_id) is label]
        )
        for label in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 50
    return (np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1) / 2


def get_ids_since_cutoff(transactions) -> list[int]:
    rows = to_records(transactions)
    return sorted(
        row["id"] for row in rows if row["created_at"] >= fraud.TRAINING_CUTOFF
    )


def test_latest_labels_ignore_nulls_and_prefer_fraud_on_ties(spark):
    label_rows = [
        (1, timestamp_at(), True),
        (1, timestamp_at(days=1), False),
        (1, timestamp_at(days=2), None),
        (3, timestamp_at(), None),
    ]
    labels_df = frame(
        spark,
        FRAUD_LABEL,
        [*label_rows, (2, timestamp_at(), True), (2, timestamp_at(), False)],
    )
    assert to_sorted_tuples(get_latest_labels(labels_df)) == [(1, False), (2, True)]
    assert to_sorted_tuples(
        get_latest_labels(labels_df, known_before=timestamp_at(days=1))
    ) == [(1, True), (2, True)]


def test_fraud_model_meets_holdout_auc_threshold_and_writes_metrics(
    spark, sample_data, labels, tmp_path
):
    scored = train_and_score(
        spark,
        table=table_path(sample_data, "bank_transactions"),
        labels=table_path(sample_data, "fraud_labels"),
        analytics=str(tmp_path),
        cutoff=fraud.TRAINING_CUTOFF,
    )
    rows = to_sorted_tuples(scored)
    transactions = run_sql(sample_data, "from bank_transactions")
    assert [txn_id for txn_id, _ in rows] == get_ids_since_cutoff(transactions)
    assert all(0 <= score <= 1 for _, score in rows)
    auc = area_under_roc(dict(rows), labels)
    assert auc >= 0.75
    (metrics,) = to_records(spark.read.parquet(str(tmp_path / "fraud_model_quality")))
    assert metrics["area_under_roc"] == pytest.approx(auc)


def test_history_features_do_not_leak_future_data(spark, small_data):
    transactions = load(spark, small_data, "bank_transactions")
    before_cutoff = "created_at < timestamp '2025-02-01 00:00:00Z'"
    full_history_features = with_history_features(transactions).filter(before_cutoff)
    assert_tables_equal(
        full_history_features, with_history_features(transactions.filter(before_cutoff))
    )


def test_single_class_training_data_falls_back_to_base_rate(spark, tmp_path):
    rows = [
        transaction(1),
        transaction(2, currency=None, created_at=timestamp_at(days=70)),
    ]
    add_input_file(tmp_path, "bank_transactions", rows)
    add_input_file(
        tmp_path,
        "fraud_labels",
        [
            (1, timestamp_at(), False),
            (1, timestamp_at(days=80), True),
            (9, timestamp_at(), True),
        ],
    )
    assert to_sorted_tuples(fraud.train_fraud_model(spark, str(tmp_path))) == [
        (2, pytest.approx(1 / 3))
    ]


def test_streaming_scores_meet_holdout_auc_threshold(spark, sample_data, labels):
    rows = to_sorted_tuples(fraud.stream_fraud_scores(spark, sample_data))
    deduplicated = run_expected_query(sample_data, "stream_dedup_transactions")
    assert [row[0] for row in rows] == get_ids_since_cutoff(deduplicated)
    assert all(0 <= score <= 1 for _, _, score in rows)
    assert area_under_roc({txn_id: score for txn_id, _, score in rows}, labels) >= 0.7


def test_streaming_scoring_keeps_first_duplicate_before_applying_cutoff(
    spark, tmp_path
):
    add_input_file(tmp_path, "bank_transactions", [])
    add_input_file(tmp_path, "fraud_labels", [])
    duplicates = [(1, 0, "A"), (1, 70, "B"), (2, 70, "C"), (2, 0, "D")]
    payloads = [
        message(txn_id, created_at=timestamp_at(days=day), account_id=account)
        for txn_id, day, account in duplicates
    ]
    add_input_file(
        tmp_path,
        "topic_records",
        [(0, n, timestamp_at(), None, payload) for n, payload in enumerate(payloads)],
    )
    assert to_sorted_tuples(fraud.stream_fraud_scores(spark, str(tmp_path))) == [
        (2, "C", 0.5)
    ]


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_data, labels):
    rows = to_sorted_tuples(fraud.transaction_anomaly_scores(spark, sample_data))
    assert len(rows) == run_sql(sample_data, "from bank_transactions").num_rows
    assert area_under_roc({txn_id: score for txn_id, score, _ in rows}, labels) >= 0.7
    top_k = math.ceil(len(rows) / 100)
    flags = [
        flagged for _, _, flagged in sorted(rows, key=lambda row: (-row[1], row[0]))
    ]
    assert flags == [True] * top_k + [False] * (len(rows) - top_k)


def test_identical_single_transaction_accounts_get_finite_scores_and_lowest_id_is_flagged(
    spark,
):
    rows = [
        transaction(n, account_id=f"A{n}", currency=None, amount=Decimal(0))
        for n in (3, 2, 5)
    ]
    scored = to_sorted_tuples(
        flag_top_scores(compute_anomaly_scores(frame(spark, TRANSACTION, rows)))
    )
    assert all(math.isfinite(score) for _, score, _ in scored)
    assert [(txn_id, flagged) for txn_id, _, flagged in scored] == [
        (2, True),
        (3, False),
        (5, False),
    ]


def test_segments_are_compact_and_non_empty(spark, sample_data):
    rows = to_sorted_tuples(accounts.account_segments(spark, sample_data))
    query = """
        select account_id, count(*), avg((transaction_type = 'deposit')::int)
        from bank_transactions group by all"""
    assert [row[:3] for row in rows] == to_sorted_tuples(run_sql(sample_data, query))
    features = np.array([(math.log(row[1]), *row[2:5]) for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[5] for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), segments].sum()
        <= 0.55 * (features**2).sum()
    )


@pytest.mark.parametrize("kinds", [["deposit"] * 3, ["deposit", "deposit", "fee"]])
def test_identical_accounts_share_segment_with_fewer_points_than_clusters(spark, kinds):
    rows = [
        transaction(n, account_id=f"A{n}", transaction_type=k)
        for n, k in enumerate(kinds)
    ]
    segments = [
        row[-1]
        for row in to_sorted_tuples(segment_accounts(frame(spark, TRANSACTION, rows)))
    ]
    assert segments[0] == segments[1]
    assert len(set(segments)) == len(set(kinds))


def test_forecast_from_single_day_is_constant_and_ignores_future_data(spark):
    days = [0, 0, 1, 1, 1]
    rows = [
        transaction(n, transaction_type="withdraw", created_at=timestamp_at(days=day))
        for n, day in enumerate(days)
    ]
    forecast = forecast_withdrawals(
        frame(spark, TRANSACTION, rows), date(2025, 1, 2), days=7
    )
    assert [row[2:] for row in to_sorted_tuples(forecast)] == [(3, 2.0, 2.0)] + [
        (0, 2.0, 2.0)
    ] * 6
