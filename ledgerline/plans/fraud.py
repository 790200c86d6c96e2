"""Queries for rule-based and model-based fraud detection."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.fraud import backtest_rules, train_and_score, train_message_scorer
from ledgerline.models.anomalies import compute_anomaly_scores, flag_top_scores
from ledgerline.models.drift import compute_weekly_drift
from ledgerline.operators import fraud_rules
from ledgerline.scratch import create_scratch_dir
from ledgerline.sources.datasets import load, table_path, topic_location
from ledgerline.streaming.alerts import burst_alerts, stream_bursts
from ledgerline.streaming.transactions import read_fraud_scores, stream_scores

TRAINING_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def transaction_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features of recent account activity for each transaction, without lookahead."""
    return fraud_rules.velocity_features(load(spark, data_dir, "bank_transactions"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions far above their account's typical amount, using a robust statistic."""
    return fraud_rules.outlying_amounts(load(spark, data_dir, "bank_transactions"))


def double_submitted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate submissions, which occur because requests have no idempotency key."""
    return fraud_rules.double_submissions(load(spark, data_dir, "bank_transactions"))


def pass_through_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deposits where most of the amount is withdrawn within an hour."""
    return fraud_rules.passed_through(load(spark, data_dir, "bank_transactions"))


def split_deposit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: an account splitting a large sum into small deposits within a day."""
    return fraud_rules.split_deposits(load(spark, data_dir, "bank_transactions"))


def dormant_account_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reactivated after at least 30 inactive days, with their subsequent activity."""
    return fraud_rules.reactivations(load(spark, data_dir, "bank_transactions"))


def stream_account_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and return alerts for bursts of five or more transactions."""
    output_dir = create_scratch_dir(spark, "bursts")
    stream_bursts(
        spark, **topic_location(data_dir), output=output_dir, once=True
    ).awaitTermination()
    return burst_alerts(spark, output_dir).read()


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction and flag the top 1%."""
    return flag_top_scores(
        compute_anomaly_scores(load(spark, data_dir, "bank_transactions"))
    )


def _get_training_paths(data_dir: str) -> dict[str, str]:
    return {
        "table": table_path(data_dir, "bank_transactions"),
        "labels": table_path(data_dir, "fraud_labels"),
    }


def backtest_fraud_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alerts from five rules and return each rule's precision and recall."""
    analytics_dir = create_scratch_dir(spark, "analytics")
    return backtest_rules(
        spark, **_get_training_paths(data_dir), analytics=analytics_dir
    )


def transaction_feature_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Measure weekly feature drift from the training period to show when to retrain."""
    return compute_weekly_drift(load(spark, data_dir, "bank_transactions"), cutoff)


def train_fraud_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model on the labels known at `cutoff` and return scores for all later rows."""
    analytics_dir = create_scratch_dir(spark, "analytics")
    return train_and_score(
        spark, **_get_training_paths(data_dir), analytics=analytics_dir, cutoff=cutoff
    )


def stream_fraud_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model, score the topic stream with it and return the stored scores."""
    output_dir = create_scratch_dir(spark, "scores")
    model_path = f"{output_dir}/model"
    train_message_scorer(
        spark, **_get_training_paths(data_dir), model=model_path, cutoff=cutoff
    )
    stream_scores(
        spark,
        **topic_location(data_dir),
        model=model_path,
        output=output_dir,
        once=True,
    ).awaitTermination()
    return read_fraud_scores(spark, output_dir)
