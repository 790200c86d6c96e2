"""Jobs that train fraud models and score the transaction table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerline.jobs.reports import save_report
from ledgerline.models.backtest import build_rule_alerts, build_rule_scorecard
from ledgerline.models.fraud import (
    TRAINING_PARTITIONS,
    FraudModel,
    MessageScorer,
    get_latest_labels,
    evaluate_scores,
    with_history_features,
)
from ledgerline.schemas import FRAUD_LABEL, TRANSACTION
from ledgerline.scratch import staged
from ledgerline.sources.inputs import read_parquet


def train_and_score(
    spark: SparkSession,
    *,
    table: str,
    labels: str,
    analytics: str,
    cutoff: datetime,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Train on data available before `cutoff`, then score all transactions from `cutoff` onward.

    Writes `fraud_model`, `fraud_scores` and `fraud_model_quality`. Quality is evaluated on the
    scored transactions, which are held out from training.
    """
    labels_df = read_parquet(spark, labels, FRAUD_LABEL)
    model_path = f"{analytics}/fraud_model"
    with staged(
        with_history_features(read_parquet(spark, table, TRANSACTION))
    ) as features_df:
        FraudModel.train(features_df, labels_df, cutoff, model_path, partitions)
        holdout_df = features_df.filter(col("created_at") >= cutoff).drop("created_at")
        predictions_df = FraudModel.load(spark, model_path).score(holdout_df)
        scores_df = save_report(predictions_df, analytics, "fraud_scores")
    save_report(
        evaluate_scores(scores_df, get_latest_labels(labels_df)),
        analytics,
        "fraud_model_quality",
    )
    return scores_df


def train_message_scorer(
    spark: SparkSession,
    *,
    table: str,
    labels: str,
    model: str,
    cutoff: datetime,
    partitions: int = TRAINING_PARTITIONS,
) -> None:
    """Train and save the model used to score streaming messages."""
    transactions_df = read_parquet(spark, table, TRANSACTION)
    labels_df = read_parquet(spark, labels, FRAUD_LABEL)
    MessageScorer.train(transactions_df, labels_df, cutoff, model, partitions)


def backtest_rules(
    spark: SparkSession, *, table: str, labels: str, analytics: str
) -> DataFrame:
    """Backtest all fraud rules, saving the labelled alerts and a per-rule scorecard."""
    transactions_df = read_parquet(spark, table, TRANSACTION)
    labels_df = get_latest_labels(read_parquet(spark, labels, FRAUD_LABEL))
    alerts_df = save_report(
        build_rule_alerts(transactions_df, labels_df), analytics, "fraud_rule_alerts"
    )
    return save_report(
        build_rule_scorecard(alerts_df, transactions_df, labels_df),
        analytics,
        "fraud_rule_scores",
    )
