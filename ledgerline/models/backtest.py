"""Backtest the fraud rules against labelled transactions."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, explode, expr, lit, try_divide

from ledgerline.operators import fraud_rules

# Maps each rule name to its function and the output column holding the flagged transaction id.
RULES = {
    "amount_outliers": (fraud_rules.outlying_amounts, "id"),
    "double_submitted_transactions": (fraud_rules.double_submissions, "id"),
    "dormant_account_reactivations": (fraud_rules.reactivations, "id"),
    "pass_through_deposits": (fraud_rules.passed_through, "deposit_id"),
    "split_deposit_alerts": (fraud_rules.split_deposits, "id"),
}
ANY_RULE = "any"


def build_rule_alerts(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per `rule_name` and flagged `id`, with the transaction's label, if any."""
    rule_alerts = (
        rule(transactions).select(lit(name).alias("rule_name"), col(id_col).alias("id"))
        for name, (rule, id_col) in RULES.items()
    )
    return reduce(DataFrame.union, rule_alerts).join(labels, "id", "left")


def build_rule_scorecard(
    alerts: DataFrame, transactions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute per-rule and overall precision and recall, and count frauds flagged by one rule only."""
    total_frauds = (
        labels.filter("is_fraud").join(transactions, "id", "left_semi").count()
    )
    rule_alerts = alerts.withColumn("rules", count("*").over(Window.partitionBy("id")))
    any_rule_alerts = rule_alerts.withColumn("rule_name", lit(ANY_RULE)).distinct()
    # Add a placeholder row with a null id per rule, so rules with no alerts appear in the report.
    rule_name_col = explode(lit([*RULES, ANY_RULE])).alias("rule_name")
    placeholder_rows = alerts.sparkSession.range(1).select(rule_name_col)
    return (
        rule_alerts.union(any_rule_alerts)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("rule_name")
        .agg(
            count("id").alias("flagged_count"),
            count("is_fraud").alias("labelled_count"),
            count_if("is_fraud").alias("fraud_count"),
            count_if(expr("is_fraud and rules = 1")).alias("sole_fraud_count"),
        )
        .withColumn("rule_precision", try_divide("fraud_count", "labelled_count"))
        .withColumn("rule_recall", try_divide("fraud_count", lit(total_frauds)))
    )
