"""Queries on payment events and the user-merchant graph."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import network, overlap, payments
from ledgerline.sources.datasets import load


def type_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment events with user, merchant, date and amount parsed from strings."""
    return payments.parse_payment_events(load(spark, data_dir, "payment_events"))


def match_events_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to payments on user, date and amount."""
    events = type_payment_events(spark, data_dir)
    return payments.match_to_sales(load(spark, data_dir, "sale"), events)


def settle_sales_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders to payments one-to-one, keeping unpaid orders and surplus payments."""
    events = type_payment_events(spark, data_dir)
    return payments.reconcile_one_to_one(load(spark, data_dir, "sale"), events)


def merchant_daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate finished and open payments per merchant and day."""
    return payments.aggregate_daily_merchant_payments(
        type_payment_events(spark, data_dir)
    )


def merchant_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant pairs that share customers, which may indicate affiliation or collusion."""
    return overlap.compute_merchant_overlap(type_payment_events(spark, data_dir))


def payment_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users and merchants linked by repeated payments."""
    return network.find_payment_components(type_payment_events(spark, data_dir))


def chargeback_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk propagated to each user and merchant from merchants with chargebacks."""
    return network.compute_chargeback_risk(type_payment_events(spark, data_dir))
