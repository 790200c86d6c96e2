"""Exact monetary aggregations and transaction type helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerline.schemas import TOTAL

DEFAULT_CURRENCY = "USD"
TRANSACTION_TYPES = ("deposit", "withdraw", "transfer")


def is_type(transaction_type: str) -> Column:
    return col("transaction_type") == transaction_type


def to_total_amount(amount: Column | str) -> Column:
    """Cast an amount to the `TOTAL` type, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def total(amount: Column | str = "amount", where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`, returning 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return to_total_amount(F.sum(amount if where is None else when(where, amount)))


def totals_by_type() -> list[Column]:
    """Return the `deposit_amount`, `withdraw_amount` and `transfer_amount` aggregates."""
    return [
        total(where=is_type(txn_type)).alias(f"{txn_type}_amount")
        for txn_type in TRANSACTION_TYPES
    ]


def net_flow() -> Column:
    """Return the signed balance change, or null for transfers, which have no direction."""
    return when(is_type("deposit"), col("amount")).when(
        is_type("withdraw"), -col("amount")
    )
