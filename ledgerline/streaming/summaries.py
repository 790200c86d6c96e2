"""Streaming aggregates of the topic, merged incrementally without rescanning processed data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.money import total
from ledgerline.functions.utc import HOUR, period_start
from ledgerline.operators.hot_keys import skew_join
from ledgerline.operators.keyed import (
    semi_join_on_keys,
    prune_by_ranges,
    anti_join_on_keys,
)
from ledgerline.operators.messages import decode_valid_messages
from ledgerline.operators.requests import fill_default_currency
from ledgerline.schemas import MONEY, TOTAL, TRANSACTION, Schema, select_fields
from ledgerline.sources.batch_table import BatchTable
from ledgerline.sources.numbered_table import Transform
from ledgerline.sources.topic import DEFAULT_TOPIC, Topic, open_topic
from ledgerline.streaming.runner import BatchChange, FirstMessageTable, start


@dataclass(frozen=True)
class Summary:
    """An incrementally maintained aggregate of transactions.

    `of_one` maps each transaction to a partial aggregate, and `merge` combines partials by key.
    `with_keys` adds derived grouping keys. Measures in `sums` are retracted by subtraction, whereas
    `extremes` (min/max) must be recomputed when the transaction that set them is retracted.
    """

    name: str
    schema: Schema
    keys: Sequence[str]
    sums: Sequence[str]
    extremes: Sequence[str]
    fields: Sequence[str]
    of_one: Transform
    merge: Transform
    with_keys: Transform = lambda transactions: transactions

    def table(self, spark: SparkSession, output: str) -> BatchTable:
        return BatchTable(spark, f"{output}/{self.name}", self.schema, self.keys)

    def maintain(self, topic: Topic, output: str, once: bool) -> StreamingQuery:
        columns = select_fields(TRANSACTION, "id", *self.fields)
        keys = select_fields(self.schema, *self.keys)
        transactions = FirstMessageTable(
            topic.spark, f"{output}/transactions", columns | keys
        )
        table = self.table(topic.spark, output)

        def process_batch(records: DataFrame, batch_id: int) -> None:
            messages = fill_default_currency(
                decode_valid_messages(records, "record_value", list(columns))
            )
            self._apply(
                transactions.absorb(self.with_keys(messages), batch_id), table, batch_id
            )

        return start(topic.stream(), process_batch, f"{output}/checkpoint", once)

    def _apply(self, change: BatchChange, table: BatchTable, batch_id: int) -> None:
        added = self.of_one(change.added)
        retracted = self.of_one(change.withdrawn)
        if batch_id == 0 or retracted.isEmpty():
            table.merge(batch_id, added, self.merge)
            return
        deltas = added.union(
            retracted.withColumns({name: -col(name) for name in self.sums})
        )

        def recompute_aggregates(existing: DataFrame) -> DataFrame:
            joined = existing.alias("old").join(
                self.merge(retracted).alias("lost"), list(self.keys)
            )
            is_extreme_retracted = " or ".join(
                f"old.{name} = lost.{name}" for name in self.extremes
            )
            stale_keys = joined.filter(is_extreme_retracted).select(*self.keys)
            adjusted = anti_join_on_keys(
                self.merge(existing.unionByName(deltas)), stale_keys, self.keys
            )
            candidates = change.table.read(
                lambda df: prune_by_ranges(df, stale_keys, self.keys[0])
            )
            source_rows = skew_join(candidates, stale_keys, self.keys, "left_semi")
            return adjusted.unionByName(self.merge(self.of_one(source_rows)))

        table.revise(
            batch_id,
            lambda existing: semi_join_on_keys(existing, deltas, self.keys),
            recompute_aggregates,
        )


def _with_hour(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("hour_start", period_start("created_at", HOUR))


def _to_hourly_partials(transactions: DataFrame) -> DataFrame:
    return transactions.selectExpr(
        *HOURLY_TOTALS.keys,
        "1L as txn_count",
        "amount as total_amount",
        "amount as max_amount",
    )


def _merge_hourly_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*HOURLY_TOTALS.keys).agg(
        F.sum("txn_count").alias("txn_count"),
        total("total_amount").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
    )


HOURLY_TOTALS = Summary(
    name="hourly_totals",
    schema={
        "hour_start": "timestamp",
        "currency": "string",
        "transaction_type": "string",
        "txn_count": "bigint",
        "total_amount": TOTAL,
        "max_amount": MONEY,
    },
    keys=("hour_start", "currency", "transaction_type"),
    sums=("txn_count", "total_amount"),
    extremes=("max_amount",),
    fields=("amount", "currency", "transaction_type", "created_at"),
    of_one=_to_hourly_partials,
    merge=_merge_hourly_totals,
    with_keys=_with_hour,
)


def _to_profile_partials(transactions: DataFrame) -> DataFrame:
    return transactions.selectExpr(
        *ACCOUNT_PROFILES.keys,
        "1L as txn_count",
        "abs(amount) as volume",
        "created_at as first_at",
        "id as last_id",
        "created_at as last_at",
        "transaction_type as last_type",
        "amount as last_amount",
    )


def _merge_profiles(parts: DataFrame) -> DataFrame:
    latest = F.max(struct("last_at", "last_id", "last_type", "last_amount"))
    merged = parts.groupBy(*ACCOUNT_PROFILES.keys).agg(
        F.sum("txn_count").alias("txn_count"),
        total("volume").alias("volume"),
        F.min("first_at").alias("first_at"),
        latest.alias("latest"),
    )
    return merged.select("*", "latest.*").drop("latest")


ACCOUNT_PROFILES = Summary(
    name="account_profiles",
    schema={
        "account_id": "string",
        "currency": "string",
        "txn_count": "bigint",
        "volume": TOTAL,
        "first_at": "timestamp",
        "last_id": "bigint",
        "last_at": "timestamp",
        "last_type": "string",
        "last_amount": MONEY,
    },
    keys=("account_id", "currency"),
    sums=("txn_count", "volume"),
    extremes=("first_at", "last_id"),
    fields=("account_id", "amount", "currency", "transaction_type", "created_at"),
    of_one=_to_profile_partials,
    merge=_merge_profiles,
)


def stream_hours(
    spark: SparkSession,
    *,
    broker: str,
    output: str,
    topic: str = DEFAULT_TOPIC,
    once: bool = False,
) -> StreamingQuery:
    """Maintain totals by creation hour, currency and transaction type from the topic."""
    return HOURLY_TOTALS.maintain(open_topic(spark, broker, topic), output, once)


def stream_profiles(
    spark: SparkSession,
    *,
    broker: str,
    output: str,
    topic: str = DEFAULT_TOPIC,
    once: bool = False,
) -> StreamingQuery:
    """Maintain a profile for each account and currency from the topic."""
    return ACCOUNT_PROFILES.maintain(open_topic(spark, broker, topic), output, once)
