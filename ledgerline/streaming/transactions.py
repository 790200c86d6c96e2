"""Streaming jobs that maintain one row per transaction id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.text import first_failure_reason
from ledgerline.functions.utc import plus_seconds
from ledgerline.models.fraud import MessageScorer
from ledgerline.operators.keyed import first_per_key
from ledgerline.operators.messages import (
    TOPIC_ORDER,
    triage_messages,
    decode_valid_messages,
)
from ledgerline.operators.topic_log import FLUSH_SECONDS, RECORD_KEY
from ledgerline.schemas import TOPIC_RECORD, TRANSACTION
from ledgerline.scratch import staged
from ledgerline.sources import lake
from ledgerline.sources.archive import Archive
from ledgerline.sources.batch_table import BatchTable
from ledgerline.sources.topic import DEFAULT_TOPIC, open_topic
from ledgerline.streaming.runner import FirstMessageTable, start

FRAUD_SCORE = {"id": "bigint", "account_id": "string", "fraud_score": "double"}
DELIVERY = {
    "id": "bigint",
    "published_at": "timestamp",
    "archived_at": "timestamp",
    "outcome": "string",
}


def get_transactions_table(spark: SparkSession, output: str) -> FirstMessageTable:
    return FirstMessageTable(spark, f"{output}/transactions", TRANSACTION)


def stream_transactions(
    spark: SparkSession,
    *,
    broker: str,
    output: str,
    topic: str = DEFAULT_TOPIC,
    once: bool = False,
) -> StreamingQuery:
    """Store deduplicated transactions from the topic and quarantine invalid messages."""
    transactions = get_transactions_table(spark, output)
    quarantine = lake.quarantine(spark, output, "topic_records", TOPIC_RECORD)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        with staged(triage_messages(records, "record_value")) as triaged:
            invalid = triaged.filter("reason is not null").dropDuplicates(RECORD_KEY)
            quarantine.append_missing(invalid, ["record_ts", *RECORD_KEY])
            transactions.absorb(triaged.filter("reason is null"), batch_id)

    return start(
        open_topic(spark, broker, topic).stream(),
        process_batch,
        f"{output}/checkpoint",
        once,
    )


def _get_fraud_scores_table(spark: SparkSession, output: str) -> FirstMessageTable:
    return FirstMessageTable(spark, f"{output}/fraud_scores", FRAUD_SCORE)


def read_fraud_scores(spark: SparkSession, output: str) -> DataFrame:
    return (
        _get_fraud_scores_table(spark, output).read().filter("fraud_score is not null")
    )


def stream_scores(
    spark: SparkSession,
    *,
    broker: str,
    model: str,
    output: str,
    topic: str = DEFAULT_TOPIC,
    once: bool = False,
) -> StreamingQuery:
    """Score incoming transactions with a saved model.

    Transactions created before the model's cutoff are stored with a null score, so that later
    duplicates are still detected even if their values have changed.
    """
    scorer = MessageScorer.load(spark, model)
    scores = _get_fraud_scores_table(spark, output)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        decoded = decode_valid_messages(
            records.drop("record_key"), "record_value", MessageScorer.FIELDS
        )
        is_recent = col("created_at") >= scorer.cutoff
        with staged(first_per_key(decoded, ["id"], TOPIC_ORDER)) as messages:
            scored = scorer.score(messages.filter(is_recent))
            unscored = messages.filter(~is_recent)
            scores.absorb(
                scored.unionByName(unscored, allowMissingColumns=True), batch_id
            )

    return start(
        open_topic(spark, broker, topic).stream(),
        process_batch,
        f"{output}/checkpoint",
        once,
    )


def get_deliveries_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/deliveries", DELIVERY, ["id"])


def stream_deliveries(
    spark: SparkSession,
    *,
    broker: str,
    raw: str,
    output: str,
    topic: str = DEFAULT_TOPIC,
    allowed_seconds: int = 2 * FLUSH_SECONDS,
    once: bool = False,
) -> StreamingQuery:
    """Reconcile the topic and archive to track whether each transaction was archived on time."""
    table = get_deliveries_table(spark, output)
    archive = Archive(spark, raw)
    records = (
        open_topic(spark, broker, topic).stream().select("record_ts", "record_value")
    )
    outcome = first_failure_reason(
        unpublished=isnull("published_at"),
        unarchived=isnull("archived_at"),
        delayed=col("archived_at") > plus_seconds("published_at", allowed_seconds),
        on_time=lit(True),
    )

    def merge_delivery_events(df: DataFrame) -> DataFrame:
        min_timestamps = [
            F.min(column).alias(column) for column in ("published_at", "archived_at")
        ]
        return df.groupBy("id").agg(*min_timestamps).withColumn("outcome", outcome)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        published = decode_valid_messages(
            batch_df.filter("record_value is not null"), "record_value", ["id"]
        )
        archived = decode_valid_messages(archive.lines_of(batch_df), "line", ["id"])
        delivery_events = published.selectExpr(
            "id", "record_ts as published_at"
        ).unionByName(
            archived.selectExpr("id", "written_at as archived_at"),
            allowMissingColumns=True,
        )
        table.merge(batch_id, delivery_events, merge_delivery_events)

    combined_stream = records.unionByName(archive.arrivals(), allowMissingColumns=True)
    return start(combined_stream, process_batch, f"{output}/checkpoint", once)
