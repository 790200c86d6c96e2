"""Streaming jobs for the three stages of the main pipeline: producer, consumer and ETL."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.jobs.ingest import Producer
from ledgerline.jobs.totals import IncrementalTotals
from ledgerline.operators.topic_log import BATCH_SIZE, FLUSH_SECONDS
from ledgerline.sources import lake
from ledgerline.sources.archive import Archive
from ledgerline.sources.inputs import read_requests
from ledgerline.sources.topic import DEFAULT_TOPIC, open_topic
from ledgerline.streaming.runner import start


def stream_producer(
    spark: SparkSession,
    *,
    requests: str,
    table: str,
    broker: str,
    raw: str,
    topic: str = DEFAULT_TOPIC,
    once: bool = False,
) -> StreamingQuery:
    """Store and publish each valid request once, as it is logged."""
    producer = Producer(
        lake.transaction_table(spark, table), open_topic(spark, broker, topic), raw
    )
    return start(
        read_requests(spark, requests, stream=True),
        lambda batch_df, _: producer.ingest(batch_df),
        f"{raw}/checkpoints/producer",
        once,
    )


def stream_consumer(
    spark: SparkSession,
    *,
    broker: str,
    raw: str,
    topic: str = DEFAULT_TOPIC,
    batch_size: int = BATCH_SIZE,
    flush_seconds: int = FLUSH_SECONDS,
    once: bool = False,
) -> StreamingQuery:
    """Archive the topic as JSON every `flush_seconds`, with up to `batch_size` lines per file."""
    archive = Archive(spark, raw, batch_size)
    return start(
        open_topic(spark, broker, topic).stream(),
        lambda batch_df, _: archive.append(batch_df),
        f"{raw}/checkpoints/consumer",
        once,
        flush_seconds,
    )


def stream_totals(
    spark: SparkSession, *, raw: str, analytics: str, once: bool = False
) -> StreamingQuery:
    """Ingest new archive files and update the daily totals for the affected dates."""
    archive = Archive(spark, raw)
    totals = IncrementalTotals(spark, analytics)
    return start(
        archive.arrivals(),
        lambda new_files, batch_id: totals.absorb(
            archive.lines_of(new_files), batch_id
        ),
        f"{analytics}/checkpoints/daily_totals",
        once,
    )
