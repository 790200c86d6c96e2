"""The consumer that writes the topic to the JSON archive, and archive maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit, split

from ledgerline.jobs.reports import save_report
from ledgerline.operators.keyed import first_per_key, anti_join_on_keys
from ledgerline.operators.messages import (
    ARCHIVE_ORDER,
    archived_transactions,
    triage_messages,
)
from ledgerline.operators.topic_log import BATCH_SIZE, FLUSH_SECONDS
from ledgerline.operators.totals import with_day
from ledgerline.schemas import ARCHIVE_LINE, TRANSACTION
from ledgerline.scratch import staged
from ledgerline.sources import lake
from ledgerline.sources.archive import Archive
from ledgerline.sources.archive_fetch import fetch_batches
from ledgerline.sources.inputs import read_archive
from ledgerline.sources.topic import DEFAULT_TOPIC, open_topic


def archive_topic(
    spark: SparkSession,
    *,
    broker: str,
    raw: str,
    topic: str = DEFAULT_TOPIC,
    batch_size: int = BATCH_SIZE,
    flush_seconds: int = FLUSH_SECONDS,
) -> None:
    """Archive the topic's backlog and record its batches in a manifest next to the archive."""
    backlog_df = open_topic(spark, broker, topic).read()
    Archive(spark, raw, batch_size).append(backlog_df, manifest_seconds=flush_seconds)


def fetch_archived(
    spark: SparkSession, *, raw: str, names: str, analytics: str
) -> None:
    """Fetch batches by their comma-separated `names`, saving their lines and any fetch errors."""
    names_df = spark.range(1).select(explode(split(lit(names), ",")).alias("file_name"))
    result = fetch_batches(Archive(spark, raw), names_df)
    save_report(result.lines, analytics, "fetched_lines")
    save_report(result.problems, analytics, "fetch_problems")


def quarantine_lines(triaged_df: DataFrame, analytics: str) -> DataFrame:
    """Quarantine invalid archive lines with their source file and reason, and return valid rows."""
    table = lake.quarantine(
        triaged_df.sparkSession, analytics, "archive_lines", ARCHIVE_LINE
    )
    table.append_missing(
        triaged_df.filter("reason is not null"), ["object_key", "line_no"]
    )
    return triaged_df.filter("reason is null").drop("reason", "line")


def compact(spark: SparkSession, *, raw: str, analytics: str) -> None:
    """Compact the archive's small JSON files into a typed, deduplicated, day-partitioned table."""
    with staged(triage_messages(read_archive(spark, raw), "line")) as triaged_df:
        valid_df = quarantine_lines(triaged_df, analytics)
        deduped_df = first_per_key(
            valid_df, ["id"], ARCHIVE_ORDER, count("*").alias("copies")
        )
        lake.compacted_archive(spark, analytics).replace_all(with_day(deduped_df))


def restore_table(spark: SparkSession, *, raw: str, table: str) -> None:
    """Insert archived transactions missing from the table. Existing rows are never overwritten."""
    target = lake.transaction_table(spark, table)
    fields = [name for name in TRANSACTION if name != "id"]
    archived_df = archived_transactions(read_archive(spark, raw), *fields)
    missing_df = anti_join_on_keys(archived_df, target.read(), ["id"])
    target.append(missing_df.withColumn("origin", lit("archive")))
