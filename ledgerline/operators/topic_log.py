"""Offset gaps, retention and consumer batching for the topic log.

A topic has few partitions, so each is a hot key and all per-partition scans are sliced.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    octet_length,
    timestamp_micros,
    try_divide,
    unix_micros,
    zeroifnull,
)

from ledgerline.functions.utc import (
    MICROS_PER_SECOND,
    format_utc,
    period_start,
    plus_seconds,
    utc_day,
)
from ledgerline.operators.hot_keys import HotKeys
from ledgerline.operators.kernels import block_batches, block_transitions, chain_blocks
from ledgerline.operators.ordered import (
    long_row_number,
    lag_value,
    running_sum,
    scan_groups,
    scan_slices,
)

# The consumer's flush limits and the topic's retention limits per partition.
BATCH_SIZE = 100
FLUSH_SECONDS = 30
RETENTION_HOURS = 24
RETENTION_BYTES = 268_435_456

RECORD_KEY = ["partition_no", "record_offset"]

# Each partition block must fit in a task's memory, at about 50 bytes per record.
MAX_BLOCK_RECORDS = 2_000_000


def _find_hot_partitions(records: DataFrame) -> HotKeys:
    return HotKeys.find(records, ["partition_no"], ["record_offset"])


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each partition."""
    scanned = scan_slices(
        records.select(*RECORD_KEY, "record_ts").distinct(),
        _find_hot_partitions(records),
        {
            "offset_before": lag_value("record_offset"),
            "ts_before": lag_value("record_ts"),
        },
    )
    return scanned.where("record_offset > offset_before + 1").selectExpr(
        "partition_no",
        "offset_before + 1 as first_missing",
        "record_offset - 1 as last_missing",
        "record_offset - offset_before - 1 as missing_count",
        "ts_before",
        "record_ts as ts_after",
    )


def apply_retention(
    records: DataFrame,
    as_of: datetime,
    hours: int = RETENTION_HOURS,
    size_limits: Sequence[int] = (RETENTION_BYTES,),
) -> DataFrame:
    """Return each partition's latest records within the age and size limits, per size limit."""
    unexpired = records.where(col("record_ts") >= as_of - timedelta(hours=hours))
    size = (
        coalesce(octet_length("record_value"), lit(0))
        .cast("bigint")
        .alias("size_bytes")
    )
    scanned = scan_slices(
        unexpired.select(*RECORD_KEY, "record_ts", size).distinct(),
        _find_hot_partitions(unexpired),
        {"retained_bytes": running_sum("size_bytes", backward=True)},
    )
    limits = explode(lit(list(size_limits)).cast("array<bigint>")).alias("max_bytes")
    return scanned.select(limits, "*").where("retained_bytes <= max_bytes")


def compute_partition_load(
    records: DataFrame, max_bytes: int = RETENTION_BYTES
) -> DataFrame:
    """Compute record count, payload bytes and size limit utilization per partition and day.

    If `limit_used` exceeds 1, size-based retention deletes records before they are a day old.
    """
    size = zeroifnull(octet_length("record_value")).alias("size_bytes")
    daily_bytes = F.sum("payload_bytes").over(Window.partitionBy("dt"))
    return (
        records.groupBy(utc_day("record_ts").alias("dt"), *RECORD_KEY, size)
        .count()
        .groupBy("dt", "partition_no")
        .agg(
            count("*").alias("record_count"),
            expr("sum(count - 1) as redelivered_count"),
            F.sum("size_bytes").alias("payload_bytes"),
        )
        .withColumn("day_share", try_divide("payload_bytes", daily_bytes))
        .withColumn("limit_used", col("payload_bytes") / max_bytes)
    )


def flush_time(seconds: int) -> Column:
    """Return the end of the tumbling window that contains `record_ts`."""
    return plus_seconds(period_start("record_ts", seconds), seconds)


def assign_flush_batches(
    records: DataFrame, batch_size: int = BATCH_SIZE, seconds: int = FLUSH_SECONDS
) -> DataFrame:
    """Assign deduplicated records to deterministic batches. `flush_at` is the tumbling window end,
    and `chunk` splits a partition's records in that window into groups of up to `batch_size`.
    """
    windowed = records.withColumn("flush_at", flush_time(seconds))
    numbered = scan_groups(
        windowed,
        ["partition_no", "flush_at"],
        ["record_offset"],
        {"place": long_row_number()},
    )
    return numbered.withColumn(
        "chunk", expr(f"int((place - 1) div {batch_size})")
    ).drop("place")


def build_batch_manifest(batched: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarize each batch from `assign_flush_batches`, with a logical name based on flush time."""
    timestamp = format_utc("flush_at", "yyyy-MM-dd-HH-mm-ss")
    return batched.groupBy("partition_no", "flush_at", "chunk").agg(
        concat(lit("transactions_"), timestamp, lit(".json")).alias("file_name"),
        count("*").alias("record_count"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.sum("size_bytes").alias("payload_bytes"),
        *extra_aggs,
    )


def _build_blocks_with_lookahead(records: DataFrame, lookahead: int) -> DataFrame:
    """Split partitions into equal blocks, each overlapping the next by `lookahead` records."""
    hot_partitions = _find_hot_partitions(records)
    block_size = max(min(hot_partitions.limit, MAX_BLOCK_RECORDS), lookahead)
    with_micros = records.select(
        *RECORD_KEY, unix_micros("record_ts").alias("micros")
    ).distinct()
    numbered = scan_slices(with_micros, hot_partitions, {"place": long_row_number()})
    primary_block, overlap_block = (
        f"(place - 1 - {lag}) div {block_size}" for lag in (0, lookahead)
    )
    block_numbers = expr(f"sequence(greatest({overlap_block}, 0), {primary_block})")
    return (
        numbered.withColumn("block_no", explode(block_numbers))
        .withColumn("borrowed", expr(f"block_no < {primary_block}"))
        .drop("place")
    )


def compute_consumer_batches(
    records: DataFrame, batch_size: int = BATCH_SIZE, seconds: int = FLUSH_SECONDS
) -> DataFrame:
    """Simulate a consumer that flushes at `batch_size` records or `seconds` after a batch starts.

    Each batch boundary depends on the previous one, but blocks can run in parallel because a
    block's first batch must start within its first `batch_size` records. Transitions are computed
    for every candidate start and chained per partition, then each block is split into batches
    from its actual start.
    """
    max_age_micros = seconds * MICROS_PER_SECOND
    block_key = ["partition_no", "block_no"]
    blocks = _build_blocks_with_lookahead(records, batch_size).groupBy(*block_key)
    transitions = blocks.applyInPandas(
        lambda block: block_transitions(block, batch_size, max_age_micros),
        "partition_no bigint, block_no bigint, exits array<bigint>, opened array<bigint>",
    )
    # A partition of 100 billion records produces only 50,000 transition rows.
    starts = transitions.groupBy("partition_no").applyInPandas(
        chain_blocks,
        "partition_no bigint, block_no bigint, entry bigint, earlier bigint",
    )
    batches = blocks.cogroup(starts.groupBy(*block_key)).applyInPandas(
        lambda block, start: block_batches(block, start, batch_size, max_age_micros),
        """partition_no bigint, batch_no bigint, opened_at bigint,
           first_offset bigint, last_offset bigint, record_count bigint""",
    )
    return batches.withColumn("opened_at", timestamp_micros("opened_at"))
