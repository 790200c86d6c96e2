"""Size estimation and parallelism helpers for keeping all cores busy."""

from pyspark.sql import DataFrame, SparkSession

# Below the minimum size, a shuffle costs more than it saves. Above the per-core target, the scan
# already has enough splits.
_MIN_REPARTITION_BYTES = 2**19
_TARGET_BYTES_PER_CORE = 2**21


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, derived from its input files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before parsing. Large inputs are unchanged.

    Spark splits scans by compressed size, so a micro-batch of 100,000 messages that takes seconds
    to parse would otherwise run in a single task.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        _MIN_REPARTITION_BYTES
        < estimate_size_bytes(df)
        < cores * _TARGET_BYTES_PER_CORE
    )
    return df.repartition(cores) if should_repartition else df
