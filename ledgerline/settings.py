"""Library settings, read from the Spark session configuration."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: str | None = None

    def get(self, spark: SparkSession) -> str | None:
        return spark.conf.get(self.key, self.default)


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Directory for intermediate tables. Must be accessible from every node.
CHECKPOINT_DIR = Setting("spark.checkpoint.dir")

# Groups with at most this many rows are too small to be worth splitting across tasks.
MIN_SLICE_ROWS = Setting("spark.ledgerline.minSliceRows", "16384")

# Micro-batch trigger interval in seconds. The consumer uses its own flush interval instead.
TRIGGER_SECONDS = Setting("spark.ledgerline.stream.triggerSeconds", "30")

# Maximum bytes per micro-batch for file sources.
MAX_BATCH_BYTES = Setting("spark.ledgerline.stream.maxBatchBytes", str(256 * 2**30))

# Maximum records per micro-batch for Kafka sources.
MAX_BATCH_RECORDS = Setting("spark.ledgerline.stream.maxBatchRecords", "1000000000")

# JDBC URL for the built-in queries. If unset, they create an embedded database.
JDBC_URL = Setting("spark.ledgerline.jdbc.url")
