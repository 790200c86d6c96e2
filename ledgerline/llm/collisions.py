"""Find the few rows with colliding keys in a large table of hashes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from ledgerline.operators.hot_keys import HotKeys
from ledgerline.scratch import Stage, workspace
from ledgerline.settings import MIN_SLICE_ROWS, overridden

# Each row represents an entire text, so salting pays off for much smaller groups than usual.
MIN_HOT_TEXTS = 256


@contextmanager
def corpus_workspace(spark: SparkSession) -> Iterator[Stage]:
    """Open a workspace with the minimum row count for a hot key capped at `MIN_HOT_TEXTS`."""
    min_rows = min(int(MIN_SLICE_ROWS.get(spark)), MIN_HOT_TEXTS)
    with overridden(spark, {MIN_SLICE_ROWS.key: str(min_rows)}), workspace(
        spark
    ) as stage:
        yield stage


def is_hot(hot_keys: HotKeys) -> Column:
    return hot_keys.is_hot() if hot_keys else lit(False)


def salt_hot_keys(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add a `salt` column that splits each hot key into slices and is 0 for all other keys."""
    salt = pmod(F.hash(*df.columns), hot_keys.slice_count()) if hot_keys else lit(0)
    return df.withColumn("salt", salt)


def filter_colliding_rows(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return rows with duplicate keys in a single shuffle. Hot keys are known duplicates."""
    salted_window = Window.partitionBy(*hot_keys.keys, "salt")
    counted = salt_hot_keys(df, hot_keys).withColumn(
        "_rows", count("*").over(salted_window)
    )
    return counted.filter((col("_rows") > 1) | is_hot(hot_keys)).select(*df.columns)
