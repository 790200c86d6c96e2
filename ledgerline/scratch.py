"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects against executor loss, and gives downstream steps
column pruning and accurate size statistics. Only directories created by this module are deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerline import files
from ledgerline.session import is_local
from ledgerline.settings import CHECKPOINT_DIR, overridden

Stage = Callable[[DataFrame], DataFrame]

# Without this, a completed step's shuffle files remain until JVM garbage collection runs.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_scratch_root(spark: SparkSession) -> str:
    root = CHECKPOINT_DIR.get(spark) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR.key} to a folder that every executor can reach."
        )
    root = tempfile.mkdtemp(prefix="ledgerline-")
    spark.conf.set(CHECKPOINT_DIR.key, root)
    return root


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique shared directory that is deleted when the application exits."""
    path = (
        f"{_get_scratch_root(spark).rstrip('/')}/ledgerline-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back to avoid recomputation on reuse."""
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession, "rows"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on exit, so long-running jobs reclaim the space."""
    staging_dir = create_scratch_dir(rows.sparkSession, "stage")
    try:
        yield _write_and_read(rows, staging_dir)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, staging_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages DataFrames until exit, for jobs with many large steps."""
    with overridden(spark, _SHUFFLE_CLEANUP_CONFIG), ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))
