"""Incremental index of document counts per line hash, stored as LSM-style levels of sorted runs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgerline import files
from ledgerline.settings import overridden

_COMMIT_MARKER = "_COMMITTED"
# Spark 4.1 plans a union of bucketed scans as partitioned by bucket but does not execute it that
# way, which would leave a hash's counts only partially aggregated.
_DISABLE_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


class Run(NamedTuple):
    """A sorted run covering `fanout ** level` consecutive batches, numbered from 0 per level."""

    level: int
    number: int


@dataclass(frozen=True)
class LineIndex:
    """Tracks the document frequency of each line. Counts are exact up to `min_documents`.

    Each batch adds a run at level 0, and every `fanout` runs of a level are compacted into one run
    at the next level. A lookup therefore reads a logarithmic number of runs, determined by the
    batch count alone. Runs are Parquet tables bucketed and sorted by hash, so they are sort-merge
    joined without being shuffled. Runs are immutable, so replaying a batch is idempotent.
    Nothing is deleted: once no batch will be replayed, only the `live_runs` need to be kept.
    """

    spark: SparkSession
    folder: str
    buckets: int
    min_documents: int = 10
    fanout: int = 4

    def live_runs(self, n_batches: int) -> list[Run]:
        """Return the runs that cover the first `n_batches` batches, oldest first."""
        runs, level = [], 0
        while n_batches:
            uncompacted = range(n_batches - n_batches % self.fanout, n_batches)
            runs = [Run(level, number) for number in uncompacted] + runs
            n_batches, level = n_batches // self.fanout, level + 1
        return runs

    def add(self, batch_no: int, counts: DataFrame) -> None:
        """Add a batch's `documents` count per `line_hash`. Batches are numbered from 0.

        Hashes already frequent in a run need no further counting and are dropped by an anti-join.
        """
        new_counts = counts.select("line_hash", "documents").repartition(
            self.buckets, "line_hash"
        )
        for run in self.live_runs(batch_no):
            frequent_hashes = self.read(run).filter(
                col("documents") >= self.min_documents
            )
            new_counts = new_counts.join(
                frequent_hashes.hint("merge"), "line_hash", "left_anti"
            )
        latest_run = Run(0, batch_no)
        self._write(latest_run, new_counts)
        while (latest_run.number + 1) % self.fanout == 0:
            latest_run = Run(latest_run.level + 1, latest_run.number // self.fanout)
            self._compact_into(latest_run)

    def _compact_into(self, run: Run) -> None:
        first_number = run.number * self.fanout
        source_runs = [
            self.read(Run(run.level - 1, first_number + n)) for n in range(self.fanout)
        ]
        merged = reduce(DataFrame.union, source_runs).repartition(
            self.buckets, "line_hash"
        )
        with overridden(self.spark, _DISABLE_UNION_PARTITIONING_CONF):
            self._write(
                run,
                merged.groupBy("line_hash").agg(F.sum("documents").alias("documents")),
            )

    def frequent_among(self, hashes: DataFrame, n_batches: int) -> DataFrame:
        """Return rows whose `line_hash` reached `min_documents` in the first `n_batches` batches."""
        totals = hashes.repartition(self.buckets, "line_hash").withColumn(
            "total", lit(0)
        )
        for run in self.live_runs(n_batches):
            run_counts = (
                self.read(run).withColumnRenamed("documents", "seen").hint("merge")
            )
            totals = totals.join(run_counts, "line_hash", "left")
            totals = totals.withColumn("total", expr("total + coalesce(seen, 0)")).drop(
                "seen"
            )
        return totals.filter(col("total") >= self.min_documents).drop("total")

    def read(self, run: Run) -> DataFrame:
        location = self.location(run)
        if location is None:
            raise ValueError(
                f"{self._prefix(run)} is missing; add the batches in order."
            )
        with self._table_name() as name:
            self.spark.sql(
                f"create table {name} (line_hash binary, documents bigint) using parquet "
                f"clustered by (line_hash) sorted by (line_hash) into {self.buckets} buckets "
                "location {location}",
                location=location,
            )
            return self.spark.table(name)

    def location(self, run: Run) -> str | None:
        """Return the directory of the run's committed write attempt, or None if there is none."""
        fs, marker_glob = files.resolve_hadoop_path(
            self.spark, f"{self._prefix(run)}/*/{_COMMIT_MARKER}"
        )
        statuses = fs.globStatus(marker_glob)
        return statuses[0].getPath().getParent().toString() if statuses else None

    def _prefix(self, run: Run) -> str:
        layout = f"buckets-{self.buckets}-fanout-{self.fanout}-min-{self.min_documents}"
        return f"{self.folder}/{layout}/level-{run.level}/run-{run.number}"

    def _write(self, run: Run, counts: DataFrame) -> None:
        if self.location(run):
            return
        attempt_dir = f"{self._prefix(run)}/{uuid.uuid4().hex}"
        with self._table_name() as name:
            writer = counts.write.bucketBy(self.buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(name, format="parquet", path=attempt_dir)
        files.touch(self.spark, f"{attempt_dir}/{_COMMIT_MARKER}")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through its catalog. Dropping an external table keeps its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"drop table if exists {name}")
