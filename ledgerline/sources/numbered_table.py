"""An append-only table of numbered batches, compacted to keep the directory count small."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerline import files
from ledgerline.schemas import Schema, to_ddl, create_empty_df
from ledgerline.sources.tables import Table

FANOUT = 8
# A top-level run covers about two million batches, or two years at a 30-second trigger interval.
_TOP_LEVEL = 7

Transform = Callable[[DataFrame], DataFrame]


class Run(NamedTuple):
    """A directory covering `FANOUT ** level` consecutive batches, starting at `first`."""

    level: int
    first: int

    @property
    def end(self) -> int:
        return self.first + FANOUT**self.level


@dataclass(frozen=True)
class CompactingTable:
    """A table that writes a directory per batch and compacts every `FANOUT` at a level into one.

    Read and write amplification are therefore logarithmic. Directories are located by name, without
    listing. Compaction applies `merge` and sorts by `sorted_by`, so lookups on that column can skip
    row groups. Committed directories are immutable, and those not returned by `runs` can safely be
    expired.
    """

    spark: SparkSession
    path: str
    schema: Schema
    sorted_by: str
    merge: Transform = lambda df: df

    def runs(self) -> list[Run]:
        """Return the minimal set of committed runs covering all batches, oldest first."""
        runs, next_batch = [], 0
        for level in reversed(range(_TOP_LEVEL + 1 if self.exists() else 0)):
            while files.exists(
                self.spark, f"{self._folder(Run(level, next_batch)).path}/_SUCCESS"
            ):
                runs.append(Run(level, next_batch))
                next_batch = runs[-1].end
        return runs

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def batch_count(self) -> int:
        return max((run.end for run in self.runs()), default=0)

    def batch(self, batch_no: int) -> Table:
        return self._folder(Run(0, batch_no))

    def read(self) -> DataFrame:
        return self._read(self.runs())

    def append(self, batch_no: int, df: DataFrame) -> None:
        """Write the next batch, overwriting any uncommitted output from an interrupted attempt."""
        for level in range(1, _TOP_LEVEL + 1):
            if batch_no and batch_no % FANOUT**level == 0:
                self._compact_into(Run(level, batch_no - FANOUT**level))
        self.batch(batch_no).replace(df)

    def _compact_into(self, target: Run) -> None:
        source_runs = [
            run for run in self.runs() if target.first <= run.first < target.end
        ]
        if len(source_runs) > 1:
            self._folder(target).replace(
                self.merge(self._read(source_runs)).sort(self.sorted_by)
            )

    def _folder(self, run: Run) -> Table:
        return Table(
            self.spark, f"{self.path}/level-{run.level}/from-{run.first}", self.schema
        )

    def _read(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return create_empty_df(self.spark, self.schema)
        paths = [self._folder(run).path for run in runs]
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)
