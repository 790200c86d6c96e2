"""Stored tables with a declared schema. Each table has one writer at a time."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerline import files
from ledgerline.functions.utc import JSON_TIMESTAMP_OPTIONS
from ledgerline.operators.keyed import prune_by_ranges, anti_join_on_keys
from ledgerline.schemas import Schema, conform_to_schema, to_ddl, create_empty_df

# These options let a JSON table round-trip without loss.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**JSON_TIMESTAMP_OPTIONS, "ignoreNullFields": "false", "mode": "FAILFAST"},
}
# Clusters often disable the _SUCCESS marker, but it is needed to detect completed batches.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class Table:
    """A table stored as a directory of files. Writes always resolve columns by name."""

    spark: SparkSession
    path: str
    schema: Schema
    file_format: str = "parquet"

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.append(create_empty_df(self.spark, self.schema))

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(to_ddl(self.schema))
        df = reader.options(**_FORMAT_OPTIONS[self.file_format]).load(self.path)
        return df.selectExpr(*self.schema)

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").save(self.path)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making the write idempotent."""
        if self.exists():
            df = anti_join_on_keys(df, prune_by_ranges(self.read(), df, keys[0]), keys)
        self.append(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self._writer(df).mode("overwrite").save(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = conform_to_schema(df, self.schema).write.format(self.file_format)
        return writer.options(
            **_FORMAT_OPTIONS[self.file_format], **_SUCCESS_MARKER_OPTIONS
        )


class DailyTable(Table):
    """A table partitioned by `dt`. `replace` overwrites only the partitions in its input."""

    def create(self) -> None:
        # An empty partitioned write produces no files, so a placeholder partition holds the schema.
        if not self.exists():
            self.clear_days([date(1970, 1, 1)])

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table, dropping partitions that are absent from `df`."""
        writer = self._writer(df).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").save(self.path)

    def clear_days(self, days: Iterable[date]) -> None:
        """Truncate the given partitions, which the dynamic overwrite in `replace` cannot do."""
        empty_df = create_empty_df(self.spark, self.schema)
        for day in days:
            empty_df.write.format(self.file_format).mode("overwrite").save(
                f"{self.path}/dt={day}"
            )

    def _cluster(self, df: DataFrame) -> DataFrame:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        return df.hint("rebalance", "dt")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = super()._writer(self._cluster(df))
        return writer.partitionBy("dt").option("partitionOverwriteMode", "dynamic")


class DailySummaryTable(DailyTable):
    """A daily table with few rows per partition, where file creation dominates the write cost."""

    def _cluster(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.spark.sparkContext.defaultParallelism, "dt")
