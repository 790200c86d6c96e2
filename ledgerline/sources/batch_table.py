"""An idempotent upsert sink for `foreachBatch`, backed by plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from ledgerline.operators.keyed import semi_join_on_keys
from ledgerline.schemas import Schema, conform_to_schema, create_empty_df
from ledgerline.scratch import staged
from ledgerline.sources.numbered_table import CompactingTable, Transform


def net_changes(changes: DataFrame) -> DataFrame:
    """Collapse a changelog, dropping inserts (`sign` 1) and deletes (`sign` -1) that cancel out."""
    net_df = changes.groupBy(*changes.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
    return net_df.filter("sign != 0")


@dataclass(frozen=True)
class BatchTable:
    """A table with one row per key, stored as an append-only changelog of inserts and deletes.

    Each batch is a single write, so it applies exactly once even when replayed after a failure.
    Compaction sorts older rows by `sorted_by`, which defaults to the first key column.
    """

    spark: SparkSession
    path: str
    schema: Schema
    keys: Sequence[str]
    sorted_by: str | None = None

    @property
    def batches(self) -> CompactingTable:
        """The changelog. A delete copies the row with its original `added_in` and `sign` -1."""
        schema = {**self.schema, "added_in": "bigint", "sign": "int"}
        sorted_by = self.sorted_by or self.keys[0]
        return CompactingTable(self.spark, self.path, schema, sorted_by, net_changes)

    def read(self, filter_fn: Transform = lambda df: df) -> DataFrame:
        """Return the current rows, filtered by `filter_fn`."""
        return self._current(filter_fn(self.batches.read())).select(*self.schema)

    def changes_of(self, batch_no: int) -> DataFrame:
        """Return the inserts and deletes of the latest batch, distinguished by `sign`."""
        return self.batches.batch(batch_no).read().drop("added_in")

    def added_by(self, batch_no: int) -> DataFrame:
        return self.changes_of(batch_no).filter("sign > 0").drop("sign")

    def merge(self, batch_no: int, df: DataFrame, combine_fn: Transform) -> None:
        """Upsert `df`. `combine_fn` reduces any mix of existing and new rows to one row per key."""
        if batch_no == 0:
            self.revise(batch_no, lambda stored_df: stored_df, lambda _: combine_fn(df))
            return
        with staged(combine_fn(df)) as new_df:
            self.revise(
                batch_no,
                lambda stored_df: semi_join_on_keys(stored_df, new_df, self.keys),
                lambda old_df: combine_fn(old_df.unionByName(new_df)),
            )

    def revise(self, batch_no: int, filter_fn: Transform, update_fn: Transform) -> None:
        """Replace the rows selected by `filter_fn` with the result of `update_fn` on those rows."""
        batch_count = self.batches.batch_count()
        if batch_no not in (batch_count - 1, batch_count):
            raise ValueError(
                f"{self.path} holds {batch_count} batches, so batch {batch_no} is not its stream's."
            )
        insert_cols = {"added_in": lit(batch_no), "sign": lit(1)}
        if batch_no == batch_count == 0:
            self.batches.append(
                0,
                update_fn(create_empty_df(self.spark, self.schema)).withColumns(
                    insert_cols
                ),
            )
        elif batch_no == batch_count:
            with staged(net_changes(filter_fn(self.batches.read()))) as old_df:
                new_df = conform_to_schema(
                    update_fn(old_df.select(*self.schema)), self.schema
                ).withColumns(insert_cols)
                grouped = new_df.unionByName(
                    old_df.withColumn("sign", lit(-1))
                ).groupBy(*self.schema)
                net_df = grouped.agg(
                    F.min("added_in").alias("added_in"), F.sum("sign").alias("sign")
                )
                self.batches.append(batch_no, net_df.filter("sign != 0"))

    def _current(self, changes: DataFrame) -> DataFrame:
        version = struct(*self.keys, "added_in").alias("_version")
        deletes = changes.filter("sign < 0").select(version)
        return (
            changes.filter("sign > 0")
            .select("*", version)
            .join(deletes, "_version", "left_anti")
        )
