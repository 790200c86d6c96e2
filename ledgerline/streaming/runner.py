"""The micro-batch stream runner and the deduplicated message table used by most streams."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.keyed import first_per_key
from ledgerline.operators.messages import TOPIC_ORDER
from ledgerline.schemas import TOPIC_RECORD, Schema, select_fields
from ledgerline.settings import TRIGGER_SECONDS
from ledgerline.sources.batch_table import BatchTable, net_changes


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    once: bool,
    trigger_seconds: int | None = None,
) -> StreamingQuery:
    """Run `process_batch` every `trigger_seconds`; with `once`, drain available input and stop."""
    trigger_seconds = trigger_seconds or TRIGGER_SECONDS.get(stream.sparkSession)
    trigger = (
        {"availableNow": True}
        if once
        else {"processingTime": f"{trigger_seconds} seconds"}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


@dataclass(frozen=True)
class BatchChange:
    """The transactions added and retracted by a batch, and the updated transaction table."""

    added: DataFrame
    withdrawn: DataFrame
    table: BatchTable


class FirstMessageTable:
    """A table storing the given columns of each transaction's earliest message on the topic.

    Partitions are consumed at different rates, so duplicates can arrive out of order. An earlier
    message replaces the stored one, which keeps results independent of micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Schema):
        schema = {
            "id": "bigint",
            **columns,
            **select_fields(TOPIC_RECORD, *TOPIC_ORDER),
        }
        self._table = BatchTable(spark, path, schema, ["id"])

    def read(self) -> DataFrame:
        return self._table.read().drop(*TOPIC_ORDER)

    def absorb(self, messages: DataFrame, batch_id: int) -> BatchChange:
        self._table.merge(
            batch_id,
            messages.selectExpr(*self._table.schema),
            lambda df: first_per_key(df, ["id"], TOPIC_ORDER),
        )
        # An earlier duplicate usually matches the row it replaces, producing no net change.
        changes = net_changes(self._table.changes_of(batch_id).drop(*TOPIC_ORDER))
        added, retracted = (
            changes.filter(col("sign") == sign).drop("sign") for sign in (1, -1)
        )
        return BatchChange(added, retracted, self._table)
