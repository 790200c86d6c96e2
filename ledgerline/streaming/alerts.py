"""Persisted alerts that late-arriving data can create, update, merge or retract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.utc import MINUTE, plus_seconds, utc_day
from ledgerline.operators.access import DENIED_PREDICATE, parse_log_lines
from ledgerline.operators.fraud_rules import detect_bursts
from ledgerline.operators.hot_keys import skew_join
from ledgerline.operators.keyed import semi_join_on_keys, prune_by_ranges
from ledgerline.operators.messages import decode_valid_messages
from ledgerline.operators.totals import with_day
from ledgerline.schemas import TRANSACTION, select_fields
from ledgerline.sources.batch_table import BatchTable
from ledgerline.sources.inputs import read_access_logs
from ledgerline.sources.topic import DEFAULT_TOPIC, open_topic
from ledgerline.streaming.runner import BatchChange, FirstMessageTable, start

BURST_ALERT = {
    "account_id": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "txn_count": "bigint",
    "withdraw_count": "bigint",
}
DENIAL_ALERT = {
    "remote_ip": "string",
    "period_start": "timestamp",
    "denied_count": "bigint",
    "object_count": "bigint",
    "last_denied_at": "timestamp",
}
_DENIAL = {
    "dt": "date",
    "digest": "binary",
    "remote_ip": "string",
    "ts": "timestamp",
    "object_key": "string",
}


def _filter_by_date_ranges(
    table: BatchTable, ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Read rows whose `dt` overlaps any of the time ranges. May return extra rows."""
    bounds = ranges.select(
        utc_day(start_col).alias("first"), utc_day(end_col).alias("last")
    ).distinct()
    days = bounds.select(explode(sequence("first", "last")).alias("dt"))
    return table.read(lambda df: prune_by_ranges(df, days, "dt"))


def burst_alerts(spark: SparkSession, output: str) -> BatchTable:
    keys = ["account_id", "started_at"]
    return BatchTable(
        spark, f"{output}/burst_alerts", BURST_ALERT, keys, sorted_by="ended_at"
    )


def _update_burst_alerts(
    alerts: BatchTable,
    change: BatchChange,
    batch_id: int,
    gap_seconds: int,
    min_transactions: int,
) -> None:
    """Recompute burst alerts for each changed account over only the affected time range.

    A session below the alert threshold spans at most `padding_seconds`, including its gap to a
    changed transaction. Any longer session is an existing alert, and the range expands to cover it.
    """
    padding_seconds = max(min_transactions - 1, 1) * gap_seconds
    changed = change.added.union(change.withdrawn)
    affected_ranges = changed.groupBy("account_id").agg(
        plus_seconds(F.min("created_at"), -padding_seconds).alias("since"),
        plus_seconds(F.max("created_at"), padding_seconds).alias("until"),
    )

    def find_overlapping_alerts(existing: DataFrame) -> DataFrame:
        (earliest,) = affected_ranges.select(unix_micros(F.min("since"))).first()
        recent = existing.filter(
            col("ended_at") >= timestamp_micros(lit(earliest).cast("long"))
        )
        joined = skew_join(recent, affected_ranges, ["account_id"])
        return joined.filter("started_at <= until and ended_at >= since").drop(
            "since", "until"
        )

    def recompute_alerts(existing: DataFrame) -> DataFrame:
        if batch_id == 0:
            return detect_bursts(change.added, gap_seconds, min_transactions)
        expanded_ranges = (
            affected_ranges.union(
                existing.select("account_id", "started_at", "ended_at")
            )
            .groupBy("account_id")
            .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        )
        candidates = _filter_by_date_ranges(
            change.table, expanded_ranges, "since", "until"
        )
        in_range = skew_join(candidates, expanded_ranges, ["account_id"]).filter(
            "created_at between since and until"
        )
        return detect_bursts(in_range, gap_seconds, min_transactions)

    alerts.revise(batch_id, find_overlapping_alerts, recompute_alerts)


def stream_bursts(
    spark: SparkSession,
    *,
    broker: str,
    output: str,
    topic: str = DEFAULT_TOPIC,
    gap_seconds: int = 5 * MINUTE,
    min_transactions: int = 5,
    once: bool = False,
) -> StreamingQuery:
    """Maintain an alert for each burst of closely spaced transactions on an account."""
    fields = select_fields(
        TRANSACTION, "id", "account_id", "transaction_type", "created_at"
    )
    transactions = FirstMessageTable(
        spark, f"{output}/transactions", {**fields, "dt": "date"}
    )
    alerts = burst_alerts(spark, output)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        messages = with_day(
            decode_valid_messages(records, "record_value", list(fields))
        )
        change = transactions.absorb(messages, batch_id)
        _update_burst_alerts(alerts, change, batch_id, gap_seconds, min_transactions)

    return start(
        open_topic(spark, broker, topic).stream(),
        process_batch,
        f"{output}/checkpoint",
        once,
    )


def get_denial_alerts_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(
        spark, f"{output}/denial_alerts", DENIAL_ALERT, ["period_start", "remote_ip"]
    )


def stream_denials(
    spark: SparkSession,
    *,
    logs: str,
    output: str,
    period_minutes: int = 10,
    slide_minutes: int = 5,
    min_denials: int = 5,
    once: bool = False,
) -> StreamingQuery:
    """Maintain alerts for repeated bucket access denials per IP address and sliding window."""
    denials = BatchTable(spark, f"{output}/denials", _DENIAL, ["dt", "digest"])
    alerts = get_denial_alerts_table(spark, output)
    window = F.window("ts", f"{period_minutes} minutes", f"{slide_minutes} minutes")

    def assign_windows(df: DataFrame) -> DataFrame:
        bounds = ("period.start as period_start", "period.end as period_end")
        return df.withColumn("period", window).selectExpr(*df.columns, *bounds)

    def compute_alerts(windowed_denials: DataFrame) -> DataFrame:
        counts = windowed_denials.groupBy(*alerts.keys).agg(
            count("*").alias("denied_count"),
            count_distinct("object_key").alias("object_count"),
            F.max("ts").alias("last_denied_at"),
        )
        return counts.filter(col("denied_count") >= min_denials)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        denied = parse_log_lines(lines).filter(
            f"{DENIED_PREDICATE} and remote_ip is not null"
        )
        batch_denials = denied.withColumn("dt", utc_day("ts")).select(*_DENIAL)
        denials.merge(batch_id, batch_denials, lambda df: df.distinct())
        new_denials = assign_windows(denials.added_by(batch_id))

        def recompute_alerts(_: DataFrame) -> DataFrame:
            if batch_id == 0:
                return compute_alerts(new_denials)
            candidates = assign_windows(
                _filter_by_date_ranges(
                    denials, new_denials, "period_start", "period_end"
                )
            )
            affected_keys = new_denials.select(*alerts.keys).distinct()
            return compute_alerts(
                skew_join(candidates, affected_keys, alerts.keys, "left_semi")
            )

        alerts.revise(
            batch_id,
            lambda existing: semi_join_on_keys(existing, new_denials, alerts.keys),
            recompute_alerts,
        )

    return start(
        read_access_logs(spark, logs, stream=True),
        process_batch,
        f"{output}/checkpoint",
        once,
    )
