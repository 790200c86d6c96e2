"""Bucket audit trail: attribute each object version to a logged write or delete request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from ledgerline.functions.text import first_failure_reason
from ledgerline.functions.utc import MICROS_PER_SECOND, period_start, plus_seconds
from ledgerline.operators.access import SUCCESS_PREDICATE
from ledgerline.operators.hot_keys import skew_join
from ledgerline.operators.keyed import first_per_key
from ledgerline.scratch import materialize, staged

_PUT = "REST.PUT.OBJECT"
_DELETE = "REST.DELETE.OBJECT"
_CHANGE_KEYS = ["object_key", "is_delete_marker"]
_LOG_POSITION_COLUMNS = ["log_object", "line_no"]
_REQUESTER_COLUMNS = ["request_id", "principal", "remote_ip"]


def _aggregate_changes_per_second(requests: DataFrame) -> DataFrame:
    """Aggregate requests to one row per object key, change type and second. Logs have one-second
    resolution, so each version joins to a bounded number of rows, even for a hot key.
    """
    deduplicated = first_per_key(requests, ["digest"], _LOG_POSITION_COLUMNS)
    return deduplicated.groupBy(*_CHANGE_KEYS, "ts").agg(
        count("*").alias("requests"),
        F.min(struct(*_LOG_POSITION_COLUMNS, *_REQUESTER_COLUMNS)).alias("first"),
        F.min(struct("principal")).alias("least_principal"),
        F.max(struct("principal")).alias("greatest_principal"),
    )


def attribute_versions(
    versions: DataFrame, parsed_logs: DataFrame, bucket: str, within_seconds: int = 60
) -> DataFrame:
    """Match each version to successful requests within `within_seconds` and report the nearest.

    The `outcome` is `attributed` if all matches share one principal and `ambiguous` if not. An
    unmatched version is `before_logs` if it predates all logged requests, and `unlogged` otherwise.
    """
    is_change = expr(SUCCESS_PREDICATE) & col("operation").isin(_PUT, _DELETE)
    is_delete_marker = (col("operation") == _DELETE).alias("is_delete_marker")
    change = struct(
        "digest",
        "object_key",
        is_delete_marker,
        *_LOG_POSITION_COLUMNS,
        *_REQUESTER_COLUMNS,
    )
    bucket_change = when(is_change & (col("bucket_name") == bucket), change).alias(
        "change"
    )
    with staged(
        parsed_logs.filter("reason is null").select("ts", bucket_change)
    ) as requests:
        (log_start_micros,) = requests.select(unix_micros(F.min("ts"))).first()
        changes = _aggregate_changes_per_second(
            requests.filter("change is not null").select("ts", "change.*")
        )
        # Assign each row to both time bins that its tolerance window overlaps.
        bin_seconds = 2 * within_seconds
        bounds = (plus_seconds("ts", sign * within_seconds) for sign in (-1, 1))
        periods = explode(
            array(*(period_start(bound, bin_seconds) for bound in bounds))
        )
        changes = materialize(changes.withColumn("period", periods))

    binned_versions = versions.withColumn(
        "period", period_start("last_modified", bin_seconds)
    )
    gap_micros = F.abs(unix_micros("ts") - unix_micros("last_modified"))
    matches = (
        skew_join(binned_versions, changes, [*_CHANGE_KEYS, "period"])
        .filter(gap_micros <= within_seconds * MICROS_PER_SECOND)
        .groupBy("version_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.min(struct(gap_micros, "first"))["first"].alias("nearest"),
            (F.min("least_principal") == F.max("greatest_principal")).alias("agree"),
        )
    )
    outcome = first_failure_reason(
        attributed=col("agree"),
        ambiguous=~col("agree"),
        unlogged=unix_micros("last_modified") >= lit(log_start_micros),
        before_logs=lit(True),
    )
    return versions.join(matches, "version_id", "left").select(
        "version_id",
        "object_key",
        zeroifnull("requests").alias("request_count"),
        *(f"nearest.{name}" for name in _REQUESTER_COLUMNS),
        outcome.alias("outcome"),
    )
