"""Read-only reports on a versioned bucket and its lifecycle rule. No objects are moved."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from ledgerline.functions.text import first_failure_reason
from ledgerline.functions.utc import utc_day, utc_month
from ledgerline.operators.keyed import last_per_key
from ledgerline.operators.ordered import (
    lead_value,
    running_max,
    running_sum,
    scan_groups,
)
from ledgerline.scratch import materialize

# Lifecycle rule: the age in days at which an object transitions to each storage tier.
STORAGE_TIERS = {"STANDARD": 0, "STANDARD_IA": 30, "GLACIER": 90, "DEEP_ARCHIVE": 365}

VERSION_ORDER = ("last_modified", "version_id")


def storage_tier(age_days: Column) -> Column:
    return first_failure_reason(
        **{
            tier: age_days >= min_age
            for tier, min_age in reversed(STORAGE_TIERS.items())
        }
    )


def _folder() -> Column:
    return expr("left(object_key, instr(object_key, '/') - 1)").alias("folder")


def _sum_bytes(size: Column | str) -> Column:
    return zeroifnull(F.sum(size))


def _version_at(as_of: datetime) -> Column:
    """Build an aggregate returning a key's version at `as_of`, or null if absent or deleted."""
    version = struct(*VERSION_ORDER, "size_bytes", "is_delete_marker")
    latest = F.max(when(col("last_modified") <= as_of, version))
    return when(~latest["is_delete_marker"], latest)


def list_objects_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each key's current version at `as_of`, omitting the key if it is a delete marker."""
    existing = versions.filter(col("last_modified") <= as_of)
    return (
        last_per_key(existing, ["object_key"], VERSION_ORDER)
        .filter("not is_delete_marker")
        .select("object_key", "version_id", "last_modified", "size_bytes")
    )


def assign_tiers(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each current object's age in calendar days, storage tier and next transition date."""
    written_on = utc_day("last_modified")
    age = col("age_days")
    next_tier_age = coalesce(
        *[when(age < min_age, min_age) for min_age in STORAGE_TIERS.values()]
    )
    return (
        list_objects_as_of(versions, as_of)
        .withColumn("age_days", datediff(utc_day(lit(as_of)), written_on))
        .withColumn("storage_tier", storage_tier(age))
        .withColumn("next_move_on", date_add(written_on, next_tier_age))
        .drop("last_modified")
    )


def build_version_history(versions: DataFrame) -> DataFrame:
    """Return each version's validity interval and whether an overwrite or a delete ended it."""
    history = scan_groups(
        versions,
        ["object_key"],
        VERSION_ORDER,
        {
            "version_no": running_sum(expr("int(not is_delete_marker)")),
            "valid_to": lead_value("last_modified"),
            "ended_by": lead_value(expr("if(is_delete_marker, 'delete', 'overwrite')")),
        },
    )
    valid_from = col("last_modified").alias("valid_from")
    return history.filter("not is_delete_marker").select(
        "version_id",
        "object_key",
        "version_no",
        valid_from,
        "valid_to",
        "ended_by",
        "size_bytes",
    )


def compute_monthly_storage(
    versions: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute object counts and bytes per folder and tier at the start of each month in a range.

    Only a key's last version between two snapshots is visible, so the others are dropped first.
    This limits the window input to at most one row per key and snapshot.
    """
    just_before = timestamp_micros(unix_micros("last_modified") - 1)
    first_snapshot = greatest(add_months(utc_month(just_before), 1), lit(first_month))
    in_range = versions.withColumn("since", first_snapshot).filter(
        col("since") <= last_month
    )
    superseded_month = lead("since").over(
        Window.partitionBy("object_key").orderBy("since")
    )
    lifetimes = (
        last_per_key(in_range, ["object_key", "since"], VERSION_ORDER)
        .withColumn(
            "until", coalesce(add_months(superseded_month, -1), lit(last_month))
        )
        .filter("not is_delete_marker")
        .groupBy(
            _folder(), utc_day("last_modified").alias("written_on"), "since", "until"
        )
        .agg(count("*").alias("objects"), _sum_bytes("size_bytes").alias("bytes"))
    )
    snapshots = expr("explode(sequence(since, until, interval 1 month))")
    tier = storage_tier(datediff("snapshot_date", "written_on")).alias("storage_tier")
    return (
        lifetimes.withColumn("snapshot_date", snapshots)
        .groupBy("snapshot_date", "folder", tier)
        .agg(
            F.sum("objects").alias("object_count"), F.sum("bytes").alias("total_bytes")
        )
    )


def compute_noncurrent_overhead(versions: DataFrame) -> DataFrame:
    """Compute per-folder storage used by live objects, noncurrent versions and deleted keys."""
    is_data = ~col("is_delete_marker")
    data_bytes = _sum_bytes(when(is_data, col("size_bytes")))
    key_stats = last_per_key(
        versions,
        ["object_key"],
        VERSION_ORDER,
        count_if(is_data).alias("versions"),
        count_if(~is_data).alias("markers"),
        data_bytes.alias("bytes"),
    )
    return key_stats.groupBy(_folder()).agg(
        count_if(is_data).alias("live_keys"),
        data_bytes.alias("live_bytes"),
        count_if(~is_data).alias("deleted_keys"),
        (F.sum("versions") - count_if(is_data)).alias("noncurrent_versions"),
        (F.sum("bytes") - data_bytes).alias("noncurrent_bytes"),
        F.sum("markers").alias("delete_markers"),
    )


def build_restore_plan(
    versions: DataFrame, target: datetime, now: datetime
) -> DataFrame:
    """List the deletes, undeletes and reverts that restore the bucket from `now` to `target`."""
    action = first_failure_reason(
        delete=isnull("target"), undelete=isnull("current"), revert=lit(True)
    )
    return (
        versions.groupBy("object_key")
        .agg(_version_at(target).alias("target"), _version_at(now).alias("current"))
        .filter("not (target.version_id <=> current.version_id)")
        .select(
            "object_key",
            action.alias("restore_action"),
            col("target.version_id").alias("target_version_id"),
            col("current.version_id").alias("current_version_id"),
            zeroifnull("target.size_bytes").alias("copy_bytes"),
        )
    )


def count_reads_by_tier(reads: DataFrame, versions: DataFrame) -> DataFrame:
    """Count reads by principal and by the object's storage tier at read time.

    This as-of join unions reads and versions into one timeline per key and forward-fills the latest
    version, which avoids joining each read to every version of its key.
    """
    version = struct(*VERSION_ORDER, "is_delete_marker")
    writes = versions.select(
        "object_key",
        col("last_modified").alias("ts"),
        lit(False).alias("is_read"),
        col("version_id").alias("entry_id"),
        version.alias("version"),
    )
    numbered_reads = materialize(
        reads.select("object_key", "ts", "principal", "bytes_sent").withColumns(
            {"is_read": lit(True), "entry_id": monotonically_increasing_id()}
        )
    )
    timeline = scan_groups(
        writes.unionByName(numbered_reads, allowMissingColumns=True),
        ["object_key"],
        ["ts", "is_read", "entry_id"],
        {"current": running_max("version")},
    )
    age = datediff(utc_day("ts"), utc_day("current.last_modified"))
    tier = when(~col("current.is_delete_marker"), storage_tier(age)).otherwise(
        "UNKNOWN"
    )
    return (
        timeline.filter("is_read")
        .groupBy("principal", tier.alias("storage_tier"))
        .agg(
            count("*").alias("read_count"),
            count_distinct("object_key").alias("object_count"),
            _sum_bytes("bytes_sent").alias("bytes_sent"),
        )
    )
