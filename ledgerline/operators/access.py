"""Parse bucket access logs and match requests against access grants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring_index,
    try_to_timestamp,
    unhex,
    when,
    zeroifnull,
)

from ledgerline.functions.evaluation import evaluate_once
from ledgerline.functions.utc import utc_day
from ledgerline.operators.hot_keys import HotKeys, skew_join
from ledgerline.operators.keyed import first_per_key
from ledgerline.operators.parallel import repartition_small_input
from ledgerline.schemas import ACCESS_GRANT, to_ddl

# Maps logged operations to the policy actions they require. Unlisted operations map to themselves.
OPERATION_ACTIONS = {
    "REST.GET.OBJECT": "GetObject",
    "REST.PUT.OBJECT": "PutObject",
    "REST.PUT.ACL": "PutObjectAcl",
    "REST.DELETE.OBJECT": "DeleteObject",
    "REST.GET.BUCKET": "ListBucket",
}
ENDPOINT_ADDRESS_PREFIX = "10."
WILDCARD = "*"
MAX_BROADCAST_GRANTS = 20_000
SUCCESS_PREDICATE = "http_status between 200 and 299"
DENIED_PREDICATE = "http_status = 403"

# owner bucket [time] ip requester request_id operation key "request" status error bytes_sent
_LINE_PREFIX_PATTERN = (
    r"\A[^ ]++ [^ ]++ \[\d\d/[A-Z][a-z]{2}/(?!0000)\d{4}:(?:[01]\d|2[0-3]):\d\d:\d\d [+-]\d{4}\]"
    r'(?: [^ ]++){5} "[^"]*+" (?:\d{3}|-) [^ ]++ (?:\d{1,18}|-)(?= |\z)'
)
_TIME_FORMAT = "'['dd/MMM/yyyy:HH:mm:ssZ']'"
_GRANT_KEYS = ("principal", "bucket_name", "action_name")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add a SHA-256 `digest`, a rejection `reason` and typed request fields to each raw `line`.

    One regex validates the line, then fields are extracted by token position. The quoted request
    may contain spaces, so later fields are indexed from the end. Supports streaming DataFrames.
    """

    def get_token(position: int) -> Column:
        return expr(f"nullif(try_element_at(_words, {position}), '-')")

    requester, operation = get_token(6), get_token(8)
    actions = [
        when(operation == logged_op, action)
        for logged_op, action in OPERATION_ACTIONS.items()
    ]
    fields = {
        "request_id": get_token(7),
        "ts": col("_ts"),
        "bucket_name": get_token(2),
        "remote_ip": get_token(5),
        "principal": substring_index(substring_index(requester, "/", 2), "/", -1),
        "operation": operation,
        "action_name": coalesce(*actions, operation),
        "object_key": get_token(9),
        "http_status": get_token(-3).try_cast("int"),
        "bytes_sent": get_token(-1).try_cast("bigint"),
    }
    timestamp = try_to_timestamp(concat(get_token(3), get_token(4)), lit(_TIME_FORMAT))
    well_formed = isnotnull("_ts")
    return (
        repartition_small_input(lines)
        .withColumn(
            "_words",
            evaluate_once(split(regexp_extract("line", _LINE_PREFIX_PATTERN, 0), " ")),
        )
        .withColumn("_ts", evaluate_once(timestamp))
        .select(
            *lines.columns,
            unhex(sha2("line", 256)).alias("digest"),
            when(~well_formed, "malformed").alias("reason"),
            *[when(well_formed, value).alias(name) for name, value in fields.items()],
        )
    )


def deduplicate_requests(parsed_logs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate well-formed log lines, returning `digest` and the given columns.

    Logs are delivered at least once. Using the digest instead of the full line reduces shuffle size.
    """
    return parsed_logs.filter("reason is null").select("digest", *columns).distinct()


def filter_successful_reads(parsed_logs: DataFrame, bucket: str) -> DataFrame:
    """Return the distinct requests that successfully read an object from `bucket`."""
    reads = parsed_logs.filter(f"operation = 'REST.GET.OBJECT' and {SUCCESS_PREDICATE}")
    bucket_reads = reads.filter(col("bucket_name") == bucket)
    return deduplicate_requests(
        bucket_reads, "ts", "principal", "object_key", "bytes_sent"
    )


def with_matching_grants(
    requests: DataFrame, grants: DataFrame, broadcast_limit: int = MAX_BROADCAST_GRANTS
) -> DataFrame:
    """Add `grants`, an array of the distinct grants that allow each request.

    Grants are grouped by their non-wildcard keys among principal, bucket and action. Each of the
    up to eight groups needs one equi-join that adds no rows, which avoids a nested loop join and
    re-aggregation. Groups with few grants are broadcast; the rest use a salted join.
    """
    non_wildcard_keys = [when(col(name) != WILDCARD, name) for name in _GRANT_KEYS]
    key_set = array_compact(array(*non_wildcard_keys))
    empty_grants = array().cast(f"array<struct<{to_ddl(ACCESS_GRANT)}>>")
    joined, candidates = requests, [empty_grants]
    for join_keys, grant_count in sorted(grants.groupBy(key_set).count().collect()):
        grants_column = "_".join(["_grants_by", *join_keys])
        grants_by_key = (
            grants.filter(key_set == lit(join_keys))
            .groupBy(*join_keys)
            .agg(collect_set(struct(*ACCESS_GRANT)).alias(grants_column))
        )
        if not join_keys:
            joined = joined.withColumn(grants_column, grants_by_key.scalar())
        elif grant_count <= broadcast_limit:
            joined = joined.join(broadcast(grants_by_key), join_keys, "left")
        else:
            joined = skew_join(
                joined,
                grants_by_key,
                join_keys,
                "left",
                HotKeys.find(requests, join_keys),
            )
        candidates.append(coalesce(grants_column, empty_grants))

    def allows_request(grant: Column) -> Column:
        matches_prefix = coalesce("object_key", lit("")).startswith(grant["key_prefix"])
        via_endpoint = col("remote_ip").startswith(ENDPOINT_ADDRESS_PREFIX)
        return matches_prefix & (~grant["needs_endpoint"] | via_endpoint)

    matching_grants = F.filter(concat(*candidates), allows_request)
    return joined.select(*requests.columns, matching_grants.alias("grants"))


def label_requests(parsed_logs: DataFrame, grants: DataFrame) -> DataFrame:
    """Label each distinct request `role_grant`, `bucket_grant_only` or `no_grant`.

    The bucket policy is more permissive than the role policies, so `bucket_grant_only` indicates
    a role acting outside its own prefix.
    """
    position_columns = ("log_object", "line_no")
    output_columns = (
        *position_columns,
        "ts",
        *_GRANT_KEYS,
        "object_key",
        "http_status",
    )
    requests = parsed_logs.filter("reason is null").select(
        "digest", *output_columns, "remote_ip"
    )
    origins = col("grants.origin")
    label = (
        when(array_contains(origins, "role"), "role_grant")
        .when(array_contains(origins, "bucket"), "bucket_grant_only")
        .otherwise("no_grant")
    )
    with_grants = with_matching_grants(
        first_per_key(requests, ["digest"], position_columns), grants
    )
    return with_grants.select(*output_columns, label.alias("access_label"))


def compute_grant_usage(parsed_logs: DataFrame, grants: DataFrame) -> DataFrame:
    """Count the successful requests each grant allows, and those for which it is the only match."""
    columns = ("ts", *_GRANT_KEYS, "object_key", "remote_ip")
    with_grants = with_matching_grants(
        deduplicate_requests(parsed_logs.filter(SUCCESS_PREDICATE), *columns), grants
    )
    usage = with_grants.select(
        "ts", (size("grants") == 1).alias("is_sole"), inline("grants")
    )
    return (
        usage.unionByName(grants, allowMissingColumns=True)
        .groupBy(*ACCESS_GRANT)
        .agg(
            count("ts").alias("request_count"),
            count_if("is_sole").alias("sole_count"),
            F.max("ts").alias("last_used"),
        )
    )


def aggregate_daily_traffic(parsed_logs: DataFrame) -> DataFrame:
    """Aggregate daily traffic per bucket, principal and action.

    Reports requests, denials, server errors, distinct objects and bytes sent.
    """
    columns = ("ts", *_GRANT_KEYS, "object_key", "http_status", "bytes_sent")
    return (
        deduplicate_requests(parsed_logs, *columns)
        .groupBy(utc_day("ts").alias("dt"), "bucket_name", "principal", "action_name")
        .agg(
            count("*").alias("request_count"),
            count_if(expr(DENIED_PREDICATE)).alias("denied_count"),
            count_if(col("http_status").between(500, 599)).alias("server_error_count"),
            count_distinct("object_key").alias("object_count"),
            zeroifnull(F.sum("bytes_sent")).alias("bytes_sent"),
        )
    )
