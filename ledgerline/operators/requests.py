"""Parse and validate JSON request bodies and convert them to transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    when,
)

from ledgerline.functions.evaluation import built_once, evaluate_once
from ledgerline.functions.json_text import parse_json_object, infer_top_level_types
from ledgerline.functions.money import DEFAULT_CURRENCY, TRANSACTION_TYPES
from ledgerline.functions.text import first_failure_reason, read_money
from ledgerline.functions.utc import period_start, utc_day
from ledgerline.operators.hot_keys import skew_join
from ledgerline.operators.parallel import repartition_small_input
from ledgerline.scratch import materialize

REQUEST_FIELDS = ("account_id", "amount", "currency", "transaction_type", "description")
INITIAL_STATUS = "pending"


def fill_default_currency(df: DataFrame, default: str = DEFAULT_CURRENCY) -> DataFrame:
    """Replace a null `currency` with `default`. Other values, including empty strings, are kept."""
    return df.withColumn("currency", coalesce("currency", lit(default)))


@built_once
def _parse_body_fields() -> Column:
    return parse_json_object(col("body"), REQUEST_FIELDS)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each JSON `body`, adding the parsed request fields and a rejection `reason`.

    Valid requests have a null reason, an amount rounded to cents and a currency. Rejected requests
    have null fields. Zero and negative amounts are allowed. Supports streaming DataFrames.
    """
    raw_fields = col("_given")
    fields = {name: raw_fields[name] for name in REQUEST_FIELDS}
    fields["amount"] = read_money(fields["amount"])
    parsed = (
        repartition_small_input(requests)
        .withColumn("_given", evaluate_once(_parse_body_fields()))
        .withColumns(fields)
    )
    reason = first_failure_reason(
        malformed=raw_fields.isNull(),
        missing_account=raw_fields["account_id"].isNull(),
        missing_amount=raw_fields["amount"].isNull(),
        bad_amount=col("amount").isNull(),
        bad_type=~raw_fields["transaction_type"]
        .isin(*TRANSACTION_TYPES)
        .eqNullSafe(True),
    )
    is_valid = col("reason").isNull()
    return (
        fill_default_currency(parsed)
        .withColumn("reason", reason)
        .withColumns({name: when(is_valid, col(name)) for name in REQUEST_FIELDS})
        .select(*requests.columns, "reason", *REQUEST_FIELDS)
    )


def add_transaction_defaults(
    valid_requests: DataFrame, received_at: str = "received_at"
) -> DataFrame:
    """Add the table's defaults: `created_at` truncated to seconds and the initial status."""
    return valid_requests.withColumns(
        {"created_at": period_start(received_at, 1), "status": lit(INITIAL_STATUS)}
    )


def compute_schema_drift(requests: DataFrame) -> DataFrame:
    """Count JSON bodies per day, top-level field and value type."""
    # Append a null entry to count the request itself, so bodies are scanned only once.
    entries = array_append(infer_top_level_types(col("body")), lit(None))
    counts = materialize(
        repartition_small_input(requests)
        .select(utc_day("received_at").alias("dt"), inline(entries))
        .groupBy("dt", "field_name", "value_kind")
        .agg(count("*").alias("request_count"))
    )
    daily_counts = counts.filter("field_name is null").selectExpr(
        "dt", "request_count as day_count"
    )
    field_counts = skew_join(
        counts.filter("field_name is not null"), daily_counts, ["dt"]
    )
    return field_counts.withColumn("day_share", expr("request_count / day_count")).drop(
        "day_count"
    )
