"""Explicit schemas, as ordered mappings from column name to Spark type. None are inferred."""

from pyspark.sql import DataFrame, SparkSession

Schema = dict[str, str]

MONEY = "decimal(10,2)"
TOTAL = "decimal(20,2)"

REQUEST = {"request_id": "bigint", "received_at": "timestamp", "body": "string"}

TRANSACTION = {
    "id": "bigint",
    "account_id": "string",
    "amount": MONEY,
    "currency": "string",
    "transaction_type": "string",
    "description": "string",
    "created_at": "timestamp",
    "status": "string",
}

TOPIC_RECORD = {
    "partition_no": "bigint",
    "record_offset": "bigint",
    "record_ts": "timestamp",
    "record_key": "string",
    "record_value": "string",
}

ARCHIVE_LINE = {
    "object_key": "string",
    "line_no": "bigint",
    "written_at": "timestamp",
    "line": "string",
}

FRAUD_LABEL = {"txn_id": "bigint", "labelled_at": "timestamp", "is_fraud": "boolean"}

SALE = {
    "id": "bigint",
    "order_date": "date",
    "order_status_name": "string",
    "amount": MONEY,
    "customer_id": "bigint",
}

# Payments stored as strings: `team_1` is the user, `team_2` the merchant and `score` the amount.
PAYMENT_EVENT = {
    "id": "bigint",
    "type": "string",
    "team_1": "string",
    "team_2": "string",
    "event_date": "string",
    "score": "string",
    "state": "string",
}

SALE_INSERT = {"insert_no": "bigint", **dict.fromkeys(SALE, "string"), "id": "bigint"}

PAYMENT_EVENT_INSERT = {"insert_no": "bigint", **PAYMENT_EVENT}

ORDER_STATUS_STATS = {
    "dt": "date",
    "order_status_name": "string",
    "orders_count": "int",
}

DAILY_TOTALS = {
    "dt": "date",
    "currency": "string",
    "transaction_type": "string",
    "txn_count": "bigint",
    "total_amount": TOTAL,
    "account_count": "bigint",
}

OBJECT_VERSION = {
    "version_id": "bigint",
    "object_key": "string",
    "last_modified": "timestamp",
    "size_bytes": "bigint",
    "is_delete_marker": "boolean",
}

ACCESS_LOG_LINE = {"log_object": "string", "line_no": "bigint", "line": "string"}

ACCESS_GRANT = {
    "origin": "string",
    "principal": "string",
    "bucket_name": "string",
    "key_prefix": "string",
    "action_name": "string",
    "needs_endpoint": "boolean",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def select_fields(schema: Schema, *names: str) -> Schema:
    return {name: schema[name] for name in names}


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns by name, filling missing columns with nulls."""
    input_columns = set(df.columns)
    exprs = {name: f"`{name}`" if name in input_columns else "null" for name in schema}
    return df.selectExpr(
        *[f"cast({exprs[n]} as {dtype}) as `{n}`" for n, dtype in schema.items()]
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return conform_to_schema(spark.range(0).limit(0), schema)
