"""Load tables from a data directory, where each is a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas

TABLES = {
    "txn_requests": schemas.REQUEST,
    "bank_transactions": schemas.TRANSACTION,
    "topic_records": schemas.TOPIC_RECORD,
    "archive_lines": schemas.ARCHIVE_LINE,
    "fraud_labels": schemas.FRAUD_LABEL,
    "sale": schemas.SALE,
    "payment_events": schemas.PAYMENT_EVENT,
    "sale_inserts": schemas.SALE_INSERT,
    "payment_event_inserts": schemas.PAYMENT_EVENT_INSERT,
    "object_versions": schemas.OBJECT_VERSION,
    "access_log_lines": schemas.ACCESS_LOG_LINE,
    "access_grants": schemas.ACCESS_GRANT,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def topic_location(data_dir: str) -> dict[str, str]:
    """Return the `broker` and `topic` arguments that let a job read `topic_records` as a topic."""
    return {"broker": str(data_dir), "topic": "topic_records.parquet"}
