"""Encoding and decoding of the transaction envelope: `{"action": "create", "data": {...}}`."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    regexp_replace,
    split,
    struct,
    to_json,
    when,
)

from ledgerline.functions.evaluation import bind, built_once, evaluate_once
from ledgerline.functions.json_text import (
    as_text,
    parse_json_object,
    extract_raw_values,
)
from ledgerline.functions.text import (
    INSTANT_PATTERN,
    first_failure_reason,
    read_instant,
    read_integer,
    read_money,
)
from ledgerline.operators.keyed import first_per_key
from ledgerline.operators.parallel import repartition_small_input
from ledgerline.schemas import TRANSACTION

CREATE_ACTION = "create"
ALL_FIELDS = tuple(TRANSACTION)
REQUIRED_FIELDS = ("id", "account_id", "amount", "transaction_type", "created_at")

# Arrival order for each source. Deduplication keeps the first occurrence of a transaction.
TOPIC_ORDER = ("record_ts", "partition_no", "record_offset")
ARCHIVE_ORDER = ("written_at", "object_key", "line_no")

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "timeZone": "UTC",
}
_FIELD_PARSERS = {"id": read_integer, "amount": read_money, "created_at": read_instant}

# Patterns for the producer's canonical format. Each value pattern has one capture group, which for
# an optional field captures the entire raw JSON value.
_UNESCAPED_CHARS_PATTERN = r'[^"\\\x00-\x1f]*+'
_NULLABLE_STRING_PATTERN = rf'("{_UNESCAPED_CHARS_PATTERN}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_UNESCAPED_CHARS_PATTERN})*+"|null)'
_CANONICAL_VALUE_PATTERNS = {
    "id": r"([1-9]\d{0,17}+)",
    "account_id": f'"({_UNESCAPED_CHARS_PATTERN})"',
    "amount": r"(-?(?:0|[1-9]\d{0,7}+)(?:\.\d\d?+)?+)",
    "currency": _NULLABLE_STRING_PATTERN,
    "transaction_type": f'"({_UNESCAPED_CHARS_PATTERN})"',
    "description": _NULLABLE_STRING_PATTERN,
    "created_at": f'"({INSTANT_PATTERN})"',
    "status": _NULLABLE_STRING_PATTERN,
}


def encode_envelope(transactions: DataFrame) -> DataFrame:
    """Encode each transaction as a message, keyed by account to preserve per-account ordering."""
    envelope = struct(
        lit(CREATE_ACTION).alias("action"), struct(*TRANSACTION).alias("data")
    )
    return transactions.select(
        "id",
        col("created_at").alias("record_ts"),
        col("account_id").alias("record_key"),
        to_json(envelope, _WRITE_OPTIONS).alias("record_value"),
    )


def _extract_canonical_fields(text: str, fields: Sequence[str]) -> Column:
    """Extract the raw values of `fields`, or empty strings if the message is not canonical."""
    data_pattern = ", ?+".join(
        f'"{name}": ?+{_CANONICAL_VALUE_PATTERNS[name]}' for name in ALL_FIELDS
    )
    envelope_pattern = (
        rf'\{{"action": ?+"{CREATE_ACTION}", ?+"data": ?+\{{{data_pattern}\}}\}}\z'
    )
    replacement = "\t".join(f"${ALL_FIELDS.index(name) + 1}" for name in fields)
    return split(
        regexp_replace(text, rf"\A(?:{envelope_pattern}|(?s:.*+))", replacement), "\t"
    )


@built_once
def _parse_any_layout(text: str) -> Column:
    """Parse arbitrary text into a struct of `reason` and typed `data`. Exactly one is null."""

    def parse_fields(data: Column) -> Column:
        values = [
            _FIELD_PARSERS.get(n, lambda x: x)(data[n]).alias(n) for n in ALL_FIELDS
        ]
        return struct(*values)

    def validate(envelope: Column, data: Column) -> Column:
        reason = first_failure_reason(
            malformed=envelope.isNull(),
            unknown_action=~as_text(envelope[0]).eqNullSafe(CREATE_ACTION),
            bad_data=reduce(or_, [data[name].isNull() for name in REQUIRED_FIELDS]),
        )
        return struct(reason.alias("reason"), when(reason.isNull(), data).alias("data"))

    def parse_envelope(envelope: Column) -> Column:
        typed_data = bind(parse_json_object(envelope[1], ALL_FIELDS), parse_fields)
        return bind(typed_data, lambda data: validate(envelope, data))

    return bind(extract_raw_values(col(text), ["action", "data"]), parse_envelope)


def decode_envelope(
    df: DataFrame, text: str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse the message in column `text`, adding `reason` and the transaction's typed `fields`.

    Valid messages have a null reason; invalid ones have null fields. Supports streaming DataFrames.

    Nearly all messages use the producer's canonical format. A single regex validates and extracts
    these several times faster than strict JSON parsing, which is the fallback for the rest.
    """
    extracted_fields = list(dict.fromkeys(["created_at", *fields]))

    def parse_canonical_field(name: str) -> Column:
        part = expr(f"_parts[{extracted_fields.index(name)}]")
        value = (
            part.try_cast(TRANSACTION[name])
            if name in REQUIRED_FIELDS
            else as_text(part)
        )
        return value.alias(name)

    fallback = when(isnull("_usual.created_at"), _parse_any_layout(text))
    return (
        df.withColumn(
            "_parts", evaluate_once(_extract_canonical_fields(text, extracted_fields))
        )
        .select(
            *df.columns,
            struct(*map(parse_canonical_field, extracted_fields)).alias("_usual"),
        )
        .withColumn("_parsed", evaluate_once(fallback))
        .selectExpr(
            *df.columns,
            "_parsed.reason",
            *[
                f"if(_parsed is null, _usual.{n}, _parsed.data.{n}) as {n}"
                for n in fields
            ],
        )
    )


def decode_valid_messages(
    df: DataFrame, text: str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Return the rows with a valid message, replacing the `text` column with parsed `fields`."""
    return (
        decode_envelope(repartition_small_input(df), text, fields)
        .filter("reason is null")
        .drop("reason", text)
    )


def triage_messages(
    df: DataFrame, text: str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Apply `decode_envelope`, keeping the raw text only for rejected messages to quarantine."""
    rejected_text = when(col("reason").isNotNull(), col(text))
    return decode_envelope(repartition_small_input(df), text, fields).withColumn(
        text, rejected_text
    )


def published_transactions(records: DataFrame, *fields: str) -> DataFrame:
    """Return `id`, `fields` and the topic position of each transaction's first valid message."""
    messages = decode_valid_messages(
        records.drop("record_key"), "record_value", ["id", *fields]
    )
    return first_per_key(messages, ["id"], TOPIC_ORDER)


def archived_transactions(lines: DataFrame, *fields: str) -> DataFrame:
    """Return `id`, `fields` and the archive position of each transaction's first valid line."""
    return first_per_key(
        decode_valid_messages(lines, "line", ["id", *fields]), ["id"], ARCHIVE_ORDER
    )
