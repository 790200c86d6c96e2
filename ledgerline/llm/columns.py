"""Helpers for adding result columns to document DataFrames with arbitrary extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from ledgerline.functions.evaluation import evaluate_once

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def doc_key() -> Column:
    """Return a sortable document key that works even if `doc_id` is null or duplicated."""
    fields = col("doc_id").cast("bigint").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )
    return struct(*fields).alias("doc")


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row, and add or replace a column for each of its fields."""
    temp_col = _unused_column_name(df)
    df = df.withColumn(temp_col, evaluate_once(struct_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def apply_findings(
    docs: DataFrame, findings: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Left join `findings` to `docs` and add the fields of `transform(finding)` as columns.

    `findings` must have at most one row per `doc` key. `transform` receives the matching row as a
    struct, or null if there is no match.
    """
    temp_col = _unused_column_name(docs)
    finding_structs = findings.select(struct("*").alias(temp_col))
    joined = docs.join(finding_structs, doc_key() == col(temp_col)["doc"], "left")
    return with_struct_fields(joined, transform(col(temp_col))).drop(temp_col)


def select_docs_by_key(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `doc` key in `doc_keys`."""
    key_col = _unused_column_name(docs)
    join_keys = doc_keys.select(col("doc").alias(key_col))
    matched = docs.withColumn(key_col, doc_key()).join(join_keys, key_col, "left_semi")
    return matched.dropDuplicates([key_col]).drop(key_col)
