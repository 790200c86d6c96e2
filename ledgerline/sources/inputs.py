"""Batch and streaming readers for job inputs.

A path ending in `.parquet` is read as a table that already has the input schema. Any other path is
read as a directory of raw files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    split,
    when,
)

from ledgerline import files
from ledgerline.functions.evaluation import evaluate_once
from ledgerline.functions.json_text import parse_json_object
from ledgerline.functions.text import read_integer, parse_offset_timestamp
from ledgerline.operators.ordered import long_row_number, scan_groups
from ledgerline.schemas import (
    ACCESS_LOG_LINE,
    ARCHIVE_LINE,
    REQUEST,
    Schema,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)
from ledgerline.scratch import materialize
from ledgerline.settings import MAX_BATCH_BYTES

ARCHIVE_FOLDER = "archive"
_TEXT_SCHEMA = {"value": "string"}
_WHOLE_FILE_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}


def _scan(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: Schema,
    stream: bool,
    **options: str,
) -> DataFrame:
    if stream:
        reader = spark.readStream.option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES.get(spark)
        )
        # By default, a file stream ignores files over a week older than the newest file seen.
        reader = reader.option("maxFileAge", "36500d")
        path = files.to_glob_pattern(path)
    else:
        reader = spark.read
    return (
        reader.format(file_format).schema(to_ddl(schema)).options(**options).load(path)
    )


def read_parquet(
    spark: SparkSession, path: str, schema: Schema, stream: bool = False
) -> DataFrame:
    return _scan(spark, path, "parquet", schema, stream).select(*schema)


def is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _split_lines(content: Column) -> Column:
    text = replace(content, lit("\r\n"), lit("\n"))
    without_trailing_newline = left(
        text, length(text) - text.endswith("\n").cast("int")
    )
    return split(without_trailing_newline, "\n")


def _parse_array_or_lines(content: Column) -> Column:
    return coalesce(from_json(content, "array<string>"), _split_lines(content))


def _explode_file_entries(files_df: DataFrame, split_fn=_split_lines) -> DataFrame:
    """Explode whole files into numbered entries. The batch size limit keeps each file small."""
    return files_df.select("_metadata", posexplode(split_fn(col("value")))).selectExpr(
        "_metadata.file_path as object_key",
        "pos + 1L as line_no",
        "_metadata.file_modification_time as written_at",
        "col as line",
    )


def read_requests(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read logged requests. Raw files are JSON Lines with `request_id`, `received_at` and `body`.

    Raw lines whose ID or timestamp cannot be parsed are returned in `broken_line`.
    """
    if is_table(path):
        return read_parquet(spark, path, REQUEST, stream)
    lines = _scan(spark, path, "text", _TEXT_SCHEMA, stream).filter("trim(value) != ''")
    entries = lines.withColumn(
        "entry", evaluate_once(parse_json_object(col("value"), list(REQUEST)))
    )
    request_id = read_integer(col("entry.request_id"))
    received_at = parse_offset_timestamp(col("entry.received_at"))
    return entries.select(
        request_id.alias("request_id"),
        received_at.alias("received_at"),
        "entry.body",
        when(request_id.isNull() | received_at.isNull(), col("value")).alias(
            "broken_line"
        ),
    )


def read_archive(
    spark: SparkSession, raw_path: str, stream: bool = False, json_arrays: bool = False
) -> DataFrame:
    """Read the lines under `<raw_path>/archive/` with their file path and modification time.

    If `json_arrays` is set, a file containing a single JSON array yields one row per element.
    """
    if is_table(raw_path):
        return read_parquet(spark, raw_path, ARCHIVE_LINE, stream)
    split_fn = _parse_array_or_lines if json_arrays else _split_lines
    archive_dir = f"{raw_path}/{ARCHIVE_FOLDER}"
    return _explode_file_entries(
        _scan(spark, archive_dir, "text", _TEXT_SCHEMA, stream, **_WHOLE_FILE_OPTIONS),
        split_fn,
    )


def read_archive_files(spark: SparkSession, dirs: Sequence[str]) -> DataFrame:
    """Like `read_archive`, but list and read only the given directories."""
    if not dirs:
        return create_empty_df(spark, ARCHIVE_LINE)
    return _explode_file_entries(
        spark.read.format("text").options(**_WHOLE_FILE_OPTIONS).load(list(dirs))
    )


def stream_notes(spark: SparkSession, marker_dir: str) -> DataFrame:
    """Stream the `value` of each marker file written by `files.write_text_if_absent`."""
    return _scan(spark, marker_dir, "text", _TEXT_SCHEMA, stream=True)


def read_access_logs(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Read bucket access log lines with their source file. Streamed raw lines are not numbered.

    Large files are split across tasks. The read fails if a file is deleted after being listed.
    """
    if is_table(path):
        return read_parquet(spark, path, ACCESS_LOG_LINE, stream)
    raw_df = _scan(
        spark, path, "text", _TEXT_SCHEMA, stream, recursiveFileLookup="true"
    )
    lines = raw_df.selectExpr(
        "_metadata.file_path as log_object",
        "_metadata.file_block_start as split",
        "value as line",
    )
    if not stream:
        indexed_df = materialize(
            lines.withColumn("read_no", monotonically_increasing_id())
        )
        lines = scan_groups(
            indexed_df,
            ["log_object"],
            ["split", "read_no"],
            {"line_no": long_row_number()},
        )
    return conform_to_schema(lines, ACCESS_LOG_LINE)
