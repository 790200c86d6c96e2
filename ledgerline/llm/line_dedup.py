"""Remove boilerplate lines shared by many documents, such as menus, notices and signatures."""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    flatten,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from ledgerline.functions.evaluation import bind
from ledgerline.llm.arrays import lengths_to_run_ids, iter_text_chunks
from ledgerline.llm.columns import (
    DOC_KEY_TYPE,
    doc_key,
    text_bytes,
    text_or_empty,
    apply_findings,
)
from ledgerline.llm.line_index import LineIndex
from ledgerline.operators.parallel import get_parallelism
from ledgerline.scratch import Stage, materialize, create_scratch_dir, workspace

# The N most frequent lines are dropped by a broadcast anti-join before any shuffle. This limits
# skew: no frequent hash left for the sort-merge join can account for more than 1/N of the rows.
COMMONEST_LINES = 16_384


def _line_numbers_by_hash(text: bytes) -> dict[bytes | None, list[int]]:
    """Group line numbers by the 128-bit hash of the normalized line, or None for blank lines."""
    numbers_by_hash = {}
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        numbers_by_hash.setdefault(
            xxhash.xxh3_128_digest(key) if key else None, []
        ).append(line_number)
    return numbers_by_hash


def _hash_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        line_maps = [_line_numbers_by_hash(text.as_py()) for text in chunk["text"]]
        line_numbers = [
            numbers for line_map in line_maps for numbers in line_map.values()
        ]
        yield pa.record_batch(
            {
                "doc": chunk["doc"].take(
                    lengths_to_run_ids([len(line_map) for line_map in line_maps])
                ),
                "line_hash": pa.array(
                    [key for line_map in line_maps for key in line_map], pa.binary()
                ),
                "line_numbers": pa.array(line_numbers, pa.list_(pa.int32())),
            }
        )


def _compute_line_hashes(docs: DataFrame) -> DataFrame:
    """Return one row per document and distinct normalized line."""
    schema = f"doc {DOC_KEY_TYPE}, line_hash binary, line_numbers array<int>"
    return docs.select(doc_key(), text_bytes().alias("text")).mapInArrow(
        _hash_line_batches, schema
    )


def _counts(lines: DataFrame, *keys: Column) -> DataFrame:
    non_blank_lines = lines.filter("line_hash is not null")
    return non_blank_lines.groupBy(*keys, "line_hash").agg(
        count("*").alias("documents")
    )


def _find_retained_lines(
    lines: DataFrame, frequent_hashes: DataFrame, stage: Stage
) -> DataFrame:
    """Return the sorted numbers of lines not in `frequent_hashes`, for each document that has any."""
    frequent_hashes = stage(frequent_hashes)
    hot_keys = frequent_hashes.orderBy(desc("documents"), "line_hash").limit(
        COMMONEST_LINES
    )
    infrequent_lines = (
        lines.filter("line_hash is not null")
        .join(broadcast(hot_keys), "line_hash", "left_anti")
        .join(frequent_hashes.hint("merge"), "line_hash", "left_anti")
    )
    line_numbers = sort_array(flatten(collect_set("line_numbers"))).alias(
        "line_numbers"
    )
    blank_lines = lines.filter("line_hash is null")
    return materialize(
        infrequent_lines.unionByName(blank_lines).groupBy("doc").agg(line_numbers)
    )


def _rebuild_text(surviving: Column) -> Column:
    line_numbers = coalesce(surviving["line_numbers"], array().cast("array<int>"))

    def build_result(lines: Column) -> Column:
        return struct(
            array_join(
                transform(line_numbers, lambda number: lines[number]), "\n"
            ).alias("text"),
            size(lines).cast("bigint").alias("n_lines"),
            (size(lines) - size(line_numbers)).cast("bigint").alias("n_dropped"),
        )

    return bind(split(text_or_empty(), "\n"), build_result)


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 5
) -> DataFrame:
    """Remove `text` lines found in at least `min_documents` rows; add `n_lines` and `n_dropped`.

    Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. Blank lines
    are always kept, and a null or empty text counts as one blank line. Duplicate rows count as
    separate documents. The corpus is loaded into a new `LineIndex` in `batches` batches before any
    line is filtered, so the result does not depend on the batch count or order.
    """
    spark = docs.sparkSession
    index = LineIndex(
        spark, create_scratch_dir(spark, "lines"), get_parallelism(spark), min_documents
    )
    with workspace(spark) as stage:
        lines = stage(_compute_line_hashes(docs))
        counts = stage(_counts(lines, pmod(xxhash64("doc"), batches).alias("batch_no")))
        for batch_no in range(batches):
            index.add(batch_no, counts.filter(col("batch_no") == batch_no))
        frequent_hashes = index.frequent_among(_counts(lines), batches)
        return apply_findings(
            docs, _find_retained_lines(lines, frequent_hashes, stage), _rebuild_text
        )


def drop_frequent_lines_incremental(
    docs: DataFrame, index: LineIndex, batch_no: int
) -> DataFrame:
    """Add a batch to a persistent index and drop its lines that are frequent in the corpus so far.
    Earlier batches are not reprocessed. Otherwise behaves like `drop_frequent_lines`.
    """
    with workspace(docs.sparkSession) as stage:
        lines = stage(_compute_line_hashes(docs))
        counts = stage(_counts(lines))
        index.add(batch_no, counts)
        frequent_hashes = index.frequent_among(counts, batch_no + 1)
        return apply_findings(
            docs, _find_retained_lines(lines, frequent_hashes, stage), _rebuild_text
        )
