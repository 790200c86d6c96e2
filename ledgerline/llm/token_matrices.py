"""Store packed training sequences as binary matrices with document boundary metadata."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_prepend,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
)

from ledgerline.llm.arrays import flat_bytes, lengths_to_run_ids
from ledgerline.llm.best_fit import pack_pieces
from ledgerline.llm.tokens import TokenFormat, tokenize_into_pieces
from ledgerline.scratch import workspace
from ledgerline.settings import overridden

# Token ids repeat too little for the default codec; entropy coding saves a third of their size.
_PARQUET_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def _build_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Return one row of ordered pieces per sequence. Full-length pieces skip packing and shuffle."""
    segment = struct("offset", "doc_id", "start", "length", "ids")
    full_pieces = pieces.filter(col("length") == capacity).withColumn(
        "offset", lit(0).cast("bigint")
    )
    packed = (
        pack_pieces(pieces.filter(col("length") < capacity), capacity)
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(segment)).alias("segments"))
    )
    return packed.select("segments").union(full_pieces.select(array(segment)))


def _build_matrix_rows(sequences: DataFrame, token_format: TokenFormat) -> DataFrame:
    id_type = np.dtype(token_format.id_type)
    position_bytes = lit(
        np.arange(token_format.sequence_length, dtype=id_type).tobytes()
    )

    def concat_and_pad(parts: Column, pad_value: int) -> Column:
        concatenated = aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))
        padding = lit(np.array(pad_value, id_type).tobytes())
        return rpad(
            concatenated, token_format.sequence_length * id_type.itemsize, padding
        )

    def build_position_ids(length: Column) -> Column:
        return substring(position_bytes, 1, length * id_type.itemsize)

    positions = transform("segments.length", build_position_ids)
    ends = transform("segments", lambda segment: segment["offset"] + segment["length"])
    return sequences.select(
        monotonically_increasing_id().alias("sequence_id"),
        array_max(ends).alias("n_tokens"),
        concat_and_pad(col("segments.ids"), token_format.pad_id).alias("input_ids"),
        concat_and_pad(positions, 0).alias("position_ids"),
        array_prepend(ends.cast("array<int>"), 0).alias("cu_seqlens"),
        col("segments.doc_id").alias("doc_ids"),
        col("segments.start").alias("doc_starts"),
    )


def write_token_matrices(
    docs: DataFrame, path: str, token_format: TokenFormat = TokenFormat()
) -> None:
    """Tokenize and pack the documents, and write the sequences as Parquet to a new directory `path`.

    Each row is one sequence. `input_ids` and `position_ids` are fixed-width binary, so each column
    of a file forms a matrix (see `to_training_batch`). Positions restart at 0 for each segment, and
    `cu_seqlens` holds the cumulative segment lengths from 0 to `n_tokens`; the rest is padding.
    `doc_ids` and `doc_starts` record each segment's source, so documents can be reconstructed.

    Long documents are split losslessly, and null or empty text yields only the EOS token. Duplicate
    rows and rows with a null id are packed like any other. Empty input produces an empty table.
    """
    spark = docs.sparkSession
    with overridden(spark, _PARQUET_COMPRESSION_CONF), workspace(spark) as stage:
        sequences = _build_sequences(
            stage(tokenize_into_pieces(docs, token_format)),
            token_format.sequence_length,
        )
        _build_matrix_rows(sequences, token_format).write.parquet(path)


class TrainingBatch(NamedTuple):
    """A training batch. `cu_seqlens` indexes the flattened matrix; padding counts as a segment."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: np.ndarray


def to_training_batch(
    batch: pa.RecordBatch, token_format: TokenFormat = TokenFormat()
) -> TrainingBatch:
    """Convert stored rows to a batch for variable-length attention, without copying the ids."""
    sequence_length = token_format.sequence_length
    input_ids, position_ids = (
        flat_bytes(batch[name])[0]
        .view(token_format.id_type)
        .reshape(len(batch), sequence_length)
        for name in ("input_ids", "position_ids")
    )
    cu_seqlens = batch["cu_seqlens"]
    flat_offsets = (
        cu_seqlens.flatten().to_numpy()
        + sequence_length * lengths_to_run_ids(cu_seqlens.value_lengths().to_numpy())
    )
    return TrainingBatch(
        input_ids,
        position_ids,
        np.union1d(flat_offsets, [input_ids.size]).astype(np.int32),
    )
