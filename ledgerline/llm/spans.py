"""Remove spans from documents."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, struct
from pyspark.sql.pandas.types import from_arrow_type

from ledgerline.llm.arrays import iter_text_chunks
from ledgerline.llm.columns import text_bytes, apply_findings
from ledgerline.scratch import materialize

Span = tuple[int, int]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def _merge_spans(starts: list[int], ends: list[int]) -> list[Span]:
    merged = []
    for start, end in sorted(zip(starts, ends)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[bytes, list[Span]], tuple],
    fields: dict[str, pa.DataType],
) -> DataFrame:
    """Apply `remove_fn` to each text and its spans; add `fields`, `removed_spans` and `n_removed`.

    `spans` has columns `doc`, `start` and `end`. Overlapping or adjacent spans are merged first.
    """
    result_type = pa.struct(
        {**fields, "removed_spans": _SPANS_TYPE, "n_removed": pa.int64()}
    )

    def remove_from_text(text: pa.Scalar, starts: pa.Scalar, ends: pa.Scalar) -> tuple:
        merged = _merge_spans(starts.as_py() or [], ends.as_py() or [])
        return (
            *remove_fn(text.as_py(), merged),
            merged,
            sum(end - start for start, end in merged),
        )

    @arrow_udf(from_arrow_type(result_type))
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        record_batches = (
            pa.record_batch(list(batch), ["text", "starts", "ends"])
            for batch in batches
        )
        for chunk in iter_text_chunks(record_batches):
            yield pa.array(list(map(remove_from_text, *chunk.columns)), result_type)

    def apply_removal(findings: Column) -> Column:
        return remove_spans_udf(
            text_bytes(), findings["spans"]["start"], findings["spans"]["end"]
        )

    spans_by_doc = spans.groupBy("doc").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return apply_findings(docs, materialize(spans_by_doc), apply_removal)
