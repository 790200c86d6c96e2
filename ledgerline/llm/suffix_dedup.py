"""Exact byte-level deduplication of long substrings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.arrays import flat_bytes
from ledgerline.llm.collisions import corpus_workspace
from ledgerline.llm.prefix_free import suffix_classes
from ledgerline.llm.repeated_windows import BLOCK_SEGMENTS, find_repeated_spans
from ledgerline.llm.spans import Span, remove_spans
from ledgerline.llm.windows import Windows

_OUTPUT_FIELDS = {"text": pa.string(), "kept_bytes": pa.binary(), "n_bytes": pa.int64()}


def _remove_byte_spans(text: bytes, runs: list[Span]) -> tuple[str, bytes, int]:
    bounds = [0, *(bound for span in runs for bound in span), len(text)]
    retained_parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    return (
        "".join(part.decode(errors="ignore") for part in retained_parts),
        b"".join(retained_parts),
        len(text),
    )


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 100, block_segments: int = BLOCK_SEGMENTS
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller id, or at a lower offset in the same one.
    Substrings may overlap but never span documents, and all are matched against the original input.
    Matching uses the suffix order that `prefix_free` builds for each `repeated_windows` block.

    Adds `n_bytes`, `removed_spans` (merged spans), `n_removed` and `kept_bytes`. `text` is replaced
    by the retained text, dropping any character split by a span boundary. Null text is treated as
    empty, and null ids sort first. Rows with the same id and text count as one document and are not
    deduplicated against each other.
    """
    windows = Windows(
        min_bytes, -(-min_bytes // 3), np.dtype(np.uint8), flat_bytes, suffix_classes
    )
    with corpus_workspace(docs.sparkSession) as stage:
        spans = find_repeated_spans(docs, windows, stage, block_segments)
        return remove_spans(docs, spans, _remove_byte_spans, _OUTPUT_FIELDS)
