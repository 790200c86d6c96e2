"""Executor-side steps of the search for repeated windows.

A window's anchor is its minimizer: the minimum hash of its shorter substrings. Identical windows
have the same anchor, and consecutive windows usually share one. A segment is a run of consecutive
windows with the same anchor.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_run_ids,
    concat_ranges,
    iter_text_chunks,
    rolling_hashes,
)
from ledgerline.llm.columns import DOC_KEY_TYPE

ANCHOR_SCHEMA = f"doc {DOC_KEY_TYPE}, start int, offset int, windows int, anchor bigint"
SEGMENT_SCHEMA = f"doc {DOC_KEY_TYPE}, start int, anchor bigint, text binary"
SPAN_SCHEMA = f"doc {DOC_KEY_TYPE}, start int, end int"
_WINDOWS_PER_BATCH = 2**14


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_segment_starts(hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return the indices where the anchor changes. A run whose anchor recurs may repeat itself, so
    its first window is split off: distinct segments with the same anchor are always compared.
    """
    is_run_start = run_start_mask(anchors)
    starts = np.flatnonzero(is_run_start)
    anchor_recurs = ~is_run_start[1:] & (hashes[: len(anchors) - 1] == anchors[:-1])
    return (
        np.union1d(starts, starts[np.cumsum(is_run_start[1:])[anchor_recurs]] + 1)
        if anchor_recurs.any()
        else starts
    )


@dataclass(frozen=True)
class Windows:
    """Sliding windows of `width` symbols over texts.

    `symbols_of` converts texts to one flat array of `symbol_type` and their offsets into it.
    `classes_of(symbols, starts, width)` assigns an equivalence class id to each window in a block.
    """

    width: int
    anchor_width: int
    symbol_type: np.dtype
    symbols_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    classes_of: Callable[[np.ndarray, np.ndarray, int], np.ndarray]

    def anchored_whole(self) -> "Windows":
        """Return a copy that reads extracted segments and anchors each window by its full hash."""
        return replace(self, anchor_width=self.width, symbols_of=self._as_cut)

    def _as_cut(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat_bytes(segments)
        return data.view(self.symbol_type), offsets // self.symbol_type.itemsize

    def _segments_of(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays with three rows: segment offsets, window counts and anchors."""
        for offset in range(0, len(symbols) - self.width + 1, _WINDOWS_PER_BATCH):
            batch = symbols[offset : offset + _WINDOWS_PER_BATCH + self.width - 1]
            hashes = rolling_hashes(batch, self.anchor_width).view(np.int64)
            anchors = _sliding_minimum(hashes, self.width - self.anchor_width + 1)
            starts = _find_segment_starts(hashes, anchors)
            window_counts = np.append(starts[1:], len(anchors)) - starts
            yield np.array([offset + starts, window_counts, anchors[starts]])

    def anchor(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map rows of `doc`, `start` and `text` to one row per segment, omitting its symbols."""
        for chunk in iter_text_chunks(batches):
            symbols, text_offsets = self.symbols_of(chunk["text"])
            row_segments = [
                (row, segments)
                for row, (start, end) in enumerate(pairwise(text_offsets))
                for segments in self._segments_of(symbols[start:end])
            ]
            if not row_segments:
                continue
            rows = np.repeat(
                [row for row, _ in row_segments],
                [part.shape[1] for _, part in row_segments],
            )
            offsets, window_counts, anchors = np.concatenate(
                [part for _, part in row_segments], axis=1
            )
            # Only periodic text has runs of more than `width` windows. Split them so they deduplicate.
            split_counts = -(-window_counts // self.width)
            run_ids = lengths_to_run_ids(split_counts)
            split_offsets = (
                concat_ranges(np.zeros_like(split_counts), split_counts) * self.width
            )
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(rows[run_ids]),
                    "start": chunk["start"].take(rows[run_ids]),
                    "offset": (offsets[run_ids] + split_offsets).astype(np.int32),
                    "windows": np.minimum(
                        window_counts[run_ids] - split_offsets, self.width
                    ).astype(np.int32),
                    "anchor": anchors[run_ids],
                }
            )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the symbols of the segments listed in each row's `cuts`."""
        for chunk in iter_text_chunks(batches):
            all_symbols, text_offsets = self.symbols_of(chunk["text"])
            rows = lengths_to_run_ids(chunk["cuts"].value_lengths().to_numpy())
            offsets, window_counts, anchors = (
                a.to_numpy() for a in chunk["cuts"].flatten().flatten()
            )
            lengths = window_counts + self.width - 1
            symbols = all_symbols[concat_ranges(text_offsets[rows] + offsets, lengths)]
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(rows),
                    "start": chunk["start"].to_numpy()[rows] + offsets,
                    "anchor": anchors,
                    "text": binary_array(symbols, lengths_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                }
            )

    def compare(self, block: pa.Table) -> pa.Table:
        """Return the spans of duplicate windows in a block, excluding first occurrences."""
        sort_keys = [
            (name, "ascending") for name in ("doc.doc_id", "doc.text_hash", "start")
        ]
        block = block.take(
            pc.sort_indices(block.flatten(), sort_keys, null_placement="at_start")
        )
        symbols, offsets = self._as_cut(block["text"].combine_chunks())
        window_counts = np.diff(offsets) - self.width + 1
        starts = concat_ranges(offsets[:-1], window_counts)
        _, first_indices = np.unique(
            self.classes_of(symbols, starts, self.width), return_index=True
        )
        duplicate_starts = np.delete(starts, first_indices)
        rows = np.delete(lengths_to_run_ids(window_counts), first_indices)
        run_starts = np.flatnonzero(
            run_start_mask(duplicate_starts - np.arange(len(duplicate_starts)))
            | run_start_mask(rows)
        )
        rows = rows[run_starts]
        lengths = np.diff(run_starts, append=len(duplicate_starts)) + self.width - 1
        span_starts = (
            block["start"].to_numpy()[rows]
            + duplicate_starts[run_starts]
            - offsets[rows]
        )
        bounds = {
            "start": span_starts.astype(np.int32),
            "end": (span_starts + lengths).astype(np.int32),
        }
        return pa.table({"doc": block["doc"].take(rows), **bounds})
