"""Pandas kernels for the sequential steps of topic batching, run in tasks on bounded blocks."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_batch_ends(
    micros: np.ndarray, max_records: int, max_age_micros: int
) -> np.ndarray:
    """Return, for each record, the exclusive end index of a batch starting at that record."""
    num_records = len(micros)
    ends = np.minimum(np.arange(num_records) + max_records, num_records)
    open_starts = np.arange(num_records)
    for lookahead in range(1, max_records):
        open_starts = open_starts[open_starts + lookahead < num_records]
        is_expired = (
            micros[open_starts + lookahead] - micros[open_starts] >= max_age_micros
        )
        ends[open_starts[is_expired]] = open_starts[is_expired] + lookahead
        open_starts = open_starts[~is_expired]
    return ends


def block_transitions(
    block: pd.DataFrame, max_records: int, max_age_micros: int
) -> pd.DataFrame:
    """Map each possible start index of a block's first batch to the start index of the next
    block's first batch and the number of batches that start in this block."""
    block = block.sort_values("record_offset")
    ends = _find_batch_ends(block["micros"].to_numpy(), max_records, max_age_micros)
    num_owned = int((~block["borrowed"]).sum())
    positions = np.arange(max_records)
    batch_counts = np.zeros(max_records, dtype=np.int64)
    while (in_block := positions < num_owned).any():
        positions[in_block] = ends[positions[in_block]]
        batch_counts += in_block
    summary = block[["partition_no", "block_no"]].head(1)
    return summary.assign(exits=[positions - num_owned], opened=[batch_counts])


def chain_blocks(transitions: pd.DataFrame) -> pd.DataFrame:
    """Apply a partition's transitions in order to find where each block's first batch starts."""
    blocks = transitions.sort_values("block_no")
    starts, totals = [0], [0]
    for next_starts, batch_counts in zip(blocks["exits"], blocks["opened"]):
        totals.append(totals[-1] + batch_counts[starts[-1]])
        starts.append(next_starts[starts[-1]])
    return blocks[["partition_no", "block_no"]].assign(
        entry=starts[:-1], earlier=totals[:-1]
    )


def block_batches(
    block: pd.DataFrame,
    block_start: pd.DataFrame,
    max_records: int,
    max_age_micros: int,
) -> pd.DataFrame:
    """Return the batches that start in a block, given its row from `chain_blocks`."""
    block = block.sort_values("record_offset")
    micros = block["micros"].to_numpy()
    offsets = block["record_offset"].to_numpy()
    ends = _find_batch_ends(micros, max_records, max_age_micros)
    num_owned = int((~block["borrowed"]).sum())
    start_indices = []
    position = block_start["entry"].iloc[0]
    while position < num_owned:
        start_indices.append(position)
        position = ends[position]
    starts = np.array(start_indices, dtype=np.int64)
    return pd.DataFrame(
        {
            "partition_no": block_start["partition_no"].iloc[0],
            "batch_no": block_start["earlier"].iloc[0] + 1 + np.arange(len(starts)),
            "opened_at": micros[starts],
            "first_offset": offsets[starts],
            "last_offset": offsets[ends[starts] - 1],
            "record_count": ends[starts] - starts,
        }
    )
