"""Sort the suffixes of repetitive text using prefix-free parsing (Boucher et al., 2019).

A rolling hash selects trigger strings, and each phrase spans from one trigger to the end of the
next. No phrase suffix longer than a trigger can be a proper prefix of another. Two text suffixes
can therefore be ordered by the remainders of their first phrases, using the dictionary's suffix
array, with ties broken by the following phrases, using the parse's suffix array. Only the dictionary
and the parse are suffix-sorted, and both are smaller than the text when it is repetitive.
"""

from typing import NamedTuple

import numpy as np

from ledgerline.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    rolling_hashes,
)

TRIGGER_BYTES = 4
MEAN_PHRASE_BYTES = 16


class PrefixFreeParse(NamedTuple):
    """The phrase dictionary and parse of a text.

    Symbols are byte values plus one, as zero is reserved for the trigger that ends the last phrase.
    """

    dictionary: np.ndarray
    entry_offsets: np.ndarray
    parse: np.ndarray
    phrase_starts: np.ndarray


def prefix_free_parse(text: np.ndarray) -> PrefixFreeParse:
    hashes = rolling_hashes(text, TRIGGER_BYTES)[1:]
    starts = np.append(0, 1 + np.flatnonzero(hashes < 2**64 // MEAN_PHRASE_BYTES))
    lengths = np.diff(starts, append=len(text)) + TRIGGER_BYTES
    symbols = np.pad(text.astype(np.uint16) + 1, (0, TRIGGER_BYTES))
    phrase_symbols = symbols[concat_ranges(starts, lengths)]
    phrases = binary_array(
        phrase_symbols, lengths_to_offsets(lengths)
    ).dictionary_encode()
    entries, offsets = flat_bytes(phrases.dictionary)
    return PrefixFreeParse(
        entries.view(np.uint16), offsets // 2, phrases.indices.to_numpy(), starts
    )


def suffix_ranks(symbols: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Return the 1-based inverse suffix array for suffixes with the given `lengths`.

    Suffixes are compared on at least their first `depth` symbols, and ties share a rank. Uses a
    variant of prefix doubling in which each sort key packs as many ranks as fit in a machine word.
    """
    ranks = symbols.astype(np.int64) + 1
    prefix_len = 1
    while prefix_len < min(depth, lengths.max()):
        bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        next_prefix_len = prefix_len * (63 // bits)
        for offset in range(prefix_len, next_prefix_len, prefix_len):
            keys <<= bits
            keys[:-offset] |= ranks[offset:] * (lengths[:-offset] > offset)
        suffix_array = np.argsort(keys)
        ranks[suffix_array] = np.cumsum(run_start_mask(keys[suffix_array]))
        prefix_len = next_prefix_len
    return ranks


def suffix_order(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices that sort the suffixes at `starts` by at least their first `depth` bytes."""
    dictionary, entry_offsets, parse, phrase_starts = prefix_free_parse(text)
    entry_ends = np.repeat(entry_offsets[1:], np.diff(entry_offsets))
    dictionary_ranks = suffix_ranks(
        dictionary, entry_ends - np.arange(len(dictionary)), depth
    )
    entry_starts = entry_offsets[parse]
    parse_ranks = suffix_ranks(
        dictionary_ranks[entry_starts], np.arange(len(parse), 0, -1), depth
    )
    phrase_idx = np.searchsorted(phrase_starts, starts, side="right") - 1
    phrase_suffix_ranks = dictionary_ranks[
        entry_starts[phrase_idx] + starts - phrase_starts[phrase_idx]
    ]
    tiebreak_ranks = np.append(parse_ranks, 0)[phrase_idx + 1]
    return np.argsort(phrase_suffix_ranks * (parse_ranks.max() + 1) + tiebreak_ranks)


def suffix_classes(text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Assign an equivalence class id to each window at `starts`.

    Identical windows are adjacent in suffix order and share an id.
    """
    order = suffix_order(text, starts, width)
    windows = np.lib.stride_tricks.sliding_window_view(text, width)[starts[order]]
    classes = np.empty(len(starts), dtype=np.int64)
    classes[order] = np.cumsum(run_start_mask(windows.view(f"V{width}").ravel()))
    return classes
