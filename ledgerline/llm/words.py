"""Two word tokenizers, and word shingling. Both tokenizers lowercase ASCII letters only."""

import string

import numpy as np
import pyarrow as pa

from ledgerline.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    run_start_mask,
    lengths_to_run_ids,
    concat_ranges,
    mix64,
    window_classes,
    rolling_hashes,
)

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_NORMALIZATION_TABLE = bytes(
    b if b in _ALPHANUMERIC or b > 127 else ord(" ") for b in range(256)
).lower()


def split_normalized_words(text: bytes) -> list[bytes]:
    """Split text into runs of letters, digits and non-ASCII bytes. Punctuation is a delimiter."""
    return text.translate(_NORMALIZATION_TABLE).split()


class WhitespaceTokens:
    """The flattened words of a batch of texts, split on ASCII whitespace, with per-text `counts`."""

    def __init__(self, texts: pa.Array):
        data, offsets = flat_bytes(texts)
        self._data = np.frombuffer(data.tobytes().lower(), np.uint8)
        self._in_word = (self._data != ord(" ")) & (
            self._data - np.uint8(0x09) > 0x0D - 0x09
        )
        continues_word = np.zeros(len(self._data) + 1, dtype=bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[offsets] = False
        self._starts = np.flatnonzero(self._in_word > continues_word[:-1])
        self._lengths = (
            np.flatnonzero(self._in_word > continues_word[1:]) + 1 - self._starts
        )
        self.counts = np.diff(np.searchsorted(self._starts, offsets))

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as integer ids starting at 1."""
        words = binary_array(
            self._data[self._in_word], lengths_to_offsets(self._lengths)
        )
        return words.dictionary_encode().indices.to_numpy() + 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word: the sum of the hashes of its 8-byte blocks."""
        blocks = np.ndarray(
            len(self._data), "<u8", np.pad(self._data, (0, 8)), strides=(1,)
        )

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            word_bits = blocks[starts] << (
                64 - 8 * np.minimum(remaining_bytes, 8)
            ).view(np.uint64)
            return mix64(word_bits + GOLDEN_GAMMA * remaining_bytes.view(np.uint64))

        hashes = hash_blocks(self._starts, self._lengths)
        long_word_indices = np.flatnonzero(self._lengths > 8)
        tail_counts = (self._lengths[long_word_indices] - 1) // 8
        word_indices = long_word_indices[lengths_to_run_ids(tail_counts)]
        tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_blocks(
            self._starts[word_indices] + tail_offsets,
            self._lengths[word_indices] - tail_offsets,
        )
        np.add.at(hashes, word_indices, tail_hashes)
        return hashes


def _build_shingle_layout(
    symbols: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short, non-empty texts to one shingle. Return the padded symbols, the shingle start
    offsets and the number of shingles per text."""
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(symbols, np.repeat(np.cumsum(word_counts), padding), 0)
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    return (
        padded,
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts),
        shingle_counts,
    )


def _distinct_per_text(
    shingles: np.ndarray, shingle_counts: np.ndarray
) -> list[np.ndarray]:
    sorted_parts = (
        np.sort(part) for part in np.split(shingles, np.cumsum(shingle_counts)[:-1])
    )
    return [part[run_start_mask(part)] for part in sorted_parts]


def hashed_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """
    words = WhitespaceTokens(texts)
    symbols, starts, shingle_counts = _build_shingle_layout(
        words.hashes(), words.counts, width
    )
    return _distinct_per_text(rolling_hashes(symbols, width)[starts], shingle_counts)


def exact_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as collision-free ids, valid only within this batch."""
    words = WhitespaceTokens(texts)
    symbols, starts, shingle_counts = _build_shingle_layout(
        words.numbers(), words.counts, width
    )
    return _distinct_per_text(window_classes(symbols, starts, width), shingle_counts)
