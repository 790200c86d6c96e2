"""Tokenize documents and split them losslessly into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from ledgerline.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    iter_text_chunks,
)
from ledgerline.llm.columns import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHED_BYTES = 2**24
_CHUNK_BYTES = 2**23
_WORDS_PER_TEXT = 256
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class TokenFormat:
    """Tokenization and sequence settings. Token ids are stored as `id_type`, a NumPy dtype string.

    `tokenizer_file` is read on the driver. It defaults to `DEFAULT_TOKENIZER` in the directory
    given by the TOKENIZER_DIR environment variable.
    """

    sequence_length: int = 1024
    end_id: int = 2
    pad_id: int = 0
    id_type: str = "<u2"
    tokenizer_file: str | None = None

    def tokenizer_json(self) -> str:
        path = (
            self.tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
        )
        config_json = Path(path).read_text("utf-8")
        ids = Tokenizer.from_str(config_json).get_vocab().values()
        max_value = max(*ids, self.end_id, self.pad_id, self.sequence_length - 1)
        if max_value > np.iinfo(self.id_type).max:
            raise ValueError(
                f"The ids or positions do not fit the type {self.id_type}."
            )
        return config_json


def _splits_before_spaces(config: dict) -> bool:
    """Return True if no token can ever span a word and the whitespace that follows it."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _token_byte_lengths(config: dict) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        added_token["id"]: len(added_token["content"].encode())
        for added_token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces next to a visible ASCII character and of newlines after one."""
    separators = 1 + np.flatnonzero(
        (data[1:-1] == ord(" ")) | (data[1:-1] == ord("\n"))
    )
    prev_visible, next_visible = (
        (byte > 0x20) & (byte < 0x7F)
        for byte in (data[separators - 1], data[separators + 1])
    )
    return separators[prev_visible | (next_visible & (data[separators] == ord(" ")))]


class CachingTokenizer:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Falls back to encoding whole texts if the tokenizer's tokens may span words.
    """

    def __init__(self, config_json: str, id_type: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(config_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(id_type)
        config = json.loads(config_json)
        self.token_bytes = (
            _token_byte_lengths(config) if _splits_before_spaces(config) else None
        )
        self.words = self.ids = pa.array([], pa.large_binary())

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            np.array(encode([text.as_py().decode()])[0].ids, self.id_type)
            for text in texts
        ]
        return np.concatenate(ids), lengths_to_offsets([len(part) for part in ids])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches, splitting wherever adjacent words could merge."""
        data, offsets = flat_bytes(words)
        can_concat = np.isin(offsets, _find_word_starts(data), kind="table")
        can_concat[::_WORDS_PER_TEXT] = False
        ids, _ = self._encode_each(binary_array(data, offsets[~can_concat]))
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes > MAX_CACHED_BYTES:
            self.words = self.ids = pa.array([], pa.large_binary())
        cache_indices = np.array(pc.index_in(words, self.words).fill_null(-1))
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[cache_misses] = len(self.words) + np.arange(len(cache_misses))
            self.words = pa.concat_arrays(
                [self.words, new_words := words.take(cache_misses)]
            )
            self.ids = pa.concat_arrays([self.ids, self._encode_words(new_words)])
        return self.ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self.token_bytes is None:
            return self._encode_each(texts.cast(pa.large_binary()))
        data, text_offsets = flat_bytes(texts)
        split_offsets = np.sort(
            np.concatenate([_find_word_starts(data), text_offsets]), kind="stable"
        )
        words = binary_array(data, split_offsets).dictionary_encode()
        ids, word_offsets = flat_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(split_offsets, text_offsets)]
            // self.id_type.itemsize
        )
        return ids.view(self.id_type), offsets


def _cut(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = lengths_to_run_ids(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": binary_array(token_ids, lengths_to_offsets(lengths)).cast(
                pa.binary()
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, token_format: TokenFormat = TokenFormat()
) -> DataFrame:
    """Tokenize documents, appending EOS, into rows of `doc_id`, `piece`, `start`, `length`, `ids`.

    Only documents longer than a sequence are split, and every piece but the first is full length.
    Null or empty text yields only the EOS token. Each input row is treated as a document regardless
    of its id, and other columns are ignored.
    """
    config_broadcast = docs.sparkSession.sparkContext.broadcast(
        token_format.tokenizer_json()
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            tokenizer = tokenizer or CachingTokenizer(
                config_broadcast.value, token_format.id_type
            )
            ids, offsets = tokenizer.encode(chunk["text"])
            ids_with_eos = np.insert(ids, offsets[1:], token_format.end_id)
            yield _cut(
                chunk["doc_id"],
                ids_with_eos,
                np.diff(offsets) + 1,
                token_format.sequence_length,
            )

    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(col("doc_id").cast("bigint").alias("doc_id"), text)
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)
