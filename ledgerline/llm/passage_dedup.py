"""Remove exact and near-duplicate passages from otherwise distinct documents."""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, inline, split, struct, transform

from ledgerline.functions.evaluation import bind
from ledgerline.llm.arrays import (
    lengths_to_offsets,
    mix64,
    iter_text_chunks,
    window_classes,
)
from ledgerline.llm.banding import (
    SIGNATURE_SCHEMA,
    SimilarityConfig,
    build_signature_columns,
)
from ledgerline.llm.clustering import BLOCK_TEXTS, Clustering
from ledgerline.llm.collisions import corpus_workspace
from ledgerline.llm.columns import DOC_KEY_TYPE, doc_key, text_bytes
from ledgerline.llm.repeated_windows import find_repeated_spans
from ledgerline.llm.spans import Span, remove_spans
from ledgerline.llm.windows import Windows
from ledgerline.llm.words import WhitespaceTokens, hashed_shingle_sets

PERMUTATIONS = 96
PARAGRAPH_SIMILARITY = SimilarityConfig(percent=80, max_miss=1e-3)

_LOCATION_TYPE = f"struct<doc: {DOC_KEY_TYPE}, line: int, start: int, end: int>"
_OUTPUT_FIELDS = {"text": pa.string(), "n_words": pa.int64()}
_WORD = re.compile(rb"(\S+)")


def compute_minhash_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return each hash set's minimum under each of the `PERMUTATIONS`. Sets must be non-empty."""
    hashes = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(np.uint32)
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
    seeds = mix64(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)).view(np.uint32)
    permuted = ((hashes ^ mask) * (factor | 1) for mask, factor in seeds.reshape(-1, 2))
    return np.column_stack(
        [np.minimum.reduceat(values, offsets) for values in permuted]
    )


def _iter_paragraphs(
    texts: pa.Array, min_words: int
) -> Iterator[tuple[bytes, int, int, int, int]]:
    """Yield each line of at least `min_words` words with its row index, line number and word span."""
    for row, text in enumerate(texts):
        end = 0
        for line_number, line in enumerate(text.as_py().split(b"\n")):
            start, end = end, end + len(line.split())
            if end - start >= min_words:
                yield line, row, line_number, start, end


def _compute_paragraph_signatures(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, min_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        if paragraphs := list(_iter_paragraphs(chunk["text"], min_words)):
            lines, rows, *position_fields = zip(*paragraphs)
            locations = pa.StructArray.from_arrays(
                [
                    chunk["doc"].take(list(rows)),
                    *(pa.array(field, pa.int32()) for field in position_fields),
                ],
                ["doc", "line", "start", "end"],
            )
            shingle_sets = hashed_shingle_sets(
                pa.array(lines), similarity.shingle_words
            )
            signature_columns = build_signature_columns(
                shingle_sets, compute_minhash_signatures(shingle_sets), similarity
            )
            yield pa.record_batch({"place": locations, **signature_columns})


def _get_paragraph_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    def extract_paragraphs(lines: Column) -> Column:
        def with_text(location: Column) -> Column:
            return struct(
                location.alias("place"),
                lines[location["line"]].cast("binary").alias("text"),
            )

        return transform("places", with_text)

    locations_by_doc = places.groupBy("place.doc").agg(
        collect_list("place").alias("places")
    )
    matched_docs = (
        docs.select(doc_key(), "text")
        .join(locations_by_doc, "doc")
        .dropDuplicates(["doc"])
    )
    return matched_docs.select(inline(bind(split("text", "\n"), extract_paragraphs)))


def find_repeated_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
    min_words: int = 20,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return the `place` of each near-duplicate paragraph other than the `first` in its component.

    A paragraph is a line of at least `min_words` words; shorter lines are headings and boilerplate,
    which `line_dedup` handles. Paragraphs that share a MinHash band are verified by their exact
    Jaccard similarity. The `place` struct holds the `doc`, the `line` number and the word span.
    """
    texts = docs.select(doc_key(), text_bytes().alias("text"))
    compute_signatures = partial(
        _compute_paragraph_signatures,
        similarity=similarity,
        min_words=max(min_words, 1),
    )
    with corpus_workspace(docs.sparkSession) as stage:
        signatures = stage(
            texts.mapInArrow(
                compute_signatures, f"place {_LOCATION_TYPE}, {SIGNATURE_SCHEMA}"
            )
        )
        get_texts = partial(_get_paragraph_texts, docs)
        return Clustering(
            similarity, get_texts, stage, block_texts=block_texts
        ).later_copies(signatures)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = WhitespaceTokens(texts)
    return words.hashes().astype(np.uint32), lengths_to_offsets(words.counts)


def _remove_word_spans(text: bytes, runs: list[Span]) -> tuple[str, int]:
    """Remove word spans and return the new text with the original word count.

    Whitespace is kept on one side of each removed span, preferring the side with a line break.
    """
    n_words = len(text.split())
    if runs:
        parts = _WORD.split(text)
        for start, end in runs:
            keep_left = end < n_words and (start == 0 or b"\n" in parts[2 * start])
            parts[2 * start + keep_left : 2 * end + keep_left] = [b""] * (
                2 * (end - start)
            )
        text = b"".join(parts)
    return text.decode(errors="replace"), n_words


def remove_repeated_passages(
    docs: DataFrame,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
    paragraph_words: int = 20,
    quote_words: int = 50,
) -> DataFrame:
    """Remove duplicate passages from `text`, keeping the first occurrence of each.

    Removes both the near-duplicates from `find_repeated_paragraphs` and exact repeats of
    `quote_words` consecutive words. Exact matching is needed because a passage pasted into a
    paragraph, or across a line break, does not make whole paragraphs similar. Both checks run on
    the original input, within and across documents.

    Adds `n_words`, `removed_spans` and `n_removed`, measured in words split on ASCII whitespace.
    Text with no duplicate passages is unchanged. Null text is treated as empty, and null ids sort
    first. Rows with the same id and text count as one document and are not deduplicated against
    each other.
    """
    duplicate_paragraphs = find_repeated_paragraphs(docs, similarity, paragraph_words)
    anchor_words = -(-quote_words // 3)
    word_windows = Windows(
        quote_words, anchor_words, np.dtype(np.uint32), _hash_words, window_classes
    )
    with corpus_workspace(docs.sparkSession) as stage:
        spans = find_repeated_spans(docs, word_windows, stage)
        spans = spans.union(
            duplicate_paragraphs.select("place.doc", "place.start", "place.end")
        )
        return remove_spans(docs, spans, _remove_word_spans, _OUTPUT_FIELDS)
