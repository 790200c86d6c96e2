"""Find near-duplicate documents with SetSketch and verify them against full shingle sets."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from ledgerline.llm.arrays import binary_array, flat_bytes, iter_text_chunks
from ledgerline.llm.banding import (
    SIGNATURE_SCHEMA,
    SimilarityConfig,
    build_signature_columns,
)
from ledgerline.llm.clustering import BLOCK_TEXTS, Clustering
from ledgerline.llm.collisions import corpus_workspace
from ledgerline.llm.columns import (
    DOC_KEY_TYPE,
    doc_key,
    select_docs_by_key,
    text_bytes,
    apply_findings,
)
from ledgerline.llm.set_sketch import NUM_REGISTERS, estimate_jaccard, compute_sketches
from ledgerline.llm.words import hashed_shingle_sets
from ledgerline.scratch import materialize

# Skip verifying candidate pairs estimated at more than this many standard errors below the threshold.
PREFILTER_STD_ERRORS = 7


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = hashed_shingle_sets(chunk["text"], similarity.shingle_words)
        registers = compute_sketches(shingle_sets)
        sketches = binary_array(
            registers.ravel(), np.arange(len(shingle_sets) + 1) * NUM_REGISTERS
        )
        signature_columns = build_signature_columns(
            shingle_sets, registers, similarity
        ) | {"sketch": sketches.cast(pa.binary())}
        yield pa.record_batch({"place": chunk["place"], **signature_columns})


def _passes_prefilter(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    sketch_bytes, _ = flat_bytes(tile["sketch"].combine_chunks())
    registers = sketch_bytes.view(np.uint16).reshape(-1, NUM_REGISTERS)
    sizes = tile["n_shingles"].to_numpy()
    estimates = estimate_jaccard(
        registers[left], registers[right], sizes[left], sizes[right]
    )
    std_error = (
        math.sqrt(threshold * (1 - threshold) / NUM_REGISTERS) + 1 / NUM_REGISTERS
    )
    return estimates >= threshold - PREFILTER_STD_ERRORS * std_error


def _build_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Materialize one row per `doc` with its `n_shingles` and the `first` document of its group."""
    texts = docs.select(doc_key().alias("place"), text_bytes().alias("text"))
    schema = f"place {DOC_KEY_TYPE}, {SIGNATURE_SCHEMA}, sketch binary"

    def get_texts(doc_keys: DataFrame) -> DataFrame:
        return texts.join(doc_keys, "place", "left_semi").dropDuplicates(["place"])

    with corpus_workspace(docs.sparkSession) as stage:
        signatures = stage(
            texts.mapInArrow(partial(_sketch_batches, similarity=similarity), schema)
        )
        prefilter = partial(_passes_prefilter, threshold=similarity.percent / 100)
        duplicates = Clustering(
            similarity, get_texts, stage, prefilter, block_texts
        ).later_copies(signatures)
        groups = (
            signatures.select("place", "n_shingles")
            .distinct()
            .join(duplicates, "place", "left")
        )
        return materialize(
            groups.selectExpr("place doc", "n_shingles", "nvl(first, place) first")
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Add `n_shingles`, the group's `component_id`, and a `kept` flag for its first document.

    Documents are linked by the Jaccard similarity of their word shingles. Each group is a connected
    component identified by its smallest `doc_id`. Every link is verified exactly; see
    `SimilarityConfig` for the false negative probability. A text shorter than the shingle size forms
    a single shingle. A null, empty or blank text has no shingles and forms its own group. Null ids
    sort first, and all rows with the same id and text as a group's first document are kept.
    """

    def build_result(group: Column) -> Column:
        return struct(
            group["n_shingles"].alias("n_shingles"),
            group["first"]["doc_id"].alias("component_id"),
            (group["first"] == group["doc"]).alias("kept"),
        )

    return apply_findings(
        docs, _build_duplicate_groups(docs, similarity, block_texts), build_result
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged row for the first document in each `group_near_duplicates` group."""
    return select_docs_by_key(
        docs,
        _build_duplicate_groups(docs, similarity, BLOCK_TEXTS).filter("doc = first"),
    )
