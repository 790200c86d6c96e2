"""Locality-sensitive hashing (LSH) banding and exact verification of candidate pairs."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ledgerline.llm.arrays import lengths_to_run_ids, mix64
from ledgerline.llm.words import exact_shingle_sets

SIGNATURE_SCHEMA = "fingerprint binary, n_shingles bigint, bands array<bigint>"
_COLUMNS_PER_PRODUCT = 4096

CandidateFilter = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings.

    Two texts match if the Jaccard similarity of their shingle sets is at least `percent` / 100.
    `max_miss` is the maximum false negative probability (no shared band) for a pair exactly at the
    threshold. The probability drops sharply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    max_miss: float = 1e-6

    def band_shape(self, signature_length: int) -> tuple[int, int]:
        """Return the count and width of the widest (most selective) bands that meet `max_miss`."""
        for width in range(signature_length, 0, -1):
            num_bands = signature_length // width
            if (1 - (self.percent / 100) ** width) ** num_bands <= self.max_miss:
                return num_bands, width
        raise ValueError(f"{signature_length} values are too few to find {self}.")


def build_signature_columns(
    shingle_sets: list[np.ndarray], signatures: np.ndarray, similarity: SimilarityConfig
) -> dict[str, pa.Array]:
    """Build the `SIGNATURE_SCHEMA` columns from hashed shingle sets and their signatures."""
    num_bands, width = similarity.band_shape(signatures.shape[1])
    band_keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for offset in range(width):
        band_keys = mix64(band_keys + signatures[:, offset : num_bands * width : width])
    offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * num_bands
    return {
        "fingerprint": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "bands": pa.ListArray.from_arrays(offsets, band_keys.view(np.int64).ravel()),
    }


def _find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that share a band and are not already in the same component."""
    labels = tile["label"].to_numpy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    shares_band = (bands[:, None] == bands).any(axis=2)
    return np.nonzero(shares_band & (labels[:, None] < labels))


def _count_shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes via binary matrix products. The diagonal is not valid."""
    shingles = np.concatenate(sets)
    set_ids = lengths_to_run_ids([len(members) for members in sets])
    is_shared = np.bincount(shingles) > 1
    mask = is_shared[shingles]
    block_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[shingles[mask]], _COLUMNS_PER_PRODUCT
    )
    set_ids = set_ids[mask]
    shared_counts = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for block_id in range(block_ids.max(initial=-1) + 1):
        in_block = block_ids == block_id
        matrix = np.zeros((len(sets), columns[in_block].max() + 1), dtype=np.float32)
        matrix[set_ids[in_block], columns[in_block]] = 1
        shared_counts += (matrix @ matrix.T).astype(np.int64)
    return shared_counts


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        edge_roots = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, edge_roots[1], edge_roots[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _verify_pairs(
    texts: pa.ChunkedArray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return a mask of the pairs whose exact Jaccard similarity meets the threshold."""
    row_indices, pairs = np.unique([left, right], return_inverse=True)
    sets = exact_shingle_sets(
        texts.take(row_indices).combine_chunks(), similarity.shingle_words
    )
    sizes = np.array([len(members) for members in sets])
    first, second = pairs.reshape(2, -1)
    intersection = _count_shared_shingles(sets)[first, second]
    return 100 * intersection >= similarity.percent * (
        sizes[first] + sizes[second] - intersection
    )


def find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig, prefilter: CandidateFilter | None
) -> pa.Table:
    """Return edges (`a`, `b`) from each non-root node in the tile to its component's root.

    The edges connect all similar texts, and there are fewer edges than rows. Only candidates that
    pass `prefilter` are shingled and verified.
    """
    tile = tile.sort_by("node")
    pairs = np.array(_find_candidate_pairs(tile))
    if prefilter and pairs.size:
        pairs = pairs[:, prefilter(tile, *pairs)]
    if pairs.size:
        pairs = pairs[:, _verify_pairs(tile["text"], *pairs, similarity)]
    nodes = tile["node"].to_numpy()
    roots = nodes[_find_component_roots(len(nodes), *pairs)]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
