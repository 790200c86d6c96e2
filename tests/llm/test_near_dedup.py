"""Tests for set sketch properties and for near-duplicate grouping against a pairwise reference."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm.arrays import mix64
from ledgerline.llm.banding import SimilarityConfig
from ledgerline.llm.near_dedup import group_near_duplicates
from ledgerline.llm.queries import near_duplicates
from ledgerline.llm.set_sketch import NUM_REGISTERS, estimate_jaccard, compute_sketches
from tests.llm.corpus import (
    collect_multiset,
    documents,
    apply_random_edits,
    deduplicate_and_sort,
    make_edge_case_rows,
    generate_text,
    check_and_collect,
    load_sample_rows,
)

COLUMNS = "n_shingles", "component_id", "kept"


def get_shingles(text: str | None) -> set:
    words = tuple((text or "").encode().lower().split())
    return {words[n : n + 5] for n in range(max(len(words) - 4, bool(words)))}


def find_connected_components(shingle_sets: list[set], threshold_pct: int) -> list[int]:
    """Return the smallest index in each set's connected component of the similarity graph."""
    labels, inverted_index = list(range(len(shingle_sets))), defaultdict(list)
    for n, shingles in enumerate(shingle_sets):
        for candidate, overlap in Counter(
            m for shingle in shingles for m in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[candidate]) - overlap
            ):
                low, high = sorted((labels[n], labels[candidate]))
                labels = [low if label == high else label for label in labels]
        for shingle in shingles:
            inverted_index[shingle].append(n)
    return labels


def brute_force_near_dedup(rows: list, threshold_pct: int) -> list[tuple]:
    sorted_rows = deduplicate_and_sort(rows)
    shingle_sets = [get_shingles(text) for _, text in sorted_rows]
    results_by_row = {
        row: (len(shingles), sorted_rows[root][0], sorted_rows[root] == row)
        for row, shingles, root in zip(
            sorted_rows,
            shingle_sets,
            find_connected_components(shingle_sets, threshold_pct),
        )
    }
    return [results_by_row[row] for row in rows]


def hashes(start: int, count: int) -> np.ndarray:
    return mix64(np.arange(start, start + count, dtype=np.uint64))


def test_union_sketch_equals_elementwise_max_of_sketches():
    singleton, small, large, empty, union = compute_sketches(
        [hashes(1, 1), hashes(2, 40), hashes(30, 9000), hashes(1, 0), hashes(1, 9029)]
    )
    assert (np.maximum.reduce([singleton, small, large, empty]) == union).all()
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    "left, right, shared", [(10, 10, 9), (400, 400, 200), (3000, 2500, 2500)]
)
def test_jaccard_estimate_is_unbiased_and_within_minhash_error(left, right, shared):
    trials = range(1, 3_000_000, 10_000)
    true_jaccard = shared / (left + right - shared)
    a = compute_sketches([hashes(start, left) for start in trials])
    b = compute_sketches([hashes(start + left - shared, right) for start in trials])
    estimates = estimate_jaccard(a, b, np.full(len(a), left), np.full(len(a), right))
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert (a == b).mean() == pytest.approx(true_jaccard, abs=0.01)
    assert (
        estimates.std()
        < 1.15 * (true_jaccard * (1 - true_jaccard) / NUM_REGISTERS) ** 0.5
    )


def test_band_shape_uses_widest_bands_that_meet_recall_target():
    assert SimilarityConfig(85).band_shape(256) == (36, 7)
    assert SimilarityConfig(80, max_miss=1e-3).band_shape(96) == (19, 5)


def test_handles_edge_case_rows_transitive_matches_and_threshold_boundary(spark):
    words = generate_text(1, 400).split()
    chain_rows = [
        (500 - 7 * n % 40, " ".join(words[7 * n : 7 * n + 104])) for n in range(40)
    ]
    boundary_rows = [
        (1, generate_text(2, 104)),
        (2, generate_text(2, 89)),
        (3, generate_text(3, 104)),
        (4, generate_text(3, 88)),
    ]
    rows = make_edge_case_rows() + chain_rows + boundary_rows
    actual = check_and_collect(
        group_near_duplicates(documents(spark, rows), SimilarityConfig(85)), *COLUMNS
    )
    assert actual == brute_force_near_dedup(rows, 85)
    assert actual[-4:] == [
        (100, 1, True),
        (85, 1, False),
        (100, 3, True),
        (84, 4, True),
    ]


def test_splitting_large_groups_into_blocks_preserves_components(spark, tiny_slices):
    base_texts = [
        apply_random_edits(generate_text(1, 150), seed, seed % 5) for seed in range(40)
    ]
    variants = [
        apply_random_edits(base_texts[n % 40], 100 + n, n % 3) for n in range(130)
    ]
    boilerplate = [
        f"{generate_text(2, 100)} {generate_text(300 + n, 5 + n)}" for n in range(40)
    ]
    rows = list(enumerate(variants + boilerplate + [generate_text(3, 30)] * 80))
    grouped_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(85), block_texts=4
    )
    assert check_and_collect(grouped_df, *COLUMNS) == brute_force_near_dedup(rows, 85)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no documents", "no words"])
def test_handles_empty_input_and_null_text(spark, rows):
    assert check_and_collect(
        group_near_duplicates(documents(spark, rows)), *COLUMNS
    ) == brute_force_near_dedup(rows, 80)


def test_near_duplicates_query_matches_brute_force(spark, sample_data):
    rows = load_sample_rows(sample_data)
    expected = Counter(
        (row[0], *result) for row, result in zip(rows, brute_force_near_dedup(rows, 85))
    )
    assert collect_multiset(near_duplicates(spark, sample_data)) == expected
