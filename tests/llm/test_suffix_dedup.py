"""Tests for suffix ordering and exact substring deduplication against brute-force references."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm.prefix_free import prefix_free_parse, suffix_order
from ledgerline.llm.queries import repeated_strings
from ledgerline.llm.suffix_dedup import remove_repeated_strings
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


def brute_force_suffix_dedup(rows: list, min_length: int) -> list[tuple]:
    seen_windows, results_by_row = set(), {}
    for row in deduplicate_and_sort(rows):
        data = (row[1] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen_windows:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen_windows.add(data[start : start + min_length])
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        results_by_row[row] = len(data), len(data) - len(retained), spans, retained
    return [results_by_row[row] for row in rows]


def assert_matches_brute_force(spark, rows: list, min_length: int, **options):
    deduped_df = remove_repeated_strings(documents(spark, rows), min_length, **options)
    actual = check_and_collect(
        deduped_df, "n_bytes", "n_removed", "removed_spans", "kept_bytes", "text"
    )
    assert [row[:4] for row in actual] == brute_force_suffix_dedup(rows, min_length)
    return [row[4] for row in actual]


TEXTS = {
    "tiny": b"ab",
    "one byte over and over": b"\0" * 300,
    "periodic": b"abcab" * 200,
    "random bytes": random.Random(1).randbytes(2000),
    "two letters": bytes(random.Random(2).choices(b"ab", k=3000)),
    "near copies": " ".join(
        apply_random_edits(generate_text(1, 60), n, 1) for n in range(12)
    ).encode(),
}


@pytest.mark.parametrize("text", TEXTS.values(), ids=TEXTS)
def test_suffix_order_matches_naive_suffix_array(text):
    suffix_array = suffix_order(
        np.frombuffer(text, np.uint8), np.arange(len(text)), depth=len(text) + 9
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_prefix_free_parse_compresses_repetitive_text():
    text = np.frombuffer(generate_text(1, 200).encode() * 50, np.uint8)
    result = prefix_free_parse(text)
    assert len(result.dictionary) + len(result.parse) < len(text) / 8


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    digits = "".join(random.Random(1).choices("0123456789", k=300))
    rows = [
        (1, f"{digits[:200]}é"),
        (2, f"<{digits[:99]}>"),
        (3, f"[{digits[:100]}]"),
        (4, f"{digits[101:200]}è!"),
        (5, digits[200:260]),
        (6, digits[260:]),
        (7, digits[200:]),
    ]
    periodic_rows = [
        (10 + n, (f"{n}:" + "z" * n) * (103 // (n + 2) + n % 3)) for n in range(60)
    ]
    texts = assert_matches_brute_force(
        spark, rows + periodic_rows + make_edge_case_rows(), 100
    )
    assert texts[:7] == [
        rows[0][1],
        rows[1][1],
        "[]",
        "!",
        *(text for _, text in rows[4:]),
    ]


def test_splitting_skewed_groups_into_blocks_preserves_matches(spark, tiny_slices):
    rng = random.Random(4)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(25)))

    rows = [
        (n, f"{generate_noise()}stock phrase{generate_noise()}") for n in range(300)
    ]
    assert_matches_brute_force(
        spark, rows + [(n, "copy " * 9) for n in range(300, 450)], 20, block_segments=16
    )


def test_handles_empty_input(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []


def test_repeated_strings_query_matches_brute_force(spark, sample_data):
    rows = load_sample_rows(sample_data)
    expected = Counter(
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(retained).hexdigest())
        for (doc_id, _), (n_bytes, n_removed, spans, retained) in zip(
            rows, brute_force_suffix_dedup(rows, 100)
        )
    )
    assert collect_multiset(repeated_strings(spark, sample_data)) == expected
