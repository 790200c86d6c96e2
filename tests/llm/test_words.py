"""Tests that shingle sets match a pure Python reference and do not depend on batch chunking."""

import random

import pyarrow as pa
import pytest

from ledgerline.llm.arrays import iter_text_chunks
from ledgerline.llm.words import exact_shingle_sets, hashed_shingle_sets
from tests.llm.test_near_dedup import get_shingles

TEXT_FRAGMENTS = [
    *"   \t\n\x0b\x0c\r\x00\x08\x0e\x1f@AZ[azÉé\xa0",
    "eight...",
    "EIGHT...",
]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 2, 4, 40])))
        for _ in range(count)
    ]


@pytest.mark.parametrize("shingle_sets", [hashed_shingle_sets, exact_shingle_sets])
def test_shingle_overlaps_match_reference_for_sliced_array(shingle_sets):
    texts = generate_random_texts(500)
    actual = [
        set(s.tolist())
        for s in shingle_sets(pa.array(texts, pa.binary()).slice(100), 5)
    ]
    expected = [get_shingles(text) for text in texts[100:]]
    overlaps = [[len(a & b) for a in sets for b in sets] for sets in (actual, expected)]
    assert overlaps[0] == overlaps[1]


def test_shingle_hashes_are_independent_of_chunking():
    batch = pa.record_batch({"text": pa.array(generate_random_texts(300), pa.binary())})
    chunks = list(iter_text_chunks([batch], chunk_bytes=100))
    chunked_hashes = [
        s.tolist() for chunk in chunks for s in hashed_shingle_sets(chunk["text"], 5)
    ]
    assert len(chunks) > 20
    assert chunked_hashes == [s.tolist() for s in hashed_shingle_sets(batch["text"], 5)]
