"""Tests for cached tokenization, best-fit sequence packing and the token matrix round trip."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.best_fit import plan_placements
from ledgerline.llm.queries import packed_pieces, build_packing_manifest, token_matrices
from ledgerline.llm.token_matrices import to_training_batch, write_token_matrices
from ledgerline.llm.tokens import CachingTokenizer, TokenFormat
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)


def tokenize_rows(rows: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(TokenFormat().tokenizer_json())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]


def split_into_pieces(rows: list, max_length: int) -> list[tuple]:
    return [
        (doc_id, piece_no, start, tuple(ids[start:end]))
        for (doc_id, _), ids in zip(rows, tokenize_rows(rows))
        for piece_no, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -max_length)[::-1]])
        )
    ]


def naive_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_sequence_loads(placements: list[tuple]) -> list[int]:
    """Return the sorted per-sequence token counts for (sequence, offset, length) placements.

    Asserts that the placements in each sequence are contiguous.
    """
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    return sorted(loads.values())


def assert_valid_packing(manifest_df, rows: list):
    pieces = split_into_pieces(rows, 1024)
    actual = manifest_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (*piece_key, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for *piece_key, ids in pieces
    )
    placements = [(row["sequence_id"], row["offset"], row["length"]) for row in actual]
    assert get_sequence_loads(placements) == naive_best_fit(
        [len(ids) for *_, ids in pieces], 1024
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        *"  \n\n\t\r\x1c\x85\xa0\u3000'.,1é😀",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text("utf-8")
    ids, offsets = CachingTokenizer(tokenizer_json, "<u2").encode(pa.array(texts))
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_rejects_id_type_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="do not fit"):
        TokenFormat(id_type="<i2").tokenizer_json()


@pytest.mark.parametrize("capacity", [1, 2, 7, 16, 100])
def test_placement_plan_matches_naive_best_fit(capacity):
    rng = random.Random(capacity)
    for _ in range(50):
        lengths = rng.choices(
            rng.choices(range(1, capacity + 1), k=9), k=rng.randrange(120)
        )
        plan = plan_placements(Counter(lengths), capacity)
        placements = [
            (
                sequence + n // pieces_per_sequence,
                offset + n % pieces_per_sequence * length,
                length,
            )
            for length, first_rank, end_rank, pieces_per_sequence, sequence, offset in plan
            for n in range(end_rank - first_rank)
        ]
        assert get_sequence_loads(placements) == naive_best_fit(lengths, capacity)


def test_placement_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(3)
    histogram = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    assert len(list(plan_placements(histogram, 1024))) < 10_000


def test_packs_edge_case_rows(spark):
    rows = (
        make_edge_case_rows()
        + [(n, " a" * (1020 + n)) for n in range(6)]
        + [(7, " a" * 2047)]
    )
    assert_valid_packing(build_packing_manifest(documents(spark, rows)), rows)


def test_packing_queries_match_naive_best_fit(spark, small_data):
    manifest_df = packed_pieces(spark, small_data)
    assert_valid_packing(manifest_df, load_sample_rows(small_data))
    sequences_df = manifest_df.select("sequence_id").distinct()
    assert token_matrices(spark, small_data).count() == sequences_df.count()


@pytest.mark.parametrize("id_type", ["<u2", "<u4"])
def test_token_matrix_round_trip_is_lossless(spark, tmp_path, id_type):
    rows = make_edge_case_rows() + [(n, generate_text(n, n)) for n in range(60)]
    token_format = TokenFormat(sequence_length=64, pad_id=300, id_type=id_type)
    write_token_matrices(documents(spark, rows), str(tmp_path / "out"), token_format)
    (record_batch,) = pq.read_table(tmp_path / "out").combine_chunks().to_batches()
    matrices = to_training_batch(record_batch, token_format)
    actual, segment_starts = Counter(), []
    for n, row in enumerate(record_batch.to_pylist()):
        ids, positions = (
            matrices.input_ids[n].tolist(),
            matrices.position_ids[n].tolist(),
        )
        segments = zip(row["doc_ids"], row["doc_starts"], pairwise(row["cu_seqlens"]))
        for doc_id, doc_start, (start, end) in segments:
            actual[doc_id, doc_start, tuple(ids[start:end])] += 1
            assert positions[start:end] == list(range(end - start))
        assert ids[row["n_tokens"] :] == [300] * (64 - row["n_tokens"])
        segment_starts += [
            64 * n + boundary for boundary in row["cu_seqlens"] if boundary < 64
        ]
    pieces = split_into_pieces(rows, 64)
    assert actual == Counter(
        (doc_id, doc_start, ids) for doc_id, _, doc_start, ids in pieces
    )
    assert matrices.cu_seqlens.tolist() == [*segment_starts, 64 * len(record_batch)]
    loads = sorted(record_batch["n_tokens"].to_pylist())
    assert loads == naive_best_fit([len(ids) for *_, ids in pieces], 64)


def test_handles_empty_input(spark, tmp_path):
    assert build_packing_manifest(documents(spark, [])).collect() == []
    write_token_matrices(documents(spark, []), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).collect() == []
