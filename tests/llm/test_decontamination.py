"""Test benchmark contamination detection against a brute-force reference implementation."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm.decontamination import WuManber, find_contamination
from ledgerline.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    check_and_collect,
    load_sample_rows,
)


def split_words(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_decontaminate(rows: list, items: list) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for start in range(max(1, len(words) - 12)):
                ngram_index[words[start : start + 13]].add(
                    "" if item_id is None else str(item_id)
                )
    results = []
    for _, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                20 * len(hit_positions) >= max(len(words), 1),
            )
        )
    return results


@pytest.mark.parametrize("shortest", [1, 2, 4, 9])
def test_wu_manber_finds_every_occurrence(shortest):
    rng = random.Random(shortest)
    text = tuple(rng.choices([b"a", b"b"], k=3000))
    patterns = {
        text[i : i + rng.randint(shortest, shortest + 4)] for i in range(0, 2000, 97)
    }
    expected = [
        (i, p) for i in range(3000) for p in patterns if text[i : i + len(p)] == p
    ]
    assert sorted(WuManber(list(patterns)).search(text)) == sorted(expected)


@pytest.mark.parametrize(
    "block_bytes", [150, 10_000], ids=["several blocks", "one block"]
)
def test_edge_cases_match_brute_force(spark, block_bytes):
    items = [
        (9, generate_text(1, 13)),
        (10, generate_text(1, 30)),
        (10, generate_text(2, 20)),
        (3, "ONE!"),
        (4, None),
    ]
    items += [
        (None, generate_text(801, 15)),
        (5, "?!"),
        (6, generate_text(802, 6)),
        (6, generate_text(802, 6)),
    ]
    rows = make_edge_case_rows() + [
        (1, f"{generate_text(5, 247)} {generate_text(1, 13)}"),
        (2, f"{generate_text(5, 248)} {generate_text(1, 13)}"),
        (3, generate_text(1, 12)),
        (
            4,
            generate_text(1, 30).replace(" ", ",\n").replace("the", "The")
            + " - "
            + generate_text(2, 20),
        ),
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    result_df = find_contamination(
        documents(spark, rows), benchmark, block_bytes=block_bytes
    )
    actual = check_and_collect(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert actual == brute_force_decontaminate(rows, items)
    assert actual[-4:-2] == [
        (260, 13, ["10", "9"], True),
        (261, 13, ["10", "9"], False),
    ]
    assert actual[-2] == (12, 0, [], False)


def test_handles_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark)
    assert check_and_collect(result_df, "n_words", "contaminated") == [(2, False)]


def test_query_matches_brute_force(spark, sample_data):
    rows = load_sample_rows(sample_data)
    reference_results = brute_force_decontaminate(
        rows, load_sample_rows(sample_data, "benchmark", "item_id")
    )
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for (doc_id, _), (n_words, n_hit, ids, contaminated) in zip(
            rows, reference_results
        )
    )
    assert collect_multiset(benchmark_contamination(spark, sample_data)) == expected
    assert any(row[-1] for row in expected)
