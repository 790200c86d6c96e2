"""Tests for full and incremental line deduplication against a brute-force reference."""

import hashlib
from collections import Counter

import pytest

from ledgerline.llm import line_dedup
from ledgerline.llm.line_index import LineIndex, Run
from ledgerline.llm.queries import frequent_lines
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    check_and_collect,
    load_sample_rows,
)

COLUMNS = "n_lines", "n_dropped", "text"


def brute_force_line_dedup(rows: list, min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return "".join(
            c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r")
        )

    doc_lines = [(text or "").split("\n") for _, text in rows]
    doc_frequency = Counter(
        line for lines in doc_lines for line in set(map(normalize, lines)) - {""}
    )
    retained_lines = [
        [line for line in lines if doc_frequency[normalize(line)] < min_documents]
        for lines in doc_lines
    ]
    return [
        (len(original), len(original) - len(retained), "\n".join(retained))
        for original, retained in zip(doc_lines, retained_lines)
    ]


def test_handles_edge_case_rows_and_skewed_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "COMMONEST_LINES", 1)
    rows = make_edge_case_rows() + [
        (n, f"Menu\n\nown {n}\n menu \r\nline {n % 25}\nÉ") for n in range(60)
    ]
    rows += [(70, "twice\n" * 50), (71, "MENU"), (72, "é\n menu\nONE")]
    deduped_df = line_dedup.drop_frequent_lines(documents(spark, rows), min_documents=3)
    actual = check_and_collect(deduped_df, *COLUMNS)
    assert actual == brute_force_line_dedup(rows, 3)
    assert actual[-2:] == [(1, 1, ""), (3, 1, "é\n menu")]


def test_incremental_dedup_counts_prior_batches_and_is_idempotent(spark, tmp_path):
    index = LineIndex(
        spark, str(tmp_path / "an index"), buckets=2, min_documents=3, fanout=2
    )
    batches = [
        [(n, f"always\nfrom {min(n, 2)}\nonly {n}"), (10 + n, "always")]
        for n in range(5)
    ]
    for batch_no in [0, 1, 2, 3, 3, 4, 1]:
        deduped_df = line_dedup.drop_frequent_lines_incremental(
            documents(spark, batches[batch_no]), index, batch_no
        )
        cumulative_rows = [row for batch in batches[: batch_no + 1] for row in batch]
        assert (
            check_and_collect(deduped_df, *COLUMNS)
            == brute_force_line_dedup(cumulative_rows, 3)[-2:]
        )
    assert index.live_runs(5) == [Run(2, 0), Run(0, 4)]
    assert index.read(Run(0, 4)).count() == 2
    assert not spark.catalog.listTables(pattern="line_run_*")

    lookup_df = index.frequent_among(
        spark.range(9).selectExpr("binary(string(id)) line_hash"), 5
    )
    plan = lookup_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)
    with pytest.raises(ValueError, match="in order"):
        line_dedup.drop_frequent_lines_incremental(
            documents(spark, batches[0]), index, 7
        )


def test_live_run_count_grows_logarithmically(spark):
    assert len(LineIndex(spark, "unused", buckets=1).live_runs(4**10 - 1)) == 30


def test_handles_empty_input(spark):
    assert line_dedup.drop_frequent_lines(documents(spark, [])).collect() == []


def test_frequent_lines_query_matches_brute_force(spark, sample_data):
    rows = load_sample_rows(sample_data)
    expected = Counter(
        (doc_id, n_lines, n_dropped, hashlib.sha256(text.encode()).hexdigest())
        for (doc_id, _), (n_lines, n_dropped, text) in zip(
            rows, brute_force_line_dedup(rows, 10)
        )
    )
    assert collect_multiset(frequent_lines(spark, sample_data)) == expected
