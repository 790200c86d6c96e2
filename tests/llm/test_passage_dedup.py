"""Tests for passage deduplication against brute-force paragraph and sliding-window matching."""

from collections import Counter

from ledgerline.llm.passage_dedup import remove_repeated_passages
from ledgerline.llm.queries import repeated_passages
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    deduplicate_and_sort,
    make_edge_case_rows,
    generate_text,
    check_and_collect,
    load_sample_rows,
)
from tests.llm.test_near_dedup import find_connected_components, get_shingles


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def brute_force_passage_dedup(rows: list) -> list[list[bytes]]:
    """Return the words remaining in each row after duplicate passages are removed."""
    removed_positions = {row: set() for row in rows}
    seen_windows = set()
    paragraphs = []
    for row in deduplicate_and_sort(rows):
        words = tuple(word.lower() for word in split_words(row[1]))
        end = 0
        for start in range(len(words) - 49):
            if words[start : start + 50] in seen_windows:
                removed_positions[row].update(range(start, start + 50))
            seen_windows.add(words[start : start + 50])
        for line in (row[1] or "").split("\n"):
            start, end = end, end + len(split_words(line))
            if end - start >= 20:
                paragraphs.append((row, range(start, end), get_shingles(line)))
    for n, root in enumerate(
        find_connected_components([shingles for *_, shingles in paragraphs], 80)
    ):
        if root != n:
            removed_positions[paragraphs[n][0]].update(paragraphs[n][1])
    return [
        [
            w
            for n, w in enumerate(split_words(row[1]))
            if n not in removed_positions[row]
        ]
        for row in rows
    ]


def test_removes_duplicate_passages_at_any_position_and_preserves_other_text(
    spark, tiny_slices
):
    quote = generate_text(1, 50)
    paragraph = generate_text(2, 49)
    cases = [
        (f"Title\n{paragraph}\nsaid: {quote}  end\n", None),
        (f"Title\n{apply_random_edits(paragraph, 1, 1)}\nlast", "Title\nlast"),
        (f"before {quote.replace(' the ', chr(10) + 'The ')} after", "before after"),
        (f"{quote} {generate_text(6, 30)}", generate_text(6, 30)),
        (f"ahead\n{quote}", "ahead"),
        (f"{generate_text(3, 30)} {generate_text(1, 49)} {generate_text(4, 30)}", None),
    ]
    shared_passage_rows = [
        (
            n,
            f"{generate_text(n, 9)}\n{apply_random_edits(generate_text(5, 60), n, n % 3)}",
        )
        for n in range(100, 140)
    ]
    rows = (
        [(n, text) for n, (text, _) in enumerate(cases)]
        + shared_passage_rows
        + make_edge_case_rows()
    )
    deduped_df = remove_repeated_passages(documents(spark, rows))
    actual = check_and_collect(deduped_df, "text", "n_words", "n_removed")
    assert [text for text, *_ in actual[: len(cases)]] == [
        retained or text for text, retained in cases
    ]
    assert [
        (split_words(text), n_words - n_removed) for text, n_words, n_removed in actual
    ] == [(retained, len(retained)) for retained in brute_force_passage_dedup(rows)]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, sample_data):
    rows = load_sample_rows(sample_data)
    actual = repeated_passages(spark, sample_data).collect()
    assert Counter(
        (row["doc_id"], *split_words(row["text"])) for row in actual
    ) == Counter(
        (row[0], *retained)
        for row, retained in zip(rows, brute_force_passage_dedup(rows))
    )
