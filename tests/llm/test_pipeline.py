"""End-to-end pipeline tests on a corpus where every cleaning stage has something to remove."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from ledgerline.scratch import materialize
from tests.llm import test_decontamination, test_line_dedup, test_near_dedup
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    check_and_collect,
    load_sample_rows,
)
from tests.llm.test_packing import assert_valid_packing


@pytest.fixture
def data_dir(tmp_path) -> str:
    benchmark_items = pa.table({"item_id": [1], "text": [generate_text(99, 20)]})
    pq.write_table(benchmark_items, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def make_input_df(spark, rows: list):
    passthrough_columns = {
        name: lit("mine")
        for name in ("kept", "contaminated", "n_lines", "component_id")
    }
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
    }
    return materialize(
        documents(spark, rows).withColumns(passthrough_columns | metadata_columns)
    )


def test_cleaning_stages_drop_expected_rows_and_preserve_schema(spark, data_dir):
    clean_rows = [(n, generate_text(n, 80)) for n in range(12)]
    rows = [(n, f"{text}\nShare this") for n, text in clean_rows] + [clean_rows[0]]
    rows += [
        (20, "junk " * 50),
        (21, apply_random_edits(generate_text(3, 80), 1, 1)),
        (22, generate_text(99, 60)),
        (23, None),
    ]
    docs_df = make_input_df(spark, rows + [(30, generate_text(30, 20))] * 10)
    input_dtypes = docs_df.dtypes
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        dropped_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids_by_stage.append(
            sorted(doc_id for (doc_id,) in dropped_df.collect())
        )
    assert dropped_ids_by_stage == [[20, 23], [30] * 10, [0, 21], [22]]
    actual = check_and_collect(
        docs_df, "doc_id", "text", "n_chars", "kept", "contaminated", "n_lines"
    )
    assert sorted(actual) == [
        (n, text, len(text), "mine", "mine", "mine") for n, text in clean_rows
    ]
    assert_valid_packing(corpus_pipeline.pack(spark, docs_df, data_dir), clean_rows)


@pytest.mark.parametrize(
    "stage, rows_left",
    [
        (stage, row_count)
        for (_, stage), row_count in zip(corpus_pipeline.STAGES, [9, 17, 13, 17])
    ],
)
def test_cleaning_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, stage, rows_left
):
    assert (
        len(
            check_and_collect(
                stage(spark, make_input_df(spark, make_edge_case_rows()), data_dir)
            )
        )
        == rows_left
    )
    assert stage(spark, make_input_df(spark, []), data_dir).collect() == []


def test_full_pipeline_matches_chained_brute_force_stages(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    filtered_rows = corpus_pipeline.filter_quality(spark, docs_df, small_data)[
        ["doc_id", "text"]
    ].collect()
    line_dedup_results = zip(
        filtered_rows, test_line_dedup.brute_force_line_dedup(filtered_rows, 10)
    )
    rows = [(row[0], text) for row, (*_, text) in line_dedup_results if text.strip()]
    rows = [
        row
        for row, (*_, is_retained) in zip(
            rows, test_near_dedup.brute_force_near_dedup(rows, 80)
        )
        if is_retained
    ]
    benchmark_items = load_sample_rows(small_data, "benchmark", "item_id")
    contamination_results = test_decontamination.brute_force_decontaminate(
        rows, benchmark_items
    )
    rows = [
        row
        for row, (*_, is_contaminated) in zip(rows, contamination_results)
        if not is_contaminated
    ]
    assert_valid_packing(corpus_pipeline.run(spark, small_data), rows)
