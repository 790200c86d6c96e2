"""Test reports against their reference SQL, executed in DuckDB."""

import duckdb
import pytest

from ledgerline.llm import expected, queries
from tests.support import assert_tables_equal


@pytest.mark.parametrize(
    "name", ["frequent_lines", "benchmark_contamination", "near_duplicates"]
)
def test_report_matches_reference_sql(spark, small_data, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{small_data}/{table}.parquet").to_view(table)
        expected_table = conn.sql(getattr(expected, name.upper())).to_arrow_table()
    assert_tables_equal(getattr(queries, name)(spark, small_data), expected_table)
