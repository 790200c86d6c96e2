"""Predefined queries: functions that take `(spark, data_dir)` and read Parquet tables there.

Queries that write data run the actual job against a new scratch directory and return its output.
`sql/` holds plain SQL versions of the exact-result queries, which the tests use as a reference.
"""
