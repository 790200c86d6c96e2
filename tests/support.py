"""Shared test helpers for building tables, running SQL on them and comparing results."""

import itertools
import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerline.plans.expected import load_expected_sql
from ledgerline.schemas import Schema
from ledgerline.sources.datasets import TABLES

START = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def transaction(id: int, **fields) -> dict:
    """Build a default deposit transaction, with overrides from `fields`."""
    return {
        "id": id,
        "account_id": "ACC-1",
        "amount": Decimal("10.00"),
        "currency": "USD",
        "transaction_type": "deposit",
        "description": None,
        "created_at": START,
        "status": "pending",
        **fields,
    }


def message(id: int, **fields) -> str:
    """Serialize `transaction(id, **fields)` as a JSON create message."""
    data = transaction(id, **fields)
    data["amount"] = float(data["amount"])
    data["created_at"] = data["created_at"].strftime("%Y-%m-%dT%H:%M:%SZ")
    return json.dumps({"action": "create", "data": data}, ensure_ascii=False)


def make_arrow_table(schema: Schema, rows: list) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples in schema column order."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in schema.items()})
    )


def frame(spark: SparkSession, schema: Schema, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_input_file(data_dir: Path, table_name: str, rows: list | pa.Table) -> str:
    """Append a Parquet file to an input table and return the table's path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(TABLES[table_name], rows)
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(table_dir)


def run_sql(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("set timezone = 'UTC'")
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).to_view(table_name)
        return conn.sql(statement).to_arrow_table()


def run_expected_query(data_dir: Path | str, query_name: str) -> pa.Table:
    return run_sql(data_dir, load_expected_sql()[query_name])


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_fields = [
        (
            field.name,
            (
                _ARROW_TYPES["timestamp"]
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields))


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(result).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first. Floats only break ties."""

    def sort_key(row: tuple) -> list:
        non_float_key = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [non_float_key, [value for value in row if isinstance(value, float)]]

    return sorted((tuple(row.values()) for row in to_records(result)), key=sort_key)


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted


def assert_tables_equal(
    result: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a float tolerance."""
    result = _to_arrow(result)
    wanted = _to_arrow(wanted)
    assert result.schema == wanted.schema, f"{result.schema}\nis not\n{wanted.schema}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(result), to_sorted_tuples(wanted)
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert (
        result.num_rows == wanted.num_rows
    ), f"{result.num_rows} rows, not {wanted.num_rows}"


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


@contextmanager
def stopping_at(owner: object, method: str, call_no: int = 1):
    """Inject `SimulatedCrash` on a method's `call_no`-th call and assert the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def crash_once(*args, **kwargs):
        if next(call_counter) == call_no:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_once), pytest.raises(SimulatedCrash):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans():
    """Yield a list that captures the physical plan of each DataFrame written in the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def list_data_files(directory: Path | str) -> set[str]:
    """Return the relative paths of the data files under a directory.

    Spark never reuses a file name, so a rewrite changes this set.
    """
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


def make_log_line(
    request_id: str = "R1",
    time: str = "01/Jan/2025:00:00:00 +0000",
    ip: str = "192.0.2.1",
    requester: str = "role/producer/session",
    operation: str = "REST.PUT.OBJECT",
    key: str = "transactions/a.json",
    status: str = "200",
    sent: str = "10",
) -> str:
    """Build an access log line for the private bucket, with synthetic names and addresses."""
    request = f'{request_id} {operation} {key} "PUT /a b HTTP/1.1"'
    return f"owner private [{time}] {ip} {requester} {request} {status} - {sent}"
