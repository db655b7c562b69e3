"""Helpers for building small input tables, and for reading and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.sources import files
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.stored import StoredTable

# 02:30 on this date falls in the daylight saving gap of the test session's time zone.
START_TIME = datetime(2025, 3, 9, 2, 30)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def write_rows(path: Path | str, table: str, records: list[dict]) -> None:
    """Write records to one Parquet file with the table's schema; omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        ),
        path,
    )


def write_tables(folder: Path | str, **tables: list[dict]) -> None:
    for name, records in tables.items():
        write_rows(f"{folder}/{name}.parquet", name, records)


def make_records(columns: str, *values: tuple, **defaults) -> list[dict]:
    """Build records from space-separated column names and value tuples, adding ``defaults`` to each."""
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def books(*ids: str) -> list[dict]:
    return [
        {"book_id": book_id, "pos": pos, "title": book_id.upper()}
        for pos, book_id in enumerate(ids, start=1)
    ]


def members(*ids: int) -> list[dict]:
    # The password hashes are dummy test values.
    return [
        {
            "member_id": member_id,
            "username": f"user{member_id}",
            "password_hash": "made-up",
        }
        for member_id in ids
    ]


def make_saved_files(file_kind: str, *payloads, first_id: int = 1) -> list[dict]:
    """Build one saved-file record per payload, with site ids from 1. Lists and dicts are serialised as JSON."""
    return [
        {
            "file_id": first_id + index,
            "site_id": 1 + index,
            "file_kind": file_kind,
            "saved_at": START_TIME,
            "payload": (
                json.dumps(payload) if isinstance(payload, list | dict) else payload
            ),
        }
        for index, payload in enumerate(payloads)
    ]


def _sort_key(row: tuple) -> list:
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | list | dict)
    ]
    return [
        (is_not_null, type(value).__name__, value)
        for is_not_null, value in exact_values
    ]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def rows(df: DataFrame, columns: str = "") -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _to_sorted_tuples((df.select(*columns.split()) if columns else df).toArrow())


def read_stored_rows(
    spark, output_dir: str, table: str, columns: str = ""
) -> list[tuple]:
    return rows(StoredTable(spark, output_dir, table).read(), columns)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string; ``explain`` only prints it."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return every file's modification time, for checking that a run changed nothing."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
        return connection.sql(sql).to_arrow_table()


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    mismatches = [
        pair
        for pair in zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected))
        if not all(map(_values_match, *pair))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:2]}"


@contextmanager
def override_spark_conf(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def fail_commits_to(table: str):
    """Make every commit to a table fail, simulating a crash just before the commit."""
    original_commit = files.create_text

    def failing_commit(session, path: str, text: str) -> None:
        if f"/{table}/" in path:
            raise OSError("made-up crash")
        original_commit(session, path, text)

    with patch.object(files, "create_text", failing_commit):
        yield


def lose_shuffle_files(spark) -> None:
    """Unregister all shuffle outputs to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
