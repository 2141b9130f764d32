"""Helpers for comparing results with expected rows and with their SQL specifications."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starwright.specification import load_specification_sql

SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
}
# These surrogate keys have arbitrary values, so the SQL specifications omit them.
SURROGATE_KEYS_BY_JOB = {
    "assign_keys": "member_key",
    "extract_dimension": "depot_key",
    "junk_dimension": "junk_key",
    "load_account_dimension": "account_sk",
    "mini_dimension": "profile_key",
}


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in the source directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(source).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    table = df.toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls last."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)],
    )


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual = collect_sorted(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"\n   found {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, job: Callable, source: str) -> None:
    """Assert that a job's result matches the schema and rows of its SQL specification."""
    if key_column := SURROGATE_KEYS_BY_JOB.get(job.__name__):
        keys = [value for (value,) in collect_sorted(result.select(key_column))]
        assert None not in keys and len(set(keys)) == len(keys)
        assert dict(result.dtypes)[key_column] == "bigint"
        result = result.drop(key_column)
    with connect_duckdb(source) as connection:
        expected = connection.sql(load_specification_sql(job))
        expected_types = [
            SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        ), (result.dtypes, expected_types)
        assert_rows_equal(result, expected.fetchall())


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the library's scratch tables currently in the session's checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("starwright-*/*"))


def count_stored_rows(directories: Iterable[Path | str]) -> int:
    """Count the rows in all Parquet files under the given directories."""
    return sum(
        pq.read_metadata(path).num_rows
        for directory in directories
        for path in Path(directory).rglob("*.parquet")
    )


def _same(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
